"""Lateness jobs: watermark audits of the reading feed in arrival order.

Arrival order is ``src_offset`` within each ``src_partition``; exact re-reads
(same partition and offset) count once, resent readings are new arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.functions.time import utc_day_of_ts
from keyflow.operators import lateness
from keyflow.session import run_folder
from keyflow.sinks.keyed_table import KeyedTable
from keyflow.sinks.tables import write_beside
from keyflow.sources.tables import read_table

ARRIVALS_CTE = """
arr AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM readings
        WHERE event_time IS NOT NULL),
m AS (SELECT *, max(event_time) OVER (PARTITION BY src_partition ORDER BY src_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
      FROM arr)"""


def watermark_bounded_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every arrival against a 20 s bounded-out-of-orderness watermark per source partition."""
    return lateness.bounded_audit(read_table(spark, base_dir, "readings"), 20_000)


WATERMARK_BOUNDED_AUDIT_SQL = f"""
WITH {ARRIVALS_CTE}
SELECT src_partition, src_offset, reading_id, event_time, mx - 20001 AS watermark,
       coalesce(event_time <= mx - 20001, false) AS is_late
FROM m
"""


def watermark_ascending_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals that break non-decreasing event-time order within their source partition."""
    return lateness.ascending_audit(read_table(spark, base_dir, "readings"))


WATERMARK_ASCENDING_AUDIT_SQL = f"""
WITH {ARRIVALS_CTE}
SELECT src_partition, src_offset, reading_id, event_time, mx - 1 AS watermark,
       coalesce(event_time <= mx - 1, false) AS is_late
FROM m
"""


def watermark_punctuated_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals against a watermark advanced only by whole-second marker rows, minus 60 s."""
    return lateness.punctuated_audit(read_table(spark, base_dir, "readings"), 60_000, 1000)


WATERMARK_PUNCTUATED_AUDIT_SQL = """
WITH arr AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM readings
             WHERE event_time IS NOT NULL),
m AS (SELECT *, (event_time % 1000 + 1000) % 1000 = 0 AS is_marker,
             max(CASE WHEN (event_time % 1000 + 1000) % 1000 = 0 THEN event_time - 60000 END)
               OVER (PARTITION BY src_partition ORDER BY src_offset
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
      FROM arr)
SELECT src_partition, src_offset, reading_id, event_time, is_marker, watermark,
       coalesce(event_time <= watermark, false) AS is_late
FROM m
"""


def watermark_time_lag_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals whose event time is more than 5 s behind their arrival time."""
    return lateness.time_lag_audit(read_table(spark, base_dir, "readings"), 5_000)


WATERMARK_TIME_LAG_AUDIT_SQL = """
WITH arr AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM readings
             WHERE event_time IS NOT NULL)
SELECT src_partition, src_offset, reading_id, make_timestamp(event_time * 1000) AS event_time,
       make_timestamp(epoch_us(arrival_ts) - 5000000) AS watermark,
       event_time * 1000 <= epoch_us(arrival_ts) - 5000000 AS is_late
FROM arr
"""


def late_rate_per_partition_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of late arrivals (20 s bounded watermark) per source partition and arrival hour."""
    return lateness.late_rate(read_table(spark, base_dir, "readings"), 20_000)


LATE_RATE_PER_PARTITION_HOUR_SQL = f"""
WITH {ARRIVALS_CTE}
SELECT src_partition,
       make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 3600000000) AS hour_start,
       count(*) AS n, count(*) FILTER (WHERE event_time < mx - 20000) AS n_late,
       count(*) FILTER (WHERE event_time < mx - 20000) / count(*) AS late_share
FROM m GROUP BY 1, 2
"""


def late_readings_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose hourly window had already closed on arrival, routed to a side output."""
    on_time, late = lateness.late_window_side_output(read_table(spark, base_dir, "readings"))
    write_beside(on_time, "late_readings_side_output", "hourly_windows")
    return late


LATE_READINGS_SIDE_OUTPUT_SQL = f"""
WITH {ARRIVALS_CTE},
w AS (SELECT *, event_time - (event_time % 3600000 + 3600000) % 3600000 + 3600000 AS we FROM m)
SELECT src_partition, src_offset, reading_id, device_id, make_timestamp(event_time * 1000) AS event_time,
       make_timestamp(we * 1000) AS window_end, mx AS watermark
FROM w WHERE device_id IS NOT NULL AND temp IS NOT NULL AND we <= mx
"""


def late_window_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly device averages that late readings changed: the first result and the corrected one.

    Both go to a results table, ``hourly_averages`` in the run's folder: first
    what each window gave when it closed, then corrections in place of the
    windows they change. Days without corrections keep their files.
    """
    run = run_folder(spark, "late_window_corrections")
    lateness.window_corrections(read_table(spark, base_dir, "readings")).write.parquet(f"{run}/both_results")
    both = spark.read.parquet(f"{run}/both_results")
    changed = both.where("n_corrected > n_first")
    table = hourly_averages(spark, f"{run}/hourly_averages")
    table.merge(both.where("n_first > 0").selectExpr("device_id", "window_start", "n_first as n", "avg_first as avg_temp"))
    table.merge(changed.selectExpr("device_id", "window_start", "n_corrected as n", "avg_corrected as avg_temp"))
    return changed


def hourly_averages(spark: SparkSession, folder: str) -> KeyedTable:
    """The results table of ``late_window_corrections``, in a part per UTC day; the result of more readings wins."""
    return KeyedTable(spark, folder, ["device_id", "window_start"], ["n"], part=utc_day_of_ts("window_start"))


LATE_WINDOW_CORRECTIONS_SQL = f"""
WITH {ARRIVALS_CTE},
w AS (SELECT *, event_time - (event_time % 3600000 + 3600000) % 3600000 AS ws FROM m),
o AS (SELECT DISTINCT ON (reading_id) *, coalesce(ws + 3600000 <= mx, false) AS late FROM w
      WHERE device_id IS NOT NULL AND temp IS NOT NULL ORDER BY reading_id, arrival_ts, src_partition, src_offset)
SELECT device_id, make_timestamp(ws * 1000) AS window_start, count(*) FILTER (WHERE NOT late) AS n_first,
       avg(temp) FILTER (WHERE NOT late) AS avg_first, count(*) AS n_corrected, avg(temp) AS avg_corrected
FROM o GROUP BY 1, 2 HAVING bool_or(late)
"""


def feed_copy_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source partition and arrival hour: rows delivered, re-read copies and resent readings."""
    return lateness.copy_audit(read_table(spark, base_dir, "readings"))


FEED_COPY_AUDIT_SQL = """
WITH p AS (SELECT src_partition, src_offset, reading_id, arrival_ts, count(*) AS c FROM readings
           GROUP BY ALL),
k AS (SELECT *, CASE WHEN reading_id IS NOT NULL THEN row_number() OVER (
         PARTITION BY reading_id ORDER BY arrival_ts, src_partition, src_offset) END AS rk FROM p)
SELECT src_partition,
       make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 3600000000) AS hour_start,
       sum(c)::BIGINT AS n_rows, sum(c - 1)::BIGINT AS n_reread, count(*) FILTER (WHERE rk > 1) AS n_resent
FROM k GROUP BY 1, 2
"""
