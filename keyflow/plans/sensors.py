"""Sensor jobs over the reading feed, the device registry and the control streams.

Each job is ``job(spark, base_dir) -> DataFrame`` and reads the raw tables
from ``base_dir`` with declared schemas.  Where a job's result can be stated
in plain SQL, the statement sits beside it as ``<NAME>_SQL`` (DuckDB dialect,
tables as views under their own names) and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.format import double_text
from keyflow.functions.time import (MS_PER_HOUR, floor_ms, ms_to_ts, utc_day_of_ms,
                                    utc_hour_of_ms)
from keyflow.operators import alerts, dataflow, joins, windows
from keyflow.operators.clean import (complete_readings, identical_rows_once, threshold_rules,
                                    valid_readings)
from keyflow.session import run_folder
from keyflow.sinks.tables import write_beside
from keyflow.sources.tables import read_table, read_table_stream, replay_table
from keyflow.streaming.ingest import read_thresholds, upsert_thresholds
from keyflow.streaming.running import read_running, start_running

MINUTES_15 = 15 * 60 * 1000

# Valid readings in DuckDB: complete rows, once per reading_id.
VALID_READINGS_CTE = """
valid AS (
  SELECT reading_id, any_value(device_id) AS device_id, any_value(temp) AS temp,
         any_value(event_time) AS event_time
  FROM readings
  WHERE device_id IS NOT NULL AND temp IS NOT NULL AND event_time IS NOT NULL
  GROUP BY reading_id)"""


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "readings")


def _valid_with_ts(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_readings(_readings(spark, base_dir)).withColumn("ts", ms_to_ts("event_time"))


# --- windows ---------------------------------------------------------------

def device_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and 15-minute event-time window: count, min, max and mean temperature."""
    return windows.window_stats(_valid_with_ts(spark, base_dir), ["device_id"], "ts", MINUTES_15)


DEVICE_WINDOW_STATS_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT device_id,
       make_timestamp((event_time - (event_time % 900000 + 900000) % 900000) * 1000) AS window_start,
       make_timestamp((event_time - (event_time % 900000 + 900000) % 900000 + 900000) * 1000) AS window_end,
       count(*) AS n, min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS avg_temp
FROM valid GROUP BY 1, 2, 3
"""


def window_tumbling_offset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device, count and mean in 1000 s windows shifted 500 s from the epoch.

    The shift asked for is 1500 s; a shift larger than the window is reduced
    modulo the window size, which gives the same windows.
    """
    return windows.window_stats(_valid_with_ts(spark, base_dir), ["device_id"], "ts",
                                1_000_000, offset_ms=1_500_000, stats=("n", "avg"))


WINDOW_TUMBLING_OFFSET_SQL = f"""
WITH {VALID_READINGS_CTE},
b AS (SELECT *, event_time - ((event_time - 500000) % 1000000 + 1000000) % 1000000 AS ws FROM valid)
SELECT device_id, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 1000000) * 1000) AS window_end, count(*) AS n, avg(temp) AS avg_temp
FROM b GROUP BY device_id, ws
"""


def _arrivals_with_temp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals with device and temperature; exact re-reads once, resends kept."""
    r = _readings(spark, base_dir)
    arr = (r.where(F.col("device_id").isNotNull() & F.col("temp").isNotNull())
           .select("device_id", "temp", "arrival_ts", "src_partition", "src_offset"))
    return identical_rows_once(arr)


ARRIVALS_CTE = """
arr AS (
  SELECT DISTINCT ON (src_partition, src_offset) device_id, temp,
         epoch_us(arrival_ts) AS at_us
  FROM readings WHERE device_id IS NOT NULL AND temp IS NOT NULL)"""


def window_tumbling_proctime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device, count and mean of arrivals in 1000 s processing-time windows."""
    return windows.window_stats(_arrivals_with_temp(spark, base_dir), ["device_id"], "arrival_ts",
                                1_000_000, stats=("n", "avg"))


WINDOW_TUMBLING_PROCTIME_SQL = f"""
WITH {ARRIVALS_CTE},
b AS (SELECT *, at_us - (at_us % 1000000000) AS ws FROM arr)
SELECT device_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 1000000000) AS window_end,
       count(*) AS n, avg(temp) AS avg_temp
FROM b GROUP BY device_id, ws
"""


def window_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device, count and mean in one-hour event-time windows starting every 15 minutes."""
    return windows.window_stats(_valid_with_ts(spark, base_dir), ["device_id"], "ts",
                                MS_PER_HOUR, slide_ms=MINUTES_15, stats=("n", "avg"))


WINDOW_SLIDING_SQL = f"""
WITH {VALID_READINGS_CTE},
b AS (SELECT v.*, (event_time - (event_time % 900000 + 900000) % 900000) - k * 900000 AS ws
      FROM valid v, range(0, 4) t(k))
SELECT device_id, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 3600000) * 1000) AS window_end, count(*) AS n, avg(temp) AS avg_temp
FROM b GROUP BY device_id, ws
"""


def window_sliding_proctime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device, count and mean of arrivals in one-hour windows starting every 15 minutes."""
    return windows.window_stats(_arrivals_with_temp(spark, base_dir), ["device_id"], "arrival_ts",
                                MS_PER_HOUR, slide_ms=MINUTES_15, stats=("n", "avg"))


WINDOW_SLIDING_PROCTIME_SQL = f"""
WITH {ARRIVALS_CTE},
b AS (SELECT a.*, (at_us - at_us % 900000000) - k * 900000000 AS ws FROM arr a, range(0, 4) t(k))
SELECT device_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 3600000000) AS window_end,
       count(*) AS n, avg(temp) AS avg_temp
FROM b GROUP BY device_id, ws
"""


def window_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device, event-time sessions that close after one hour without a reading."""
    base = complete_readings(_readings(spark, base_dir)).select(
        "reading_id", "device_id", "temp", "event_time")
    return windows.session_stats(base, ["device_id"], "event_time", MS_PER_HOUR, ["reading_id"],
                                 ms_to_ts, dedup=True)


WINDOW_SESSION_SQL = f"""
WITH {VALID_READINGS_CTE},
o AS (SELECT *, lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time, reading_id) AS pt
      FROM valid),
g AS (SELECT *, sum(CASE WHEN pt IS NULL OR event_time - pt > 3600000 THEN 1 ELSE 0 END)
         OVER (PARTITION BY device_id ORDER BY event_time, reading_id) AS sid FROM o)
SELECT device_id, make_timestamp(min(event_time) * 1000) AS session_start,
       make_timestamp((max(event_time) + 3600000) * 1000) AS session_end,
       count(*) AS n, avg(temp) AS avg_temp
FROM g GROUP BY device_id, sid
"""


def window_session_proctime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device, processing-time sessions that close after one hour without an arrival."""
    r = _readings(spark, base_dir).where(F.col("device_id").isNotNull() & F.col("temp").isNotNull())
    base = r.select("device_id", "temp", "src_partition", "src_offset",
                    F.unix_micros("arrival_ts").alias("at_us"))
    return windows.session_stats(base, ["device_id"], "at_us", MS_PER_HOUR * 1000,
                                 ["src_partition", "src_offset"], F.timestamp_micros,
                                 dedup=True)


WINDOW_SESSION_PROCTIME_SQL = f"""
WITH {ARRIVALS_CTE},
o AS (SELECT *, lag(at_us) OVER (PARTITION BY device_id ORDER BY at_us) AS pt FROM arr),
g AS (SELECT *, sum(CASE WHEN pt IS NULL OR at_us - pt > 3600000000 THEN 1 ELSE 0 END)
         OVER (PARTITION BY device_id ORDER BY at_us ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT device_id, make_timestamp(min(at_us)) AS session_start,
       make_timestamp(max(at_us) + 3600000000) AS session_end, count(*) AS n, avg(temp) AS avg_temp
FROM g GROUP BY device_id, sid
"""


def window_custom_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and caller-defined 30 s bucket (time floored to 30 s): count and mean."""
    return windows.bucket_stats(valid_readings(_readings(spark, base_dir)), ["device_id"],
                                "event_time", lambda t: floor_ms(t, 30_000), 30_000)


WINDOW_CUSTOM_ASSIGN_SQL = f"""
WITH {VALID_READINGS_CTE},
b AS (SELECT *, (event_time // 30000) * 30000 AS bs FROM valid)
SELECT device_id, make_timestamp(bs * 1000) AS bucket_start,
       make_timestamp((bs + 30000) * 1000) AS bucket_end, count(*) AS n, avg(temp) AS avg_temp
FROM b GROUP BY device_id, bs
"""


def window_early_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count and max of each 30 s device window at every event-time second."""
    base = complete_readings(_readings(spark, base_dir)).select(
        "reading_id", "device_id", "temp", "event_time")
    return windows.early_results(base, ["device_id"], "event_time", 30_000, 1000, dedup=True)


WINDOW_EARLY_RESULTS_SQL = f"""
WITH {VALID_READINGS_CTE},
w AS (SELECT *, event_time - (event_time % 30000 + 30000) % 30000 AS ws FROM valid),
f AS (SELECT device_id, ws, min(event_time) AS first_t FROM w GROUP BY 1, 2),
t AS (SELECT device_id, ws, unnest(range(first_t - (first_t % 1000 + 1000) % 1000 + 1000,
                                          ws + 30000 + 1, 1000)) AS tick FROM f)
SELECT t.device_id, make_timestamp(t.ws * 1000) AS window_start,
       make_timestamp(t.tick * 1000) AS tick_time, count(w.temp) AS n, max(w.temp) AS max_temp,
       t.tick = t.ws + 30000 AS is_final
FROM t LEFT JOIN w ON w.device_id = t.device_id AND w.ws = t.ws AND w.event_time < t.tick
GROUP BY t.device_id, t.ws, t.tick
"""


def window_evict(spark: SparkSession, base_dir: str) -> DataFrame:
    """15-minute device statistics with sensor overflow codes evicted before aggregation.

    Readings of 3276.7 or -3276.8 are the sensor's overflow codes, not
    temperatures; the evictor removes them from each window before the
    statistics run and reports how many it removed.
    """
    v = valid_readings(_readings(spark, base_dir))
    overflow = F.col("temp").isin(3276.7, -3276.8)
    return windows.window_evict(v, ["device_id"], "event_time", "reading_id", MINUTES_15,
                                evict_before=overflow)


def window_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and 15-minute window, fold readings pairwise into (count, min, max, last).

    The reduce function combines two partial summaries; it is associative,
    so windows are folded slice by slice and the slices folded again.
    """
    v = complete_readings(_readings(spark, base_dir)).select(
        "reading_id", "device_id", "temp", "event_time")
    value = F.struct(F.lit(1).cast("long").alias("n"), F.col("temp").alias("lo"),
                     F.col("temp").alias("hi"), F.col("temp").alias("last"))

    def combine(a, b):
        return F.struct((a["n"] + b["n"]).alias("n"), F.least(a["lo"], b["lo"]).alias("lo"),
                        F.greatest(a["hi"], b["hi"]).alias("hi"), b["last"].alias("last"))

    out = windows.window_reduce(v, ["device_id"], "event_time", "reading_id", MINUTES_15,
                                value, combine, dedup=True)
    return out.select("device_id", "window_start", "window_end", F.col("result.n").alias("n"),
                      F.col("result.lo").alias("min_temp"), F.col("result.hi").alias("max_temp"),
                      F.col("result.last").alias("last_temp"))


# --- stateful alerts -------------------------------------------------------

def jump_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings more than 12 degrees away from the device's previous reading."""
    return alerts.jump_alerts(_readings(spark, base_dir), 12.0)


PREVIOUS_CTE = f"""
{VALID_READINGS_CTE},
p AS (SELECT *, lag(temp) OVER (PARTITION BY device_id ORDER BY event_time, reading_id) AS pt,
             lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time, reading_id) AS pe
      FROM valid)"""

JUMP_ALERTS_SQL = f"""
WITH {PREVIOUS_CTE}
SELECT reading_id, device_id, make_timestamp(event_time * 1000) AS event_time, temp,
       abs(temp - pt) AS diff
FROM p WHERE abs(temp - pt) > 12
"""


def jump_alerts_ttl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jump alerts above 1000 degrees where a device's last reading expires after an hour."""
    return alerts.jump_alerts_ttl(_readings(spark, base_dir), 1000.0, MS_PER_HOUR)


JUMP_ALERTS_TTL_SQL = f"""
WITH {PREVIOUS_CTE}
SELECT reading_id, device_id, make_timestamp(event_time * 1000) AS event_time, temp,
       abs(temp - pt) AS diff
FROM p WHERE event_time - pe < 3600000 AND abs(temp - pt) > 1000
"""


def dynamic_threshold_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jump alerts with per-device thresholds set, changed and deleted by the update stream."""
    return alerts.dynamic_threshold_alerts(_readings(spark, base_dir),
                                           read_table(spark, base_dir, "threshold_updates"))


RULES_ASOF_CTE = f"""
{PREVIOUS_CTE},
u AS (SELECT DISTINCT update_id, device_id, threshold, event_time FROM threshold_updates
      WHERE device_id IS NOT NULL AND threshold IS NOT NULL AND event_time IS NOT NULL),
r AS (SELECT p.*, (SELECT arg_max(u.threshold, (u.event_time, u.update_id)) FROM u
                   WHERE u.device_id = p.device_id AND u.event_time <= p.event_time) AS rule
      FROM p)"""

DYNAMIC_THRESHOLD_ALERTS_SQL = f"""
WITH {RULES_ASOF_CTE}
SELECT reading_id, device_id, make_timestamp(event_time * 1000) AS event_time, temp,
       abs(temp - pt) AS diff, rule AS threshold
FROM r WHERE rule IS NOT NULL AND rule <> 0 AND abs(temp - pt) > rule
"""


def join_rules_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid reading with the threshold in force for its device at that moment."""
    out = alerts.rules_asof(_readings(spark, base_dir), read_table(spark, base_dir, "threshold_updates"))
    return out.withColumn("event_time", ms_to_ts("event_time"))


JOIN_RULES_ASOF_SQL = f"""
WITH {RULES_ASOF_CTE}
SELECT reading_id, device_id, make_timestamp(event_time * 1000) AS event_time, temp,
       CASE WHEN rule <> 0 THEN rule END AS threshold
FROM r
"""


def running_high_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each reading above 30 degrees, the device's count of such readings so far; counts are kept across restarts."""
    run = run_folder(spark, "running_high_count")
    for feed in replay_table(spark, base_dir, "readings", ["event_time", "reading_id"], run, where="temp > 30"):
        start_running(feed, lambda batch: alerts.running_high_count(batch, 30.0), "n", ["device_id"], ["n"],
                      f"{run}/counts", f"{run}/checkpoint").awaitTermination()
    return read_running(spark, f"{run}/counts")


RUNNING_HIGH_COUNT_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT reading_id, device_id, make_timestamp(event_time * 1000) AS event_time,
       row_number() OVER (PARTITION BY device_id ORDER BY event_time, reading_id) AS n
FROM valid WHERE temp > 30
"""


def gated_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings forwarded only while a switch holds their device's gate open."""
    return alerts.gated_readings(_readings(spark, base_dir), read_table(spark, base_dir, "gate_switches"))


SWITCHES_CTE = """
s AS (SELECT DISTINCT switch_id, device_id, duration_ms, event_time FROM gate_switches
      WHERE device_id IS NOT NULL AND event_time IS NOT NULL)"""

GATED_READINGS_SQL = f"""
WITH {VALID_READINGS_CTE}, {SWITCHES_CTE}
SELECT reading_id, device_id, make_timestamp(event_time * 1000) AS event_time, temp
FROM valid v
WHERE EXISTS (SELECT 1 FROM s WHERE s.device_id = v.device_id AND s.duration_ms IS NOT NULL
              AND s.event_time <= v.event_time AND v.event_time < s.event_time + s.duration_ms)
"""


def gate_open_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device, the merged intervals during which its gate is open."""
    return alerts.gate_open_intervals(read_table(spark, base_dir, "gate_switches"))


GATE_OPEN_INTERVALS_SQL = f"""
WITH {SWITCHES_CTE},
i AS (SELECT device_id, switch_id, event_time AS st, event_time + duration_ms AS en FROM s
      WHERE duration_ms > 0),
m AS (SELECT *, max(en) OVER (PARTITION BY device_id ORDER BY st, switch_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM i),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR st > reach THEN 1 ELSE 0 END)
                  OVER (PARTITION BY device_id ORDER BY st, switch_id) AS grp FROM m)
SELECT device_id, make_timestamp(min(st) * 1000) AS open_from,
       make_timestamp(max(en) * 1000) AS open_until, count(*) AS n_switches
FROM g GROUP BY device_id, grp
"""


def connect_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and switches of each device as one numbered stream in processing order."""
    return alerts.connect_keyed(_readings(spark, base_dir), read_table(spark, base_dir, "gate_switches"))


CONNECT_KEYED_SQL = f"""
WITH {VALID_READINGS_CTE}, {SWITCHES_CTE},
u AS (SELECT device_id, 'reading' AS kind, 1 AS ko, reading_id AS id, event_time, temp,
             NULL::BIGINT AS duration_ms FROM valid
      UNION ALL
      SELECT device_id, 'switch', 0, switch_id, event_time, NULL::DOUBLE, duration_ms FROM s)
SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY event_time, ko, id) AS seq_no,
       kind, id, make_timestamp(event_time * 1000) AS event_time, temp, duration_ms
FROM u
"""


def sustained_rise_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts when a device's temperature keeps rising for one full second; other readings are written beside them."""
    found, not_rising = alerts.sustained_rise(_readings(spark, base_dir), 1000)
    write_beside(not_rising, "sustained_rise_alerts", "not_rising")
    return found


# --- reports over readings and the registry ---------------------------------

def _devices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "devices")


def device_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and UTC day: count, extremes, mean, jump alerts above 12 and site."""
    prev = alerts.with_previous_reading(_readings(spark, base_dir))
    alert = F.abs(F.col("temp") - F.col("prev_temp")) > F.lit(12.0)
    daily = (prev.groupBy("device_id", utc_day_of_ms("event_time").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("temp").alias("min_temp"),
                  F.max("temp").alias("max_temp"), F.avg("temp").alias("avg_temp"),
                  F.count(F.when(alert, 1)).alias("jump_alerts")))
    sites = _devices(spark, base_dir).select("device_id", "site")
    return (daily.join(sites, "device_id", "left")
            .select("device_id", "day", "site", "n", "min_temp", "max_temp", "avg_temp",
                    "jump_alerts"))


DEVICE_DAILY_SUMMARY_SQL = f"""
WITH {PREVIOUS_CTE}
SELECT p.device_id, CAST(make_timestamp(event_time * 1000) AS DATE) AS day, d.site,
       count(*) AS n, min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS avg_temp,
       count(*) FILTER (WHERE abs(temp - pt) > 12) AS jump_alerts
FROM p LEFT JOIN devices d ON d.device_id = p.device_id
GROUP BY p.device_id, 2, d.site
"""


def alert_summary_per_site_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and UTC day, fixed-threshold jump alerts and dynamic-threshold alerts.

    Alerts are counted per device and day first, so only those small counts
    meet the registry join.
    """
    readings = _readings(spark, base_dir)
    asof = alerts.rules_asof(readings, read_table(spark, base_dir, "threshold_updates"),
                             with_previous=True)
    diff = F.abs(F.col("temp") - F.col("prev_temp"))
    per_device = (asof.groupBy("device_id", utc_day_of_ms("event_time").alias("day"))
                  .agg(F.count(F.when(diff > F.lit(12.0), 1)).alias("jump_alerts"),
                       F.count(F.when(F.col("threshold").isNotNull() & (diff > F.col("threshold")), 1))
                       .alias("threshold_alerts"))
                  .where((F.col("jump_alerts") > 0) | (F.col("threshold_alerts") > 0)))
    sites = _devices(spark, base_dir).where(F.col("site").isNotNull()).select("device_id", "site")
    return (per_device.join(sites, "device_id")
            .groupBy("site", "day")
            .agg(F.sum("jump_alerts").cast("long").alias("jump_alerts"),
                 F.sum("threshold_alerts").cast("long").alias("threshold_alerts")))


ALERT_SUMMARY_PER_SITE_DAY_SQL = f"""
WITH {RULES_ASOF_CTE},
a AS (SELECT device_id, CAST(make_timestamp(event_time * 1000) AS DATE) AS day,
             abs(temp - pt) > 12 AS j,
             coalesce(rule IS NOT NULL AND rule <> 0 AND abs(temp - pt) > rule, false) AS t
      FROM r)
SELECT d.site, a.day, count(*) FILTER (WHERE j) AS jump_alerts,
       count(*) FILTER (WHERE t) AS threshold_alerts
FROM a JOIN devices d ON d.device_id = a.device_id
WHERE d.site IS NOT NULL AND (j OR t)
GROUP BY 1, 2
"""


def site_hourly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly temperature statistics per site, over readings of registered devices.

    Readings are summed per device and hour before the registry join, so the
    join moves one row per device-hour instead of every reading.
    """
    v = valid_readings(_readings(spark, base_dir))
    per_device = (v.groupBy("device_id", utc_hour_of_ms("event_time").alias("hour_start"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("temp").alias("s"),
                       F.min("temp").alias("lo"), F.max("temp").alias("hi")))
    sites = _devices(spark, base_dir).where(F.col("site").isNotNull()).select("device_id", "site")
    return (per_device.join(sites, "device_id")
            .groupBy("site", "hour_start")
            .agg(F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).alias("n_devices"),
                 F.min("lo").alias("min_temp"), F.max("hi").alias("max_temp"),
                 (F.sum("s") / F.sum("n")).alias("avg_temp")))


SITE_HOURLY_STATS_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT d.site, make_timestamp((event_time - (event_time % 3600000 + 3600000) % 3600000) * 1000)
         AS hour_start,
       count(*) AS n, count(DISTINCT v.device_id) AS n_devices, min(temp) AS min_temp,
       max(temp) AS max_temp, avg(temp) AS avg_temp
FROM valid v JOIN devices d ON d.device_id = v.device_id
WHERE d.site IS NOT NULL GROUP BY 1, 2
"""


def device_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every registered device: valid readings sent, first and last event time."""
    v = valid_readings(_readings(spark, base_dir))
    seen = v.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"),
                                      F.min("event_time").alias("lo"),
                                      F.max("event_time").alias("hi"))
    return (_devices(spark, base_dir).select("device_id").join(seen, "device_id", "left")
            .select("device_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    ms_to_ts("lo").alias("first_seen"), ms_to_ts("hi").alias("last_seen")))


DEVICE_LAST_SEEN_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT d.device_id, count(v.reading_id) AS n,
       make_timestamp(min(v.event_time) * 1000) AS first_seen,
       make_timestamp(max(v.event_time) * 1000) AS last_seen
FROM devices d LEFT JOIN valid v ON v.device_id = d.device_id
GROUP BY d.device_id
"""


def unregistered_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device ids in the feed that the registry does not know, with their volume.

    The feed is summarised per id first (a partial aggregate), so the
    registry anti-join sees one row per id.
    """
    r = _readings(spark, base_dir).where(F.col("device_id").isNotNull())
    per_id = r.groupBy("device_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.countDistinct("reading_id").alias("n_readings"),
                                        F.min("arrival_ts").alias("first_arrival"))
    return per_id.join(_devices(spark, base_dir).select("device_id"), "device_id", "left_anti")


UNREGISTERED_DEVICES_SQL = """
SELECT r.device_id, count(*) AS n_rows, count(DISTINCT reading_id) AS n_readings,
       make_timestamp(min(epoch_us(arrival_ts))) AS first_arrival
FROM readings r WHERE r.device_id IS NOT NULL
  AND r.device_id NOT IN (SELECT device_id FROM devices WHERE device_id IS NOT NULL)
GROUP BY r.device_id
"""


def approx_distinct_devices_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct devices with valid readings per UTC event-time hour.

    HyperLogLog++ sketches with 1% relative standard deviation merge
    map-side, so the count costs a fixed-size sketch per hour.
    """
    v = complete_readings(_readings(spark, base_dir))
    return (v.groupBy(utc_hour_of_ms("event_time").alias("hour_start"))
            .agg(F.approx_count_distinct("device_id", rsd=0.01).alias("n_devices_est")))


def approx_temp_quantiles_per_device_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile per device and UTC day, exact counts.

    ``percentile_approx`` keeps a bounded quantile summary per group that
    merges map-side; accuracy 10000 keeps the rank error near 0.0001 * n.
    """
    v = valid_readings(_readings(spark, base_dir))
    q = F.percentile_approx("temp", [0.5, 0.95], 10000)
    return (v.groupBy("device_id", utc_day_of_ms("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("device_id", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


# --- control streams -------------------------------------------------------

def current_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules currently in force per device, from a table that the stream of updates maintains: the latest wins, 0 deletes."""
    run = run_folder(spark, "current_thresholds")
    upsert_thresholds(read_table_stream(spark, base_dir, "threshold_updates"), f"{run}/thresholds", f"{run}/checkpoint").awaitTermination()
    return read_thresholds(spark, f"{run}/thresholds")


CURRENT_THRESHOLDS_SQL = """
WITH u AS (SELECT DISTINCT update_id, device_id, threshold, event_time FROM threshold_updates
           WHERE device_id IS NOT NULL AND threshold IS NOT NULL AND event_time IS NOT NULL),
l AS (SELECT device_id, arg_max(threshold, (event_time, update_id)) AS threshold,
             arg_max(update_id, (event_time, update_id)) AS update_id,
             arg_max(event_time, (event_time, update_id)) AS et
      FROM u GROUP BY device_id)
SELECT device_id, threshold, update_id, make_timestamp(et * 1000) AS updated_at
FROM l WHERE threshold <> 0
"""


def union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both control streams as one stream of control events, every row kept."""
    t = read_table(spark, base_dir, "threshold_updates").select(
        F.lit("threshold").alias("kind"), F.col("update_id").alias("id"), "device_id", "event_time",
        F.col("threshold").alias("value"))
    s = read_table(spark, base_dir, "gate_switches").select(
        F.lit("switch").alias("kind"), F.col("switch_id").alias("id"), "device_id", "event_time",
        F.col("duration_ms").cast("double").alias("value"))
    return dataflow.union_all(t, s)


UNION_ALL_SQL = """
SELECT 'threshold' AS kind, update_id AS id, device_id, event_time, threshold AS value
FROM threshold_updates
UNION ALL
SELECT 'switch', switch_id, device_id, event_time, CAST(duration_ms AS DOUBLE) FROM gate_switches
"""


def co_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Threshold updates and gate switches mapped, each by its own function, to one control log.

    Updates become ``set``/``delete`` rule actions and switches become
    ``open`` actions with their closing time.
    """
    t = read_table(spark, base_dir, "threshold_updates")
    s = read_table(spark, base_dir, "gate_switches")
    return dataflow.co_map(
        t, s,
        lambda u: [F.lit("threshold").alias("source"), F.col("update_id").alias("id"), "device_id",
                   ms_to_ts("event_time").alias("event_time"),
                   F.when(F.col("threshold") == 0, F.lit("delete")).otherwise(F.lit("set")).alias("action"),
                   F.col("threshold").alias("amount")],
        lambda g: [F.lit("switch").alias("source"), F.col("switch_id").alias("id"), "device_id",
                   ms_to_ts("event_time").alias("event_time"), F.lit("open").alias("action"),
                   (F.col("duration_ms") / F.lit(1000.0)).alias("amount")])


def co_flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Control rows turned into zero or more gate and rule events, one function per input.

    An update gives one ``rule`` event, none when its threshold is missing.
    A switch with a positive duration gives an ``open`` and a ``close`` event;
    other switches give none.
    """
    t = read_table(spark, base_dir, "threshold_updates")
    s = read_table(spark, base_dir, "gate_switches")
    event = "struct<event:string,at_ms:bigint>"
    return dataflow.co_flat_map(
        t, s,
        lambda u: F.when(F.col("threshold").isNotNull() & F.col("event_time").isNotNull(),
                         F.array(F.struct(F.lit("rule").alias("event"),
                                          F.col("event_time").alias("at_ms"))))
                   .otherwise(F.array().cast(f"array<{event}>")),
        lambda g: F.when((F.col("duration_ms") > 0) & F.col("event_time").isNotNull(),
                         F.array(F.struct(F.lit("open").alias("event"), F.col("event_time").alias("at_ms")),
                                 F.struct(F.lit("close").alias("event"),
                                          (F.col("event_time") + F.col("duration_ms")).alias("at_ms"))))
                   .otherwise(F.array().cast(f"array<{event}>")),
        keep_a=[F.lit("threshold").alias("source"), F.col("update_id").alias("id"), "device_id"],
        keep_b=[F.lit("switch").alias("source"), F.col("switch_id").alias("id"), "device_id"],
    ).select("source", "id", "device_id", "event", ms_to_ts("at_ms").alias("at"))


def side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tagged side output ``sideout-(device,temp)`` per valid reading; the readings are written beside it."""
    v = valid_readings(_readings(spark, base_dir))
    main, sides = dataflow.side_outputs(v, {
        "sideout": F.concat(F.lit("sideout-("), F.col("device_id"), F.lit(","),
                            double_text(F.col("temp")), F.lit(")"))})
    write_beside(main, "side_output", "main")
    return sides["sideout"].select("reading_id", F.col("sideout").alias("side"))


SIDE_OUTPUT_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT reading_id, 'sideout-(' || device_id || ',' || CAST(temp AS VARCHAR) || ')' AS side FROM valid
"""


# --- joins -----------------------------------------------------------------

def interval_join_switches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of a reading and a same-device switch issued 2 ms before to 1 ms after it."""
    v = valid_readings(_readings(spark, base_dir))
    s = read_table(spark, base_dir, "gate_switches")
    from keyflow.operators.clean import switches
    return joins.interval_join_switches(v, switches(s, need_duration=False), -2, 1)


INTERVAL_JOIN_SWITCHES_SQL = f"""
WITH {VALID_READINGS_CTE}, {SWITCHES_CTE}
SELECT v.reading_id, s.switch_id, v.device_id, make_timestamp(v.event_time * 1000) AS reading_time,
       make_timestamp(s.event_time * 1000) AS switch_time, v.temp, s.duration_ms
FROM valid v JOIN s ON s.device_id = v.device_id
 AND s.event_time BETWEEN v.event_time - 2 AND v.event_time + 1
"""


def window_join_switches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of readings and switches of one device in the same 30 s tumbling window."""
    v = valid_readings(_readings(spark, base_dir))
    from keyflow.operators.clean import switches
    s = switches(read_table(spark, base_dir, "gate_switches"), need_duration=False)
    return joins.window_join(v, s, 30_000)


WINDOW_JOIN_SWITCHES_SQL = f"""
WITH {VALID_READINGS_CTE}, {SWITCHES_CTE}
SELECT v.reading_id, s.switch_id, v.device_id,
       make_timestamp((v.event_time // 30000) * 30000 * 1000) AS window_start,
       make_timestamp(((v.event_time // 30000) * 30000 + 30000) * 1000) AS window_end
FROM valid v JOIN s ON s.device_id = v.device_id AND s.event_time // 30000 = v.event_time // 30000
"""


def device_lookup_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading (once per id) with its device's site from the registry, null when unknown."""
    r = (_readings(spark, base_dir).where(F.col("device_id").isNotNull())
         .select("reading_id", "device_id").dropDuplicates(["reading_id"]))
    return joins.lookup(r, _devices(spark, base_dir), "device_id", ["site"])


DEVICE_LOOKUP_ENRICHMENT_SQL = """
WITH r AS (SELECT reading_id, any_value(device_id) AS device_id FROM readings
           WHERE device_id IS NOT NULL GROUP BY reading_id)
SELECT r.reading_id, r.device_id, d.site FROM r LEFT JOIN devices d ON d.device_id = r.device_id
"""


def rule_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device, the interval during which each threshold rule was in force."""
    return alerts.rule_intervals(read_table(spark, base_dir, "threshold_updates"))


RULE_INTERVALS_SQL = """
WITH u AS (SELECT DISTINCT update_id, device_id, threshold, event_time FROM threshold_updates
           WHERE device_id IS NOT NULL AND threshold IS NOT NULL AND event_time IS NOT NULL),
n AS (SELECT *, lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time, update_id) AS nt
      FROM u)
SELECT device_id, update_id, threshold, make_timestamp(event_time * 1000) AS valid_from,
       make_timestamp(nt * 1000) AS valid_until
FROM n WHERE threshold <> 0
"""


def gate_open_share_per_device_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and UTC day, the time its gate stood open and the share of the day."""
    return alerts.gate_open_share(read_table(spark, base_dir, "gate_switches"))


GATE_OPEN_SHARE_PER_DEVICE_DAY_SQL = f"""
WITH {SWITCHES_CTE},
i AS (SELECT device_id, switch_id, event_time AS st, event_time + duration_ms AS en FROM s
      WHERE duration_ms > 0),
m AS (SELECT *, max(en) OVER (PARTITION BY device_id ORDER BY st, switch_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM i),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR st > reach THEN 1 ELSE 0 END)
                  OVER (PARTITION BY device_id ORDER BY st, switch_id) AS grp FROM m),
mi AS (SELECT device_id, min(st) AS a, max(en) AS b FROM g GROUP BY device_id, grp),
d AS (SELECT device_id, a, b, unnest(range(a // 86400000, (b - 1) // 86400000 + 1)) AS dn FROM mi)
SELECT device_id, CAST(make_timestamp(dn * 86400000 * 1000) AS DATE) AS day,
       sum(least(b, (dn + 1) * 86400000) - greatest(a, dn * 86400000))::BIGINT AS open_ms,
       sum(least(b, (dn + 1) * 86400000) - greatest(a, dn * 86400000)) / 86400000.0 AS open_share
FROM d GROUP BY 1, 2
"""
