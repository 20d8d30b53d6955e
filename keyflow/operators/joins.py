"""Two-stream joins: interval, window and lookup.

Interval joins add a time bucket to the equi-join key, so a hot device's
rows spread over many join partitions instead of one; each side is placed
in the buckets its match range can touch.  Window joins already carry the
window in their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.time import floor_ms, ms_to_ts

# Bucket width for interval joins; ranges are far narrower, so most rows
# touch one bucket.
JOIN_BUCKET_MS = 60_000


def interval_join_switches(readings: DataFrame, switches: DataFrame, lo_ms: int, hi_ms: int,
                           bucket_ms: int = JOIN_BUCKET_MS) -> DataFrame:
    """Pairs with equal ``device_id`` and ``r.t + lo <= s.t <= r.t + hi`` (both ends in).

    Each reading sits in one bucket ``floor(t / bucket)``; each switch is
    copied to every bucket holding a reading time it can match
    (``[s.t - hi, s.t - lo]``), so each pair meets exactly once.
    """
    r = readings.select("reading_id", "device_id", F.col("event_time").alias("rt"), "temp") \
        .withColumn("_b", F.floor(F.col("rt") / F.lit(bucket_ms)))
    s = (switches.select("switch_id", "device_id", F.col("event_time").alias("st"), "duration_ms")
         .withColumn("_b", F.explode(F.sequence(
             F.floor((F.col("st") - F.lit(hi_ms)) / F.lit(bucket_ms)),
             F.floor((F.col("st") - F.lit(lo_ms)) / F.lit(bucket_ms))))))
    cond = ((r["device_id"] == s["device_id"]) & (r["_b"] == s["_b"])
            & (s["st"] >= r["rt"] + F.lit(lo_ms)) & (s["st"] <= r["rt"] + F.lit(hi_ms)))
    return r.join(s, cond).select(
        r["reading_id"], s["switch_id"], r["device_id"], ms_to_ts(r["rt"]).alias("reading_time"),
        ms_to_ts(s["st"]).alias("switch_time"), r["temp"], s["duration_ms"])


def window_join(readings: DataFrame, switches: DataFrame, size_ms: int) -> DataFrame:
    """Pairs of readings and switches of one device in the same tumbling window."""
    r = readings.select("reading_id", "device_id",
                        floor_ms(F.col("event_time"), size_ms).alias("_ws"))
    s = switches.select("switch_id", "device_id", floor_ms(F.col("event_time"), size_ms).alias("_ws"))
    return r.join(s, ["device_id", "_ws"]).select(
        "reading_id", "switch_id", "device_id", ms_to_ts("_ws").alias("window_start"),
        ms_to_ts(F.col("_ws") + F.lit(size_ms)).alias("window_end"))


def lookup(df: DataFrame, table: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Left-join lookup columns from a lookup table; unknown keys give nulls.

    The lookup table is projected to the key and the wanted columns
    before the join.  Spark broadcasts it when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks at
    run time) and otherwise sort-merge joins, where skewed keys are split.
    """
    return df.join(table.select(key, *columns), key, "left").select(*df.columns, *columns)


def read_jdbc_table(spark, url: str, table: str, properties: dict[str, str] | None = None
                    ) -> DataFrame:
    """A lookup table read from a relational database (``spark.read.jdbc``)."""
    return spark.read.jdbc(url, table, properties=properties or {})
