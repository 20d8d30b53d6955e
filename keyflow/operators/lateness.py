"""Lateness audits: how each arrival stands against a watermark.

Spark's own watermark (``withWatermark``) drives state eviction in streams.
These audits replay a feed in arrival order (``src_offset`` within each
``src_partition``) and say, per arrival, what a watermark generator would
have reported and whether the row was late.

The watermark needs the maximum event time of *earlier* arrivals of the
partition, a running maximum.  Offsets are dense, so each partition is cut
into fixed offset chunks and the maximum is carried across chunks
(``keyed_scan`` with ``chunk_size``); no task sees a whole partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.time import MS_PER_HOUR, floor_ms, ms_to_ts, utc_hour_of_ts
from keyflow.operators.clean import arrivals
from keyflow.operators.scan import Scan, keyed_scan

# Offsets per scan chunk.
OFFSETS_PER_CHUNK = 1_000_000
ARRIVAL_KEYS = ["src_partition"]
ARRIVAL_ORDER = ["src_offset"]


def _scan_arrivals(readings: DataFrame, scans: list[Scan], chunk: int) -> DataFrame:
    """Arrivals (rows with an event time) scanned per partition in offset order.

    Exact re-reads are identical rows; they are dropped inside the scan's
    own shuffle, since copies share partition and offset and so the chunk.
    """
    rows = readings.where(F.col("event_time").isNotNull())
    return keyed_scan(rows, ARRIVAL_KEYS, ARRIVAL_ORDER, scans, chunk_size=chunk, dedup=True)


def bounded_audit(readings: DataFrame, delay_ms: int = 20_000,
                  chunk: int = OFFSETS_PER_CHUNK) -> DataFrame:
    """Bounded-out-of-orderness watermark ``M - delay - 1`` per source partition.

    ``M`` is the largest event time of earlier arrivals; the first arrival has
    no watermark.  ``is_late`` is ``event_time <= watermark``.
    """
    s = _scan_arrivals(readings, [Scan("_m", "max", F.col("event_time"), inclusive=False)], chunk)
    wm = F.col("_m") - F.lit(delay_ms + 1)
    return s.select("src_partition", "src_offset", "reading_id", "event_time",
                    wm.alias("watermark"),
                    F.coalesce(F.col("event_time") <= wm, F.lit(False)).alias("is_late"))


def ascending_audit(readings: DataFrame, chunk: int = OFFSETS_PER_CHUNK) -> DataFrame:
    """Watermark ``M - 1`` for feeds expected to be in non-decreasing time order."""
    return bounded_audit(readings, delay_ms=0, chunk=chunk)


def punctuated_audit(readings: DataFrame, bound_ms: int = 60_000, marker_every_ms: int = 1000,
                     chunk: int = OFFSETS_PER_CHUNK) -> DataFrame:
    """Watermark advanced only by marker rows, to the marker's time minus ``bound_ms``.

    Markers are arrivals whose event time is a whole multiple of
    ``marker_every_ms``.  The watermark is the largest ``marker - bound`` over
    earlier markers of the partition, null before the first.
    """
    is_marker = F.pmod(F.col("event_time"), F.lit(marker_every_ms)) == 0
    s = _scan_arrivals(
        readings,
        [Scan("watermark", "max", F.when(is_marker, F.col("event_time") - F.lit(bound_ms)),
              inclusive=False)], chunk)
    return s.select("src_partition", "src_offset", "reading_id", "event_time",
                    is_marker.alias("is_marker"), "watermark",
                    F.coalesce(F.col("event_time") <= F.col("watermark"), F.lit(False))
                    .alias("is_late"))


def time_lag_audit(readings: DataFrame, lag_ms: int = 5_000) -> DataFrame:
    """Watermark ``arrival_ts - lag``: stateless, each arrival judged alone."""
    wm = F.col("arrival_ts") - F.make_dt_interval(secs=F.lit(lag_ms / 1000.0))
    et = ms_to_ts("event_time")
    return arrivals(readings).select(
        "src_partition", "src_offset", "reading_id", et.alias("event_time"),
        wm.alias("watermark"), (et <= wm).alias("is_late"))


def late_rate(readings: DataFrame, delay_ms: int = 20_000,
              chunk: int = OFFSETS_PER_CHUNK) -> DataFrame:
    """Share of late arrivals per source partition and UTC arrival hour."""
    audited = _scan_arrivals(readings, [Scan("_m", "max", F.col("event_time"), inclusive=False)],
                             chunk)
    late = F.coalesce(F.col("event_time") < F.col("_m") - F.lit(delay_ms), F.lit(False))
    return (audited.groupBy("src_partition", utc_hour_of_ts("arrival_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(late, 1)).alias("n_late"))
            .withColumn("late_share", F.col("n_late") / F.col("n")))


def late_window_side_output(readings: DataFrame, size_ms: int = MS_PER_HOUR,
                            chunk: int = OFFSETS_PER_CHUNK) -> tuple[DataFrame, DataFrame]:
    """Route arrivals whose window had already closed on arrival to a side output.

    The watermark is the largest event time among earlier arrivals of the
    partition; an arrival is late when its tumbling window ends at or before
    it.  Only arrivals with device and temperature are routed.

    Returns ``(on_time_stats, late)``: per device and window statistics of
    the on-time readings, and the late arrivals with their window end and
    watermark.
    """
    audited = _scan_arrivals(readings, [Scan("watermark", "max", F.col("event_time"),
                                             inclusive=False)], chunk)
    routed = (audited.where(F.col("device_id").isNotNull() & F.col("temp").isNotNull())
              .withColumn("_we", floor_ms(F.col("event_time"), size_ms) + F.lit(size_ms))
              .withColumn("_late", F.coalesce(F.col("_we") <= F.col("watermark"), F.lit(False))))
    late = routed.where("_late").select(
        "src_partition", "src_offset", "reading_id", "device_id",
        ms_to_ts("event_time").alias("event_time"), ms_to_ts("_we").alias("window_end"),
        "watermark")
    on_time = (routed.where(~F.col("_late"))
               .groupBy("device_id", "_we")
               .agg(F.count(F.lit(1)).alias("n"), F.min("temp").alias("min_temp"),
                    F.max("temp").alias("max_temp"), F.avg("temp").alias("avg_temp"))
               .select("device_id", ms_to_ts(F.col("_we") - F.lit(size_ms)).alias("window_start"),
                       ms_to_ts("_we").alias("window_end"), "n", "min_temp", "max_temp",
                       "avg_temp"))
    return on_time, late


def window_corrections(readings: DataFrame, size_ms: int = MS_PER_HOUR, chunk: int = OFFSETS_PER_CHUNK) -> DataFrame:
    """Each device window's result when it closed, and with the readings that came later.

    A reading counts once, as it first arrived, and is late under the rule of
    ``late_window_side_output``. Returns ``device_id, window_start, n_first,
    avg_first, n_corrected, avg_corrected``; windows without late readings have
    two equal results.
    """
    audited = _scan_arrivals(readings, [Scan("_m", "max", F.col("event_time"), inclusive=False)], chunk)
    start = floor_ms(F.col("event_time"), size_ms)
    on_time = F.coalesce(start + F.lit(size_ms) > F.col("_m"), F.lit(True))
    arrival = F.struct("arrival_ts", "src_partition", "src_offset")
    once = (audited.where(F.col("device_id").isNotNull() & F.col("temp").isNotNull()).groupBy("reading_id")
            .agg(F.min_by(F.struct("device_id", "temp", start.alias("start"), on_time.alias("on_time")), arrival).alias("r"))
            .select("r.*"))
    first = F.when(F.col("on_time"), F.col("temp"))
    return (once.groupBy("device_id", ms_to_ts("start").alias("window_start"))
            .agg(F.count(first).alias("n_first"), F.avg(first).alias("avg_first"),
                 F.count("*").alias("n_corrected"), F.avg("temp").alias("avg_corrected")))


def copy_audit(readings: DataFrame) -> DataFrame:
    """Delivery copies per source partition and UTC arrival hour.

    ``n_rows`` counts delivered rows; ``n_reread`` the exact copies beyond
    the first of each ``(src_partition, src_offset)``; ``n_resent`` the
    arrivals of a reading whose id had already arrived at an earlier
    position.  Ranking runs per ``reading_id``, whose groups are a handful of
    rows however skewed devices are.
    """
    per_pos = (readings.groupBy("src_partition", "src_offset", "reading_id", "arrival_ts")
               .agg(F.count(F.lit(1)).alias("_copies")))
    w = Window.partitionBy("reading_id").orderBy("arrival_ts", "src_partition", "src_offset")
    ranked = per_pos.withColumn("_k", F.when(F.col("reading_id").isNotNull(), F.row_number().over(w)))
    return (ranked.groupBy("src_partition", utc_hour_of_ts("arrival_ts").alias("hour_start"))
            .agg(F.sum("_copies").cast("long").alias("n_rows"),
                 F.sum(F.col("_copies") - 1).cast("long").alias("n_reread"),
                 F.count(F.when(F.col("_k") > 1, 1)).alias("n_resent")))
