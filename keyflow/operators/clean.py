"""Selection of the rows each job works on.

The feed is at-least-once: a resent reading keeps its ``reading_id`` (and
its device, temperature and event time), and a re-read after a restart
repeats rows with the same ``(src_partition, src_offset)``.  These helpers
state once what "valid" and "one per ..." mean so every job agrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

READING_FIELDS = ("device_id", "temp", "event_time")


def identical_rows_once(df: DataFrame) -> DataFrame:
    """Drop rows that are exact copies of another row.

    Grouping keys are the non-floating columns; floating columns ride along
    with ``first``.  Unlike ``distinct``, this keeps values such as ``-0.0``
    exactly as stored (grouping normalises them), and it still plans a hash
    aggregate with a map-side partial step.
    """
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not floats:
        return df.distinct()
    keys = [c for c in df.columns if c not in floats]
    return df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in floats]).select(*df.columns)


def complete_readings(readings: DataFrame) -> DataFrame:
    """Rows whose device, temperature and event time are all present."""
    return readings.where(F.col("device_id").isNotNull() & F.col("temp").isNotNull()
                          & F.col("event_time").isNotNull())


def valid_readings(readings: DataFrame) -> DataFrame:
    """Complete readings, one row per ``reading_id``.

    Copies of a reading agree on device, temperature and event time, so
    identical rows of these columns are the readings; a hash aggregate
    removes the copies, and its shuffle spreads evenly however skewed
    devices are.
    """
    return identical_rows_once(complete_readings(readings)
                               .select("reading_id", "device_id", "temp", "event_time"))


def arrivals(readings: DataFrame) -> DataFrame:
    """Delivered rows with an event time, exact re-reads counted once.

    Re-read copies share ``(src_partition, src_offset)``; a resent reading
    gets a new offset and so stays a separate arrival.
    """
    return identical_rows_once(readings.where(F.col("event_time").isNotNull()))


def threshold_rules(updates: DataFrame, once: bool = True) -> DataFrame:
    """Threshold updates with device, threshold and time present, once per id (copies are identical).

    ``once=False`` keeps the copies for a caller that drops them in a
    shuffle of its own.
    """
    rules = updates.where(
        F.col("device_id").isNotNull() & F.col("threshold").isNotNull() & F.col("event_time").isNotNull())
    return identical_rows_once(rules) if once else rules


def switches(gate_switches: DataFrame, need_duration: bool = True, once: bool = True) -> DataFrame:
    """Gate switches with device and time (and, by default, duration) present, once per id.

    Rows sharing a ``switch_id`` are identical copies.
    """
    cond = F.col("device_id").isNotNull() & F.col("event_time").isNotNull()
    if need_duration:
        cond = cond & F.col("duration_ms").isNotNull()
    rows = gate_switches.where(cond)
    return rows.distinct() if once else rows


def clean_device_id(device_id: str) -> Column:
    """The registry's spelling of an id: junk after ``#`` and outer spaces gone, ``-`` as ``_``, A-Z lower-cased."""
    cut = F.trim(F.substring_index(device_id, "#", 1))
    return F.translate(cut, "-ABCDEFGHIJKLMNOPQRSTUVWXYZ", "_abcdefghijklmnopqrstuvwxyz")


def fault_rates(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Counts of faulty readings per ``model, firmware``, each reading judged once, as it first arrived.

    Readings are counted per device before they meet the registry, so a busy device is one row in the join.
    """
    first = F.struct("arrival_ts", "src_partition", "src_offset")
    once = (readings.where("device_id is not null").groupBy("reading_id")
            .agg(F.min_by(F.struct("device_id", "temp", "event_time"), first).alias("r")).select("r.*"))
    faults = {"bad_id": F.col("device_id") != F.col("clean_id"), "no_temp": F.col("temp").isNull(),
              "no_time": F.col("event_time").isNull(), "overflow": F.coalesce(F.col("temp").isin(3276.7, -3276.8), F.lit(False))}
    any_fault = faults["bad_id"] | faults["no_temp"] | faults["no_time"] | faults["overflow"]
    per_device = (once.withColumn("clean_id", clean_device_id("device_id")).groupBy("clean_id")
                  .agg(F.count("*").alias("n_readings"), *(F.count_if(c).alias(name) for name, c in faults.items()),
                       F.count_if(any_fault).alias("faulty")))
    counts = ["n_readings", *faults]
    return (devices.join(per_device, devices["device_id"] == per_device["clean_id"], "left").groupBy("model", "firmware")
            .agg(F.count("*").alias("n_devices"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts),
                 F.try_divide(F.sum("faulty"), F.sum("n_readings")).alias("fault_share")))
