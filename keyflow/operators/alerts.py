"""Keyed stateful rules on readings, in batch form.

Each rule walks a device's readings in ``(event_time, reading_id)`` order
with a little state (previous reading, current rule, gate deadline, pending
timer).  Here the state is a running aggregate computed by ``keyed_scan``,
so hot devices are split across tasks and everything stays in the JVM.

Devices are compared exactly as stored: case, padding and suffixes count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.time import ms_to_ts
from keyflow.operators.clean import complete_readings, switches, threshold_rules
from keyflow.operators.scan import DEFAULT_ROWS_PER_CHUNK, Chunking, Scan, keyed_scan, plan_chunks

READING_ORDER = ("event_time", "reading_id")


def _reading_base(readings: DataFrame) -> DataFrame:
    return complete_readings(readings).select("reading_id", "device_id", "temp", "event_time")


def with_previous_reading(readings: DataFrame,
                          rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                          chunking: Chunking | None = None, keep_chunk: bool = False) -> DataFrame:
    """Valid readings (once per id) with the device's previous valid reading.

    Adds ``prev_temp`` and ``prev_time``; both are null for a device's first
    reading.  Copies of a reading are dropped inside the scan's shuffle.
    """
    return keyed_scan(_reading_base(readings), ["device_id"], list(READING_ORDER),
                      [Scan("prev_temp", "lag", F.col("temp")),
                       Scan("prev_time", "lag", F.col("event_time"))],
                      dedup=True, rows_per_chunk=rows_per_chunk, chunking=chunking,
                      keep_chunk=keep_chunk)


def _alert_columns(df: DataFrame, *extra: str) -> DataFrame:
    return df.select("reading_id", "device_id", ms_to_ts("event_time").alias("event_time"),
                     "temp", "diff", *extra)


def jump_alerts(readings: DataFrame, threshold: float = 12.0,
                rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Readings that differ from the device's previous reading by more than ``threshold``.

    Strictly greater; a device's first reading never alerts, and every
    reading, alerting or not, becomes the previous one.
    """
    prev = with_previous_reading(readings, rows_per_chunk)
    return _alert_columns(
        prev.withColumn("diff", F.abs(F.col("temp") - F.col("prev_temp")))
            .where(F.col("diff") > F.lit(threshold)))


def jump_alerts_ttl(readings: DataFrame, threshold: float = 1000.0, ttl_ms: int = 3_600_000,
                    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Jump alerts where the remembered reading expires after ``ttl_ms`` of silence.

    The previous reading counts only when it is less than ``ttl_ms`` older;
    otherwise the reading is treated as the device's first.
    """
    prev = with_previous_reading(readings, rows_per_chunk)
    fresh = (F.col("event_time") - F.col("prev_time")) < F.lit(ttl_ms)
    return _alert_columns(
        prev.withColumn("diff", F.when(fresh, F.abs(F.col("temp") - F.col("prev_temp"))))
            .where(F.col("diff") > F.lit(threshold)))


def _rules_and_readings(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Readings and threshold updates of each device as one tagged stream.

    ``kind_order`` puts updates (0) before readings (1) at equal times.
    """
    r = complete_readings(readings).select(
        "device_id", "event_time", F.lit(1).alias("kind_order"), F.col("reading_id").alias("id"),
        "temp", F.lit(None).cast("double").alias("threshold"))
    u = threshold_rules(updates, once=False).select(
        "device_id", "event_time", F.lit(0).alias("kind_order"), F.col("update_id").alias("id"),
        F.lit(None).cast("double").alias("temp"), "threshold")
    return r.unionByName(u)


def rules_asof(readings: DataFrame, updates: DataFrame, with_previous: bool = False,
               rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Each valid reading with the threshold in force for its device at that moment.

    The rule is the latest update by ``(event_time, update_id)`` with
    ``event_time`` not after the reading's; a threshold of 0 deletes the rule.
    The 0 is carried forward and only then turned into null, so a deleted
    rule does not come back.  With ``with_previous`` the previous valid
    reading's temperature is added as ``prev_temp``.
    """
    scans = [Scan("rule", "last", F.col("threshold"))]
    if with_previous:
        scans.append(Scan("prev_temp", "last", F.col("temp"), inclusive=False))
    merged = keyed_scan(_rules_and_readings(readings, updates), ["device_id"],
                        ["event_time", "kind_order", "id"], scans,
                        dedup=True, rows_per_chunk=rows_per_chunk)
    out = (merged.where(F.col("kind_order") == 1)
           .withColumn("threshold", F.when(F.col("rule") != 0, F.col("rule")))
           .withColumnRenamed("id", "reading_id"))
    cols = ["reading_id", "device_id", "event_time", "temp", "threshold"]
    return out.select(*cols, *(["prev_temp"] if with_previous else []))


def dynamic_threshold_alerts(readings: DataFrame, updates: DataFrame,
                             rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Jump alerts whose per-device threshold is set, changed and deleted by updates.

    No rule means no alert; negative thresholds are rules like any other.
    Every reading becomes the previous one, with or without a rule.
    """
    asof = rules_asof(readings, updates, with_previous=True, rows_per_chunk=rows_per_chunk)
    return _alert_columns(
        asof.withColumn("diff", F.abs(F.col("temp") - F.col("prev_temp")))
            .where(F.col("threshold").isNotNull() & (F.col("diff") > F.col("threshold"))),
        "threshold")


def running_high_count(readings: DataFrame, above: float = 30.0,
                       rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """For each reading above ``above``, how many such readings its device has had so far."""
    high = (complete_readings(readings).where(F.col("temp") > F.lit(above))
            .select("reading_id", "device_id", "event_time"))
    counted = keyed_scan(high, ["device_id"], list(READING_ORDER),
                         [Scan("n", "count", F.lit(1))], dedup=True,
                         rows_per_chunk=rows_per_chunk)
    return counted.select("reading_id", "device_id", ms_to_ts("event_time").alias("event_time"), "n")


def _switch_and_reading_stream(readings: DataFrame, gate_switches: DataFrame,
                               need_duration: bool) -> DataFrame:
    r = complete_readings(readings).select(
        "device_id", "event_time", F.lit(1).alias("kind_order"), F.col("reading_id").alias("id"),
        "temp", F.lit(None).cast("long").alias("duration_ms"))
    s = switches(gate_switches, need_duration, once=False).select(
        "device_id", "event_time", F.lit(0).alias("kind_order"), F.col("switch_id").alias("id"),
        F.lit(None).cast("double").alias("temp"), "duration_ms")
    return r.unionByName(s)


def gated_readings(readings: DataFrame, gate_switches: DataFrame,
                   rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Readings that arrive while a switch holds their device's gate open.

    A switch at ``t`` with duration ``d`` opens ``[t, t + d)``; later switches
    may extend the open time but never shorten it, so a reading passes when
    the largest deadline among the device's switches so far lies after it.
    At equal times a switch acts before a reading.
    """
    merged = _switch_and_reading_stream(readings, gate_switches, need_duration=True)
    deadline = F.when((F.col("kind_order") == 0) & (F.col("duration_ms") > 0),
                      F.col("event_time") + F.col("duration_ms"))
    scanned = keyed_scan(merged, ["device_id"], ["event_time", "kind_order", "id"],
                         [Scan("open_until", "max", deadline)],
                         dedup=True, rows_per_chunk=rows_per_chunk)
    return (scanned.where((F.col("kind_order") == 1) & (F.col("event_time") < F.col("open_until")))
            .select(F.col("id").alias("reading_id"), "device_id",
                    ms_to_ts("event_time").alias("event_time"), "temp"))


def merge_intervals(df: DataFrame, keys: list[str], start: str, end: str, id_col: str,
                    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Merge overlapping or touching ``[start, end)`` intervals per key.

    Returns ``keys, open_from, open_until, n`` with one row per merged
    interval.  An interval starts a new group when it begins after every
    earlier interval of its key has ended.
    """
    order = [start, id_col]
    plan = plan_chunks(df, keys, order, rows_per_chunk)
    reach = keyed_scan(df, keys, order, [Scan("_reach", "max", F.col(end), inclusive=False)],
                       chunking=plan, keep_chunk=True)
    flagged = reach.withColumn(
        "_new", F.when(F.col("_reach").isNull() | (F.col(start) > F.col("_reach")), 1).otherwise(0))
    grouped = keyed_scan(flagged, keys, order, [Scan("_grp", "sum", F.col("_new"))], chunking=plan)
    return (grouped.groupBy(*keys, "_grp")
            .agg(F.min(start).alias("open_from"), F.max(end).alias("open_until"),
                 F.count(F.lit(1)).alias("n"))
            .drop("_grp"))


def gate_open_intervals(gate_switches: DataFrame,
                        rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per device, the merged intervals during which its gate is open."""
    s = (switches(gate_switches, need_duration=True).where(F.col("duration_ms") > 0)
         .select("device_id", "switch_id", F.col("event_time").alias("start"),
                 (F.col("event_time") + F.col("duration_ms")).alias("end")))
    merged = merge_intervals(s, ["device_id"], "start", "end", "switch_id", rows_per_chunk)
    return merged.select("device_id", ms_to_ts("open_from").alias("open_from"),
                         ms_to_ts("open_until").alias("open_until"),
                         F.col("n").alias("n_switches"))


def connect_keyed(readings: DataFrame, gate_switches: DataFrame,
                  rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Readings and gate switches of each device as one tagged, numbered stream.

    Rows are numbered per device in event-time order; at equal times switches
    come first, then smaller ids.
    """
    merged = _switch_and_reading_stream(readings, gate_switches, need_duration=False)
    numbered = keyed_scan(merged, ["device_id"], ["event_time", "kind_order", "id"],
                          [Scan("seq_no", "count", F.lit(1))],
                          dedup=True, rows_per_chunk=rows_per_chunk)
    return numbered.select(
        "device_id", "seq_no",
        F.when(F.col("kind_order") == 0, F.lit("switch")).otherwise(F.lit("reading")).alias("kind"),
        "id", ms_to_ts("event_time").alias("event_time"), "temp", "duration_ms")


def sustained_rise(readings: DataFrame, hold_ms: int = 1000,
                   rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> tuple[DataFrame, DataFrame]:
    """Alerts when a device's temperature keeps rising for ``hold_ms``.

    Per device, with one pending deadline: before each reading a deadline
    ``T <= event_time`` fires ``(device_id, T)``; a reading higher than the
    previous sets ``event_time + hold_ms`` if none is pending; a first, equal
    or lower reading cancels it.  Deadlines still pending at the end fire.

    The readings split into *runs*: a non-rising reading followed by the
    rising readings after it.  Firing depends only on a run's rising times
    and on the time of the next non-rising reading (which may fire, then
    cancels), so each run is folded on its own with ``aggregate``.

    Returns ``(alerts, non_rising)``; ``non_rising`` is the side output of
    first, equal and lower readings.
    """
    base = _reading_base(readings)
    plan = plan_chunks(base, ["device_id"], READING_ORDER, rows_per_chunk)
    prev = with_previous_reading(readings, chunking=plan, keep_chunk=True)
    flagged = prev.withColumn(
        "rising", F.col("prev_temp").isNotNull() & (F.col("temp") > F.col("prev_temp")))
    non_rising_time = F.when(~F.col("rising"), F.col("event_time"))
    runs = keyed_scan(flagged, ["device_id"], list(READING_ORDER),
                      [Scan("run", "count", non_rising_time)], chunking=plan, keep_chunk=True)
    # Time of the next non-rising reading: a reversed scan (later rows first).
    rev = runs.withColumn("_neg_t", -F.col("event_time")).withColumn("_neg_id", -F.col("reading_id"))
    ends = keyed_scan(rev, ["device_id"], ["_neg_t", "_neg_id"],
                      [Scan("next_stop", "last", non_rising_time, inclusive=False)],
                      chunking=plan, reverse_chunks=True)
    per_run = (ends.where(F.col("rising"))
               .groupBy("device_id", "run")
               .agg(F.array_sort(F.collect_list(F.col("event_time"))).alias("times"),
                    F.first("next_stop").alias("next_stop")))
    acc0 = F.struct(F.lit(None).cast("long").alias("pending"),
                    F.array().cast("array<bigint>").alias("fired"))

    def step(acc, t):
        fire = acc["pending"].isNotNull() & (acc["pending"] <= t)
        return F.struct(
            F.when(fire | acc["pending"].isNull(), t + F.lit(hold_ms)).otherwise(acc["pending"])
             .alias("pending"),
            F.when(fire, F.array_append(acc["fired"], acc["pending"])).otherwise(acc["fired"])
             .alias("fired"))

    def finish(acc):
        last_fires = acc["pending"].isNotNull() & (
            F.col("next_stop").isNull() | (acc["pending"] <= F.col("next_stop")))
        return F.when(last_fires, F.array_append(acc["fired"], acc["pending"])).otherwise(acc["fired"])

    alerts = (per_run.select("device_id", F.explode(F.aggregate("times", acc0, step, finish))
                             .alias("alert_ms"))
              .select("device_id", ms_to_ts("alert_ms").alias("alert_time")))
    side = (flagged.drop("_chunk").where(~F.col("rising"))
            .select("reading_id", "device_id", ms_to_ts("event_time").alias("event_time"), "temp"))
    return alerts, side


def rule_intervals(updates: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per device, the time each rule was in force: ``[valid_from, valid_until)``.

    A rule starts at its update and ends at the device's next update (a
    change or a deletion by 0); ``valid_until`` is null for a rule still in
    force.  Deletions start no rule.  The next update comes from a reversed
    keyed scan, so a device with many updates is split like any hot key.
    """
    u = threshold_rules(updates).select("device_id", "update_id", "threshold", "event_time")
    rev = u.withColumn("_neg_t", -F.col("event_time")).withColumn("_neg_id", -F.col("update_id"))
    nxt = keyed_scan(rev, ["device_id"], ["_neg_t", "_neg_id"],
                     [Scan("next_time", "lag", F.col("event_time"))], rows_per_chunk=rows_per_chunk)
    return nxt.where(F.col("threshold") != 0).select(
        "device_id", "update_id", "threshold", ms_to_ts("event_time").alias("valid_from"),
        ms_to_ts("next_time").alias("valid_until"))


def gate_open_share(gate_switches: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
                    ) -> DataFrame:
    """Per device and UTC day, how long its gate was open and the share of the day.

    Merged open intervals are cut at day boundaries (an interval lasts at
    most a few hours, so it touches one or two days).
    """
    day = 86_400_000
    s = (switches(gate_switches, need_duration=True).where(F.col("duration_ms") > 0)
         .select("device_id", "switch_id", F.col("event_time").alias("start"),
                 (F.col("event_time") + F.col("duration_ms")).alias("end")))
    merged = merge_intervals(s, ["device_id"], "start", "end", "switch_id", rows_per_chunk)
    days = merged.withColumn("_d", F.explode(F.sequence(
        F.floor(F.col("open_from") / day), F.floor((F.col("open_until") - 1) / day))))
    overlap = (F.least(F.col("open_until"), (F.col("_d") + 1) * day)
               - F.greatest(F.col("open_from"), F.col("_d") * day))
    return (days.groupBy("device_id", F.date_from_unix_date(F.col("_d").cast("int")).alias("day"))
            .agg(F.sum(overlap).cast("long").alias("open_ms"))
            .withColumn("open_share", F.col("open_ms") / F.lit(float(day))))


def device_timeline(readings: DataFrame, gate_switches: DataFrame, updates: DataFrame, threshold: float = 12.0,
                    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Jump alerts, gate openings and rule changes of each device as one numbered sequence.

    At equal times rules come first, then gates, then alerts, and smaller ids
    first within a kind. ``value`` is the jump, the opening's length in ms or the
    new threshold. An opening has the smallest id of the switches that began it.
    """
    event = [F.col("device_id"), F.col("event_time")]
    found = jump_alerts(readings, threshold, rows_per_chunk).select(
        *event, F.lit(2).alias("_kind"), F.col("reading_id").alias("id"), F.col("diff").alias("value"))
    began = (switches(gate_switches, once=False).where("duration_ms > 0").groupBy("device_id", ms_to_ts("event_time").alias("open_from"))
             .agg(F.min("switch_id").alias("id")))
    length = F.unix_millis("open_until") - F.unix_millis("open_from")
    gates = gate_open_intervals(gate_switches, rows_per_chunk).join(began, ["device_id", "open_from"]).select(
        "device_id", F.col("open_from").alias("event_time"), F.lit(1).alias("_kind"), "id", length.cast("double").alias("value"))
    rules = threshold_rules(updates).select(
        "device_id", ms_to_ts("event_time").alias("event_time"), F.lit(0).alias("_kind"), F.col("update_id").alias("id"),
        F.col("threshold").alias("value"))
    numbered = keyed_scan(found.unionByName(gates).unionByName(rules), ["device_id"], ["event_time", "_kind", "id"],
                          [Scan("seq_no", "count", F.lit(1))], rows_per_chunk=rows_per_chunk)
    kind = F.element_at(F.array(F.lit("rule"), F.lit("gate"), F.lit("alert")), F.col("_kind") + 1)
    return numbered.select("device_id", "seq_no", "event_time", kind.alias("kind"), "id", "value")


def threshold_backtest(readings: DataFrame, updates: DataFrame,
                       rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per device and threshold ever set for it, how many of its readings would have alerted.

    A device's jumps are counted per size first, so that a busy device has
    few rows when jumps and thresholds are put in one order. A running sum
    from the largest jump down then gives each threshold its alerts.
    """
    prev = with_previous_reading(readings, rows_per_chunk).where("prev_temp is not null")
    jumps = (prev.groupBy("device_id", F.abs(F.col("temp") - F.col("prev_temp")).alias("value"))
             .agg(F.count("*").alias("n")))
    latest = F.max(F.struct("event_time", "update_id"))
    rules = threshold_rules(updates).groupBy("device_id", F.col("threshold").alias("value")).agg(latest.alias("latest"))
    device = Window.partitionBy("device_id")
    candidates = rules.withColumn("is_current", F.col("latest") == F.max("latest").over(device)).where("value <> 0")
    # At equal values the threshold comes first, as only larger jumps alert.
    downwards = device.orderBy(F.desc("value"), F.col("is_current").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = jumps.unionByName(candidates.drop("latest"), allowMissingColumns=True)
    return (both.select("device_id", F.col("value").alias("threshold"),
                        F.coalesce(F.sum("n").over(device), F.lit(0)).alias("n_diffs"),
                        F.coalesce(F.sum("n").over(downwards), F.lit(0)).alias("n_alerts"), "is_current")
            .where("is_current is not null"))
