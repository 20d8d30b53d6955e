"""Stream forms of the alert rules give the batch rules' rows on an in-order replay."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from keyflow.operators import alerts
from keyflow.operators.clean import valid_readings
from keyflow.sources.tables import GATE_SWITCHES, READINGS, THRESHOLD_UPDATES, read_table
from keyflow.streaming import rules

FAR = 4 * 10**12  # a made-up sentinel time (year 2096) after every row, so pending timers fire


def _replay(spark, frames, schema):
    """Write frames as files in order and stream them one file per micro-batch."""
    feed = tempfile.mkdtemp(prefix="keyflow-feed-")
    for i, df in enumerate(frames):
        df.coalesce(1).write.parquet(f"{feed}/f{i:03d}")
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(feed))


def _run(spark, stream_df):
    run = tempfile.mkdtemp(prefix="keyflow-run-")
    q = (stream_df.writeStream.format("parquet").option("path", f"{run}/o")
         .option("checkpointLocation", f"{run}/c").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{run}/o")


def _tagged_valid(spark, base):
    v = valid_readings(read_table(spark, base, "readings"))
    return rules.tagged_readings(v.select("reading_id", "device_id", "temp", "event_time"))


TAGGED = "device_id string, event_time long, kind int, id long, temp double, value double"


def test_jump_and_ttl_rules_match_batch(spark, sf0001):
    tagged = _tagged_valid(spark, sf0001)
    stream = _replay(spark, [tagged], TAGGED)
    got = {(r.reading_id, round(r.diff, 9)) for r in _run(spark, rules.run_rule(stream, rules.JumpAlerts(12.0))).collect()}
    want = {(r.reading_id, round(r.diff, 9)) for r in alerts.jump_alerts(read_table(spark, sf0001, "readings")).collect()}
    assert got == want and got
    stream = _replay(spark, [tagged], TAGGED)
    got = {r.reading_id for r in _run(spark, rules.run_rule(stream, rules.JumpAlerts(12.0, 3_600_000))).collect()}
    want = {r.reading_id for r in alerts.jump_alerts_ttl(read_table(spark, sf0001, "readings"), 12.0,
                                                          3_600_000).collect()}
    assert got == want and got


def test_dynamic_rule_and_gate_match_batch(spark, sf0001):
    r = read_table(spark, sf0001, "readings")
    u = read_table(spark, sf0001, "threshold_updates")
    g = read_table(spark, sf0001, "gate_switches")
    tagged = _tagged_valid(spark, sf0001)
    upd = rules.tagged_controls(u.dropDuplicates(["update_id"]), "update_id", "threshold")
    got = {r_.reading_id for r_ in _run(spark, rules.run_rule(
        _replay(spark, [tagged.unionByName(upd)], TAGGED), rules.DynamicThresholdAlerts())).collect()}
    want = {r_.reading_id for r_ in alerts.dynamic_threshold_alerts(r, u).collect()}
    assert got == want and got
    sw = rules.tagged_controls(g.dropDuplicates(["switch_id"]), "switch_id", "duration_ms")
    got = {r_.reading_id for r_ in _run(spark, rules.run_rule(
        _replay(spark, [tagged.unionByName(sw)], TAGGED), rules.Gate())).collect()}
    want = {r_.reading_id for r_ in alerts.gated_readings(r, g).collect()}
    assert got == want and got


def test_sustained_rise_stream_fires_timers_across_batches(spark, sf0001):
    tagged = _tagged_valid(spark, sf0001)
    days = tagged.withColumn("_d", F.floor(F.col("event_time") / 86_400_000))
    frames = [days.where(F.col("_d") == d).drop("_d")
              for d in sorted(x._d for x in days.select("_d").distinct().collect())]
    sentinel = spark.createDataFrame([("zz-sentinel", FAR, 1, -1, 0.0, None)], TAGGED)
    stream = _replay(spark, frames + [sentinel], TAGGED)
    out = _run(spark, rules.run_rule(stream, rules.SustainedRise(1000)))
    got = sorted((x.device_id, x.event_time) for x in out.collect())
    found, _ = alerts.sustained_rise(read_table(spark, sf0001, "readings"), 1000)
    want = sorted((x.device_id, round(x.alert_time.timestamp() * 1000)) for x in found.collect())
    assert got == want and got
