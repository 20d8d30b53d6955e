"""Timers and state of the keyed processor over several micro-batches and a restart."""

from __future__ import annotations

import tempfile

from keyflow.sources.tables import READINGS
from keyflow.streaming.keyed import jump_alerts_stream, start_to_parquet
from keyflow.streaming.process import keyed_process_stream
from keyflow.streaming.rules import Silence

SCHEMA = "device_id string, last_ms long, fired_ms long"


def test_timers_run_out_across_batches_and_restarts(spark):
    # Made-up readings in three files, each a run of its own: the third moves the watermark far
    # ahead, so every timer of the first two runs out.
    files = [
        [(1, "a", 1.0, 0), (2, "a", 2.0, 500), (3, "b", 1.0, 100)],
        [(4, "a", 3.0, 5_000), (5, "b", 2.0, 1_050), (6, "a", 4.0, 5_900)],
        [(7, "z", 0.0, 100_000)],
    ]
    feed, run = tempfile.mkdtemp(prefix="keyflow-feed-"), tempfile.mkdtemp(prefix="keyflow-run-")
    for i, rows in enumerate(files):
        df = spark.createDataFrame([(r, d, t, e, None, 0, r) for r, d, t, e in rows], READINGS)
        df.coalesce(1).write.mode("overwrite").parquet(f"{feed}/f{i}")
        stream = spark.readStream.schema(READINGS).option("recursiveFileLookup", "true").parquet(feed)
        out = keyed_process_stream(stream, "device_id", "event_time", ["event_time", "reading_id"], Silence(1000), SCHEMA)
        (out.writeStream.format("parquet").option("path", f"{run}/o").option("checkpointLocation", f"{run}/c")
         .trigger(availableNow=True).start().awaitTermination())
    assert sorted(map(tuple, spark.read.parquet(f"{run}/o").collect())) == [("a", 500, 1500), ("a", 5900, 6900), ("b", 1050, 2050)]


def _state_entries(spark, job):
    """Run ``job`` on two made-up files, each with a reading of 5,000 devices; the rows it gives, and its most entries of state."""
    feed, run, most = tempfile.mkdtemp(prefix="keyflow-feed-"), tempfile.mkdtemp(prefix="keyflow-run-"), 0
    for i in range(2):
        (spark.range(5_000).selectExpr("id reading_id", "concat('sensor_', id) device_id", f"{i * 20} + 0D temp", f"{i + 1}000L event_time",
                                       f"timestamp_seconds({i}) arrival_ts", "0 src_partition", f"id + {i * 5_000} src_offset")
         .coalesce(1).write.parquet(f"{feed}/f{i}"))
        stream = spark.readStream.schema(READINGS).option("recursiveFileLookup", "true").parquet(feed)
        query = start_to_parquet(job(stream), f"{run}/o", f"{run}/c")
        query.awaitTermination()
        most = max(most, *(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress))
    return spark.read.parquet(f"{run}/o"), most


def test_keys_with_timers_share_entries_of_the_state_store(spark):
    found, most = _state_entries(spark, lambda stream: keyed_process_stream(
        stream, "device_id", "event_time", ["event_time"], Silence(500), SCHEMA))
    assert found.where("fired_ms = 1500").count() == 5_000 and 0 < most < 5_000


def test_devices_with_jumps_share_entries_of_the_state_store(spark):
    found, most = _state_entries(spark, jump_alerts_stream)
    assert found.where("diff = 20").count() == found.count() == 5_000 and 0 < most < 5_000
