"""Counter sources, text streams, custom aggregates and whole-window functions."""

from __future__ import annotations

import os
import tempfile
import time

import pandas as pd
from pyspark.sql import functions as F

from keyflow.functions.udf import Accumulator, aggregate_with, window_process
from keyflow.sources.streams import counter_stream, resumable_counter_stream, text_line_stream
from keyflow.sources.tables import read_table


def _run_some_batches(df, out, ckpt, batches):
    q = (df.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
         .trigger(processingTime="0 seconds").start())
    deadline = time.time() + 120
    while time.time() < deadline:
        p = q.lastProgress
        if p is not None and p["batchId"] >= batches:
            break
        time.sleep(0.2)
    q.stop()


def test_resumable_counter_has_no_gap_or_repeat_after_restart(spark):
    run = tempfile.mkdtemp(prefix="keyflow-counter-")
    start = int(time.time() * 1000)
    counts = []
    for _ in range(2):
        _run_some_batches(resumable_counter_stream(spark, start, 500), f"{run}/out", f"{run}/ckpt", 2)
        values = sorted(r.value for r in spark.read.parquet(f"{run}/out").collect())
        assert values == list(range(len(values)))
        counts.append(len(values))
        time.sleep(0.5)
    assert 0 < counts[0] < counts[1]


def test_rate_counter_counts_from_zero(spark):
    run = tempfile.mkdtemp(prefix="keyflow-rate-")
    _run_some_batches(counter_stream(spark, 20), f"{run}/out", f"{run}/ckpt", 1)
    values = sorted(r.value for r in spark.read.parquet(f"{run}/out").collect())
    assert values == list(range(len(values))) and values


def test_text_line_stream_reads_dropped_files(spark):
    folder = tempfile.mkdtemp(prefix="keyflow-lines-")
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("one two\npass\n\n")
    run = tempfile.mkdtemp(prefix="keyflow-run-")
    q = (text_line_stream(spark, folder).writeStream.format("parquet").option("path", f"{run}/o")
         .option("checkpointLocation", f"{run}/c").trigger(availableNow=True).start())
    q.awaitTermination()
    lines = sorted(r.line for r in spark.read.parquet(f"{run}/o").collect())
    assert lines == ["", "one two", "pass"]


class _Mean(Accumulator):
    def create(self):
        return (0.0, 0)

    def add(self, state, values):
        v = values.dropna()
        return (state[0] + float(v.sum()), state[1] + int(v.count()))

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def result(self, state):
        return state[0] / state[1] if state[1] else None


def test_accumulator_matches_builtin_average(spark, sf0001):
    r = read_table(spark, sf0001, "readings").where(F.col("device_id").isNotNull()).repartition(4)
    got = dict(aggregate_with(r, ["device_id"], "temp", _Mean()).collect())
    want = dict(r.groupBy("device_id").agg(F.avg("temp")).collect())
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (v is None and got[k] is None) or abs(got[k] - v) < 1e-9


def test_window_process_sees_whole_window(spark, sf0001):
    r = (read_table(spark, sf0001, "readings").where(F.col("device_id").isNotNull()
                                                    & F.col("event_time").isNotNull())
         .withColumn("ts", F.timestamp_millis("event_time")))

    def spread(key, ws, we, rows):
        return pd.DataFrame({"device_id": [key[0]], "window_start": [ws], "n": [len(rows)],
                             "inside": [bool(((rows["ts"] >= ws) & (rows["ts"] < we)).all())]})

    out = window_process(r, ["device_id"], "ts", "1 hour", spread,
                         "device_id string, window_start timestamp, n long, inside boolean")
    assert out.where(~F.col("inside")).count() == 0
    assert out.agg(F.sum("n")).first()[0] == r.count()
