"""Operator tests on small hand-built rows, and split-path versus plain-path equality."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.operators import alerts, lateness
from keyflow.operators.scan import Scan, keyed_scan
from keyflow.sources.tables import READINGS, read_table

T0 = 1_700_000_000_000  # an arbitrary epoch-ms origin for hand-built rows


def readings_df(spark, rows, device="d"):
    """Made-up readings: (offset_ms, temp) pairs; reading ids follow list order."""
    data = [(i + 1, device, float(t) if t is not None else None, T0 + ms, None, 0, i)
            for i, (ms, t) in enumerate(rows)]
    return spark.createDataFrame(data, READINGS)


def sorted_rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_jump_alerts_boundaries(spark):
    a = readings_df(spark, [(0, 20), (1, 32), (2, 45), (3, 10)], "a")
    b = readings_df(spark, [(0, 99)], "b").withColumn("reading_id", F.col("reading_id") + 100)
    got = sorted_rows(alerts.jump_alerts(a.unionByName(b), 12.0), "temp", "diff")
    assert got == [(10.0, 35.0), (45.0, 13.0)]


def test_jump_alerts_ttl_boundaries(spark):
    r = readings_df(spark, [(0, 0), (3_599_000, 20), (7_199_000, 50), (7_200_000, 70)])
    got = sorted_rows(alerts.jump_alerts_ttl(r, 12.0, 3_600_000), "temp", "diff")
    assert got == [(20.0, 20.0), (70.0, 20.0)]


def test_dynamic_threshold_deletion_is_not_undone(spark):
    r = readings_df(spark, [(0, 10), (10, 20), (20, 24), (30, 90), (40, 92)])
    u = spark.createDataFrame(
        [(1, "d", 5.0, T0 + 10, None), (2, "d", 0.0, T0 + 25, None), (3, "d", 1.0, T0 + 35, None)],
        "update_id long, device_id string, threshold double, event_time long, arrival_ts timestamp")
    got = sorted_rows(alerts.dynamic_threshold_alerts(r, u), "temp", "diff")
    assert got == [(20.0, 10.0), (92.0, 2.0)]


def test_gate_extends_never_shortens(spark):
    r = readings_df(spark, [(9, 1), (10, 1), (15, 1), (20, 1), (34, 1), (35, 1)])
    s = spark.createDataFrame(
        [(1, "d", 10, T0 + 10, None), (2, "d", 2, T0 + 12, None), (3, "d", 5, T0 + 30, None),
         (4, "d", -5, T0 + 1, None), (5, "d", None, T0 + 1, None)],
        "switch_id long, device_id string, duration_ms long, event_time long, arrival_ts timestamp")
    got = [r_[0] for r_ in sorted_rows(alerts.gated_readings(r, s), "reading_id")]
    assert got == [2, 3, 5]
    intervals = sorted_rows(alerts.gate_open_intervals(s), "n_switches")
    assert intervals == [(1,), (2,)]


def test_sustained_rise_example(spark):
    r = readings_df(spark, [(0, 1), (100, 2), (500, 3), (1200, 4), (1500, 4), (2000, 5)])
    found, side = alerts.sustained_rise(r, 1000)
    got = sorted(round(x.alert_time.timestamp() * 1000) - T0 for x in found.collect())
    assert got == [1100, 3000]
    side_ms = sorted(round(x.event_time.timestamp() * 1000) - T0 for x in side.collect())
    assert side_ms == [0, 1500]


def shuffled_rows(df):
    """Rows that all shuffles of a DataFrame write."""
    df.collect()
    nodes, rows = [df._jdf.queryExecution().executedPlan().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        while node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Exchange":
            rows += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return rows


def test_split_scan_equals_plain_scan(spark, sf001):
    readings = read_table(spark, sf001, "readings")
    plain = alerts.jump_alerts(readings, 12.0)
    split = alerts.jump_alerts(readings, 12.0, rows_per_chunk=50)
    assert sorted(plain.collect()) == sorted(split.collect())
    s_plain = alerts.sustained_rise(readings, 1000)[0]
    s_split = alerts.sustained_rise(readings, 1000, rows_per_chunk=40)[0]
    assert sorted(s_plain.collect()) == sorted(s_split.collect())


def test_split_scan_for_rules_and_gate(spark, sf001):
    readings = read_table(spark, sf001, "readings")
    updates = read_table(spark, sf001, "threshold_updates")
    sw = read_table(spark, sf001, "gate_switches")
    assert (sorted(alerts.dynamic_threshold_alerts(readings, updates).collect())
            == sorted(alerts.dynamic_threshold_alerts(readings, updates, rows_per_chunk=30).collect()))
    assert (sorted(alerts.gated_readings(readings, sw).collect())
            == sorted(alerts.gated_readings(readings, sw, rows_per_chunk=30).collect()))
    assert (sorted(alerts.connect_keyed(readings, sw).collect())
            == sorted(alerts.connect_keyed(readings, sw, rows_per_chunk=30).collect()))
    assert (sorted(alerts.gate_open_intervals(sw).collect())
            == sorted(alerts.gate_open_intervals(sw, rows_per_chunk=3).collect()))
    assert (sorted(alerts.rule_intervals(updates).collect())
            == sorted(alerts.rule_intervals(updates, rows_per_chunk=3).collect()))
    assert (sorted(alerts.gate_open_share(sw).collect())
            == sorted(alerts.gate_open_share(sw, rows_per_chunk=3).collect()))


def test_offset_chunks_equal_one_chunk(spark, sf001):
    readings = read_table(spark, sf001, "readings")
    whole = lateness.bounded_audit(readings, 20_000, chunk=10**12)
    chunked = lateness.bounded_audit(readings, 20_000, chunk=97)
    assert sorted(whole.collect()) == sorted(chunked.collect())


def test_scan_ops_against_python(spark):
    rows = [("k", i, v) for i, v in enumerate([3, None, 7, 1, None, 9, 2])]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    scans = [Scan("lag", "lag", F.col("v")), Scan("mx", "max", F.col("v")),
             Scan("mn", "min", F.col("v"), inclusive=False), Scan("s", "sum", F.col("v")),
             Scan("c", "count", F.col("v")), Scan("last", "last", F.col("v"), inclusive=False)]
    for size in (None, 2, 3):
        if size is None:
            out = keyed_scan(df, ["k"], ["t"], scans)
        else:
            out = keyed_scan(df, ["k"], ["t"], scans, chunk_size=size)
        got = [tuple(r) for r in out.orderBy("t").select("lag", "mx", "mn", "s", "c", "last").collect()]
        vals = [r[2] for r in rows]
        want = []
        for i, v in enumerate(vals):
            seen = [x for x in vals[: i + 1] if x is not None]
            before = [x for x in vals[:i] if x is not None]
            want.append((vals[i - 1] if i else None, max(seen) if seen else None,
                         min(before) if before else None, sum(seen) if seen else None, len(seen),
                         before[-1] if before else None))
        assert got == want, size


def test_merge_keyed_is_idempotent(spark):
    from keyflow.sinks.tables import merge_keyed
    table = spark.createDataFrame([("a", 1.0, 1), ("b", 2.0, 1)], "k string, v double, ver long")
    changes = spark.createDataFrame([("a", 5.0, 3), ("c", 7.0, 2), ("b", 0.5, 0)],
                                    "k string, v double, ver long")
    once = merge_keyed(table, changes, ["k"], ["ver"])
    twice = merge_keyed(once, changes, ["k"], ["ver"])
    want = [("a", 5.0, 3), ("b", 2.0, 1), ("c", 7.0, 2)]
    assert sorted(tuple(r) for r in once.collect()) == want
    assert sorted(tuple(r) for r in twice.collect()) == want


def test_command_line_lists_and_runs_a_job(spark, sf0001, tmp_path, capsys):
    from keyflow.__main__ import main
    assert main(["--list"]) == 0
    assert "jump_alerts" in capsys.readouterr().out
    assert main(["jump_alerts", sf0001, str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
