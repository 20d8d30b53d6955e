"""Keyed tables: merges replace only the parts they change, and are applied once."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from keyflow.plans import lateness
from keyflow.session import checkpoint_root
from keyflow.sinks.keyed_table import KeyedTable

SCHEMA = "sensor string, at long, temp double"


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_merges_replace_changed_parts_once(spark):
    folder = tempfile.mkdtemp(prefix="keyflow-table-")
    table = KeyedTable(spark, folder, ["sensor"], ["at"], part=F.substring("sensor", 1, 1))
    assert table.read() is None
    table.merge(spark.createDataFrame([("a1", 1, 1.0), ("a1", 3, 3.0), ("b/1", 1, 1.0)], SCHEMA))
    before = set(glob.glob(f"{folder}/g=*/part=*/*.parquet"))
    table.merge(spark.createDataFrame([("a1", 2, 2.0), ("a2", 1, None)], SCHEMA), 7)
    table.merge(spark.createDataFrame([("a1", 9, 9.0)], SCHEMA), 7)
    assert rows(table.read()) == [("a1", 3, 3.0), ("a2", 1, None), ("b/1", 1, 1.0)]
    assert rows(table.read(0)) == [("a1", 3, 3.0), ("b/1", 1, 1.0)]
    new = set(glob.glob(f"{folder}/g=*/part=*/*.parquet")) - before
    assert new and all("part=a" in name for name in new)


def test_a_merge_that_was_stopped_is_not_seen_and_can_be_done_again(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="keyflow-table-")
    table = KeyedTable(spark, folder, ["sensor"], ["at"], parts=2)
    table.merge(spark.createDataFrame([("a", 1, 1.0)], SCHEMA))
    with monkeypatch.context() as stop:
        stop.setattr(KeyedTable, "_write_list", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(spark.createDataFrame([("a", 2, 2.0)], SCHEMA))
    assert rows(KeyedTable(spark, folder, ["sensor"], ["at"], parts=2).read()) == [("a", 1, 1.0)]
    table.merge(spark.createDataFrame([("a", 3, 3.0)], SCHEMA))
    assert rows(table.read()) == [("a", 3, 3.0)]


def test_merges_add_runs_and_seldom_rewrite_rows(spark):
    folder = tempfile.mkdtemp(prefix="keyflow-table-")
    table = KeyedTable(spark, folder, ["sensor"], part=F.lit("all"), combine={"at": F.min("at"), "temp": F.sum("temp")}, runs=3)
    for k in range(9):
        table.merge(spark.createDataFrame([(f"s{k}", k, 1.0), ("all", 10 - k, 1.0)], SCHEMA))
        assert rows(table.read()) == [("all", 10 - k, k + 1.0), *((f"s{i}", i, 1.0) for i in range(k + 1))]
    written = [spark.read.parquet(f"{folder}/g={k}").count() for k in range(9)]
    assert written == [2, 2, 4, 2, 2, 4, 2, 2, 10]
    assert rows(table.read(3)) == [("all", 7, 4.0), *((f"s{i}", i, 1.0) for i in range(4))]


def test_only_merges_that_rewrite_files_go_over_their_rows_twice(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(row):
        computed.add(1)
        return row

    def passes(table, name):
        before = computed.value
        table.merge(spark.createDataFrame(spark.sparkContext.parallelize([(name, 1, 1.0), (name, 2, 1.0)], 1).map(counted), SCHEMA))
        return (computed.value - before) / 2

    total = {"at": F.max("at"), "temp": F.sum("temp")}
    adding = KeyedTable(spark, tempfile.mkdtemp(prefix="keyflow-table-"), ["sensor"], part=F.lit("all"), combine=total, runs=3)
    assert [passes(adding, "s") for _ in range(4)] == [1, 1, 2, 1]
    assert rows(adding.read()) == [("s", 2, 8.0)]
    replacing = KeyedTable(spark, tempfile.mkdtemp(prefix="keyflow-table-"), ["sensor"], ["at"])
    assert [passes(replacing, "s") for _ in range(2)] == [1, 2]
    assert rows(replacing.read()) == [("s", 2, 1.0)]


def test_parts_can_have_any_name_or_none(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="keyflow-table-"), ["sensor"], ["at"], part=F.col("sensor"))
    names = ["a b", "a/b", "a=b%2F", "é:#?", "", None]
    for at in (1, 3, 2):
        table.merge(spark.createDataFrame([(name, at, 1.0) for name in names], SCHEMA))
    assert {(r.sensor, r.at) for r in table.read().collect()} == {(name, 3) for name in names}
    assert table.read().count() == len(names)


def test_an_empty_merge_gives_an_empty_table(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="keyflow-table-"), ["sensor"], ["at"])
    table.merge(spark.createDataFrame([], SCHEMA))
    assert table.read().count() == 0 and table.read().columns == ["sensor", "at", "temp"]


def test_hourly_averages_hold_first_then_corrected_results(spark, sf0001):
    changed = {(r.device_id, r.window_start): r for r in lateness.late_window_corrections(spark, sf0001).collect()}
    run = max(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/keyflow/late_window_corrections/*"), key=lambda p: glob.os.path.getmtime(p))
    table = lateness.hourly_averages(spark, f"{run}/hourly_averages")
    first, last = ({(r.device_id, r.window_start): (r.n, r.avg_temp) for r in table.read(k).collect()} for k in table.merges())
    assert changed and len(last) > len(changed)
    for window, (n, avg) in last.items():
        if window in changed:
            r = changed[window]
            assert (n, avg) == (r.n_corrected, r.avg_corrected)
            assert first.get(window, (0, None)) == (r.n_first, r.avg_first)
        else:
            assert first[window] == (n, avg)
