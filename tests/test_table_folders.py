"""Streams over tables stored as folders, with feeds that arrive in many batches, one partition far behind."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyflow.operators.scan import Scan, keyed_scan
from keyflow.plans import lateness
from keyflow.session import run_folder
from keyflow.sources.tables import read_table, read_table_stream
from keyflow.sources.topics import parse_reading_payloads
from keyflow.streaming import rules


@pytest.fixture(scope="module")
def feed(spark, sf0001):
    """The readings as one file per source partition, the one with the oldest rows last."""
    base = run_folder(spark, "folder-feed")
    readings = read_table(spark, sf0001, "readings")
    parts = [r[0] for r in readings.select("src_partition").distinct().orderBy(F.desc("src_partition")).collect()]
    assert len(parts) >= 4
    for n, part in enumerate(parts):
        path = f"{base}/part{n}"
        readings.where(F.col("src_partition") == part).coalesce(1).write.parquet(path)
        name = next(f for f in os.listdir(path) if f.startswith("part-"))
        os.makedirs(f"{base}/readings.parquet", exist_ok=True)
        target = f"{base}/readings.parquet/part-{n}.parquet"
        os.link(f"{path}/{name}", target)
        os.utime(target, (1_700_000_000 + n, 1_700_000_000 + n))
    return base


def test_late_router_sees_late_rows_in_many_batches(spark, feed):
    run = run_folder(spark, "late-router")
    routed = rules.route_late_arrivals(read_table_stream(spark, feed, "readings", max_files_per_trigger=1))
    query = (routed.writeStream.format("parquet").option("path", f"{run}/out").option("checkpointLocation", f"{run}/state")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    late = spark.read.parquet(f"{run}/out").where("is_late").select("src_partition", "src_offset")
    expected = lateness.late_readings_side_output(spark, feed).select("src_partition", "src_offset")
    assert expected.count() > 0
    assert late.exceptAll(expected).count() == 0 and expected.exceptAll(late).count() == 0


@pytest.mark.parametrize("wrong", ["false", "id = 7", "id % 100 = 0", "id % 10 < 3"])
@pytest.mark.parametrize("clock", ["0", "id * 7919 * 1000003"])
def test_wrong_clocks_leave_a_device_split(spark, wrong, clock):
    t = F.expr(f"case when {wrong} then {clock} else id + 1700000000000 end").alias("t")
    rows = spark.range(40_000).select(F.lit("d").alias("k"), t, "id").union(spark.createDataFrame([("e", 1, 1)], "k string, t long, id long"))
    counted = keyed_scan(rows, ["k"], ["t", "id"], [Scan("n", "count", F.col("id"))], rows_per_chunk=1000, keep_chunk=True)
    assert counted.groupBy("k", "_chunk").count().agg(F.max("count")).first()[0] <= 1000
    order = F.row_number().over(Window.partitionBy("k").orderBy("t", "id"))
    assert counted.withColumn("place", order).where("n != place").count() == 0


def test_impossible_event_time_is_set_aside(spark):
    # Made-up payloads; the time of the first fits a long but no timestamp.
    records = spark.createDataFrame([("t", 0, 0, b"s,1.0,9000000000000000000"), ("t", 0, 1, b"s,1.0,1700000000000")],
                                    "topic string, topic_partition int, record_offset long, record_value binary")
    assert [r.reason for r in parse_reading_payloads(records).orderBy("record_offset").collect()] == ["bad event time", None]
