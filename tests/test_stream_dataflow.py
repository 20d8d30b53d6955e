"""Stream forms of side outputs, standings and late-window routing match their batch forms."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from keyflow.operators import lateness, tournament
from keyflow.sources.tables import read_table, read_table_stream
from keyflow.streaming import dataflow, rules


def test_side_outputs_from_one_pass(spark, sf0001):
    run = tempfile.mkdtemp(prefix="keyflow-run-")
    stream = read_table_stream(spark, sf0001, "readings")
    tag = F.concat(F.lit("sideout-("), F.col("device_id"), F.lit(","), F.col("temp").cast("string"),
                   F.lit(")"))
    dataflow.write_side_outputs(stream, {"side": tag}, f"{run}/main", {"side": f"{run}/side"},
                                f"{run}/ckpt").awaitTermination()
    n = read_table(spark, sf0001, "readings").count()
    assert spark.read.parquet(f"{run}/main").count() == n
    side = spark.read.parquet(f"{run}/side")
    assert side.count() == n
    assert side.where(F.col("side").startswith("sideout-(")).count() == side.where(
        F.col("device_id").isNotNull() & F.col("temp").isNotNull()).count()


def test_standings_stream_equals_batch_leaderboard(spark, sf001):
    run = tempfile.mkdtemp(prefix="keyflow-run-")
    rosters = read_table(spark, sf001, "rosters")
    points = dataflow.standings_stream(read_table_stream(spark, sf001, "match_logs"), rosters)
    dataflow.write_standings(points, f"{run}/standings", f"{run}/ckpt").awaitTermination()
    got = dataflow.standings_with_roster(spark.read.parquet(f"{run}/standings"), rosters)
    want, _ = tournament.leaderboard(read_table(spark, sf001, "match_logs"), rosters)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_late_router_stream_equals_batch(spark, sf001):
    run = tempfile.mkdtemp(prefix="keyflow-run-")
    routed = rules.route_late_arrivals(read_table_stream(spark, sf001, "readings"))
    q = (routed.writeStream.format("parquet").option("path", f"{run}/o")
         .option("checkpointLocation", f"{run}/c").trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted((r.src_partition, r.src_offset, r.watermark)
                 for r in spark.read.parquet(f"{run}/o").where("is_late").collect())
    _, late = lateness.late_window_side_output(read_table(spark, sf001, "readings"))
    want = sorted((r.src_partition, r.src_offset, r.watermark) for r in late.collect())
    assert got == want and got


def test_late_router_sees_rows_older_than_the_watermark(spark):
    from keyflow.sources.tables import READINGS
    hour = 3_600_000
    feed = tempfile.mkdtemp(prefix="keyflow-feed-")
    # Made-up arrivals: the second file brings a reading ten hours older than the first.
    first = [(1, "d", 1.0, 10 * hour + 5, None, 0, 0), (2, "d", 2.0, 10 * hour + 9, None, 0, 1)]
    second = [(3, "d", 3.0, 5, None, 0, 2), (2, "d", 2.0, 10 * hour + 9, None, 0, 1)]
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, READINGS).coalesce(1).write.parquet(f"{feed}/f{i}")
    stream = (spark.readStream.schema(READINGS).option("maxFilesPerTrigger", "1")
              .option("recursiveFileLookup", "true").parquet(feed))
    run = tempfile.mkdtemp(prefix="keyflow-run-")
    q = (rules.route_late_arrivals(stream).writeStream.format("parquet").option("path", f"{run}/o")
         .option("checkpointLocation", f"{run}/c").trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted((r.src_offset, r.is_late) for r in spark.read.parquet(f"{run}/o").collect())
    assert got == [(0, False), (1, False), (2, True)]
