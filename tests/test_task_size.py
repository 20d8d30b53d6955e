"""How much of a table one task gets to hold."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyflow.operators.scan import plan_chunks
from keyflow.session import FIRST_PARTITIONS, SPLIT_SIZE, TASK_SIZE, limit_task_size
from keyflow.sources.tables import read_table


def test_a_device_with_over_a_million_readings_is_split(spark):
    rows = spark.range(1_500_000).select(F.lit("busy").alias("k"), "id")
    assert plan_chunks(rows, ["k"], ["id"]).levels


def test_reading_a_table_limits_tasks_but_keeps_a_session_s_own_size(spark, sf0001):
    key, size = TASK_SIZE
    for own, expected in ((None, size), ("32m", "32m")):
        session = spark.newSession()
        if own:
            session.conf.set(key, own)
        read_table(session, sf0001, "readings")
        assert session.conf.get(key) == expected


def test_a_device_s_share_of_a_task_stays_small(spark):
    rows = spark.range(400_000).select(F.lit("busy").alias("k"), "id")
    assert plan_chunks(rows, ["k"], ["id"]).levels


def test_larger_tables_get_more_tasks_not_larger_ones(spark, sf0001):
    session = spark.newSession()
    read_table(session, sf0001, "readings")
    assert session.conf.get(SPLIT_SIZE[0]) == SPLIT_SIZE[1] and session.conf.get(FIRST_PARTITIONS, None) is None
    limit_task_size(session, 8_000_000_000)
    assert session.conf.get(FIRST_PARTITIONS) == "2000"
