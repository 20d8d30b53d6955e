"""Streaming, sink and Python-task jobs: results, restarts and replays."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keyflow.functions.udf import async_map
from keyflow.sources.tables import read_table


def test_async_map_timeout_and_fallback(spark):
    import time as _t
    df = spark.createDataFrame([(1, "a"), (2, "slow")], "k long, v string")

    def call(v):
        if v == "slow":
            _t.sleep(3)
        return v.upper()

    got = dict(async_map(df, call, "v", "k", timeout_s=0.5, fallback=lambda v: "late").collect())
    assert got == {1: "A", 2: "late"}
    with pytest.raises(Exception):
        async_map(df, call, "v", "k", timeout_s=0.5).collect()


def _split_feed(spark, base, parts):
    """Write the reading table as several files, as a feed that grows over time."""
    r = read_table(spark, base, "readings").withColumn("_p", F.pmod(F.col("src_offset"), F.lit(parts)))
    folders = []
    for i in range(parts):
        d = tempfile.mkdtemp(prefix="keyflow-feed-")
        r.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("overwrite").parquet(d + "/x")
        folders.append(d + "/x")
    return folders
