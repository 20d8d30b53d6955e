"""Line sinks: files appear whole, retries replace, aborts leave nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keyflow.sinks.lines import FolderLines, write_lines


def test_folder_lines_with_uri_commit_and_abort():
    folder = tempfile.mkdtemp(prefix="keyflow-lines-")
    make = FolderLines("file:" + folder)
    c = make(3, 0)
    c.write("a")
    c.close()
    again = make(3, 0)
    again.write("b")
    again.close()
    failed = make(4, 0)
    failed.write("x")
    failed.abort()
    assert sorted(os.listdir(folder)) == ["part-00003-0.txt"]
    assert open(os.path.join(folder, "part-00003-0.txt")).read() == "b\n"


def test_write_lines_one_line_per_row_and_a_rerun_replaces_a_failed_one(spark):
    folder = tempfile.mkdtemp(prefix="keyflow-lines-")
    df = spark.range(100).select(F.col("id").cast("string").alias("line")).repartition(4)
    write_lines(df, "line", FolderLines(folder))
    lines = spark.read.text(folder).collect()
    assert sorted(int(r.value) for r in lines) == list(range(100))
    broken = tempfile.mkdtemp(prefix="keyflow-lines-")
    bad = spark.range(10).select(F.expr("CASE WHEN id = 7 THEN raise_error('bad row') "
                                        "ELSE CAST(id AS STRING) END").alias("line")).coalesce(1)
    with pytest.raises(Exception):
        write_lines(bad, "line", FolderLines(broken))
    good = spark.range(10).select(F.col("id").cast("string").alias("line")).coalesce(1)
    write_lines(good, "line", FolderLines(broken))
    assert sorted(int(r.value) for r in spark.read.text(broken).collect()) == list(range(10))
