"""Declared schemas of the raw feed tables and readers that apply them.

A declared schema keeps a job's plan stable when files evolve, lets Spark
skip schema inference on large folders, and is required for streaming file
sources.  Tables are stored as ``<base_dir>/<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.session import limit_task_size

READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
])

DEVICES = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("firmware", T.StringType()),
    T.StructField("installed_at", T.TimestampType()),
    T.StructField("notes", T.StringType()),
])

THRESHOLD_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

GATE_SWITCHES = T.StructType([
    T.StructField("switch_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_host", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

WORD_LISTS = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("words", T.ArrayType(T.StringType())),
    T.StructField("arrival_ts", T.TimestampType()),
])

ROSTERS = T.StructType([
    T.StructField("tournament_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("player", T.StringType()),
])

MATCH_LOGS = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("tournament_id", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("log", T.StringType()),
])

# Same columns as Spark's Kafka source, so parsing code serves both.
TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_key", T.BinaryType()),
    T.StructField("record_value", T.BinaryType()),
    T.StructField("record_ts", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "readings": READINGS,
    "devices": DEVICES,
    "threshold_updates": THRESHOLD_UPDATES,
    "gate_switches": GATE_SWITCHES,
    "text_lines": TEXT_LINES,
    "word_lists": WORD_LISTS,
    "rosters": ROSTERS,
    "match_logs": MATCH_LOGS,
    "topic_records": TOPIC_RECORDS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one feed table with its declared schema."""
    path = table_path(base_dir, name)
    limit_task_size(spark, stored_bytes(spark, path))
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = 64) -> DataFrame:
    """Streaming read of one feed table: new files become new micro-batches.

    At most ``max_files_per_trigger`` files go into one micro-batch, which
    bounds what a batch (and a key's state update within it) holds.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name)
    if is_folder(spark, path):
        return reader.load(path)
    # A file stream watches a folder; the glob keeps it to this table's one file.
    return reader.option("pathGlobFilter", f"{name}.parquet").load(base_dir.rstrip("/"))


def replay_table(spark: SparkSession, base_dir: str, name: str, order: list[str], folder: str,
                 splits_per_batch: int = 64, end: dict | None = None, where: Column | str | None = None) -> Iterator[DataFrame]:
    """Streams over one feed table that together give its rows in the order of the columns ``order``.

    A file source takes files by modification time, whatever rows they hold.
    So the rows are first sorted into a copy below ``folder``, from which a
    feed grows by up to ``splits_per_batch`` scan splits at a time. Each stream
    is one more micro-batch of that feed: run it to its end before taking the
    next, always with the same checkpoint. Rows that agree in ``order`` are never
    dealt to two batches. ``end`` is a row to add in a batch of its own at the
    end, such as one with a late time that closes what is still open. ``where``
    leaves out rows that the stream's reader has no use for.
    """
    table = read_table(spark, base_dir, name)
    splits = max(1, table.rdd.getNumPartitions())
    table = table if where is None else table.where(where)
    (table.repartitionByRange(splits, *order)
     .withColumn("_batch", F.floor(F.spark_partition_id() / splits_per_batch))
     .write.partitionBy("_batch").parquet(f"{folder}/sorted"))
    rows = spark.read.schema(table.schema.add("_batch", "long")).parquet(f"{folder}/sorted")
    for (batch,) in rows.select("_batch").distinct().orderBy("_batch").collect() or [(0,)]:
        rows.where(F.col("_batch") == batch).drop("_batch").write.mode("append").parquet(table_path(f"{folder}/feed", name))
        yield read_table_stream(spark, f"{folder}/feed", name, max_files_per_trigger=None)
    if end is not None:
        yield extend_replay(spark, folder, name, end)


def extend_replay(spark: SparkSession, folder: str, name: str, row: dict) -> DataFrame:
    """One more micro-batch for a feed of ``replay_table``, holding a single row."""
    feed = f"{folder}/feed"
    spark.createDataFrame([row], SCHEMAS[name]).write.mode("append").parquet(table_path(feed, name))
    return read_table_stream(spark, feed, name, max_files_per_trigger=None)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of a file or of all files in a folder, in any file system Spark reads."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(where).getLength()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path, in any file system Spark reads, is a folder."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()
