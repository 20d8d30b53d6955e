"""Session helpers: a tuned SparkSession for jobs, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package assumes: UTC session time (dates and
# hours are derived from epoch values anyway, but display then matches),
# adaptive execution for runtime coalescing / skew splitting / join
# re-planning, and Arrow for the few Python stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Rows take many times their compressed shuffle size while a task drops copies, sorts and aggregates them.
TASK_SIZE = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
# The same holds for what a task reads, as copies are dropped and sums begun before the shuffle.
SPLIT_SIZE = ("spark.sql.files.maxPartitionBytes", "16m")
# Shuffles begin with this many partitions, of which Spark merges small ones.
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
STORED_BYTES_PER_PARTITION = 4_000_000


def limit_task_size(spark: SparkSession, stored_bytes: int = 0) -> None:
    """Give tasks a size that suits jobs on readings, however large the table, unless the session names its own.

    Small shuffle partitions are merged only up to that size. As Spark doesn't divide
    large ones, a table of ``stored_bytes`` also raises the number that shuffles begin with.
    """
    for key, size in (TASK_SIZE, SPLIT_SIZE):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)
    needed = stored_bytes // STORED_BYTES_PER_PARTITION
    if needed > int(spark.conf.get(FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(FIRST_PARTITIONS, str(needed))


def build_session(app_name: str = "keyflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming checkpoints or stage sink output
    write below it, so every executor (and a restarted driver) sees the same
    files.  A machine-local temporary folder would not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path)")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/keyflow/{job}/{uuid.uuid4().hex}"
