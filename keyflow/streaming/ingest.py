"""Restartable ingest and durable sinks built on ``foreachBatch`` and the file sink.

Idempotence comes from naming output by micro-batch id: a batch replayed
after a failure overwrites exactly the files its first attempt wrote, so
nothing is lost or counted twice.  Readers then merge the per-batch parts.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.format import double_text
from keyflow.functions.time import ms_to_ts, utc_day_of_ms
from keyflow.operators.clean import threshold_rules
from keyflow.sinks.keyed_table import KeyedTable
from keyflow.sources.topics import bad_records, good_readings, parse_reading_payloads
from keyflow.streaming.process import ROCKSDB, STATE_STORE


def _start(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# --- reading feed to a clean table ---------------------------------------

def _clean_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """One row per reading, in a part per day of event time.

    Every micro-batch may bring readings of any day, so each adds to the parts instead of rewriting them.
    """
    whole = {c: F.first(c) for c in ("device_id", "temp", "event_time")}
    return KeyedTable(spark, table_dir, ["reading_id"], part=utc_day_of_ms("event_time"), runs=32,
                      combine=whole | {"arrival_ts": F.min("arrival_ts"), "n_copies": F.sum("n_copies")})


def _ingest_batch(table_dir: str, quarantine_dir: str) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        complete = (F.col("device_id").isNotNull() & F.col("temp").isNotNull()
                    & F.col("event_time").isNotNull())
        arrived = batch.where(complete).select("reading_id", "device_id", "temp", "event_time", "arrival_ts",
                                               F.lit(1).cast("long").alias("n_copies"))
        _clean_table(batch.sparkSession, table_dir).merge(arrived, batch_id)
        reason = (F.when(F.col("device_id").isNull(), F.lit("missing device_id"))
                  .when(F.col("temp").isNull(), F.lit("missing temp"))
                  .otherwise(F.lit("missing event_time")))
        (batch.where(~complete).withColumn("reason", reason)
         .write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}"))
        batch.unpersist()
    return run


def ingest_readings(stream: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Load the raw feed into a clean table, incomplete rows quarantined with a reason.

    Each micro-batch is merged into the table once: copies of a reading become
    one row with the first arrival and their number. Restarting from
    ``checkpoint`` resumes after the last committed batch.
    """
    return _start(stream, _ingest_batch(table_dir, quarantine_dir), checkpoint, available_now)


def read_clean_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean table: one row per reading with earliest arrival and total copies."""
    return _clean_table(spark, table_dir).read().withColumn("event_time", ms_to_ts("event_time"))


# --- topic records to parsed readings -------------------------------------

def _topic_batch(table_dir: str, quarantine_dir: str) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_reading_payloads(
            batch.dropDuplicates(["topic", "topic_partition", "record_offset"])).persist()
        good_readings(parsed).write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
        bad_records(parsed).write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        parsed.unpersist()
    return run


def ingest_topic_readings(records: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Parse reading payloads from topic records; bad records go to quarantine with a reason.

    Offsets are committed with each batch in ``checkpoint``; a restart
    resumes after them.  Redelivered copies are dropped within a batch here
    and across batches by ``read_topic_readings``.
    """
    return _start(records, _topic_batch(table_dir, quarantine_dir), checkpoint, available_now)


def read_topic_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    return (spark.read.parquet(table_dir).drop("batch_id")
            .dropDuplicates(["topic", "topic_partition", "record_offset"]))


# --- relay of raw values to an output topic -------------------------------

def relay_values(records: DataFrame, checkpoint: str, folder: str | None = None,
                 kafka_servers: str | None = None, topic: str | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Copy every non-null record value, unchanged, to an output topic (at least once).

    With ``kafka_servers`` and ``topic`` the values go to Kafka; otherwise to
    a folder-backed topic (parquet files with a ``value`` column) through the
    file sink, whose commit log makes each batch appear exactly once.
    """
    values = records.where(F.col("record_value").isNotNull()).select(F.col("record_value").alias("value"))
    w = values.writeStream.option("checkpointLocation", checkpoint)
    if kafka_servers:
        w = w.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("topic", topic)
    else:
        w = w.format("parquet").option("path", folder)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# --- exactly-once text lines ------------------------------------------------

def reading_line(device: str = "device_id", temp: str = "temp"):
    """``(device,temp)`` with the shortest round-trip decimal temperature."""
    return F.concat(F.lit("("), F.col(device), F.lit(","), double_text(F.col(temp)), F.lit(")"))


def write_reading_lines(stream: DataFrame, folder: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """One ``(device,temp)`` line per reading into ``folder``, visible only on commit.

    The file sink records each batch's files in ``folder/_spark_metadata``
    only after they are complete; readers that go through Spark see
    committed files only, files of aborted attempts are ignored, and a
    restart replays uncommitted batches into the same log entry.  Copies of
    a reading are dropped with keyed streaming state, which stays on disk.
    """
    stream.sparkSession.conf.set(STATE_STORE, ROCKSDB)
    lines = (stream.where(F.col("device_id").isNotNull() & F.col("temp").isNotNull())
             .dropDuplicates(["reading_id"]).select(reading_line().alias("value")))
    w = (lines.writeStream.format("text").option("path", folder)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# --- latest value per key ----------------------------------------------------

ARRIVAL_VERSION = ["arrival_ts", "src_partition", "src_offset"]


def _temperatures(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, table_dir, ["sensor"], ARRIVAL_VERSION)


def _upsert_batch(table_dir: str) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("device_id").isNotNull() & F.col("temp").isNotNull())
        _temperatures(batch.sparkSession, table_dir).merge(
            rows.select(F.col("device_id").alias("sensor"), "temp", *ARRIVAL_VERSION), batch_id)
    return run


def upsert_latest_temperature(stream: DataFrame, table_dir: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Keep ``Temperatures(sensor, temp)``: the last temperature per sensor in arrival order.

    A batch updates a sensor's row or inserts it, and rewrites only the parts of
    the table that hold its sensors. Replaying a batch changes nothing.
    """
    return _start(stream, _upsert_batch(table_dir), checkpoint, available_now)


def read_latest_generation(spark: SparkSession, table_dir: str, last_batch: int | None = None
                           ) -> DataFrame:
    """The table as of ``last_batch``, or as it is now."""
    return _temperatures(spark, table_dir).read(last_batch).select("sensor", "temp")


def _thresholds(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, table_dir, ["device_id"], ["event_time", "update_id"])


def upsert_thresholds(updates: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each device's latest threshold update, however late it comes and however often.

    Deletions stay in the table, so that an older update arriving later cannot bring a deleted rule back.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        _thresholds(batch.sparkSession, table_dir).merge(
            threshold_rules(batch, once=False).select("device_id", "threshold", "event_time", "update_id"), batch_id)
    return _start(updates, run, checkpoint, available_now)


def read_thresholds(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rules in force: ``device_id, threshold, update_id, updated_at``."""
    return _thresholds(spark, table_dir).read().where("threshold != 0").select(
        "device_id", "threshold", "update_id", ms_to_ts("event_time").alias("updated_at"))


def upsert_jdbc(batch: DataFrame, url: str, table: str, key: str, staging: str,
                properties: dict[str, str] | None = None) -> None:
    """Upsert a batch into a relational table: write a staging table, then one ``MERGE``.

    Columns are bound by name.  The staging write runs in the executors;
    the ``MERGE`` runs once on the driver through the JDBC driver.
    """
    props = properties or {}
    batch.write.jdbc(url, staging, mode="overwrite", properties=props)
    cols = batch.columns
    updates = ", ".join(f"{c} = s.{c}" for c in cols if c != key)
    merge = (f"MERGE INTO {table} t USING {staging} s ON t.{key} = s.{key} "
             f"WHEN MATCHED THEN UPDATE SET {updates} "
             f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})")
    jvm = batch.sparkSession.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, props.get("user"), props.get("password"))
    try:
        conn.createStatement().executeUpdate(merge)
    finally:
        conn.close()
