"""Running totals that go on where the last run stopped."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.sinks.keyed_table import KeyedTable


def start_running(stream: DataFrame, step: Callable[[DataFrame], DataFrame], total: str, keys: list[str], version: list[str],
                  folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write ``step``'s rows of each micro-batch, with ``total`` counted on from the micro-batches before.

    ``step`` numbers the rows of one batch as if they were the first. Each key's
    ``total`` as of its last row (the greatest ``version``) is kept in a table.
    A batch is counted on from the table as the batch before left it, so one that
    is repeated after a failure gives the same rows and is not counted twice.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark, part = batch.sparkSession, f"{folder}/rows/batch_id={batch_id}"
        totals = KeyedTable(spark, f"{folder}/totals", keys, version)
        rows, earlier = step(batch), [n for n in totals.merges() if n < batch_id]
        if earlier:
            before = totals.read(earlier[-1]).select(*keys, F.col(total).alias("_before"))
            on = (F.col(total) + F.coalesce("_before", F.lit(0))).alias(total)
            rows = rows.join(before, keys, "left").select(*(on if c == total else F.col(c) for c in rows.columns))
        rows.write.mode("overwrite").parquet(part)
        totals.merge(spark.read.schema(rows.schema).parquet(part).select(*keys, *dict.fromkeys([*version, total])), batch_id)

    w = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


def read_running(spark: SparkSession, folder: str) -> DataFrame:
    """All rows that ``start_running`` has written."""
    return spark.read.parquet(f"{folder}/rows").drop("batch_id")
