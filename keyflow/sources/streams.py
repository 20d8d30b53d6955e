"""Unbounded sources: counters and text lines.

* ``counter_stream`` is Spark's ``rate-micro-batch`` source: ``value`` 0, 1,
  2, ... a fixed number per micro-batch.
* ``resumable_counter_stream`` is a Python data source whose offsets live in
  the query checkpoint, so a restarted query continues after the last
  committed value with no gap and no repeat; executors generate each
  batch's value ranges.
* ``text_line_stream`` turns files dropped into a folder into lines with
  their arrival time.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from typing import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import LongType, StructField, StructType

COUNTER_SCHEMA = StructType([StructField("value", LongType(), False)])


def counter_stream(spark: SparkSession, rows_per_batch: int = 1000) -> DataFrame:
    """Unbounded ``value`` 0, 1, 2, ... with ``rows_per_batch`` values per micro-batch."""
    return (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch))
            .load().select("value"))


@dataclass(frozen=True)
class _Range(InputPartition):
    lo: int
    hi: int


class _CounterReader(DataSourceStreamReader):
    """Offsets are ``{"next": n}``; ``n`` grows with the clock from a fixed start time.

    Because the latest offset depends only on the clock and the start time
    (not on anything the reader remembers), a restarted query continues
    from its checkpointed offset with no gap and no repeat.  Each batch's
    range is split into partitions that executors generate.
    """

    def __init__(self, rows_per_second: int, start_ms: int, num_partitions: int):
        self.rows_per_second, self.start_ms = rows_per_second, start_ms
        self.num_partitions = num_partitions

    def initialOffset(self) -> dict:
        return {"next": 0}

    def latestOffset(self) -> dict:
        elapsed = max(0, int(time.time() * 1000) - self.start_ms)
        return {"next": elapsed * self.rows_per_second // 1000}

    def partitions(self, start: dict, end: dict) -> list[_Range]:
        lo, hi = int(start["next"]), int(end["next"])
        if hi <= lo:
            return []
        step = -(-(hi - lo) // self.num_partitions)
        return [_Range(a, min(a + step, hi)) for a in range(lo, hi, step)]

    def read(self, partition: _Range) -> Iterator[tuple]:
        for v in range(partition.lo, partition.hi):
            yield (v,)

    def commit(self, end: dict) -> None:
        pass


class ResumableCounter(DataSource):
    """A counter whose position is the streaming offset ``{"next": n}``.

    Options: ``rowsPerSecond`` (default 1000), ``startMs`` (the epoch ms the
    count starts from; pass the same value when restarting) and
    ``numPartitions`` (default 4).  Spark stores each batch's offsets in the
    checkpoint and hands them back on restart.
    """

    @classmethod
    def name(cls) -> str:
        return "keyflow_counter"

    def schema(self) -> StructType:
        return COUNTER_SCHEMA

    def streamReader(self, schema: StructType) -> _CounterReader:
        return _CounterReader(int(self.options.get("rowsPerSecond", "1000")),
                              int(self.options["startMs"]),
                              int(self.options.get("numPartitions", "4")))


def resumable_counter_stream(spark: SparkSession, start_ms: int, rows_per_second: int = 1000,
                             num_partitions: int = 4) -> DataFrame:
    """Counter 0, 1, 2, ... at ``rows_per_second``, counted from ``start_ms``; restartable."""
    spark.dataSource.register(ResumableCounter)
    return (spark.readStream.format(ResumableCounter.name())
            .option("rowsPerSecond", str(rows_per_second)).option("startMs", str(start_ms))
            .option("numPartitions", str(num_partitions)).load())


def text_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of text files arriving in ``folder``, with the time each batch took them in."""
    return (spark.readStream.text(folder)
            .select(F.col("value").alias("line"), F.current_timestamp().alias("arrival_ts")))
