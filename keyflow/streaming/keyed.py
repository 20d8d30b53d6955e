"""Live keyed state on streams: windowed statistics and arrival-order jump alerts."""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyflow.functions.time import ms_to_ts
from keyflow.streaming.process import state_group


def window_stats_stream(readings: DataFrame, size: str = "15 minutes",
                        watermark: str = "20 seconds") -> DataFrame:
    """Per device and event-time window: count, min, max and mean, on a stream.

    The watermark trails the largest event time seen by ``watermark``;
    readings older than it are dropped and a window is emitted once the
    watermark passes its end (append mode), after which its state is freed.
    Copies of a reading are dropped with state that the same watermark evicts.
    """
    valid = (readings.where(F.col("device_id").isNotNull() & F.col("temp").isNotNull()
                            & F.col("event_time").isNotNull())
             .withColumn("ts", ms_to_ts("event_time"))
             .withWatermark("ts", watermark)
             .dropDuplicates(["reading_id", "ts"]))
    return (valid.groupBy("device_id", F.window("ts", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("temp").alias("min_temp"),
                 F.max("temp").alias("max_temp"), F.avg("temp").alias("avg_temp"))
            .select("device_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "n", "min_temp", "max_temp", "avg_temp"))


ALERT_SCHEMA = T.StructType([
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("reading_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("diff", T.DoubleType()),
])
PREV_SCHEMA = "device_id array<string>, prev_temp array<double>, last_offset array<long>"


def _make_jump_fn(threshold: float):
    def step(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(pdfs), ignore_index=True)
        devices, temps, offsets = state.get if state.exists else ([], [], [])
        kept = pd.DataFrame({"temp": pd.Series(temps, dtype="float64"), "src_offset": pd.Series(offsets, dtype="int64")})
        kept.index = pd.Index(devices, dtype=object)
        rows = rows[rows["src_offset"].to_numpy() > kept["src_offset"].reindex(rows["device_id"], fill_value=-1).to_numpy()]
        rows = (rows.sort_values(["arrival_ts", "src_partition", "src_offset"], kind="stable")
                .drop_duplicates(["device_id", "src_partition", "src_offset"]))
        if rows.empty:
            return
        device = rows.groupby("device_id", sort=False)
        before = kept["temp"].reindex(rows["device_id"]).to_numpy()
        diff = abs(rows["temp"] - device["temp"].shift(1).where(device.cumcount() > 0, before))
        last = rows.drop_duplicates("device_id", keep="last").set_index("device_id")[["temp"]]
        last["src_offset"] = device["src_offset"].max()
        kept = pd.concat([kept[~kept.index.isin(last.index)], last])
        state.update((kept.index.tolist(), kept["temp"].tolist(), kept["src_offset"].tolist()))
        yield rows.assign(diff=diff).loc[diff > threshold, ALERT_SCHEMA.names]
    return step


def jump_alerts_stream(readings: DataFrame, threshold: float = 12.0) -> DataFrame:
    """Jump alerts in arrival order on a stream, with the previous temperature kept per device.

    All of a device's rows come from one source partition, in the order of its
    offsets. So a row at or before the last offset taken is a re-read copy and
    is skipped. The micro-batches must follow the offsets too, as those of a
    message log do; ``replay_table`` brings a stored table into that order. No watermark is set, so nothing is dropped for coming late,
    however far one source partition is behind the others. Within a micro-batch a device's arrivals are processed in
    ``(arrival_ts, src_partition, src_offset)`` order; the last temperature
    is kept in the state store across batches and restarts, in one entry per group of devices.
    """
    arrivals = (readings.where(F.col("device_id").isNotNull() & F.col("temp").isNotNull())
                .select("src_partition", "src_offset", "reading_id", "device_id", "arrival_ts", "temp",
                        state_group("device_id").alias("_group")))
    return arrivals.groupBy("_group").applyInPandasWithState(
        _make_jump_fn(threshold), ALERT_SCHEMA, PREV_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start_to_parquet(stream: DataFrame, folder: str, checkpoint: str, mode: str = "append",
                     available_now: bool = True) -> StreamingQuery:
    """Write a stream to a parquet folder through the file sink (exactly once per batch)."""
    w = (stream.writeStream.format("parquet").outputMode(mode).option("path", folder)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def start_live_windows(windows: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write windows whenever they change, open ones too; ``read_live_windows`` gives each window's latest row."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    w = windows.writeStream.foreachBatch(write).outputMode("update").option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


def read_live_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The windows that ``start_live_windows`` wrote, each as it was last updated."""
    rows, keys = spark.read.parquet(folder), ["device_id", "window_start", "window_end"]
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v")).select(*keys, "v.*")
