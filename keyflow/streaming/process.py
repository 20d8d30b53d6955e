"""Caller logic per key on a stream, with state and an event-time timer that Spark keeps.

A ``KeyedProcessor`` says what to do with a row and what to do when a key has been
due for a while. Spark's ``transformWithState`` holds what it keeps per key, and the
timers, in a RocksDB state store below the query's checkpoint, so both survive
restarts. A task has the state of one group of keys in memory at a time.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Epoch milliseconds that a pandas timestamp can hold: the years 1678 to 2261.
PANDAS_MS = (-9_214_560_000_000, 9_214_646_400_000)
#: Keys are dealt into so many groups, each with one entry in the state store.
STATE_GROUPS = 1024


class KeyedProcessor:
    """What to do for a key's rows, in order, and when nothing comes in time.

    ``kept`` is a dict of the fields that ``state`` names (a schema in DDL); what
    the methods leave in it is there again for the key's next row. A key whose
    ``kept`` is empty takes no space. ``on_row`` and ``on_time`` return lists of
    output tuples.
    """

    state: str

    def on_row(self, key, row, kept: dict) -> list[tuple]:
        return []

    def due(self, kept: dict) -> int | None:
        """The time, in epoch ms, at which ``on_time`` is to run unless a row changes it before."""
        return None

    def on_time(self, key, ts: int, kept: dict) -> list[tuple]:
        """Called when event time has reached ``due``; must change what ``due`` returns."""
        return []


def state_group(key: str) -> Column:
    """The group of keys that share one entry in the state store; rows without a key have their own."""
    return F.when(F.col(key).isNull(), F.lit(-1)).otherwise(F.pmod(F.xxhash64(key), F.lit(STATE_GROUPS)))


class _WithState(StatefulProcessor):
    """Runs a processor for all keys of a group at once, with one state value and one timer for them."""

    def __init__(self, proc: KeyedProcessor, key: T.StructField, columns: list[str], time_col: str, order: list[str], schema: str):
        self.proc, self.key, self.columns, self.time_col, self.order = proc, key.name, columns, time_col, order
        state = T.StructType.fromDDL(proc.state)
        self.fields, self.output = state.names, T.StructType.fromDDL(schema).names
        one = T.StructType([T.StructField("_key", key.dataType), *state.fields])
        self.state_schema = T.StructType([T.StructField("keys", T.ArrayType(one))])

    def init(self, handle) -> None:
        self.handle, self.state = handle, handle.getValueState("kept", self.state_schema)

    def close(self) -> None:
        pass

    def _kept(self) -> dict[object, dict]:
        found = self.state.get()[0] if self.state.exists() else ()
        return {key: {name: value for name, value in zip(self.fields, values) if value is not None} for key, *values in found}

    def _first_due(self, kept: dict[object, dict]) -> int | None:
        return min((due for one in kept.values() if (due := self.proc.due(one)) is not None), default=None)

    def _keep(self, kept: dict[object, dict], timer: int | None) -> None:
        kept = {key: one for key, one in kept.items() if one}
        if kept:
            self.state.update(([(key, *(one.get(name) for name in self.fields)) for key, one in kept.items()],))
        else:
            self.state.clear()
        due = self._first_due(kept)
        if due != timer:
            if timer is not None:
                self.handle.deleteTimer(timer)
            if due is not None:
                self.handle.registerTimer(due)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        kept, out = self._kept(), []
        timer = self._first_due(kept)
        batch = pd.concat([part[self.columns] for part in rows], ignore_index=True).sort_values(self.order, kind="stable")
        for name, ts, row in zip(batch[self.key].tolist(), batch[self.time_col].tolist(), batch.itertuples(index=False)):
            one = kept.setdefault(name, {})
            # Spark looks at timers between micro-batches; within one, a later row shows that the time has come.
            while (due := self.proc.due(one)) is not None and due <= ts:
                out.extend(self.proc.on_time(name, due, one))
            out.extend(self.proc.on_row(name, row, one))
        self._keep(kept, timer)
        yield pd.DataFrame.from_records(out, columns=self.output)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        kept, out = self._kept(), []
        now = max(timerValues.getCurrentWatermarkInMs(), expiredTimerInfo.getExpiryTimeInMs())
        for name, one in kept.items():
            while (due := self.proc.due(one)) is not None and due <= now:
                out.extend(self.proc.on_time(name, due, one))
        self._keep(kept, None)
        yield pd.DataFrame.from_records(out, columns=self.output)


def keyed_process_stream(df: DataFrame, key: str, time_col: str, order: list[str], proc: KeyedProcessor, schema: str,
                         watermark: str | None = "0 seconds") -> DataFrame:
    """Run ``proc`` per key on a stream; ``time_col`` is epoch ms and drives the watermark.

    A key's rows are taken in ``order`` within each micro-batch, which must
    therefore be small enough for one task to hold those of its busiest key.
    Keys share ``STATE_GROUPS`` entries of the state store, as each entry that a
    micro-batch touches takes far longer than a row.
    Spark drops rows behind the watermark. A processor that is never due can do
    without one (``None``) and then sees every row. With a watermark, rows whose
    time lies outside the years 1678 to 2261 are left out.
    """
    df.sparkSession.conf.set(STATE_STORE, ROCKSDB)
    runner = _WithState(proc, df.schema[key], df.columns, time_col, order, schema)
    grouped = df.withColumn("_group", state_group(key))
    if watermark is None:
        return grouped.groupBy("_group").transformWithStateInPandas(runner, schema, "append", "None")
    timed = (grouped.where(F.col(time_col).between(*PANDAS_MS)).withColumn("_event_ts", F.timestamp_millis(time_col))
             .withWatermark("_event_ts", watermark))
    return timed.groupBy("_group").transformWithStateInPandas(runner, schema, "append", "eventTime")
