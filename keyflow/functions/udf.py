"""The Python function surface: rich maps, bounded async calls, custom aggregates and whole windows.

These run caller code inside Spark tasks over Arrow batches
(``mapInPandas`` / ``applyInPandas``); use them when built-in column
expressions cannot say what the caller needs.
"""

from __future__ import annotations

import concurrent.futures as cf
import time
from typing import Any, Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class RichMap:
    """A map with per-task setup and teardown and access to the task context.

    Subclass and override ``open(ctx)``, ``map(pdf, ctx)`` and ``close(ctx)``;
    ``ctx`` is the task's ``TaskContext``.  ``close`` runs even when ``map``
    fails.
    """

    def open(self, ctx) -> None:
        pass

    def map(self, pdf: pd.DataFrame, ctx) -> pd.DataFrame:
        raise NotImplementedError

    def close(self, ctx) -> None:
        pass


def rich_map(df: DataFrame, fn: RichMap, schema: str) -> DataFrame:
    """Apply a ``RichMap`` to every Arrow batch of every partition."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        ctx = TaskContext.get()
        fn.open(ctx)
        try:
            for pdf in batches:
                yield fn.map(pdf, ctx)
        finally:
            fn.close(ctx)
    return df.mapInPandas(run, schema)


def async_map(df: DataFrame, call: Callable[[Any], Any], in_col: str, key_col: str,
              out_col: str = "result", out_type: str = "string", max_in_flight: int = 16,
              timeout_s: float = 20.0, fallback: Callable[[Any], Any] | None = None) -> DataFrame:
    """Call a slow per-row service with bounded concurrency; results in any order.

    Each task keeps at most ``max_in_flight`` calls running in a thread pool
    and yields results as they finish.  A call taking more than
    ``timeout_s`` fails the task, unless ``fallback`` gives a value for it.
    Returns ``key_col, out_col``.
    """
    key_type = dict(df.dtypes)[key_col]
    schema = f"{key_col} {key_type}, {out_col} {out_type}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pool = cf.ThreadPoolExecutor(max_workers=max_in_flight)
        try:
            for pdf in batches:
                yield _call_batch(pool, pdf)
        finally:
            # A call that timed out may still be running; do not wait for it.
            pool.shutdown(wait=False, cancel_futures=True)

    def _call_batch(pool: cf.ThreadPoolExecutor, pdf: pd.DataFrame) -> pd.DataFrame:
        keys, outs = [], []
        pending: dict[cf.Future, tuple[Any, Any, float]] = {}
        items = iter(zip(pdf[key_col].tolist(), pdf[in_col].tolist()))

        def submit_next() -> bool:
            try:
                k, v = next(items)
            except StopIteration:
                return False
            pending[pool.submit(call, v)] = (k, v, time.monotonic())
            return True

        for _ in range(max_in_flight):
            if not submit_next():
                break
        while pending:
            oldest = min(t for _, _, t in pending.values())
            wait_for = max(0.0, timeout_s - (time.monotonic() - oldest))
            done, _ = cf.wait(list(pending), timeout=wait_for, return_when=cf.FIRST_COMPLETED)
            if not done:
                expired = [f for f, (_, _, t) in pending.items() if time.monotonic() - t >= timeout_s]
                for f in expired:
                    k, v, _ = pending.pop(f)
                    if fallback is None:
                        raise TimeoutError(f"call for {k!r} took more than {timeout_s} s")
                    keys.append(k)
                    outs.append(fallback(v))
                    submit_next()
                continue
            for f in done:
                k, _, _ = pending.pop(f)
                keys.append(k)
                outs.append(f.result())
                submit_next()
        return pd.DataFrame({key_col: keys, out_col: outs})

    return df.mapInPandas(run, schema)


class Accumulator:
    """A mergeable custom aggregate: ``create``, ``add`` (a batch of values), ``merge``, ``result``.

    States must be picklable.  ``aggregate_with`` builds partial states per
    partition and key before the shuffle and merges them after it, so a hot
    key contributes one small state per partition rather than all its rows.
    """

    def create(self):
        raise NotImplementedError

    def add(self, state, values: pd.Series):
        raise NotImplementedError

    def merge(self, a, b):
        raise NotImplementedError

    def result(self, state):
        raise NotImplementedError


def aggregate_with(df: DataFrame, keys: list[str], value: str, acc: Accumulator,
                   result_type: str = "double") -> DataFrame:
    """Aggregate ``value`` per key with a custom ``Accumulator``: ``keys, result``."""
    import pickle

    key_types = dict(df.dtypes)
    partial_schema = ", ".join(f"{k} {key_types[k]}" for k in keys) + ", _state binary"

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        for pdf in batches:
            for k, g in pdf.groupby(keys, dropna=False, sort=False):
                k = k if isinstance(k, tuple) else (k,)
                states[k] = acc.add(states.get(k, acc.create()), g[value])
        rows = [(*k, pickle.dumps(s)) for k, s in states.items()]
        yield pd.DataFrame.from_records(rows, columns=[*keys, "_state"])

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        state = acc.create()
        for blob in pdf["_state"]:
            state = acc.merge(state, pickle.loads(blob))
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out["result"] = [acc.result(state)]
        return pd.DataFrame(out)

    staged = df.select(*keys, value).mapInPandas(partials, partial_schema)
    schema = ", ".join(f"{k} {key_types[k]}" for k in keys) + f", result {result_type}"
    return staged.groupBy(*keys).applyInPandas(finish, schema)


def window_process(df: DataFrame, keys: list[str], ts: str, size: str,
                   fn: Callable[[tuple, Any, Any, pd.DataFrame], pd.DataFrame], schema: str
                   ) -> DataFrame:
    """Run ``fn(key, window_start, window_end, rows)`` on all rows of each key and window.

    ``rows`` is the window's whole content as a pandas frame, so a window
    must fit in a task's memory; prefer built-in aggregates when they can
    say the same thing.
    """
    staged = df.withColumn("_w", F.window(ts, size)).select(
        "*", F.col("_w.start").alias("_ws"), F.col("_w.end").alias("_we")).drop("_w")

    def run(key, pdf: pd.DataFrame) -> pd.DataFrame:
        *k, ws, we = key
        return fn(tuple(k), ws, we, pdf.drop(columns=["_ws", "_we"]))

    return staged.groupBy(*keys, "_ws", "_we").applyInPandas(run, schema)
