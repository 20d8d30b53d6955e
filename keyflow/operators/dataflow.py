"""Dataflow shapes: unions, side outputs, two-input maps and feedback loops.

Two differently typed inputs are mapped each by its own function into one
schema and unioned by name; a side output is a named projection of the same
rows.  Nothing here shuffles.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Projection = Callable[[DataFrame], Sequence[Column | str]]


def union_all(*dfs: DataFrame) -> DataFrame:
    """All rows of all inputs, duplicates kept, matched by column name."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def co_map(a: DataFrame, b: DataFrame, fa: Projection, fb: Projection) -> DataFrame:
    """Map each input with its own projection into one output stream.

    ``fa(a)`` and ``fb(b)`` return column lists producing the same names and
    compatible types.
    """
    return a.select(*fa(a)).unionByName(b.select(*fb(b)))


def co_flat_map(a: DataFrame, b: DataFrame, fa: Callable[[DataFrame], Column],
                fb: Callable[[DataFrame], Column], keep_a: Sequence[Column | str] = (),
                keep_b: Sequence[Column | str] = ()) -> DataFrame:
    """Turn each row of either input into zero or more rows.

    ``fa``/``fb`` return an array of structs per row; each element becomes an
    output row, its fields spread into columns next to ``keep_a``/``keep_b``.
    """
    xa = a.select(*keep_a, F.explode(fa(a)).alias("_e")).select("*", "_e.*").drop("_e")
    xb = b.select(*keep_b, F.explode(fb(b)).alias("_e")).select("*", "_e.*").drop("_e")
    return xa.unionByName(xb)


def side_outputs(df: DataFrame, tags: dict[str, Column]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Forward ``df`` unchanged and emit one named side output per tag.

    Each side output keeps the input's columns plus the tag column.  To
    materialise several outputs from one pass, persist ``df`` first (or,
    on a stream, write them from ``foreachBatch``).
    """
    return df, {name: df.withColumn(name, expr) for name, expr in tags.items()}


def iterate_until(df: DataFrame, step: Callable[[DataFrame], DataFrame],
                  done: Callable[[DataFrame], Column], max_iterations: int = 100) -> DataFrame:
    """Feedback loop: apply ``step`` to rows until ``done`` holds, collecting the finished rows.

    Rows for which ``done`` is true after a step leave the loop; the rest go
    round again.  Each round is written to the shared checkpoint folder, so the
    next one reads it instead of repeating those before, also after an executor
    is lost.  Rows still looping after ``max_iterations`` raise an error.
    """
    finished: DataFrame | None = None
    for _ in range(max_iterations):
        stepped = step(df).checkpoint()
        leave = stepped.where(done(stepped))
        finished = leave if finished is None else finished.unionByName(leave)
        df = stepped.where(~done(stepped))
        if df.isEmpty():
            return finished
    raise RuntimeError(f"rows still looping after {max_iterations} iterations")
