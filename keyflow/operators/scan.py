"""Ordered per-key scans that stay balanced when one key holds much of the data.

Most stateful stream logic (previous value, running count, running maximum,
latest rule in force) is a *scan*: a running aggregate over each key's rows in
order.  ``Window.partitionBy(key)`` computes it, but puts every row of a key
into one task, and one device may carry a third of the feed.

``keyed_scan`` splits such keys into ordered chunks:

1. Exact per-key row counts find the hot keys.  A hot key's rows are cut, in
   their order, into chunks of at most about ``rows_per_chunk`` rows; other keys
   stay one chunk.  The cuts are places between rows, not lengths of time, so
   bursts and wrong clocks don't make a chunk larger.  The list of cuts that is
   broadcast has no more entries than twice the number of rows divided by
   ``rows_per_chunk``.  With no hot key, the plan is a plain window.
2. The rows are hash-partitioned by ``(key, chunk)`` and the scan runs inside
   each chunk.
3. One summary row per ``(key, chunk)`` (last value, total, ...) is scanned
   per key in chunk order, giving what each chunk inherits from the earlier
   ones.  This table has one row per chunk, not per input row.
4. The inherited value is joined back on ``(key, chunk)`` and combined with
   the in-chunk result.

Offset-ordered feeds can instead pass a fixed ``chunk_size`` on a dense order
column (e.g. a source offset), which chunks every key without counting.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.clean import identical_rows_once

# A task may hold a chunk several times over: to drop copies, to sort it and to give each scan its column.
DEFAULT_ROWS_PER_CHUNK = 250_000
# Upper bound on the number of split keys; the list is broadcast to every task.
DEFAULT_MAX_HOT_KEYS = 100_000
# A chunk's cuts are found from about this many of its rows, taken at random; all rows are then dealt by them.
PLACES_PER_CHUNK = 128
# Rows look for their chunk among at most this many cuts at a time.
FAN_OUT = 64

_OPS = ("lag", "max", "min", "sum", "count", "last", "concat")


@dataclass(frozen=True)
class Scan:
    """One running aggregate.

    ``op`` is one of ``lag`` (value of the previous row), ``max``, ``min``,
    ``sum``, ``count`` (non-null values), ``last`` (latest non-null value) or
    ``concat`` (running concatenation of array values, in order).
    ``inclusive`` says whether the current row takes part (ignored by ``lag``).
    """

    name: str
    op: str
    expr: Column
    inclusive: bool = True

    def __post_init__(self):
        if self.op not in _OPS:
            raise ValueError(f"unknown scan op {self.op!r}; expected one of {_OPS}")


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _local(spec: Scan, w) -> Column:
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if spec.inclusive else -1)
    if spec.op == "lag":
        return F.lag(spec.expr).over(w)
    if spec.op == "max":
        return F.max(spec.expr).over(frame)
    if spec.op == "min":
        return F.min(spec.expr).over(frame)
    if spec.op == "sum":
        return F.sum(spec.expr).over(frame)
    if spec.op == "count":
        return F.count(spec.expr).over(frame)
    if spec.op == "concat":
        return F.flatten(F.collect_list(spec.expr).over(frame))
    return F.last(spec.expr, ignorenulls=True).over(frame)


def _summary(spec: Scan, order_key: Column) -> Column:
    if spec.op == "lag":
        return F.max_by(spec.expr, order_key)
    if spec.op == "max":
        return F.max(spec.expr)
    if spec.op == "min":
        return F.min(spec.expr)
    if spec.op == "sum":
        return F.sum(spec.expr)
    if spec.op == "count":
        return F.count(spec.expr)
    if spec.op == "concat":
        items = F.array_sort(F.collect_list(F.struct(order_key.alias("o"), spec.expr.alias("v"))))
        return F.flatten(F.transform(items, lambda x: x["v"]))
    return F.max_by(spec.expr, F.when(spec.expr.isNotNull(), order_key))


def _carry(spec: Scan, col: Column, w) -> Column:
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    if spec.op == "lag":
        return F.lag(col).over(w)
    if spec.op == "max":
        return F.max(col).over(before)
    if spec.op == "min":
        return F.min(col).over(before)
    if spec.op in ("sum", "count"):
        return F.sum(col).over(before)
    if spec.op == "concat":
        return F.flatten(F.collect_list(col).over(before))
    return F.last(col, ignorenulls=True).over(before)


def _combine(spec: Scan, local: Column, carry: Column, first_in_chunk: Column) -> Column:
    if spec.op == "lag":
        return F.when(first_in_chunk, carry).otherwise(local)
    if spec.op == "max":
        return F.greatest(local, carry)
    if spec.op == "min":
        return F.least(local, carry)
    if spec.op == "count":
        return (local + F.coalesce(carry, F.lit(0))).cast("long")
    if spec.op == "concat":
        return F.when(carry.isNull(), local).otherwise(F.concat(carry, local))
    if spec.op == "sum":
        return F.when(local.isNull() & carry.isNull(), F.lit(None)).otherwise(
            F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0)))
    return F.coalesce(local, carry)


@dataclass(frozen=True)
class Chunking:
    """How rows are cut into chunks; no ``levels`` if no key is hot.

    Scans chained over the same rows (same keys, same order) reuse one
    ``Chunking`` and the ``_chunk`` column kept by the first scan, so the
    key counts run once and later scans find the rows already partitioned.
    """

    levels: tuple[DataFrame, ...] = ()

    @classmethod
    def at(cls, hot: DataFrame, keys: Sequence[str]) -> Chunking:
        """Chunks that end at the sorted ``_chunk_cuts`` of each key.

        The cuts form a search tree: a level's row holds those at which a key's
        range of chunks, beginning with ``_chunk``, divides further.
        """
        found, levels, span = hot.collect(), [], 1
        schema = hot.select(*keys, F.lit(0).alias("_chunk"), "_chunk_cuts").schema
        while span <= max((len(r["_chunk_cuts"]) for r in found), default=0):
            rows = [(*(r[k] for k in keys), low, r["_chunk_cuts"][low + span - 1:low + span * FAN_OUT - 1:span])
                    for r in found for low in range(0, len(r["_chunk_cuts"]) + 1, span * FAN_OUT)]
            levels.append(hot.sparkSession.createDataFrame(rows, schema))
            span *= FAN_OUT
        return cls(tuple(levels))

    def deal(self, df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
        """Add ``_chunk``: how many of its key's cuts a row has reached."""
        out = df.withColumns({"_chunk_place": F.struct(*order), "_chunk": F.lit(0)})
        halves = F.array(*(F.lit(1 << bit) for bit in reversed(range(FAN_OUT.bit_length() - 1))))

        def search(found: Column, half: Column) -> Column:
            reached = (found + half <= F.size("_chunk_cuts")) & (F.get("_chunk_cuts", found + half - 1) <= F.col("_chunk_place"))
            return F.when(reached, found + half).otherwise(found)

        for level in reversed(range(len(self.levels))):
            step = F.when(F.col("_chunk_cuts").isNotNull(), F.aggregate(halves, F.lit(0), search)).otherwise(0)
            out = (out.join(F.broadcast(self.levels[level]), [*keys, "_chunk"], "left")
                   .withColumn("_chunk", F.col("_chunk") + step * FAN_OUT ** level).drop("_chunk_cuts"))
        return out.drop("_chunk_place")


def plan_chunks(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                max_hot_keys: int = DEFAULT_MAX_HOT_KEYS) -> Chunking:
    """Count rows per key, and cut those of keys with more than ``rows_per_chunk``.

    Only hot keys are read a second time, to find their cuts.  At most
    ``max_hot_keys`` of the heaviest are cut; others are still processed
    correctly, only without splitting.
    """
    keys, places = list(keys), F.struct(*_cols(order)).alias("_chunk_place")
    counts = df.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_chunk)
    hot = counts.orderBy(F.desc("_n")).limit(max_hot_keys).drop("_n")
    found = hot.collect()
    if not found:
        return Chunking()
    busy = df.sparkSession.createDataFrame(found, hot.schema)
    share = min(1.0, PLACES_PER_CHUNK / rows_per_chunk)
    step = max(1, int(share * rows_per_chunk / 2))
    rows = df.join(F.broadcast(busy), keys).select(*keys, places)
    cuts = ((rows if share == 1 else rows.sample(share, 0)).groupBy(*keys).agg(F.array_sort(F.collect_list("_chunk_place")).alias("_all"))
            .select(*keys, F.array_distinct(F.filter("_all", lambda _, i: (i > 0) & (i % step == 0))).alias("_chunk_cuts")))
    return Chunking.at(cuts, keys)


def keyed_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
               scans: Sequence[Scan], *, chunk_size: int | None = None,
               rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
               max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
               dedup: bool = False,
               chunking: Chunking | None = None, keep_chunk: bool = False,
               reverse_chunks: bool = False) -> DataFrame:
    """Add one column per ``Scan``, computed over each key's rows in ``order``.

    ``order`` must be ascending and total (ties broken by an id).  With
    ``dedup``, rows identical to another row are dropped inside the same
    shuffle that partitions the scan (copies share key and place, so they
    meet in one partition).

    To chain scans over the same rows, pass the ``Chunking`` from
    ``plan_chunks`` to each and ``keep_chunk=True`` to all but the last; a
    scan in the opposite direction (negated order columns) over a kept
    ``_chunk`` sets ``reverse_chunks=True``.
    """
    keys = list(keys)
    order_cols = _cols(order)
    has_chunk = "_chunk" in df.columns

    if chunk_size is not None:
        chunked = df if has_chunk else df.withColumn(
            "_chunk", F.floor(order_cols[0] / F.lit(chunk_size)).cast("long"))
    else:
        if chunking is None:
            chunking = plan_chunks(df, keys, order_cols, rows_per_chunk, max_hot_keys)
        if not chunking.levels:
            part = df
            if dedup:
                part = identical_rows_once(part.repartition(*keys))
            w = Window.partitionBy(*keys).orderBy(*order_cols)
            return part.select("*", *[_local(s, w).alias(s.name) for s in scans])
        chunked = df if has_chunk else chunking.deal(df, keys, order_cols)

    part_keys = keys + ["_chunk"]
    part = chunked
    if dedup:
        part = identical_rows_once(part.repartition(*part_keys))

    w = Window.partitionBy(*part_keys).orderBy(*order_cols)
    local = part.select("*", F.row_number().over(w).alias("_rn"),
                        *[_local(s, w).alias(f"_l_{s.name}") for s in scans])

    order_key = F.struct(*order_cols)
    summary = local.groupBy(*part_keys).agg(
        *[_summary(s, order_key).alias(f"_s_{s.name}") for s in scans])
    wc = Window.partitionBy(*keys).orderBy(-F.col("_chunk") if reverse_chunks else F.col("_chunk"))
    carry = summary.select(*part_keys, *[_carry(s, F.col(f"_s_{s.name}"), wc).alias(f"_c_{s.name}")
                                         for s in scans])

    joined = local.join(carry, part_keys, "left")
    first = F.col("_rn") == 1
    kept = [c for c in df.columns if c != "_chunk"] + (["_chunk"] if keep_chunk else [])
    return joined.select(
        *[F.col(c) for c in kept],
        *[_combine(s, F.col(f"_l_{s.name}"), F.col(f"_c_{s.name}"), first).alias(s.name)
          for s in scans])
