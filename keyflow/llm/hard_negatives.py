"""Hard negatives: for an anchor and a row like it, the rows that score nearly as high but mean something else.

A row's score is its inner product with the anchor. Components are first rounded
down to multiples of ``1 / scale``, so that scores are exact whole numbers and
the same on every machine. Each anchor's best rows of its own label are its
positives. Each positive has a window of scores, and the best rows of other
labels inside it are its negatives.

All rows are scored against all anchors, in tiles. A tile passes on only rows that
can be among the first of some window. Pairs are then shuffled by anchor and sorted
by descending score within each partition. One pass over them opens a window at
each positive and fills it with the negatives that follow; no anchor's pairs are
ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import stored

#: Rows and anchors of a tile at most, on average, and scores held at a time.
TILE_ROWS, TILE_ANCHORS, SCORES = 1 << 16, 1 << 16, 1 << 22
_LIMIT = (1 << 63) - 1
_PAIR = pa.schema([("anchor_id", pa.int64()), ("fall", pa.int64()), ("negative", pa.bool_()), ("vec_id", pa.int64())])
_PAIR_DDL = "anchor_id long, fall long, negative boolean, vec_id long"
_MINED = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("rank", pa.int32()), ("negative_id", pa.int64()),
                    ("positive_score", pa.int64()), ("negative_score", pa.int64())])
_MINED_DDL = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _matrix(column: pa.ChunkedArray, scale: int, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones filled up with zeros."""
    lengths = pc.list_value_length(column).to_numpy()
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(scale * pc.list_flatten(column).to_numpy().astype(np.float64))
    return out


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` and ``b`` (whole numbers) without rounding; beyond a long, its limit."""
    size = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if size < 1 << 53:
        kind = np.float32 if size < 1 << 24 else np.float64
        return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, -_LIMIT, _LIMIT).astype(np.int64)


def _best(scores: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` rows with the highest scores; of equal ones the first."""
    if len(rows) > n:
        rows = rows[scores[rows] >= np.partition(scores[rows], len(rows) - n)[len(rows) - n]]
    return rows[np.argsort(-scores[rows], kind="stable")[:n]]


def _score_tile(rows: pa.Table, anchors: pa.Table, scale: int, pick) -> pa.Table:
    """The pairs that ``pick(scores, ids, labels, anchor)`` chooses for each anchor of a tile."""
    if not rows.num_rows or not anchors.num_rows:
        return _PAIR.empty_table()
    rows = rows.sort_by("vec_id")
    width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (rows, anchors))
    ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], scale, width)
    own = _matrix(anchors["vector"], scale, width)
    listed = anchors.drop_columns("vector").to_pylist()
    out, step = [], max(1, SCORES // len(ids))
    for at in range(0, len(listed), step):
        for anchor, scores in zip(listed[at:at + step], exact_scores(own[at:at + step], vectors)):
            chosen, negative = pick(scores, ids, labels, anchor)
            if len(chosen):
                out.append(pa.Table.from_arrays([pa.array(np.full(len(chosen), anchor["vec_id"])), pa.array(-scores[chosen]),
                                                 pa.array(np.full(len(chosen), negative)), pa.array(ids[chosen])], schema=_PAIR))
    return pa.concat_tables(out) if out else _PAIR.empty_table()


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: int = 256, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The hard negatives of each anchor and positive: ``anchor_id, positive_id, rank, negative_id`` and both scores.

    ``is_anchor`` tells anchors by the columns of ``vectors``. A negative's score
    must lie in ``window``, in per cent of the positive's, ends included; so a
    positive below zero has none. Equal scores are ranked by the smaller id.
    Rows take no part if their id, label or vector is null, or any component is
    null, NaN or infinite. Shorter vectors count as filled up with zeros. Of rows
    that share an id only one counts, that with the smallest label and vector.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float(2 ** 1000)))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    one = F.min(F.struct(F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"), is_anchor.alias("is_anchor")))
    rows = stored(rows.groupBy(F.col(id_col).cast("long").alias("vec_id")).agg(one.alias("v")).select("vec_id", "v.*"), "vectors")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    tiles = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // TILE_ROWS))
    blocks = max(1, -(-n_anchors // TILE_ANCHORS))

    def spread(column: str, n: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    tiled = (rows.toDF(*rows.columns)  # columns of their own, as anchors come from the same rows
             .select("vec_id", "label", "vector", spread("vec_id", tiles).alias("tile"), every(blocks).alias("block"))
             .groupBy("tile", "block"))
    anchors = rows.where("is_anchor").select("vec_id", "label", "vector", spread("vec_id", blocks).alias("block"))

    def score(chosen: DataFrame, pick) -> DataFrame:
        copies = chosen.select("*", every(tiles).alias("tile")).groupBy("tile", "block")
        return tiled.cogroup(copies).applyInArrow(lambda left, right: _score_tile(left, right, scale, pick), _PAIR_DDL)

    def positives(scores, ids, labels, anchor):
        alike = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        return _best(scores, alike, n_positives), False

    def negatives(scores, ids, labels, anchor):
        other, found = labels != anchor["label"], [np.zeros(0, np.int64)]
        for fall in anchor["falls"]:
            low, high = (-(window[0] * fall // 100), window[1] * -fall // 100)
            found.append(_best(scores, np.flatnonzero(other & (scores >= low) & (scores <= high)), n_negatives))
        return np.unique(np.concatenate(found)), True

    first = F.row_number().over(Window.partitionBy("anchor_id").orderBy("fall", "vec_id"))
    best = stored(score(anchors, positives).withColumn("place", first).where(F.col("place") <= n_positives).drop("place"), "positives")
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("fall").alias("falls"))
    pairs = best.unionByName(score(anchors.join(windows, "vec_id"), negatives))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, open_windows = None, []
        for batch in batches:
            mined = []
            for anchor, fall, negative, vec in zip(*(batch.column(c).to_pylist() for c in _PAIR.names)):
                if anchor != current:
                    current, open_windows = anchor, []
                if not negative:
                    open_windows.append([vec, -fall, 0])
                    continue
                for place in open_windows:
                    positive, top, n = place
                    if n < n_negatives and window[0] * top <= 100 * -fall <= window[1] * top:
                        place[2] = n + 1
                        mined.append((anchor, positive, n + 1, vec, top, -fall))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*mined) if mined else [[]] * 6, _MINED.types)], schema=_MINED)

    # A positive comes before the negatives of its own score.
    ordered = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", "fall", "negative", "vec_id")
    return ordered.mapInArrow(fill, _MINED_DDL)
