"""Sharding of a corpus into contiguous runs of about equal bytes, equal texts together.

Texts are ordered by a hash, so equal texts are neighbours. That order is cut
into a fixed number of atomic groups, and their sizes, a short list of bounded
length, decide the cuts. The largest shard is as small as any contiguous
partition of these groups allows: the capacity is found by binary search, and
a greedy pass checks whether a capacity needs more shards than there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import id_and_text, stored

#: Atomic groups, and the cells in which one group's rows are numbered (a group of
#: copies may hold a third of all rows). Their product bounds what the driver receives.
GROUPS = 1 << 14
CELLS = 1 << 6


def greedy_cuts(ends: np.ndarray, capacity: int, shards: int) -> np.ndarray | None:
    """First group of each shard when every shard takes all it can; None if groups are left over.

    ``ends`` are the running totals of the group sizes.
    """
    cuts, taken, first = [], 0, 0
    for _ in range(shards):
        cuts.append(first)
        first = int(np.searchsorted(ends, taken + capacity, "right"))
        if first >= len(ends):
            return np.array(cuts + [len(ends)] * (shards - len(cuts)))
        taken = int(ends[first - 1]) if first else 0
    return None


def minimax_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """First group of each shard, for the smallest possible largest shard."""
    ends = np.cumsum(sizes, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    low, high = max(-(-total // shards), int(max(sizes, default=0))), total
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ends, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return greedy_cuts(ends, low, shards) if len(ends) else np.zeros(shards, np.int64)


def assign_shards(docs: DataFrame, shards: int = 24, overhead: int = 8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the UTF-8 length plus ``overhead``; a null text has length 0.
    ``slot`` numbers the rows of a shard from 0 without gaps. Equal texts share
    a shard, so a single text with more than its share of all bytes makes its shard larger.
    Repeated rows are all kept. With fewer groups than shards the last shards are empty.
    """
    spark = docs.sparkSession
    group = F.shiftrightunsigned(F.xxhash64("text"), 64 - GROUPS.bit_length() + 1)
    rows = stored(id_and_text(docs, id_col, text_col).select(
        "doc_id", (F.octet_length("text") + F.lit(overhead)).cast("long").alias("size"), F.crc32("text").alias("text_crc32"),
        (group * CELLS + F.pmod(F.xxhash64("doc_id", "text"), F.lit(CELLS))).cast("int").alias("cell")), "sharding")
    cells = rows.groupBy("cell").agg(F.sum("size").alias("size"), F.count("*").alias("n")).toArrow()
    sizes, counts = np.zeros(GROUPS * CELLS, np.int64), np.zeros(GROUPS * CELLS, np.int64)
    sizes[cells["cell"]], counts[cells["cell"]] = cells["size"], cells["n"]
    cuts = minimax_cuts(sizes.reshape(GROUPS, CELLS).sum(axis=1), shards) * CELLS

    before = np.concatenate([[0], np.cumsum(counts)])
    used = np.flatnonzero(counts)
    shard = np.searchsorted(cuts, used, "right") - 1
    places = spark.createDataFrame(
        pa.table({"cell": used.astype(np.int32), "shard": shard.astype(np.int32), "first_slot": before[used] - before[cuts[shard]]}))
    place = F.row_number().over(Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size")) - 1
    return (rows.withColumn("place", place).join(places, "cell")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot")))
