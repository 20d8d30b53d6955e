"""Cuckoo filters in shards: approximate key sets that support deletion.

A filter answers "certainly new" or "perhaps seen". It keeps 16 bits per key,
and a full filter is rebuilt at twice the size from the keys that are stored
beside it. ``perhaps_seen`` spreads the key space over shards, each with one
filter in one task that streams its keys.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 4
MAX_KICKS = 200


class CuckooFilter:
    """Set of 64-bit keys; ``keys`` are the stored keys that a rebuild reads."""

    def __init__(self, buckets: int = 1024, keys: bytes = b""):
        self.keys = array("q", keys)
        self.deleted: Counter[int] = Counter()
        while buckets * SLOTS * 0.9 < len(self.keys):
            buckets *= 2
        self._build(buckets)

    def _build(self, buckets: int) -> None:
        while True:
            self.mask = buckets - 1
            self.table = array("H", bytes(2 * SLOTS * buckets))
            left = self.deleted.copy()
            if all(self._place(key) for key in self.keys if not left.pop(key, 0)):
                return
            buckets *= 2

    def _where(self, key: int) -> tuple[int, int, int]:
        mark = (key >> 48 & 0xFFFF) or 1
        first = key & self.mask
        return mark, first, first ^ (mark * 0x5BD1E995 & self.mask)

    def __contains__(self, key: int) -> bool:
        mark, first, second = self._where(key)
        table = self.table
        return mark in table[first * SLOTS:first * SLOTS + SLOTS] or mark in table[second * SLOTS:second * SLOTS + SLOTS]

    def _place(self, key: int) -> bool:
        mark, first, second = self._where(key)
        table = self.table
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not table[slot]:
                    table[slot] = mark
                    return True
        bucket = second
        for kick in range(MAX_KICKS):
            slot = bucket * SLOTS + (kick + mark) % SLOTS
            table[slot], mark = mark, table[slot]
            bucket ^= mark * 0x5BD1E995 & self.mask
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not table[slot]:
                    table[slot] = mark
                    return True
        return False

    def add(self, key: int) -> None:
        self.keys.append(key)
        if not self._place(key):
            self._build(2 * (self.mask + 1))

    def discard(self, key: int) -> None:
        """Delete a key that was added; anything else may damage the filter."""
        mark, first, second = self._where(key)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.table[slot] == mark:
                    self.table[slot] = 0
                    self.deleted[key] = 1
                    return


def _screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by shard: first its stored keys, then keys to look up and add, or to delete."""
    schema = pa.schema([("shard", pa.int32()), ("key", pa.int64()), ("action", pa.string()), ("seen", pa.bool_())])
    shard, live = None, CuckooFilter()
    for batch in batches:
        seen = []
        for own, key, action in zip(*(batch.column(c).to_pylist() for c in ("shard", "key", "action"))):
            if own != shard:
                shard, live = own, CuckooFilter()
            known = key in live if action == "2 new" else None
            if action == "1 gone":
                live.discard(key)
            elif not known:
                live.add(key)
            seen.append(known)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("shard", "key", "action")), pa.array(seen, pa.bool_())], schema=schema)


def perhaps_seen(spark: SparkSession, new: DataFrame, n_keys: int, kept: DataFrame | None = None,
                 gone: DataFrame | None = None, keys_per_shard: int = 1 << 20) -> DataFrame:
    """The keys of ``new`` (column ``key``, long) that came before, in ``kept`` or earlier in ``new``.

    A key that repeats is always found. A few keys (about 1 in 8,000) that do
    not repeat are returned too, so the caller verifies. Keys of ``gone`` count as deleted from ``kept``. ``n_keys`` sets the
    number of shards, so one task's filter stays within ``keys_per_shard`` keys.
    """
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_keys // keys_per_shard))
    rows = new.select("key", F.lit("2 new").alias("action"))
    for other, action in ((kept, "0 kept"), (gone, "1 gone")):
        if other is not None:
            rows = rows.unionByName(other.select("key", F.lit(action).alias("action")))
    rows = (rows.select(F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard"), "key", "action")
            .repartition(shards, "shard").sortWithinPartitions("shard", "action"))
    screened = rows.mapInArrow(_screen, "shard int, key long, action string, seen boolean")
    return screened.where("seen").select("key").distinct()
