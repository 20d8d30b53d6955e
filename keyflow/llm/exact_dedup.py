"""Exact de-duplication: texts that agree in everything but white space are one text.

An index of live digests is kept in shards, each behind a cuckoo filter. The
filter clears digests that are certainly new, which are most. Only digests it
has perhaps seen are compared with the stored content and grouped.

Texts are compared by the SHA-256 digest of what is left when white space is
deleted. A null text counts as empty, and all empty texts are one group. Of
each group the longest original text stays, then the smallest id (null last).
Rows that repeat an id and text count as rows of the group, and one of them stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.cuckoo import perhaps_seen
from keyflow.llm.tables import numbered, stored, texts_by_row, without_rows

DIGEST_SCHEMA = "row long, doc_id long, n_chars long, digest binary, key long, repeated boolean"
_WHITE = b" \t\n\x0b\x0c\r"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sent: set[int] = set()
    for batch in batches:
        digests, keys, repeated = [], [], []
        for text in batch.column("text"):
            digest = hashlib.sha256(text.as_buffer().to_pybytes().translate(None, _WHITE)).digest()
            key = int.from_bytes(digest[:8], "little", signed=True)
            digests.append(digest)
            keys.append(key)
            repeated.append(key in sent)
            sent.add(key)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), pc.utf8_length(batch.column("text")).cast(pa.int64()),
             pa.array(digests, pa.binary()), pa.array(keys, pa.int64()), pa.array(repeated, pa.bool_())],
            names=["row", "doc_id", "n_chars", "digest", "key", "repeated"])


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its digest, the digest's first 64 bits as ``key``, and its place in ``docs``.

    ``repeated`` marks keys that the same task has met before, so a text with
    very many copies sends one row per task to its filter.
    """
    rows = texts_by_row(docs, id_col, text_col)
    return rows.mapInArrow(_digest, DIGEST_SCHEMA)


def assign_copies(new: DataFrame, index: DataFrame | None = None, gone: DataFrame | None = None) -> DataFrame:
    """The group of each row of ``new`` (rows of ``digests``, stored).

    ``index`` holds the rows of earlier batches, and ``gone`` those of them
    that have been deleted since. Returns ``new`` with ``keep_id``,
    ``keep_row``, ``keep_new`` (the row that stays is in ``new``) and ``group_size``, over all live rows.
    """
    live = new.withColumn("is_new", F.lit(True))
    if index is not None:
        old = index if gone is None else index.join(gone.select("row", "digest"), ["row", "digest"], "left_anti")
        live = live.unionByName(old.withColumn("is_new", F.lit(False)))
    kept = None if index is None else index.select("key").distinct()
    dead = None
    if index is not None and gone is not None:
        dead = gone.select("key").distinct().join(old.select("key"), "key", "left_anti")
    hits = perhaps_seen(new.sparkSession, new.where("not repeated"), new.count(), kept, dead)
    hits = hits.union(new.where("repeated").select("key")).distinct()
    order = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "is_new", "row")
    groups = (live.join(hits, "key", "left_semi").groupBy("digest")
              .agg(F.count("*").alias("group_size"), F.min(order).alias("best"))
              .select("digest", "group_size", "best", F.lit(True).alias("found")))
    # Written first, so that the join below can split a digest with very many rows.
    groups = stored(groups, "exact_dedup")
    alone = F.col("found").isNull()
    return new.join(groups, "digest", "left").select(
        *(new[c] for c in new.columns),
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.when(alone, F.col("row")).otherwise(F.col("best.row")).alias("keep_row"),
        F.when(alone, F.lit(True)).otherwise(F.col("best.is_new")).alias("keep_new"),
        F.when(alone, F.lit(1)).otherwise(F.col("group_size")).cast("long").alias("group_size"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its group's size, the document that stays, and whether this is it."""
    return (assign_copies(stored(digests(docs, id_col, text_col), "exact_dedup"))
            .withColumn("kept", F.col("row") == F.col("keep_row")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    docs = numbered(docs)
    return without_rows(docs, copy_groups(docs, id_col, text_col).where("not kept"))
