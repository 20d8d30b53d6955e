"""Incremental, reversible removal of lines that many documents share.

A reference table says exactly which documents hold which long lines. It is
the state of the index: documents are inserted and deleted by adding and
removing their references, so every decision can be taken back. Sharded cuckoo
filters stand before it. They clear the lines that no other document has
shown, which are most, so only the rest is counted.

A line's key is the line without white space at both ends and with ASCII
letters in lower case. Keys of at least ``min_chars`` code points in at least
``min_docs`` documents lose all their lines except in the document with the
largest id. Rows that repeat an id count as one document, and a null id as the smallest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.cuckoo import perhaps_seen
from keyflow.llm.tables import id_and_text, stored

MIN_CHARS = 40
MIN_DOCS = 5


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A 128-bit digest of the line's key; None if the key is too short."""
    line = line.strip().lower()
    if len(line) < min_chars or not line.isascii() and len(line.decode()) < min_chars:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


def line_references(docs: DataFrame, min_chars: int = MIN_CHARS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, line, key, repeated``: the long lines of each document, once each.

    ``key`` is the first half of the digest ``line``, and ``repeated`` marks
    keys that the same task has met before.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            ids, lines, keys, repeated = [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                own = {line_key(line, min_chars) for line in text.as_buffer().to_pybytes().split(b"\n")}
                for line in own - {None}:
                    key = int.from_bytes(line[:8], "little", signed=True)
                    ids.append(doc_id)
                    lines.append(line)
                    keys.append(key)
                    repeated.append(key in sent)
                    sent.add(key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lines, pa.binary()), pa.array(keys, pa.int64()), pa.array(repeated, pa.bool_())],
                names=["doc_id", "line", "key", "repeated"])

    return id_and_text(docs, id_col, text_col).mapInArrow(extract, "doc_id long, line binary, key long, repeated boolean")


class LineIndex:
    """The references of all live documents, in tables under ``spark.checkpoint.dir``."""

    def __init__(self, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS):
        self.min_chars, self.min_docs = min_chars, min_docs
        self.references: DataFrame | None = None
        self.perhaps_shared: DataFrame | None = None

    def insert(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        new = stored(line_references(docs, self.min_chars, id_col, text_col), "line_dedup")
        known = self.references.select("key").distinct() if self.references is not None else None
        met = (perhaps_seen(docs.sparkSession, new.where("not repeated"), new.count(), known)
               .union(new.where("repeated").select("key")))
        if self.references is not None:
            met, new = met.union(self.perhaps_shared), stored(self.references.union(new), "line_dedup")
        self.perhaps_shared, self.references = stored(met.distinct(), "line_dedup"), new

    def delete(self, doc_ids: DataFrame) -> None:
        """Forget documents (column ``doc_id``); lines they shared come back where too few are left."""
        gone = doc_ids.select(F.col("doc_id").alias("gone")).distinct()
        kept = self.references.join(gone, F.col("doc_id").eqNullSafe(F.col("gone")), "left_anti")
        self.references = stored(kept, "line_dedup")

    def dropped_lines(self) -> DataFrame:
        """``doc_id, lines``: the digests of the lines that each document loses, by exact counts."""
        shared = self.references.join(self.perhaps_shared, "key", "left_semi").select("line", "doc_id").distinct()
        counts = (shared.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
                  .where(F.col("n_docs") >= self.min_docs).select("line", "keeper"))
        losing = shared.join(counts, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        return losing.groupBy("doc_id").agg(F.collect_list("line").alias("lines"))

    def clean(self, docs: DataFrame, finish=None, kept_type: str = "string",
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``doc_id, n_lines, n_dropped, kept`` per document: the lines that stay, joined by line breaks.

        ``finish`` may turn the kept text (UTF-8 bytes) into another value of ``kept_type``.
        A null or empty text is one empty line.
        """
        min_chars = self.min_chars

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, dropped, kept = [], [], []
                for text, gone in zip(batch.column("text"), batch.column("lines").to_pylist()):
                    lines = all_lines = text.as_buffer().to_pybytes().split(b"\n")
                    if gone:
                        gone = set(gone)
                        lines = [line for line in all_lines if line_key(line, min_chars) not in gone]
                    counts.append(len(all_lines))
                    dropped.append(len(all_lines) - len(lines))
                    text = b"\n".join(lines)
                    kept.append(finish(text) if finish else text.decode())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()),
                                                  pa.array(kept)], names=["doc_id", "n_lines", "n_dropped", "kept"])

        lost = self.dropped_lines().withColumnRenamed("doc_id", "loser")
        rows = id_and_text(docs, id_col, text_col)
        return (rows.join(lost, F.col("doc_id").eqNullSafe(F.col("loser")), "left").select("doc_id", "text", "lines")
                .mapInArrow(cut, f"doc_id long, n_lines long, n_dropped long, kept {kept_type}"))
