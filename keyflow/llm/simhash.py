"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in a few bits are linked.

Two fingerprints within the allowed distance have a common neighbour halfway.
So every distinct fingerprint is sent to all variants within half the
distance, and fingerprints that meet at a variant are linked. Few can meet
there (65 for distance 2), however many copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.components import connected_components
from keyflow.llm.tables import numbered, stored, texts_by_row, without_rows

SEED = 42
_BLOCK = 1 << 15


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Majority of the bits of the XXH64 hashes of all word shingles, ASCII letters in lower case."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    spans = list(zip(starts, ends[shingle - 1:])) or [(0, len(joined) + 1)]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, len(spans), _BLOCK):
        hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in spans[k:k + _BLOCK]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row, doc_id, fingerprint`` (a signed long) per document; a text without words has fingerprint 0."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_buffer().to_pybytes(), shingle) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(values, pa.int64())],
                                             names=["row", "doc_id", "fingerprint"])

    rows = texts_by_row(docs, id_col, text_col)
    return rows.mapInArrow(compute, "row long, doc_id long, fingerprint long")


def _flips(bits: int) -> list[int]:
    """All 64-bit masks with at most ``bits`` bits set, as signed numbers."""
    masks = [sum(1 << b for b in chosen) for n in range(bits + 1) for chosen in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``max_bits`` bits of each other.

    At a variant, all are linked to the smallest fingerprint within the
    shorter half of the distance, not to each other. Every link is verified.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    masks = F.array(*(F.lit(m).cast("long") for m in _flips(far)))
    variants = distinct.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"),
        (F.bit_count("mask") <= near).alias("is_near"))
    hub = F.min(F.when(F.col("is_near"), F.col("fingerprint"))).over(Window.partitionBy("variant"))
    return (variants.select(F.col("fingerprint").alias("a"), hub.alias("b"))
            .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row, doc_id, fingerprint, component_id, keep_row`` per document.

    ``component_id`` is the smallest id that links lead to, and ``keep_row``
    the row that has it (the first of rows that repeat an id). A null id comes last.
    """
    rows = stored(fingerprints(docs, shingle, id_col, text_col), "simhash")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    distinct = stored(rows.groupBy("fingerprint").agg(first), "simhash")
    roots = connected_components(linked_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("lowest"))
    groups = rooted.join(lowest, "root").select("fingerprint", F.col("lowest.doc_id").alias("component_id"),
                                                F.col("lowest.row").alias("keep_row"))
    return rows.join(groups, "fingerprint").select("row", "doc_id", "fingerprint", "component_id", "keep_row")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each component, the one with the smallest id, with all its columns."""
    docs = numbered(docs)
    return without_rows(docs, near_duplicates(docs, shingle, max_bits, id_col, text_col).where("row != keep_row"))
