"""Quality rules: does a text read like the trusted texts, or like the rest of the crawl?

Words and word pairs are hashed into a fixed number of buckets. Two
multinomials are counted over them: one over the trusted documents, one over
the whole corpus. A document's score is the mean log-likelihood ratio of its
n-grams, and every document at or above one fixed threshold is kept. Plain
rules (too few words, too much repetition) reject a document before that.

A few insults hardly move the mean of a long text. So words that labelled toxic
documents use far more often than trusted ones are evidence of their own, which
adds up over a document's distinct words whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import numbered, stored, texts_by_row, without_rows
from keyflow.llm.words import lower_ascii, mix, per_text, prefix_hash, slices, span_hash, text_bytes, word_spans

BUCKETS = 1 << 16
#: Mean log-likelihood ratio per n-gram below which a document reads unlike the trusted texts.
THRESHOLD = -0.2
#: At most this many labelled documents, taken in the order of a hash, make the trusted set.
MAX_TRUSTED = 200_000
#: Sum of the log-odds of a document's toxic words from which it counts as toxic.
TOXIC = 6.0
#: A toxic word is in at least this many toxic documents, and its log-odds exceed ``MIN_ODDS``.
MIN_TOXIC_DOCUMENTS = 5
MIN_ODDS = 2.0

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_WINDOW = 5
_NEXT = np.uint64(0x9E3779B97F4A7C15)

SCORE_SCHEMA = ("row long, doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                "n_repeat_words long, score double, toxicity double")


def _ngrams(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every word and every pair of neighbouring words."""
    pair = doc[1:] == doc[:-1]
    pairs = mix(hashes[:-1] * _NEXT + hashes[1:])[pair]
    return (np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([doc, doc[1:][pair]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    corpus, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for part in slices(batch):
            data, offsets = text_bytes(part.column("text"))
            starts, ends, doc = word_spans(data, offsets)
            if len(starts):
                buckets, doc = _ngrams(span_hash(prefix_hash(data), starts, ends), doc)
                corpus += np.bincount(buckets, minlength=BUCKETS)
                good = part.column("trusted").to_numpy(zero_copy_only=False)[doc]
                trusted += np.bincount(buckets[good], minlength=BUCKETS)
    used = np.flatnonzero(corpus)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(corpus[used]), pa.array(trusted[used])],
                                     names=["bucket", "corpus", "trusted"])


def ngram_weights(docs: DataFrame, trusted_ids: DataFrame, max_trusted: int = MAX_TRUSTED) -> np.ndarray:
    """Log-likelihood ratio of each n-gram bucket, trusted against corpus, from whole texts.

    ``trusted_ids`` has a column ``doc_id``. Without a trusted text all weights are 0.
    """
    trusted = (trusted_ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
               .withColumn("found", F.lit(True)))
    flagged = docs.join(F.broadcast(trusted), "doc_id", "left").select("text", F.col("found").isNotNull().alias("trusted"))
    counts = (flagged.mapInArrow(_count, "bucket long, corpus long, trusted long").groupBy("bucket")
              .agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).toArrow())
    corpus, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    corpus[counts["bucket"]], good[counts["bucket"]] = counts["corpus"], counts["trusted"]
    if not good.any():
        return np.zeros(BUCKETS)
    # The corpus share smooths the trusted counts, so a bucket they rarely show is pulled towards 0.
    share = (corpus + 1) / (corpus.sum() + BUCKETS)
    weight = min(good.sum(), BUCKETS)
    return np.log((good + weight * 0.1 * share) / (good.sum() + weight * 0.1) / share)


def _first_in_text(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """One place of each key in each text."""
    return np.unique(mix(keys + doc.astype(np.uint64) * _NEXT), return_index=True)[1]


def _distinct_per_text(keys: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(doc[_first_in_text(keys, doc)], minlength=n)


def _lower_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of each text's distinct words, whatever their case."""
    hashes = span_hash(prefix_hash(lower_ascii(data)), starts, ends)
    once = _first_in_text(hashes, doc)
    return hashes[once], doc[once]


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            data, offsets = text_bytes(part.column("text"))
            hashes, doc = _lower_words(data, *word_spans(data, offsets))
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)
            keys, place = np.unique(hashes, return_inverse=True)
            # The row without a key counts the documents themselves.
            columns = [pa.array([*keys.view(np.int64).tolist(), None], pa.int64())]
            for group in (toxic, ~toxic):
                found = np.bincount(place, group[doc], minlength=len(keys))
                columns.append(pa.array(np.append(found, group.sum()).astype(np.int64)))
            yield pa.RecordBatch.from_arrays(columns, names=["key", "toxic", "trusted"])


def toxic_words(docs: DataFrame, trusted_ids: DataFrame, toxic_ids: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, in order, of words that mark toxic documents, and their log-odds against trusted ones."""
    groups = [ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRUSTED)
              .withColumn("toxic", F.lit(toxic)) for ids, toxic in ((trusted_ids, False), (toxic_ids, True))]
    labelled = groups[0].union(groups[1]).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = stored(docs.join(F.broadcast(labelled), "doc_id").select("text", "toxic")
                    .mapInArrow(_count_documents, "key long, toxic long, trusted long").groupBy("key")
                    .agg(F.sum("toxic").alias("toxic"), F.sum("trusted").alias("trusted")), "toxic-words")
    # The row without a key holds the numbers of documents.
    totals = counts.where("key is null").first()
    if totals is None:
        return np.zeros(0, np.uint64), np.zeros(0)
    toxic, trusted = ((F.col(c) + 0.5) / (totals[c] + 1) for c in ("toxic", "trusted"))
    marking = (counts.where(F.col("key").isNotNull() & (F.col("toxic") >= MIN_TOXIC_DOCUMENTS))
               .select("key", F.log(toxic / trusted).alias("odds")).where(F.col("odds") > MIN_ODDS).toArrow())
    keys, odds = marking["key"].to_numpy().view(np.uint64), marking["odds"].to_numpy()
    order = np.argsort(keys)
    return keys[order], odds[order]


def _scorer(weights: np.ndarray, toxic: tuple[np.ndarray, np.ndarray]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield _features(part, weights, toxic)
    return score


def _features(part: pa.RecordBatch, weights: np.ndarray, toxic: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    n = part.num_rows
    data, offsets = text_bytes(part.column("text"))
    starts, ends, doc = word_spans(data, offsets)
    prefix = prefix_hash(data)
    hashes = span_hash(prefix, starts, ends)
    n_words = np.bincount(doc, minlength=n)

    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] = 1
    np.subtract.at(inside, ends, 1)
    word_chars = per_text((np.cumsum(inside[:-1], dtype=np.int8) > 0) & ((data & 0xC0) != 0x80), offsets)

    breaks = data == 10
    line_starts = np.union1d(np.flatnonzero(breaks) + 1, offsets[:-1])
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - (breaks[line_ends - 1] if len(line_ends) else 0)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_doc = np.searchsorted(offsets, line_starts, "right") - 1
    n_lines = np.bincount(line_doc, minlength=n)
    n_dup_lines = n_lines - _distinct_per_text(span_hash(prefix, line_starts, line_ends), line_doc, n)

    repeated = np.zeros(len(hashes) + 1, np.int64)
    last = len(hashes) - _WINDOW + 1
    if last > 0:
        window = np.zeros(last, np.uint64)
        for k in range(_WINDOW):
            window = mix(window * _NEXT + hashes[k:k + last])
        whole = np.flatnonzero(doc[:last] == doc[_WINDOW - 1:])
        _, group, size = np.unique(mix(window[whole] + doc[whole].astype(np.uint64) * _NEXT), return_inverse=True, return_counts=True)
        again = whole[size[group] > 1]
        np.add.at(repeated, again, 1)
        np.add.at(repeated, again + _WINDOW, -1)
    n_repeat_words = np.bincount(doc, np.cumsum(repeated[:-1]) > 0, minlength=n)

    buckets, gram_doc = _ngrams(hashes, doc)
    n_grams = np.bincount(gram_doc, minlength=n)
    score = np.bincount(gram_doc, weights[buckets], minlength=n) / np.maximum(n_grams, 1)
    toxicity = np.zeros(n)
    if len(toxic[0]):
        found, found_doc = _lower_words(data, starts, ends, doc)
        places = np.minimum(np.searchsorted(toxic[0], found), len(toxic[0]) - 1)
        toxicity = np.bincount(found_doc, np.where(toxic[0][places] == found, toxic[1][places], 0), minlength=n)
    counts = (n_words, word_chars, per_text(_SYMBOLS[data], offsets), n_dup_lines, n_repeat_words)
    return pa.RecordBatch.from_arrays(
        [part.column("row"), part.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in counts), pa.array(score), pa.array(toxicity)],
        names=["row", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score", "toxicity"])


def judge(docs: DataFrame, trusted_ids: DataFrame, threshold: float = THRESHOLD, min_words: int = 10,
          max_repeat_percent: int = 20, id_col: str = "doc_id", text_col: str = "text",
          toxic_ids: DataFrame | None = None) -> DataFrame:
    """One row per document: its counts, score, ``toxicity``, ``base_failed`` and ``kept``.

    ``toxic_ids`` has a column ``doc_id``; without it no document counts as toxic.
    A null or empty text has no words and fails. Repeated rows are judged alike.
    """
    rows = texts_by_row(docs, id_col, text_col)
    toxic = (np.zeros(0, np.uint64), np.zeros(0)) if toxic_ids is None else toxic_words(rows, trusted_ids, toxic_ids)
    scored = rows.mapInArrow(_scorer(ngram_weights(rows, trusted_ids), toxic), SCORE_SCHEMA)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= threshold) & (F.col("toxicity") < TOXIC))


def keep_good(docs: DataFrame, trusted_ids: DataFrame, threshold: float = THRESHOLD,
              toxic_ids: DataFrame | None = None) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""
    docs = numbered(docs)
    return without_rows(docs, judge(docs, trusted_ids, threshold, toxic_ids=toxic_ids).where("not kept"))
