"""Removal of long passages that occurred before, to the byte, by prefix doubling.

Two positions are copies if the strings of ``length`` bytes that start there
are equal. Every such string has an anchor, its 24-byte gram with the lowest
hash, and equal strings have equal anchors. The starts that share an anchor are
one run. Three rounds rank runs by ever longer strings: the anchor, the anchor
and half of the rest on one side, the whole string. Each splits the runs that
the round before left open, down to single positions.

In each round Spark sorts the runs by rank, content and place, over all tasks.
Neighbours then tell which run is unique and leaves, which repeats an earlier
one in all its bytes and is settled, and which stays open. A sorted range may
end inside a group of copies, so no task holds a whole group.

Ranks are 64-bit hashes of the bytes they stand for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import stored, texts_by_row
from keyflow.llm.words import per_text, prefix_hash, rolling_order, slices, span_hash, text_bytes

LENGTH = 100
GRAM = 24
_LOW = np.uint64(0xFFFFFFFF)


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values, from the minima of windows that double in width."""
    n, covered = len(values) - width + 1, 1
    if n <= 0:
        return values[:0]
    while 2 * covered <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    return np.minimum(values[:n], values[width - covered:width - covered + n])


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text number, first and last start, anchor, anchor hash and content hash of every run; places count from the text's start."""
    prefix = prefix_hash(data)
    order = rolling_order(prefix, GRAM)
    # The low half holds the place, so of equal hashes the leftmost is the anchor.
    order = order & ~_LOW | np.arange(len(order), dtype=np.uint64)
    anchor = (window_minimum(order, length - GRAM + 1) & _LOW).astype(np.int64)
    sizes = np.diff(offsets)
    doc = np.repeat(np.arange(len(sizes)), sizes)[:len(anchor)]
    starts = np.flatnonzero(np.arange(length, length + len(anchor)) <= np.repeat(offsets[1:], sizes)[:len(anchor)])
    doc, anchor = doc[starts], anchor[starts]
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]))[:len(starts)])
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(new) else starts[new]
    doc, anchor = doc[new], anchor[new]
    begin = offsets[doc]
    return (doc, first - begin, last - begin, anchor - begin, span_hash(prefix, anchor, anchor + GRAM),
            span_hash(prefix, first, last + length))


def listed_runs(runs: pa.ListArray, *fields: str) -> list[np.ndarray]:
    """The row number and the named fields of all structs in a column of lists; null lists are empty."""
    counts = pc.list_value_length(runs).fill_null(0).to_numpy(zero_copy_only=False)
    structs = runs.flatten()
    return [np.repeat(np.arange(len(runs)), counts), *(structs.field(f).to_numpy(zero_copy_only=False) for f in fields)]


def _run_finder(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes=1 << 17):
                doc, first, last, anchor, gram, content = anchored_runs(*text_bytes(part.column("text")), length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram.view(np.int64)), pa.array(content.view(np.int64)), part.column("doc_id").take(pa.array(doc)),
                     part.column("row").take(pa.array(doc)), pa.array(first), pa.array(last), pa.array(anchor)],
                    names=["gram", "content", "doc_id", "row", "first", "last", "anchor"])
    return find


def _half_runs(length: int):
    """Cut each run where its strings reach half of the rest to the left of the anchor; add the bytes they cover."""
    half = (length - GRAM) // 2

    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part.column("text"))
                doc, first, last, anchor = listed_runs(part.column("runs"), "first", "last", "anchor")
                begin, middle = offsets[doc], anchor - half
                doc, begin, first, last, start = (np.concatenate(pair) for pair in (
                    (doc, doc), (begin, begin), (first, np.maximum(first, middle + 1)), (np.minimum(last, middle), last), (middle, anchor)))
                doc, begin, first, last, start = (values[first <= last] for values in (doc, begin, first, last, start))
                prefix, text = prefix_hash(data), data.tobytes()
                start, left, right = begin + start, begin + first, begin + last + length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(span_hash(prefix, start, start + GRAM + half).view(np.int64)), pa.array(span_hash(prefix, left, right).view(np.int64)),
                     part.column("doc_id").take(pa.array(doc)), part.column("row").take(pa.array(doc)), pa.array(first), pa.array(last),
                     pa.array([text[a:b] for a, b in zip(left.tolist(), right.tolist())], pa.binary())],
                    names=["gram", "content", "doc_id", "row", "first", "last", "covered"])
    return halve


def _positions(length: int):
    """Every start of the runs, as a run of its own that is ranked by its whole string."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("covered"))
            counts = np.diff(offsets) - length + 1
            run = np.repeat(np.arange(len(counts)), counts)
            step = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
            at, start = pa.array(batch.column("first").to_numpy()[run] + step), offsets[run] + step
            yield pa.RecordBatch.from_arrays(
                [pa.array(span_hash(prefix_hash(data), start, start + length).view(np.int64)), pa.array(np.zeros(len(run), np.int64)),
                 batch.column("doc_id").take(pa.array(run)), batch.column("row").take(pa.array(run)), at, at],
                names=["gram", "content", "doc_id", "row", "first", "last"])
    return expand


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From runs sorted by gram, content and place, drop the unique ones; ``gram`` becomes null where a run is settled.

    Settled runs repeat the run before them. Of each content, the first run
    stays open if its gram has other contents too, or if its gram may go on in
    the range before or after this one.
    """
    gram_before = content_before = held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        gram, content = (batch.column(c).to_numpy() for c in ("gram", "content"))
        same_gram = np.append(gram[0] == gram_before, gram[1:] == gram[:-1])
        settled = same_gram & np.append(content[0] == content_before, content[1:] == content[:-1])
        still_open = same_gram & ~settled
        group = np.cumsum(~same_gram)
        several = np.bincount(group, still_open) > 0
        still_open |= ~same_gram & several[group]
        if gram_before is None:
            still_open[0] = True
        if held is not None and several[0]:
            yield held
            held = None
        if group[-1]:
            latest = int(np.flatnonzero(~same_gram)[-1])
            held = None if still_open[latest] else batch.slice(latest, 1)
        gram_before, content_before = gram[-1], content[-1]
        batch = batch.set_column(0, "gram", pa.array(gram, mask=settled))
        yield batch.filter(pa.array(settled | still_open))
    if held is not None:
        yield held


def _compared(runs: DataFrame) -> DataFrame:
    order = ("gram", "content", F.col("doc_id").asc_nulls_last(), "row", "first")
    return runs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare_neighbours, runs.schema).drop("content")


def copied_starts(rows: DataFrame, length: int = LENGTH) -> DataFrame:
    """``row, first, last``: all starts whose string also starts earlier, for rows with ``row, doc_id, text``."""
    run = "gram long, content long, doc_id long, row long, first long, last long"
    runs = stored(_compared(rows.mapInArrow(_run_finder(length), f"{run}, anchor long")), "substring_dedup")
    unsettled = runs.where("gram is not null").groupBy("row").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("runs"))
    halves = _compared(rows.join(unsettled, "row").select("doc_id", "row", "text", "runs").mapInArrow(
        _half_runs(length), f"{run}, covered binary"))
    halves = stored(halves.withColumn("covered", F.expr("if(gram is null, null, covered)")), "substring_dedup")
    positions = stored(_compared(halves.where("gram is not null").mapInArrow(_positions(length), run)), "substring_dedup")

    # Positions are open only at the ends of sorted ranges, so these are two a task at most.
    in_order = Window.partitionBy("gram").orderBy(F.col("doc_id").asc_nulls_last(), "row", "first")
    at_ends = positions.where("gram is not null").withColumn("n", F.row_number().over(in_order)).where("n > 1")
    settled = [df.where("gram is null").select("row", "first", "last") for df in (runs, halves, positions)]
    return settled[0].union(settled[1]).union(settled[2]).union(at_ends.select("row", "first", "last"))


def drop_copied_passages(docs: DataFrame, length: int = LENGTH, finish=None, kept_type: str = "binary",
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` per document, texts taken as UTF-8 bytes.

    Each byte goes that a string of ``length`` bytes covers which also starts
    earlier: in a smaller id (null last), or before it in the same text. Rows
    that repeat an id count in their order. ``finish`` may turn the bytes
    that stay into another value of ``kept_type``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part.column("text"))
                doc, first, last = listed_runs(part.column("copied"), "first", "last")
                begin, n = offsets[doc], len(data) + 1
                gone = np.cumsum(np.bincount(begin + first, minlength=n) - np.bincount(begin + last + length, minlength=n))[:-1] > 0
                starts = gone & np.append(True, ~gone[:-1])[:len(gone)]
                heads = offsets[:-1][np.diff(offsets) > 0]
                starts[heads] = gone[heads]
                removed, rest = per_text(gone, offsets), data[~gone].tobytes()
                ends = np.cumsum(np.diff(offsets) - removed).tolist()
                kept = [rest[a:b] for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in (np.diff(offsets), removed, per_text(starts, offsets))),
                     pa.array([finish(k) for k in kept] if finish else kept)],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = stored(texts_by_row(docs, id_col, text_col), "substring_dedup")
    copied = copied_starts(rows, length).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("copied"))
    return (rows.join(copied, "row", "left").select("doc_id", "text", "copied")
            .mapInArrow(cut, f"doc_id long, n_bytes long, n_removed long, n_spans long, kept {kept_type}"))
