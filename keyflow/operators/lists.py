"""Folds over word lists: running concatenation per key, and one list per key.

Order is explicit (arrival time, then list id).  Running concatenation is a
``keyed_scan`` with the ``concat`` op, so a prolific author's history is
built chunk by chunk.  The one-list-per-key fold first concatenates each
hour's lists, then the hours, so sorting never holds a whole key at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scan import DEFAULT_ROWS_PER_CHUNK, Scan, keyed_scan

HOUR_US = 3_600_000_000


def rolling_concat(lists: DataFrame, key: str = "author_id", rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
                   ) -> DataFrame:
    """After each list, the concatenation of all the key's lists so far: ``list_id, key, words``.

    Null lists are skipped; empty lists add nothing; duplicates and null
    elements stay in place.
    """
    base = (lists.where(F.col("words").isNotNull())
            .select("list_id", key, "words", F.unix_micros("arrival_ts").alias("_at")))
    out = keyed_scan(base, [key], ["_at", "list_id"], [Scan("_so_far", "concat", F.col("words"))],
                     rows_per_chunk=rows_per_chunk)
    return out.select("list_id", key, F.col("_so_far").alias("words"))


def _ordered_concat(order, values):
    items = F.array_sort(F.collect_list(F.struct(order.alias("o"), values.alias("v"))))
    return F.flatten(F.transform(items, lambda x: x["v"]))


def concat_by_key(lists: DataFrame, key: str = "lang") -> DataFrame:
    """Per key, all its lists concatenated in arrival order: ``key, words, n_lists``."""
    base = lists.where(F.col(key).isNotNull() & F.col("words").isNotNull()).withColumn(
        "_at", F.unix_micros("arrival_ts"))
    hourly = (base.groupBy(key, F.floor(F.col("_at") / F.lit(HOUR_US)).alias("_h"))
              .agg(_ordered_concat(F.struct("_at", "list_id"), F.col("words")).alias("_w"),
                   F.count(F.lit(1)).alias("_n")))
    return (hourly.groupBy(key)
            .agg(_ordered_concat(F.col("_h"), F.col("_w")).alias("words"),
                 F.sum("_n").cast("long").alias("n_lists")))
