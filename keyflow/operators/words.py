"""Word counts, daily leaderboards and heavy hitters over text lines.

Counting is a ``groupBy`` with a partial aggregate before the shuffle, so
very frequent words combine map-side.  Top-k per day uses a ranking window
with a filter, which Spark turns into a per-partition group limit ahead of
the shuffle, so each day's candidates are pruned before they move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.text import line_tokens, words
from keyflow.functions.time import utc_day_of_ts


def windowed_word_count(lines: DataFrame, size: str = "5 seconds", ts: str = "arrival_ts") -> DataFrame:
    """Token counts per tumbling window on ``ts``: ``window_start, window_end, word, n``.

    Works on batch and streaming DataFrames alike.
    """
    toks = lines.where(F.col("line").isNotNull()).select(
        F.window(ts, size).alias("w"), F.explode(line_tokens(F.col("line"))).alias("word"))
    return (toks.groupBy("w", "word").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "n"))


def daily_word_counts(lines: DataFrame) -> DataFrame:
    """Word counts per UTC arrival day: ``day, word, n``."""
    return (lines.where(F.col("line").isNotNull())
            .select(utc_day_of_ts("arrival_ts").alias("day"), F.explode(words(F.col("line"))).alias("word"))
            .groupBy("day", "word").agg(F.count(F.lit(1)).alias("n")))


def top_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words per day, ties by word in code-point order."""
    w = Window.partitionBy("day").orderBy(F.col("n").desc(), F.col("word").asc())
    return (daily_word_counts(lines).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int").alias("rank"), "word", "n"))


def heavy_hitters(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Words making up at least ``share`` of their day's words: ``day, word, n_est``.

    Counts are exact (a partial aggregate per day and word); the daily total
    is a second, tiny aggregate of those counts, joined back per day.
    """
    counts = daily_word_counts(lines)
    totals = counts.groupBy("day").agg(F.sum("n").alias("total"))
    return (counts.join(totals, "day")
            .where(F.col("n") >= F.lit(share) * F.col("total"))
            .select("day", "word", F.col("n").alias("n_est")))
