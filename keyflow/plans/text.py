"""Text jobs over the line feed and the word-list feed."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators import lists, words
from keyflow.session import run_folder
from keyflow.sources.tables import read_table, replay_table


def socket_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts per 5 s arrival-time window, lines reading ``pass`` skipped.

    Lines are read as a stream, and each window's counts are written once, when
    it has closed, as lines of JSON.
    """
    run = run_folder(spark, "socket_word_count")
    # An empty line far in the future closes all windows before it.
    end = {"line_id": -1, "source_host": "", "arrival_ts": datetime(2200, 1, 1, tzinfo=timezone.utc), "line": ""}
    for lines in replay_table(spark, base_dir, "text_lines", ["arrival_ts"], run, end=end):
        counts = words.windowed_word_count(lines.withWatermark("arrival_ts", "0 seconds"), "5 seconds")
        (counts.writeStream.format("json").option("path", f"{run}/counts").option("checkpointLocation", f"{run}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(counts.schema).json(f"{run}/counts")


# Tokens of a line in DuckDB: split on ' ' with trailing empties dropped.
TOKENS_CTE = """
t AS (SELECT *, CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END AS toks
      FROM text_lines WHERE line IS NOT NULL AND line <> 'pass'),
tok AS (SELECT epoch_us(arrival_ts) AS at_us, unnest(toks) AS word FROM t)"""

SOCKET_WORD_COUNT_SQL = f"""
WITH {TOKENS_CTE}
SELECT make_timestamp(at_us - at_us % 5000000) AS window_start,
       make_timestamp(at_us - at_us % 5000000 + 5000000) AS window_end, word, count(*) AS n
FROM tok GROUP BY 1, 2, 3
"""


def top_words_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent words per UTC arrival day."""
    return words.top_words(read_table(spark, base_dir, "text_lines"), 10)


DAILY_COUNTS_CTE = f"""
{TOKENS_CTE},
c AS (SELECT CAST(make_timestamp(at_us) AS DATE) AS day, word, count(*) AS n FROM tok
      WHERE word <> '' GROUP BY 1, 2)"""

TOP_WORDS_PER_DAY_SQL = f"""
WITH {DAILY_COUNTS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, word) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, word, n FROM r WHERE rank <= 10
"""


def approx_heavy_hitter_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day, the words making up at least 1% of that day's words."""
    return words.heavy_hitters(read_table(spark, base_dir, "text_lines"), 0.01)


APPROX_HEAVY_HITTER_WORDS_SQL = f"""
WITH {DAILY_COUNTS_CTE},
tt AS (SELECT day, sum(n) AS total FROM c GROUP BY 1)
SELECT c.day, c.word, c.n AS n_est FROM c JOIN tt USING (day) WHERE c.n >= 0.01 * tt.total
"""


def rolling_list_concat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author, after each list, the concatenation of all the author's lists so far."""
    return lists.rolling_concat(read_table(spark, base_dir, "word_lists"), "author_id")


ROLLING_LIST_CONCAT_SQL = """
SELECT list_id, author_id,
       flatten(list(words) OVER (PARTITION BY author_id ORDER BY arrival_ts, list_id
                                 ROWS UNBOUNDED PRECEDING)) AS words
FROM word_lists WHERE words IS NOT NULL
"""


def word_lists_reduce_by_lang(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per language tag, all its word lists concatenated in arrival order."""
    return lists.concat_by_key(read_table(spark, base_dir, "word_lists"), "lang")


WORD_LISTS_REDUCE_BY_LANG_SQL = """
SELECT lang, flatten(list(words ORDER BY arrival_ts, list_id)) AS words, count(*) AS n_lists
FROM word_lists WHERE lang IS NOT NULL AND words IS NOT NULL GROUP BY lang
"""
