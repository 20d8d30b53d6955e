"""Text and word-list jobs against DuckDB, and the tokenising rules on made-up lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyflow.functions.text import line_tokens
from keyflow.operators import lists
from keyflow.plans import text
from keyflow.sources.tables import read_table
from tests.oracle import assert_same

JOBS = [
    ("socket_word_count", text.socket_word_count, text.SOCKET_WORD_COUNT_SQL),
    ("top_words_per_day", text.top_words_per_day, text.TOP_WORDS_PER_DAY_SQL),
    ("approx_heavy_hitter_words", text.approx_heavy_hitter_words, text.APPROX_HEAVY_HITTER_WORDS_SQL),
    ("rolling_list_concat", text.rolling_list_concat, text.ROLLING_LIST_CONCAT_SQL),
    ("word_lists_reduce_by_lang", text.word_lists_reduce_by_lang, text.WORD_LISTS_REDUCE_BY_LANG_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_token_rules(spark):
    cases = [("a  b ", ["a", "", "b"]), (" a", ["", "a"]), ("", [""]), ("  ", []),
             ("pass", []), ("pass it", ["pass", "it"]), ("Pass", ["Pass"]), ("x\t y\r", ["x\t", "y\r"])]
    df = spark.createDataFrame([(c,) for c, _ in cases], "line string")
    got = [list(r.t) for r in df.select(line_tokens(F.col("line")).alias("t")).collect()]
    assert got == [w for _, w in cases]


def test_rolling_concat_split_path(spark, sf001):
    wl = read_table(spark, sf001, "word_lists")
    plain = lists.rolling_concat(wl)
    split = lists.rolling_concat(wl, rows_per_chunk=5)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, split.collect()))
