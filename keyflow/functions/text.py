"""Tokenising text lines the way a line-oriented word count does.

A line is split on the single space character.  Leading and inner empty
tokens are kept and trailing empty tokens dropped (so ``'a  b '`` gives
``a, '', b``); an empty line gives one empty token and an all-space line
none.  Tabs, carriage returns, case, punctuation and Unicode stay inside
tokens.  A line that is exactly the skip word (``pass``) gives no tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SKIP_LINE = "pass"


def line_tokens(line: Column, skip_line: str | None = SKIP_LINE) -> Column:
    """Array of tokens of ``line``; null lines give null, the skip line gives ``[]``."""
    # rtrim removes trailing space characters (0x20) only.
    trimmed = F.rtrim(line)
    tokens = (F.when(line == "", F.array(F.lit("")))
              .when(trimmed == "", F.array().cast("array<string>"))
              .otherwise(F.split(trimmed, " ", -1)))
    if skip_line is not None:
        tokens = F.when(line == F.lit(skip_line), F.array().cast("array<string>")).otherwise(tokens)
    return tokens


def words(line: Column, skip_line: str | None = SKIP_LINE) -> Column:
    """Tokens that are words: ``line_tokens`` without the empty tokens."""
    return F.filter(line_tokens(line, skip_line), lambda t: t != "")
