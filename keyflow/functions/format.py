"""Text renderings of records and values.

Doubles render as the shortest decimal that reads back as the same double,
with at least one digit after the point (``21.0``, ``-3276.8``); Spark's
double-to-string cast does exactly that for ordinary magnitudes.  Nulls
render as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(c: Column) -> Column:
    """Shortest round-trip decimal text of a double."""
    return c.cast("string")


def value_text(c: Column) -> Column:
    """Any value as text, ``null`` for null."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def tuple_text(*cols: Column) -> Column:
    """``(a,b,...)`` as a tuple prints; nulls as ``null``."""
    parts = [value_text(c) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def record_text(name: str, fields: dict[str, Column], prefix: str = "") -> Column:
    """``Name(field=value, ...)`` as a record's string form prints; nulls as ``null``."""
    pieces: list[Column] = [F.lit(f"{prefix}{name}(")]
    for i, (label, c) in enumerate(fields.items()):
        pieces.append(F.lit(("" if i == 0 else ", ") + f"{label}="))
        pieces.append(value_text(c))
    pieces.append(F.lit(")"))
    return F.concat(*pieces)
