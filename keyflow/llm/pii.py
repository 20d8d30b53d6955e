r"""Personal data in texts, found with Spark SQL functions alone.

Regular expressions propose spans. Checks on the matched text confirm them:
the Luhn sum for cards, the remainder modulo 97 for bank accounts, number
ranges for addresses. Words shortly before or after a span, or before or after
the list it stands in, raise its score. A span
counts if its score reaches ``MIN_SCORE``. E-mail addresses, IP addresses,
cards and phone numbers always do; account numbers need their checksum, and
social security numbers need a word that names them.

Every pattern is anchored at the start of a run and never backtracks into it,
so a text of any length takes time in proportion to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import id_and_text

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35

_DIGITS = "regexp_replace({m}, '[^0-9]', '')"


def _digits_between(low: int, high: int) -> str:
    return f"length({_DIGITS}) between {low} and {high}"


# From the right, every second digit counts double, and a two-digit product counts as its digit sum.
_LUHN = f"""aggregate(transform(split(reverse({_DIGITS}), ''), (d, i) -> int(d) * (1 + i % 2)),
                      0, (s, d) -> s + d - if(d > 9, 9, 0)) % 10 = 0"""
# The first four characters go last, letters count from A = 10, and the whole number leaves 1.
_MOD_97 = """aggregate(split(concat(substr(replace({m}, ' ', ''), 5), substr(replace({m}, ' ', ''), 1, 4)), ''), 0L,
                       (r, c) -> if(c between '0' and '9', r * 10 + int(c), r * 100 + ascii(c) - 55) % 97) = 1"""
# How many characters an account number has, by country.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}
_IBAN = "(?:" + "|".join(f"(?:{codes})[0-9]{{2}}(?: ?+[A-Z0-9]){{{length - 4}}}"
                         for length, codes in _IBAN_LENGTHS.items()) + ")(?![A-Za-z0-9])"
# Other countries' numbers go on as long as they can, but not into a number of known length.
_OTHER_IBAN = f"[A-Z]{{2}}[0-9]{{2}}(?:(?: (?!{_IBAN}))?+[A-Z0-9]){{11,30}}+(?![A-Za-z0-9])"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


@dataclass(frozen=True)
class Kind:
    """What a kind of personal data looks like; ``{m}`` in ``check`` stands for the matched text."""

    name: str
    needs: str  # a cheap condition without which no match is possible
    pattern: str
    check: str
    score: float
    context: str


KINDS = (
    Kind("email", "contains(text, '@')",
         r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true", 0.9, "mail|contact|write"),
    Kind("ip", r"text rlike '[0-9]\\.[0-9]'",
         r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", rf"{{m}} rlike r'^{_BYTE}(?:\.{_BYTE}){{3}}$'", 0.6, "address|host|server|login"),
    Kind("card", "text rlike '[0-9][ -]?[0-9]'",
         r"[0-9](?:[ -]?+[0-9])++", f"{_digits_between(14, 19)} and {_LUHN}", 0.8, "card|visa|credit|payment"),
    Kind("phone", "contains(text, '+')",
         r"\+[0-9][ ().0-9-]+[0-9]", _digits_between(10, 15), 0.6, "phone|call|tel|mobile"),
    Kind("iban", "text rlike '[A-Z][A-Z][0-9][0-9]'",
         f"(?<![A-Za-z0-9])(?:{_IBAN}|{_OTHER_IBAN})", _MOD_97, 0.8, "iban|account|konto"),
    Kind("ssn", "text rlike '[0-9]-[0-9][0-9]-[0-9]'",
         r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"not {m} rlike '^(?:000|666|9)|-00-|0000$'", 0.3, "ssn|social security"),
)
BASE_KINDS = ("email", "ip", "card", "phone")

_MARK = "\\u0001"


def _parts(kind: Kind) -> Column:
    """The text cut into pieces, in turn outside and inside a match; null if no match is possible."""
    marked = f"regexp_replace(text, r'{kind.pattern}', '{_MARK}$0{_MARK}')"
    return F.expr(f"if({kind.needs}, split({marked}, '{_MARK}'), null)")


def _named(kind: Kind, parts: str) -> str:
    """SQL for the pieces ``p``, each with ``near``: whether words around it name the kind.

    The words are those outside matches. Mere separators between matches don't
    count as text, so a word before or after a list is near all of its items.
    """
    def near(pieces: str, joined: str) -> str:
        return f"""aggregate({pieces}, struct(false as inside, '' as text, cast(array() as array<boolean>) as near),
            (a, p) -> struct(not a.inside as inside,
                if(a.inside or (length(p) <= {CONTEXT_CHARS} and not p rlike r'[\\p{{L}}\\p{{N}}]'), a.text, {joined}) as text,
                array_append(a.near, a.inside and lower(a.text) rlike '{kind.context}') as near), a -> a.near)"""

    before = near(parts, f"right(concat(a.text, right(p, {CONTEXT_CHARS})), {CONTEXT_CHARS})")
    after = near(f"reverse({parts})", f"left(concat(left(p, {CONTEXT_CHARS}), a.text), {CONTEXT_CHARS})")
    return f"zip_with({parts}, zip_with({before}, reverse({after}), (b, c) -> b or c), (p, near) -> struct(p, near))"


def _score(kind: Kind, match: str, near: str) -> str:
    """SQL for the score of a match; 0 if its check fails."""
    return f"if({kind.check.replace('{m}', match)}, {kind.score}D + if({near}, {CONTEXT_BONUS}D, 0D), 0D)"


def _spans(kind: Kind, number: int) -> Column:
    """Confirmed spans of one kind, from its pieces in the column ``parts_<kind>``."""
    span = "struct<start:int,number:int,end:int,kind:string,score:double>"
    return F.expr(f"""
        filter(aggregate(if(size(parts_{kind.name}) > 1, {_named(kind, f'parts_{kind.name}')}, array()),
            struct(0 as at, false as inside, cast(array() as array<{span}>) as found),
            (a, x) -> struct(a.at + length(x.p) as at, not a.inside as inside,
                if(a.inside, array_append(a.found, struct(a.at as start, {number} as number, a.at + length(x.p) as end,
                                                          '{kind.name}' as kind, {_score(kind, 'x.p', 'x.near')} as score)),
                   a.found) as found),
            a -> a.found), s -> s.score >= {MIN_SCORE})""")


def _pieces(docs: DataFrame) -> DataFrame:
    # The marks must not occur in the text; no pattern matches either character.
    clean = docs.withColumn("text", F.expr(f"replace(text, '{_MARK}', '\\u0002')"))
    return clean.select("*", *(_parts(kind).alias(f"parts_{kind.name}") for kind in KINDS))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``found``, its spans by start and kind.

    A span has ``start``, ``end`` (exclusive, in code points), ``kind`` and
    ``score``. Spans of one kind never overlap. A null or empty text has none,
    and repeated rows are searched alike.
    """
    spans = F.array_sort(F.flatten(F.array(*(_spans(kind, n) for n, kind in enumerate(KINDS)))))
    return _pieces(id_and_text(docs, id_col, text_col)).select("doc_id", spans.alias("found"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every confirmed span replaced by its kind, such as ``[EMAIL]``; other columns stay.

    Kinds are masked one after the other, so of two overlapping spans the first kind's is named.
    A null text stays null.
    """
    # Control characters 1 and 2 of a text are written as pairs meanwhile, so the marks stand out.
    work = docs.select(F.struct("*").alias("doc"), F.expr(
        f"replace(replace(`{text_col}`, '\\u0002', '\\u0002\\u0003'), '{_MARK}', '\\u0002\\u0004')").alias("text"))
    for kind in KINDS:
        masked = f"if(i % 2 = 1 and {_score(kind, 'x.p', 'x.near')} >= {MIN_SCORE}, '[{kind.name.upper()}]', x.p)"
        work = work.select("doc", "text", _parts(kind).alias("parts")).select("doc", F.expr(
            f"if(coalesce(size(parts), 0) <= 1, text, array_join(transform({_named(kind, 'parts')}, (x, i) -> {masked}), ''))").alias("text"))
    plain = F.expr(f"replace(replace(text, '\\u0002\\u0004', '{_MARK}'), '\\u0002\\u0003', '\\u0002')")
    return work.select(*(plain.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns))
