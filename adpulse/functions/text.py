"""Text helpers: single-space tokens, numeric text, ratio text, slices, globs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(line) -> Column:
    """Split a line at single spaces the way the line-oriented word counts do.

    Trailing spaces are dropped first (a JVM ``split`` drops trailing empty
    tokens); a line made only of spaces gives no token, an empty line one
    empty token, and inner or leading double spaces give empty tokens.
    Tabs do not split.
    """
    c = _col(line)
    trimmed = F.rtrim(c)
    return (F.when(c.isNull(), F.lit(None))
            .when((F.length(c) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


#: Decimal number with optional sign, fraction and exponent, after trimming.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def numeric_value(text) -> Column:
    """The number a text holds (spaces trimmed), or null if not numeric."""
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMERIC_TEXT), t.try_cast("double"))


def ratio_text(x) -> Column:
    """A ratio as text with exactly two decimals; null stays null."""
    c = _col(x)
    return F.when(c.isNotNull(), F.format_string("%.2f", c))


def code_point_slice(text, start: int, end: int) -> Column:
    """Characters ``start`` to ``end`` (zero-based, inclusive) of a text."""
    c = _col(text)
    return F.substring(c, start + 1, end - start + 1)


def glob_to_regex(pattern: str) -> str:
    """Turn a key glob (``*`` any run, ``?`` one character) into a regex."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append("\\" + ch if not ch.isalnum() else ch)
    return "^" + "".join(out) + "$"
