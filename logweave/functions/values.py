"""Lenient value parsing and text tests used across the raw logs.

The ad-bidding jobs read numbers the way the JVM's ``Integer.parseInt`` and
``Double.parseDouble`` do, with any unparsable text becoming 0.  Spark's own cast is more
forgiving (it trims spaces for integers, reads ``1.5`` as an integer and ``inf`` as a double),
so each parse is guarded by the exact grammar first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns end in \z, not $, so a trailing line break cannot slip through.
# Grammar accepted by Integer.parseInt: optional sign, decimal digits, nothing else.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# Grammar accepted by Double.parseDouble: control characters and spaces around the number are
# ignored; NaN and Infinity are spelled out; a trailing type letter f/F/d/D is allowed.
DOUBLE_PATTERN = (
    r"^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*\z"
)
# A decimal number with optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*\z"
DIGITS_PATTERN = r"^[0-9]+\z"
# "Blank" is empty or only whitespace, as Character.isWhitespace defines it (space, tab, line
# breaks, ideographic space and the other Unicode separators that are not non-breaking).
BLANK_PATTERN = r"^\p{javaWhitespace}*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c, default: int | None = 0) -> Column:
    """32-bit integer as ``Integer.parseInt`` reads it; bad or out-of-range text gives ``default``."""
    c = _col(c)
    parsed = F.when(c.rlike(INT_PATTERN), c.try_cast("int"))
    return parsed if default is None else F.coalesce(parsed, F.lit(default))


def lenient_double(c, default: float | None = 0.0) -> Column:
    """Double as ``Double.parseDouble`` reads it (``NaN``, ``1e500`` -> inf); bad text gives ``default``."""
    c = _col(c)
    text = F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    text = F.regexp_replace(text, r"[fFdD]$", "")
    parsed = F.when(c.rlike(DOUBLE_PATTERN), text.try_cast("double"))
    return parsed if default is None else F.coalesce(parsed, F.lit(default))


def finite_double(c) -> Column:
    """A finite decimal number, with spaces or tabs around it at most, as DOUBLE; NULL for any other text."""
    c = _col(c)
    number = F.when(c.rlike(NUMBER_PATTERN), F.trim(F.replace(c, F.lit("\t"), F.lit(" "))).try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def lenient_as(c, kind: str) -> Column:
    """Text read as ``int`` or ``double`` (bad text gives 0); any other kind leaves it as it is."""
    if kind == "int":
        return lenient_int(c)
    return lenient_double(c) if kind == "double" else _col(c)


def typed_table(rows: DataFrame, fields: Iterable[tuple[str, str]]) -> DataFrame:
    """A table of text columns with the names in ``fields`` read as their kinds; other columns stay text."""
    kinds = dict(fields)
    return rows.select(*(lenient_as(rows[f"`{c}`"], kinds.get(c, "string")).alias(c) for c in rows.columns))


def digits_to_long(c) -> Column:
    """BIGINT when the text is all ASCII digits (and fits), else NULL."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("bigint"))


def is_blank(c) -> Column:
    """True for NULL, empty or whitespace-only text."""
    c = _col(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def not_blank(c) -> Column:
    c = _col(c)
    return c.isNotNull() & ~c.rlike(BLANK_PATTERN)


def money_sum(c) -> Column:
    """Sum of a DOUBLE column; amounts of any size count, and NaN and infinities follow IEEE rules."""
    return F.sum(_col(c))


def money_sum_divided(c, divisor) -> Column:
    """``money_sum(c) / divisor``."""
    return money_sum(c) / F.lit(float(divisor or 1))
