"""Column expressions that read the dirty text fields of reviews and raw files.

All of them are built-in Spark expressions (regex tests plus ``try_cast``), so
they stay in whole-stage code generation and never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A decimal number: optional sign, digits with an optional fraction, or a bare
# fraction. Surrounding spaces are allowed by the callers, not by the pattern.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

ANONYMOUS_PREFIX = "unknown"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_spaces(col: str | Column) -> Column:
    """Remove leading and trailing space characters (not other white space)."""
    return F.regexp_replace(_c(col), r"^ +| +$", "")


def is_valid_score(col: str | Column) -> Column:
    """True when the text, ignoring surrounding spaces, is a finite decimal number.

    NULL, blanks, ``NaN``, ``five`` and ``4,0`` are not valid. Out-of-range
    values such as ``10.0`` or ``-1.0`` are valid numbers and are kept.
    """
    return is_finite_decimal(strip_spaces(col))


def is_finite_decimal(text: Column) -> Column:
    """True when the text is a decimal number that a double can hold."""
    return F.coalesce(text.rlike(DECIMAL_PATTERN) & (F.abs(text.try_cast("double")) < float("inf")), F.lit(False))


def score_value(col: str | Column) -> Column:
    """The number of a valid score text as double, NULL otherwise."""
    return F.when(is_valid_score(col), strip_spaces(col).try_cast("double"))


def int32_field(col: str | Column) -> Column:
    """A field holding a signed 32-bit integer, spaces around allowed; else NULL."""
    t = strip_spaces(col)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def is_int32(col: str | Column) -> Column:
    return int32_field(col).isNotNull()


def integer_text(col: str | Column, kind: str = "bigint") -> Column:
    """The text read as an integer when it is exactly one (no spaces), else NULL."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(kind))


def is_anonymous(user_col: str | Column) -> Column:
    """Anonymous reviewers: ids starting with ``unknown`` (case-sensitive).

    NULL users are not anonymous; callers decide what to do with them.
    """
    return F.coalesce(_c(user_col).startswith(ANONYMOUS_PREFIX), F.lit(False))


def split_fields(col: str | Column) -> Column:
    """Split a comma-separated line into its fields (trailing empties kept)."""
    return F.split(_c(col), ",", -1)
