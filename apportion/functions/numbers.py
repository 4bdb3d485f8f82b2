"""Numeric expressions: missing values, strict and lenient parsing, guarded ratios."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from apportion.functions.text import strip_unicode

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a point and fraction alone), optional exponent.  ASCII only, so
# text such as '0,5', 'inf' or '1d' never reads as a number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Text tokens that mean "no value" in a strictly read amount column.
DEFAULT_NULL_TOKENS = ("", "NA", "N/A", "nan")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double column with NaN turned into null, so sums skip it and comparisons are false."""
    col = _col(c).cast("double")
    return F.nanvl(col, F.lit(None).cast("double"))


def sum0(c: str | Column) -> Column:
    """Sum that skips missing values and gives 0 over no values."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))


def positive(c: str | Column) -> Column:
    """``c > 0`` with missing treated as false (never null)."""
    return F.coalesce(_col(c) > 0, F.lit(False))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, null when the denominator is 0 or missing."""
    return F.try_divide(_col(numerator), F.nullif(_col(denominator), F.lit(0)))


def parse_decimal(text: str | Column) -> Column:
    """Read text as a decimal number; anything else (including empty text) is null."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def parse_percent(text: str | Column) -> Column:
    """Lenient percent reading: strip, drop trailing '%' signs, read, divide by 100.

    The division happens whether or not a '%' was present.  Unreadable text,
    including empty text and comma decimals, gives null.
    """
    stripped = F.regexp_replace(strip_unicode(_col(text)), "%+$", "")
    return parse_decimal(stripped) / F.lit(100.0)


def strict_number(
    text: str | Column, column_name: str, null_tokens: Iterable[str] = DEFAULT_NULL_TOKENS
) -> Column:
    """Strictly read an amount written as text.

    Null and the ``null_tokens`` (compared after stripping) are missing.  Any other
    text must be a decimal number; otherwise the job fails when the row is read.
    """
    t = strip_unicode(_col(text))
    tokens = list(null_tokens)
    return (
        F.when(_col(text).isNull() | t.isin(tokens), F.lit(None).cast("double"))
        .when(t.rlike(DECIMAL_PATTERN), t.cast("double"))
        .otherwise(
            F.raise_error(
                F.concat(F.lit(f"{column_name}: not a number: '"), t, F.lit("'"))
            ).cast("double")
        )
    )


def scaled_count(n: str | Column, rate: float, floor_one: bool = False) -> Column:
    """round(n * rate) with halves to even, as a long; optionally at least 1."""
    value = F.bround(_col(n) * F.lit(rate), 0).cast("long")
    return F.greatest(value, F.lit(1).cast("long")) if floor_one else value
