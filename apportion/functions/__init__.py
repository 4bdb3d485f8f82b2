"""Column expressions shared by the operators."""

from apportion.functions.numbers import (
    nan_to_null,
    parse_decimal,
    parse_percent,
    positive,
    safe_ratio,
    scaled_count,
    strict_number,
    sum0,
)
from apportion.functions.text import (
    WHITESPACE_CHARS,
    WHITESPACE_CLASS,
    clean_text,
    collapse_whitespace,
    composite_key,
    search,
    short_region,
    strip_unicode,
)

__all__ = [
    "WHITESPACE_CHARS",
    "WHITESPACE_CLASS",
    "clean_text",
    "collapse_whitespace",
    "composite_key",
    "nan_to_null",
    "parse_decimal",
    "parse_percent",
    "positive",
    "safe_ratio",
    "scaled_count",
    "search",
    "short_region",
    "strict_number",
    "strip_unicode",
    "sum0",
]
