"""Text expressions: Unicode-aware trimming, whitespace collapsing, keys and labels.

Everything here returns a Spark ``Column`` built from JVM-side functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that Python's ``str.isspace`` treats as whitespace: the ASCII
# controls TAB..CR and FS..US, SPACE, NEL, NO-BREAK SPACE, OGHAM SPACE MARK,
# EN QUAD..HAIR SPACE, LINE and PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE,
# MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.  ZERO WIDTH SPACE (U+200B)
# is deliberately absent: it is not whitespace.
WHITESPACE_CODEPOINTS = (
    list(range(0x09, 0x0E))
    + list(range(0x1C, 0x21))
    + [0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODEPOINTS)

# The same set as a regular-expression class, written with \x{...} escapes that
# both Java regex (Spark) and RE2 understand.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

KEY_SEPARATOR = " || "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace; inner text is kept."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def clean_text(c: str | Column) -> Column:
    """Cast to string, turn null into '' and strip Unicode whitespace at both ends.

    Case and inner whitespace are kept, so keys that differ by case or by a
    doubled inner space stay different.
    """
    return strip_unicode(F.coalesce(_col(c).cast("string"), F.lit("")))


def collapse_whitespace(c: str | Column) -> Column:
    """Replace every run of Unicode whitespace by one space, then strip the ends.

    Used for near-duplicate audits only, never for matching.
    """
    return strip_unicode(F.regexp_replace(_col(c), WHITESPACE_CLASS + "+", " "))


def composite_key(*cols: str | Column) -> Column:
    """Join already-cleaned parts with ' || ' (output column only; joins use the parts)."""
    return F.concat_ws(KEY_SEPARATOR, *[_col(c) for c in cols])


def search(c: str | Column, pattern: str, *, regex: bool = True) -> Column:
    """Case-insensitive search for ``pattern`` anywhere in the text; null is false.

    ``regex=False`` treats the pattern as literal text.  Case folding is Unicode
    aware, and '.' matches anything but a newline, as in Python's ``re.search``.
    """
    body = pattern if regex else re.escape(pattern)
    return F.coalesce(_col(c).rlike("(?iud)" + body), F.lit(False))


def short_region(c: str | Column, suffix: str) -> Column:
    """Shorten a region host name for labels.

    The trimmed name without ``suffix`` when it ends with it; otherwise the text
    before the first dot; otherwise the whole name.
    """
    name = strip_unicode(_col(c))
    return F.when(
        name.endswith(F.lit(suffix)), F.left(name, F.length(name) - F.lit(len(suffix)))
    ).otherwise(F.substring_index(name, ".", 1))
