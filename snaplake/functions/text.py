"""Text expressions: Unicode-aware trimming and the normalisations used to compare names and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snaplake.registry import UNICODE_WHITESPACE

_WS_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Remove leading and trailing Unicode White_Space characters (not just spaces, as `trim` does)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def trimmed_line(c: Column | str) -> Column:
    """`unicode_trim` for JSON lines: one that begins and ends with braces has nothing to trim, and needs no search for it."""
    text = _col(c)
    return F.when(text.startswith("{") & text.endswith("}"), text).otherwise(unicode_trim(text))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty after Unicode trimming (null stays null)."""
    return F.length(unicode_trim(c)) == 0


def squash_whitespace(c: Column | str) -> Column:
    """Trim, and turn every inner run of Unicode whitespace into one space."""
    return F.regexp_replace(unicode_trim(c), _WS_CLASS + "+", " ")


def normalize_name(c: Column | str) -> Column:
    """Trimmed, inner whitespace runs made one space, lower-cased: the form names are compared in."""
    return F.lower(squash_whitespace(c))


def normalize_company_number(c: Column | str) -> Column:
    """Company number as compared across records: Unicode-trimmed and upper-cased."""
    return F.upper(unicode_trim(c))
