"""Lenient date parsing: year-month-day text to DATE, null for anything else."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, one- or two-digit month and day, nothing before or after.
YMD_REGEX = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def is_ymd_text(c: Column) -> Column:
    """True when the text has the shape yyyy-M-d (whether or not the date exists)."""
    return c.rlike(YMD_REGEX)


def lenient_date(c: Column | str) -> Column:
    """Parse yyyy-M-d text (month and day padded or not) into a DATE.

    Impossible dates (2016-02-30), a year alone, other orders, appended times, surrounding spaces,
    empty text and null all give null. The shape is checked first because the cast alone also takes
    other forms. A cast is much faster than a date formatter.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(YMD_REGEX.replace("$", r"\z")), col.try_cast("date"))
