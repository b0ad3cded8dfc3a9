"""Lenient numeric casts: a value that does not fit the target type becomes null instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lenient_int(c: Column | str, type_name: str = "tinyint") -> Column:
    """Cast to an integer type, giving null on overflow or unparsable text (ANSI `cast` would raise)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(type_name)
