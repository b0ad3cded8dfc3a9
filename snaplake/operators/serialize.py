"""Serialising nested records back to JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_json_lines(df: DataFrame, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    """One JSON object per row holding `fields`; null fields and fields of null objects are left out.

    Empty lists stay `[]` and null list elements are written as null; text is escaped as JSON.
    """
    value = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "true"})
    return df.select(*[F.col(k) for k in (keep or [])], value.alias("value"))
