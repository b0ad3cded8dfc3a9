"""Steps over extracted text lines: blank-line removal, typed classification, accepted/rejected split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.functions.text import trimmed_line
from snaplake.operators.typed import classify_lines
from snaplake.session import deal_rows


def deal_lines(lines: DataFrame) -> DataFrame:
    """The rows of a stored lines table dealt evenly over tasks, for steps that parse every line."""
    return deal_rows(lines, *[c for c in ("source_file", "line_no", "value") if c in lines.columns])


def drop_blank_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Trim Unicode White_Space from both ends of each line and drop the lines left empty.

    Inner whitespace is untouched and the other columns are copied; repeated rows stay repeated.
    Applying it twice gives the same result as once. A null value is dropped as well.
    """
    trimmed = trimmed_line(value_col)
    return lines.withColumn(value_col, trimmed).where(F.length(F.col(value_col)) > 0)


def parse_typed(lines: DataFrame, value_col: str = "value", keep_parsed: bool = False) -> DataFrame:
    """Drop blank lines, then classify every remaining line (see snaplake.operators.typed).

    `keep_parsed` keeps the parsed line (`_parsed`) for fields outside the fixed layout.
    """
    return classify_lines(drop_blank_lines(lines, value_col), value_col, keep_parsed=keep_parsed)


def split_rejects(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split classified lines into (accepted, rejected); every row lands in exactly one side."""
    accepted = classified.where(F.col("reason").isNull())
    rejected = classified.where(F.col("reason").isNotNull())
    return accepted, rejected
