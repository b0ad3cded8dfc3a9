"""One stored copy of a table that serves lookups by two columns.

Sorting by one column lets a lookup of that column pass over most files, but none for the other. So the table is
cut into slices by the first column and each slice is sorted by the second, upwards and downwards in turn, so
that a file on the border of two slices still covers a small range. Of n files, a lookup by either column reads
about the square root of n; Parquet notes down each file's ranges.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, isqrt
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_number(df: DataFrame, column: str) -> Column:
    """A number that orders rows like a text or date column; texts are told apart by their first seven bytes."""
    if df.schema[column].dataType.typeName() == "date":
        return F.unix_date(column).cast("double")
    return F.conv(F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 7)), 14, "0"), 16, 10).cast("double")


def write_clustered(df: DataFrame, path: str, by: tuple[str, str], rows_per_file: int = 1_000_000) -> DataFrame:
    """Write `df` to the new folder `path`, laid out for lookups by either column of `by`, and read it back.

    Rows are unchanged. A value with very many rows is spread over files by the other column.
    """
    first, second = [ordered_number(df, column) for column in by]
    files = max(1, ceil(df.count() / rows_per_file))
    slices = isqrt(files - 1) + 1
    cuts = df.agg(F.percentile_approx(first, [i / slices for i in range(slices + 1)])).first()[0]
    # Rows without a value are in the first slice.
    slice_ = reduce(add, [F.coalesce((first > cut).cast("int"), F.lit(0)) for cut in sorted(set(cuts or []))], F.lit(0))
    order = ["_slice", "_place", *by]
    placed = df.withColumn("_slice", slice_).withColumn("_place", F.when(F.col("_slice") % 2 == 0, second).otherwise(-second))
    placed.repartitionByRange(files, *order).sortWithinPartitions(*order).drop("_slice", "_place").write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup_costs(stored: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(column, value, files_read, files_skipped): what looking up one value of each column takes, by the files' ranges."""
    file = stored.select("*", F.col("_metadata.file_path").alias("file")).groupBy("file")
    ranges = file.agg(*[end(c).alias(f"{c}_{name}") for c in columns for name, end in (("from", F.min), ("to", F.max))])
    drawn = stored.agg(*[F.max_by(c, F.xxhash64(c)).alias(c) for c in columns]).first()
    hits = [F.count_if(F.lit(drawn[c]).between(F.col(f"{c}_from"), F.col(f"{c}_to"))) for c in columns]
    rows = [F.struct(F.lit(c).alias("column"), F.lit(drawn[c]).cast("string").alias("value"), n.alias("files_read"), (F.count(F.lit(1)) - n).alias("files_skipped")) for c, n in zip(columns, hits)]
    return ranges.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
