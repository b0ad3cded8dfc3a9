"""Table writers and their exact readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that keep text exactly: values are not trimmed, a field is quoted only when it holds
# a comma, quote, CR or LF, quotes inside are doubled, empty text is an empty field, dates are ISO.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write a table as CSV with a header, minimal quoting and doubled quotes.

    Any write error fails the job (Spark aborts the write and raises); nothing is only logged.
    """
    w = df.write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, no_nulls: bool = True) -> DataFrame:
    """Read a CSV written by write_csv back with its schema.

    Spark reads an empty quoted value as null; for tables that hold no nulls (such as the flat
    controller table) `no_nulls` turns those back into empty strings.
    """
    df = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    if not no_nulls:
        return df
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in text})


def write_parquet(
    df: DataFrame, path: str, partition_by: list[str] | None = None, replace_partitions: bool = True
) -> None:
    """Write a table as Parquet partitioned by the given columns.

    With `replace_partitions`, only the partitions present in `df` are replaced (dynamic partition
    overwrite); other partitions already under `path` are left alone.
    """
    w = df.write.mode("overwrite" if replace_partitions else "append")
    if replace_partitions:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
