"""End-to-end ingestion: archives or extracted lines to the wide (flat) and long tables.

wide:  lines -> drop blanks -> typed classification -> accepted: 27-column flat table
                                                     -> rejected: rejects table with reason
long:  lines -> drop blanks -> quarantine non-objects -> infer one schema over all lines
             -> parse -> flatten structs -> cast by name -> explode lists -> Parquet

The classified lines feed two outputs, so they are persisted once (disk-backed; a lost executor
recomputes its partitions from lineage) instead of being parsed twice.
"""

from __future__ import annotations

import contextlib
import re

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplake.functions.text import trimmed_line
from snaplake.operators.lines import deal_lines, drop_blank_lines
from snaplake.operators.project import project_record
from snaplake.operators.reshape import cast_types, explode_lists, flatten_structs, order_fields
from snaplake.operators.typed import REASON_MALFORMED, classify_lines, is_single_json_object, parse_json_once, record_variant
from snaplake.registry import FLAT_LAYOUT, LONG_DATE_COLUMNS, LONG_INT_CASTS, RECORD_LAYOUT
from snaplake.session import spread
from snaplake.sinks.files import read_csv, write_csv, write_parquet
from snaplake.sources.parts import archive_lines, landed_archives, parse_part_name, usable_archives


_SPARK_FLAT_TYPES = {"string": T.StringType(), "boolean": T.BooleanType(), "int": T.IntegerType(), "date": T.DateType()}
FLAT_SCHEMA = T.StructType([T.StructField(n, _SPARK_FLAT_TYPES[k], True) for n, _, k in FLAT_LAYOUT])
# Where a row of the flat table comes from: its snapshot, part and line.
ORIGIN = T.StructType([T.StructField("snapshot_date", T.DateType()), T.StructField("part", T.IntegerType()), T.StructField("line_no", T.LongType())])


@contextlib.contextmanager
def case_sensitive(spark: SparkSession):
    """Resolve names case-sensitively inside the block (JSON keys such as `Company_Number` and
    `company_number` are different fields). The previous setting is restored afterwards."""
    key = "spark.sql.caseSensitive"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


# --- wide --------------------------------------------------------------------------------------


def wide_tables(lines: DataFrame, keep: list[str], reject_cols: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(classified, flat, rejects) for a lines frame with a `value` column.

    `keep` names lineage columns carried into the flat table; `reject_cols` those of the rejects.
    """
    classified = classify_lines(drop_blank_lines(lines))
    flat = project_record(classified.where(F.col("reason").isNull()), keep=keep, validated=True)
    rejects = classified.where(F.col("reason").isNotNull()).select(*reject_cols, "reason")
    return classified, flat, rejects


def ingest_wide_from_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Flat table (partitioned by snapshot_date) and rejects table from extracted lines.

    Writes <out_dir>/flat and <out_dir>/rejects (Parquet) and returns the flat table as read back.
    Law: accepted + rejected + blank = input rows.
    """
    lineage = ["snapshot_date", "source_file", "line_no"]
    classified, flat, rejects = wide_tables(deal_lines(lines), lineage, ["source_file", "line_no", "snapshot_date", "value"])
    classified.persist(StorageLevel.DISK_ONLY)
    try:
        write_parquet(flat, f"{out_dir}/flat", partition_by=["snapshot_date"])
        write_parquet(rejects, f"{out_dir}/rejects", partition_by=["snapshot_date"])
    finally:
        classified.unpersist()
    columns = [*FLAT_SCHEMA.fields, *lines.select(*lineage).schema.fields]
    out = spark.read.schema(T.StructType(columns)).parquet(f"{out_dir}/flat")
    return out.select(*[f.name for f in FLAT_SCHEMA.fields], "snapshot_date", "source_file", "line_no")


def ingest_wide(spark: SparkSession, responses: DataFrame, out_dir: str) -> DataFrame:
    """Flat table (CSV with header) and rejects table from downloaded archives.

    Per file the latest complete archive with status 200 is used; see `archives_to_wide` for the rest.
    """
    return archives_to_wide(spark, usable_archives(responses), out_dir)


def ingest_wide_from_zone(spark: SparkSession, zone_root: str, out_dir: str, zone: str = "raw") -> DataFrame:
    """Flat table (CSV with header) and rejects table from the archives landed in a zone or a folder of it.

    Each row also says where it comes from: snapshot_date, part and line_no.
    """
    return archives_to_wide(spark, landed_archives(spark, zone_root, zone), out_dir, ORIGIN)


def archives_to_wide(spark: SparkSession, archives: DataFrame, out_dir: str, origin: T.StructType = T.StructType([])) -> DataFrame:
    """Flat table and rejects table from complete archives (fetch_id, file_name, body).

    Each archive's first member is split on LF. A line that is not valid UTF-8 is rejected as
    malformed_json. Writes <out_dir>/flat (CSV) and <out_dir>/rejects (source_file, line_no, reason;
    Parquet); a write error fails the job. Returns the flat table as read back from the CSV, with the
    columns of `ORIGIN` that `origin` names.
    """
    lines = spread(archive_lines(archives, member="first").where(F.col("error").isNull()))
    # A line without readable text is judged as the replacement character, which is no JSON. So one
    # classification covers all lines, and the archives are decompressed once for both tables.
    lines = lines.withColumn("value", F.when(F.col("valid_utf8"), F.col("value")).otherwise("\N{REPLACEMENT CHARACTER}"))
    day, part, _ = parse_part_name(F.col("source_file"))
    lines = lines.withColumns({"snapshot_date": day, "part": part})
    classified, flat, rejects = wide_tables(lines, origin.fieldNames(), ["source_file", "line_no"])
    classified.persist(StorageLevel.DISK_ONLY)
    try:
        write_csv(flat, f"{out_dir}/flat")
        write_parquet(rejects, f"{out_dir}/rejects", replace_partitions=False)
    finally:
        classified.unpersist()
    return read_csv(spark, f"{out_dir}/flat", T.StructType(FLAT_SCHEMA.fields + origin.fields))


# --- long --------------------------------------------------------------------------------------


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """A session with `spark`'s settings that tells apart names differing only in case.

    Frames read by it can be selected from and written under any setting of the caller.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def infer_json_schema(values: DataFrame, record: Column | None = None) -> T.StructType:
    """One JSON schema over every `value` that is a JSON object, found in a single aggregation.

    Keys are case-sensitive; a field seen with two JSON types becomes a string, as does one that is only
    ever null; whole numbers are long integers, others doubles; empty objects are dropped. Where the rows are
    known to be objects and have been parsed already, `record` is the parsed object, which spares parsing `value` again.
    """
    if record is None:
        seen = values.select(F.try_parse_json("value").alias("v")).where(F.schema_of_variant("v").startswith("OBJECT"))
    else:
        seen = values.select(record.alias("v"))
    found = seen.agg(F.schema_of_variant_agg("v")).first()[0]
    named = re.sub(r"`(?:[^`]|``)*`|OBJECT<", lambda part: "STRUCT<" if part[0] == "OBJECT<" else part[0], found)
    schema = _column_type(T.DataType.fromDDL(named)) if found.startswith("OBJECT") else None
    return schema or T.StructType([])


def _column_type(found: T.DataType) -> T.DataType | None:
    if isinstance(found, T.StructType):
        fields = [(f.name, _column_type(f.dataType)) for f in found.fields]
        return T.StructType([T.StructField(name, kind) for name, kind in fields if kind is not None]) if fields else None
    if isinstance(found, T.ArrayType):
        return T.ArrayType(_column_type(found.elementType) or T.StringType())
    if isinstance(found, T.DecimalType):
        return T.DoubleType()
    return T.StringType() if isinstance(found, (T.VariantType, T.NullType)) else found


def written_long(spark: SparkSession, long: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Write a long table and read it back in its column order.

    Without any field in any record there is nothing to store but partition names, so nothing is written.
    """
    if set(long.columns) <= set(partition_by):
        return long
    with case_sensitive(spark):
        write_parquet(long, path, partition_by=partition_by)
    back = case_sensitive_session(spark).read.schema(long.schema).parquet(path)
    return back.select(*[F.col(f"`{c}`") for c in long.columns])


def long_from_lines(
    spark: SparkSession,
    lines: DataFrame,
    keep: list[str],
    int_casts: dict[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(long, rejects) from extracted lines, before anything is written.

    Blank lines are dropped; lines that are not exactly one JSON object go to `rejects`
    (source_file, line_no, snapshot_date, value, reason='malformed_json'). One schema is inferred
    over all other lines, then the records are parsed, flattened, cast by name and exploded. Each long row carries the `keep` columns of its line, after the
    record's own columns. `int_casts` defaults to 8-bit birth month and year; {"year": "smallint"}
    keeps real birth years.
    """
    trimmed = deal_lines(lines).withColumn("value", trimmed_line("value")).where(F.length("value") > 0)
    parsed = parse_json_once(trimmed)
    is_obj = is_single_json_object()
    objects = parsed.where(is_obj)
    rejects = parsed.where(~is_obj).select(
        "source_file", "line_no", "snapshot_date", "value", F.lit(REASON_MALFORMED).alias("reason")
    )
    schema = order_fields(infer_json_schema(objects, record_variant()), RECORD_LAYOUT)
    with case_sensitive(spark):
        records = objects.select(*keep, F.from_json("value", schema).alias("r"))
        flat = flatten_structs(records.select("r.*", *[F.col(k).alias(f"__{k}") for k in keep]))
        long = explode_lists(cast_types(flat, int_casts or LONG_INT_CASTS, LONG_DATE_COLUMNS))
        long = long.select(
            *[F.col(f"`{c}`") for c in long.columns if not c.startswith("__")],
            *[F.col(f"__{k}").alias(k) for k in keep],
        )
    return long, rejects


def read_ndjson_inferred(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Lines that are exactly one JSON object, parsed with one schema inferred over all of them.

    Keys are case-sensitive; a field seen with two JSON types becomes text; dates stay text. Each
    record keeps its line's snapshot_date, source_file and line_no after its own fields. The records are
    written to `out_dir` and read back.
    """
    trimmed = deal_lines(lines).withColumn("value", trimmed_line("value")).where(F.length("value") > 0)
    parsed = parse_json_once(trimmed)
    objects = parsed.where(is_single_json_object())
    schema = order_fields(infer_json_schema(objects, record_variant()), RECORD_LAYOUT)
    keep = ["snapshot_date", "source_file", "line_no"]
    with case_sensitive(spark):
        records = objects.select(F.from_json("value", schema).alias("r"), *keep).select("r.*", *keep)
        records.write.mode("overwrite").parquet(out_dir)
    return case_sensitive_session(spark).read.schema(records.schema).parquet(out_dir)


def ingest_long_from_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Long table from extracted lines of every snapshot, quarantining non-object lines.

    Writes <out_dir>/rejects (malformed_json lines) and <out_dir>/long (Parquet partitioned by
    snapshot_date), and returns the long table as read back. Each row carries its line's
    snapshot_date, source_file and line_no.
    """
    keep = ["snapshot_date", "source_file", "line_no"]
    long, rejects = long_from_lines(spark, lines, keep)
    write_parquet(rejects, f"{out_dir}/rejects", partition_by=["snapshot_date"])
    return written_long(spark, long, f"{out_dir}/long", ["snapshot_date"])


def ingest_long(spark: SparkSession, responses: DataFrame, out_dir: str, zone_root: str | None = None) -> DataFrame:
    """Long table from downloaded archives: stem-named member, one schema over all parts.

    Lines that are not valid UTF-8 or not exactly one JSON object are set aside in <out_dir>/rejects
    (source_file, line_no, value, reason), as is an archive without its <file>.txt member. The long table
    is written under <out_dir>/long partitioned by snapshot_date and part, the raw archives are stored in
    the raw zone under `zone_root`, and the table is returned as read back.
    """
    from snaplake.plans.landing import land_raw

    # The archives are decompressed once: the schema inference and both tables read these disk-persisted
    # lines (a lost executor recomputes only its own partitions).
    day, part, _ = parse_part_name(F.col("source_file"))
    lines = spread(archive_lines(usable_archives(responses), member="stem")).withColumns({"snapshot_date": day, "part": part})
    lines = lines.persist(StorageLevel.DISK_ONLY)
    try:
        readable = F.col("error").isNull() & F.col("valid_utf8")
        long, rejects = long_from_lines(spark, lines.where(readable), ["snapshot_date", "part"])
        columns = ["source_file", "line_no", "value", "reason"]
        unreadable = lines.where(~F.coalesce(readable, F.lit(False))).withColumn("reason", F.coalesce("error", F.lit(REASON_MALFORMED)))
        if zone_root:
            land_raw(responses, zone_root)
        write_parquet(rejects.select(*columns).unionByName(unreadable.select(*columns)), f"{out_dir}/rejects", replace_partitions=False)
        return written_long(spark, long, f"{out_dir}/long", ["snapshot_date", "part"])
    finally:
        lines.unpersist()


def read_zip_lines(responses: DataFrame, member: str = "stem") -> DataFrame:
    """Lines of the latest complete archive per file (source_file, member, line_no, value,
    valid_utf8, error); an archive without the chosen member gives one 'member_missing' row."""
    lines = archive_lines(usable_archives(responses), member=member)
    return lines.select("source_file", "member", "line_no", "value", "valid_utf8", "error")
