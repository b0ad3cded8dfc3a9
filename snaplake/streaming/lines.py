"""Structured Streaming over landed line files.

Each job reads line files as they arrive in a landing folder (`readStream`), keeps its progress in
a checkpoint folder so that a stopped job resumes where it left off, and writes its result table
under an output folder. Micro-batch writes go to a folder named by batch id and replace it, so a
batch replayed after a failure rewrites exactly its own output (exactly-once results).

`run_available` drives a query over everything that has arrived (trigger availableNow) and waits
for it; a long-running deployment starts the same query with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from snaplake.operators.lines import drop_blank_lines
from snaplake.operators.project import project_record
from snaplake.operators.typed import classify_lines
from snaplake.registry import FLAT_COLUMNS, NO_DATA

LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("total_parts", T.IntegerType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)


def line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of line rows from the Parquet files arriving in a folder (oldest files first), or from one file."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark streams from plain paths only if they are folders; a pattern that fits one path takes a file too.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; fails if the query failed."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


DEDUP_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)


# The dedup output as stored: the line columns plus the batch id of the folder holding them.
_DEDUP_READ_SCHEMA = T.StructType(DEDUP_SCHEMA.fields + [T.StructField("batch_id", T.IntegerType())])


def _batch_path(out: str, batch_id: int) -> str:
    return f"{out}/batch_id={batch_id}"


def read_newest_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result of the newest batch, for jobs whose batches each write their whole result to a new folder.

    Results in place are never overwritten by later batches, so readers always find a whole one.
    """
    results = spark.read.parquet(out_dir)
    newest = results.agg(F.max("batch_id")).first()[0]
    return results.where(F.col("batch_id").eqNullSafe(F.lit(newest))).drop("batch_id")


def ingest_wide_stream(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Continuously classify landed lines into the flat table and the rejects table.

    Each micro-batch is classified once (persisted for its two writes) and written to
    <out_dir>/flat and <out_dir>/rejects under its batch id.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(drop_blank_lines(batch)).persist(StorageLevel.DISK_ONLY)
        try:
            flat = project_record(
                classified.where(F.col("reason").isNull()), keep=["snapshot_date", "source_file", "line_no"], validated=True
            )
            rejects = classified.where(F.col("reason").isNotNull()).select(
                "source_file", "line_no", "snapshot_date", "value", "reason"
            )
            flat.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/flat", batch_id))
            rejects.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/rejects", batch_id))
        finally:
            classified.unpersist()

    run_available(lines.writeStream.foreachBatch(write), checkpoint)


def reject_counts_stream(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Rejected lines per landing hour and reason, maintained as a small running aggregate.

    Windows are one hour long and aligned to whole hours of the stored (zone-less) landing time,
    whatever the session time zone; window_start is the hour's start. The
    state holds one count per (hour, reason), which is tiny, so there is no watermark and a line
    landing late still counts in its hour. Each batch writes the whole result anew (see read_newest_result).
    """
    classified = classify_lines(drop_blank_lines(lines))
    counts = (
        classified.where(F.col("reason").isNotNull())
        .groupBy(F.window("landed_at", "1 hour").alias("w"), "reason")
        .agg(F.count(F.lit(1)).alias("rejects"))
        .select(F.col("w.start").alias("window_start"), "reason", "rejects")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))

    run_available(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def latest_state_stream(lines: DataFrame, out_dir: str, checkpoint: str, merge_every: int = 50) -> None:
    """The latest accepted record of every controller link, kept in the streaming state store.

    The running aggregate keeps, per link, the record with the greatest (snapshot_date,
    landed_at, line_no). Each batch writes the links it changed to <out_dir>/changes. Every `merge_every`
    batches, the changes so far are merged into the state table by link and stored as its next version
    under <out_dir>/state, so that reading the state (see read_latest_state) costs one version and a
    bounded number of batches however long the stream has run.
    """
    spark = lines.sparkSession
    classified = classify_lines(drop_blank_lines(lines))
    flat = project_record(
        classified.where(F.col("reason").isNull()), keep=["snapshot_date", "landed_at", "line_no"], validated=True
    ).where(F.col("link") != NO_DATA)
    rest = [c for c in FLAT_COLUMNS if c != "link"] + ["snapshot_date"]
    latest = flat.groupBy("link").agg(
        F.max_by(F.struct(*rest), F.struct("snapshot_date", "landed_at", "line_no")).alias("r")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        # A version is stored before its batch's changes: readers take it up once those are there too.
        if batch_id > 0 and batch_id % merge_every == 0:
            read_latest_state(spark, out_dir, before=batch_id).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/state", batch_id))
        batch.select("link", "r.*").write.mode("overwrite").parquet(_batch_path(f"{out_dir}/changes", batch_id))

    # Empty tables make the state readable before the first batch.
    nothing = latest.select("link", "r.*").schema
    for table in ("changes", "state"):
        spark.createDataFrame([], nothing).write.mode("ignore").parquet(_batch_path(f"{out_dir}/{table}", -1))
    run_available(latest.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_latest_state(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """Current record per link: the newest stored version with later changes merged in by link.

    `before` leaves out what that batch and later ones wrote.
    """
    changes, state = (spark.read.parquet(f"{out_dir}/{table}") for table in ("changes", "state"))
    if before is not None:
        changes = changes.where(F.col("batch_id") < before)
    newest = changes.agg(F.max("batch_id")).first()[0]
    version = None if newest is None else state.where(F.col("batch_id") <= newest).agg(F.max("batch_id")).first()[0]
    version = -1 if version is None else version
    # A version holds what came before its batch, so the batch's own changes are newer.
    stored = state.where(F.col("batch_id") == version).withColumn("batch_id", F.lit(-2))
    rows = stored.unionByName(changes.where(F.col("batch_id") >= version))
    rest = [c for c in rows.columns if c not in ("link", "batch_id")]
    latest = rows.groupBy("link").agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("r"))
    return latest.select(*[F.col("link") if c == "link" else F.col(f"r.{c}") for c in FLAT_COLUMNS], "r.snapshot_date")


def dedup_lines_stream(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep each line's first delivery: one row per (source_file, line_no), earliest landed_at.

    Within a batch the earliest copy is chosen by a grouped min_by. Lines already written by an
    earlier batch are removed with an anti-join against earlier output of the same files only:
    the output is partitioned by batch id and source file, and the batch's file names (a handful
    per batch) prune the read, so a batch never rescans the whole history.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = batch.groupBy("source_file", "line_no").agg(
            F.min_by(F.struct("snapshot_date", "landed_at", "value"), F.col("landed_at")).alias("r")
        ).select("source_file", "line_no", "r.snapshot_date", "r.landed_at", "r.value")
        files = [r[0] for r in batch.select("source_file").distinct().collect()]
        earlier = (
            spark.read.schema(_DEDUP_READ_SCHEMA)
            .parquet(out_dir)
            .where((F.col("batch_id") < batch_id) & F.col("source_file").isin(files))
            .select("source_file", "line_no")
        )
        fresh = first.join(earlier, ["source_file", "line_no"], "left_anti")
        fresh.write.mode("overwrite").partitionBy("source_file").parquet(_batch_path(out_dir, batch_id))

    # An empty seed batch makes the output readable before the first real batch.
    seed = lines.sparkSession.createDataFrame([], DEDUP_SCHEMA)
    seed.write.mode("ignore").partitionBy("source_file").parquet(_batch_path(out_dir, -1))
    run_available(lines.writeStream.foreachBatch(write), checkpoint)


def read_dedup_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The deduplicated lines written by dedup_lines_stream."""
    return spark.read.schema(_DEDUP_READ_SCHEMA).parquet(out_dir).select(*DEDUP_SCHEMA.fieldNames())


def snapshot_completeness_stream(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Per snapshot date: files arrived (distinct parts), expected parts (the largest part count
    seen), whether they are all there, and the first and last arrival.

    The per-snapshot part set is bounded by the snapshot's part count, so it is kept as a set in
    the running aggregate. Each batch writes the whole small result anew (see read_newest_result).
    """
    agg = lines.groupBy("snapshot_date").agg(
        F.max("total_parts").alias("total_parts"),
        F.collect_set("part").alias("_parts"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    result = agg.select(
        "snapshot_date",
        F.size("_parts").cast("long").alias("files"),
        F.col("total_parts").cast("int").alias("total_parts"),
        (F.size("_parts") == F.col("total_parts")).alias("complete"),
        "first_landed",
        "last_landed",
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))

    run_available(result.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
