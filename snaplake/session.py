"""Session helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from math import ceil

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a key set may have to be broadcast (a few megabytes of ids).
BROADCAST_MAX_ROWS = 1_000_000
# Rows of one task where each row is parsed: some ten seconds of work.
ROWS_PER_TASK = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    The setting is read from the session. Only a local-mode session without it gets a fresh folder
    of its own; on a cluster a machine-local folder would not be visible to the executors, so a
    missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="snaplake-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one job's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/snaplake/{label}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` reliably (to the shared checkpoint folder) and return the cut frame."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as a table of its own in the shared work folder and return what reads it."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when a source yields fewer partitions than cores.

    A handful of archives, or one small file written as a single row group, cannot be split by the
    reader, and the per-line parse would then run on one core. Large inputs already have at least
    as many partitions as cores and are returned unchanged, so this never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def deal_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows of a stored table over all cores, and over the more tasks the more rows there are.

    A reader can't cut a file's row groups, so a few large ones would be parsed by a few long tasks,
    however many cores and partitions there are. A table whose rows lie evenly is returned unchanged.
    Rows are dealt by `keys`: dealing them in turn would sort them first.
    """
    held = df.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n"))
    rows, most = held.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, ceil(rows / ROWS_PER_TASK))
    return df if most <= 2 * ceil(rows / tasks) else df.repartition(tasks, *keys)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`df` marked for broadcast when it is proven small, else `df` for an ordinary join.

    The frame is persisted and counted first, so the check costs one pass over its (small) input
    and the join reuses the counted rows instead of recomputing them.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    return F.broadcast(kept) if kept.count() <= max_rows else kept
