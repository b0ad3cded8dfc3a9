"""A Merkle manifest of a dataset: one hash that stands for every row, and a proof for each row.

Rows are the leaves of one tree per group (such as the source of a document), and the roots of these trees
are the leaves of a last one. Every node is the SHA-256 of up to three neighbours below it. A row's witness
lists, level by level, the neighbours it was hashed with, so that anyone holding the row, its witness and
the root can check that the row is part of the dataset and unchanged.

A tree is built in aligned blocks of leaves. One pass streams a block's leaves into it: the new leaf starts
a witness of its own and extends those of the siblings before it, and each completed subtree does the same
one level up. The blocks' roots are then appended in the same way, until one root is left, so no task ever
holds more than a block, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplake.session import cut_lineage

ARITY = 3
# Leaves of a block, a power of the arity; their witnesses take about 7 MB.
BLOCK = ARITY**8

WITNESS = "array<struct<before: string, after: string>>"


def record_digest(*values: Column) -> Column:
    """The leaf of a row: SHA-256 (lowercase hex) of its values as text.

    Each value is written as its length in bytes, a colon and the value, and null as '-', so that different
    rows never give the same text.
    """
    texts = [value.cast("string") for value in values]
    written = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*written), 256)


def fold_witness(leaf: Column, witness: Column) -> Column:
    """The root that a leaf leads to by its witness."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 of a witness's digests, level by level and left to right."""
    return F.sha2(F.concat_ws("", F.transform(witness, lambda step: F.concat(step.before, step.after))), 256)


def attach_witnesses(leaves: DataFrame, group: str, order: str, leaf: str = "leaf", block: int = BLOCK) -> DataFrame:
    """`leaves` with `subroot`, `root` and `witness`.

    Leaves with the same value of `group` (null is a value too, and comes first) form a tree in ascending
    `order`; equal ones are ordered by their digests, so the manifest doesn't depend on how rows are stored.
    The groups' roots, in the order of the groups, form the last tree. A group of one row is its own subroot,
    and a table without rows gives an empty result. Other columns pass through; columns named like an added
    one are replaced. `block`, a power of three, is the number of leaves that one task holds at a time.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "witness")]
    name = F.col(group).cast("string")
    tree = F.coalesce(F.concat(F.lit("="), name), F.lit(""))
    rows = leaves.select(F.struct(*kept).alias("row"), tree.alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("digest"))
    grown, subroots = _grow(_numbered(rows), block)
    whole, _ = _grow(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest")), block)
    above = whole.select(F.col("order").alias("tree"), "root", F.col("witness").alias("upper"))
    return grown.withColumnRenamed("root", "subroot").join(above, "tree").select(
        "row.*", "subroot", "root", F.concat("witness", "upper").alias("witness")
    )


def verify_rows(proven: DataFrame, presented: str) -> DataFrame:
    """`proven` rows with what their witnesses say about the `presented` leaves, those of copies to be checked.

    Adds proof_sha256, the digest of the witness; folded_root, where the presented leaf leads to; and verified,
    whether that is the root.
    """
    checked = proven.withColumns({"proof_sha256": witness_digest(F.col("witness")), "folded_root": fold_witness(F.col(presented), F.col("witness"))})
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def _numbered(rows: DataFrame) -> DataFrame:
    """`rows` with each one's `place` in its tree, from 0, and the tree's `total` of rows.

    Rows are sorted over all tasks, so a tree of any size is spread over many. What is added up per tree is
    one count for each task that holds some of its rows.
    """
    by = ["tree", "order", "digest"]
    stored = cut_lineage(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id()))
    stored = stored.withColumn("task", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = stored.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("count"))
    runs = runs.select(
        "tree", "task", (F.coalesce(F.sum("count").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("count").over(tree).alias("total")
    )
    return stored.join(runs, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _grow(nodes: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """(`nodes` with `root` and `witness`, the stored roots (tree, digest)) of numbered nodes."""
    block = F.floor(F.col("place") / size)
    rounds = []
    while True:
        rounds.append(_appended(nodes, size))
        # Every block begins with a multiple of its size, and each of its rows knows the block's root.
        nodes = cut_lineage(
            rounds[-1]
            .where(F.col("place") % size == 0)
            .select("tree", block.alias("place"), F.ceil(F.col("total") / size).alias("total"), F.col("top").alias("digest"))
        )
        if nodes.where("total > 1").isEmpty():
            break
    above = nodes.select("tree", F.col("place").alias("block"), F.col("digest").alias("root"), F.array().cast(WITNESS).alias("upper"))
    for appended in reversed(rounds):
        found = appended.withColumn("block", block).join(above, ["tree", "block"])
        found = found.withColumn("witness", F.concat("path", "upper")).drop("block", "upper", "path", "top")
        above = found.select("tree", F.col("place").alias("block"), "root", F.col("witness").alias("upper"))
    return found, nodes.select("tree", "digest")


def _appended(nodes: DataFrame, size: int) -> DataFrame:
    """`nodes` with `top`, the root of each one's block, and `path`, its witness up to there."""
    schema = T.StructType([*nodes.schema.fields, T.StructField("top", T.StringType()), T.StructField("path", T._parse_datatype_string(WITNESS))])

    def append_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give the nodes of each block their witnesses as soon as the block is complete."""
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
            begins = np.flatnonzero(rows.column("place").to_numpy() % size == 0)
            if not len(begins):
                continue
            yield from _with_witnesses(rows.slice(0, begins[-1]), begins[:-1], size)
            held = rows.slice(begins[-1])
        if held is not None:
            yield from _with_witnesses(held, np.zeros(1, int), size)

    block = F.floor(F.col("place") / size)
    return nodes.repartition("tree", block).sortWithinPartitions("tree", "place").mapInArrow(append_blocks, schema)


def _with_witnesses(rows: pa.Table, begins: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of whole blocks, which begin at `begins`, with `top` and `path`."""
    if not len(rows):
        return
    digests, totals = rows.column("digest").to_pylist(), rows.column("total").to_pylist()
    tops, paths = [], []
    for begin, end in zip(begins, [*begins[1:], len(rows)]):
        tree = OpenTree(levels_of(min(totals[begin], size)))
        for digest in digests[begin:end]:
            tree.append(digest)
        tops += [tree.close()] * (end - begin)
        paths += tree.witnesses
    offsets = pa.array(np.concatenate(([0], np.cumsum([len(path) for path in paths]))).astype(np.int32))
    sides = [pa.array([step[side] for path in paths for step in path], pa.string()) for side in (0, 1)]
    steps = pa.StructArray.from_arrays(sides, ["before", "after"])
    found = rows.append_column("top", pa.array(tops, pa.string())).append_column("path", pa.ListArray.from_arrays(offsets, steps))
    yield from found.to_batches()


def levels_of(total: int) -> int:
    """Levels above the leaves of a tree of `total` leaves."""
    levels, covered = 0, 1
    while covered < total:
        levels, covered = levels + 1, covered * ARITY
    return levels


class OpenTree:
    """A tree that leaves are appended to one by one; `witnesses` holds each leaf's steps so far.

    A step is [digests before, digests after] of a node among its siblings. All leaves below the node share
    it, so a later sibling extends the witnesses of all of them at once.
    """

    def __init__(self, levels: int):
        self.levels = levels
        self.witnesses: list[list[list[str]]] = []
        # Per level, the siblings waiting for their parent: (digest, step, first leaf).
        self.open: list[list[tuple[str, list[str], int]]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._attach(0, digest, len(self.witnesses) - 1)

    def _attach(self, level: int, digest: str, first_leaf: int) -> None:
        siblings = self.open[level]
        step = ["".join(older for older, _, _ in siblings), ""]
        siblings.append((digest, step, first_leaf))
        if level == self.levels:
            return
        for _, older, _ in siblings[:-1]:
            older[1] += digest
        for witness in self.witnesses[first_leaf:]:
            witness.append(step)
        if len(siblings) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        siblings, self.open[level] = self.open[level], []
        joined = "".join(digest for digest, _, _ in siblings)
        self._attach(level + 1, hashlib.sha256(joined.encode()).hexdigest(), siblings[0][2])

    def close(self) -> str:
        """Complete what is still open, with fewer siblings, and return the root."""
        for level in range(self.levels):
            if self.open[level]:
                self._complete(level)
        return self.open[self.levels][0][0]
