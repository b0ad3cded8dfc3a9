"""The Merkle manifest against a direct computation in memory, on small made-up rows."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from snaplake.llm import jobs, manifest

DOCS = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves):
    """(root, each leaf's siblings by level) of a whole tree."""
    nodes, members, siblings = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in members[k]:
                    siblings[leaf].append(["".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)])
        members = [[leaf for k in run for leaf in members[k]] for run in runs]
        nodes = [digest("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], siblings


def expected(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = [tree([leaf_of(row) for row in groups[name]]) for name in names]
    root, upper = tree([subroot for subroot, _ in subtrees])
    out = []
    for name, (subroot, lower), above in zip(names, subtrees, upper):
        for row, below in zip(groups[name], lower):
            steps = below + above
            out.append((row[0], leaf_of(row), subroot, root, digest("".join(b + a for b, a in steps))))
    return out


def made_up_rows(count):
    rng = random.Random(count)
    sources = ["hot"] * 6 + ["a", "B", "é", "", None, "-"]
    rows = [(i, rng.choice(sources), rng.choice(["de", None]), i, rng.choice(["x\ny", "x", None, ""])) for i in range(count)]
    rows += rows[:3] + [(None, "hot", None, None, "a\nb"), (1, "hot", "de", 1, "other text"), (count, "single", "de", 5, "z" * 200_000 + "\n")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [3, 9])
def test_trees_of_many_blocks_equal_those_of_one(spark, block):
    rows = [(*row, leaf_of(row)) for row in made_up_rows(300)]
    docs = spark.createDataFrame(rows, DOCS + ", leaf string").withColumns({"witness": F.lit("clash"), "tree": F.lit(1)})
    proven = manifest.attach_witnesses(docs, "source", "doc_id", block=block)
    assert proven.columns == [*DOCS.replace(",", "").split()[::2], "leaf", "tree", "subroot", "root", "witness"]
    got = proven.select("doc_id", "leaf", "subroot", "root", manifest.witness_digest(F.col("witness"))).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected([row[:5] for row in rows]), key=str)


def test_every_document_is_proven_and_altered_ones_are_not(spark, tmp_path):
    rows = made_up_rows(400)
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    proven = jobs.dataset_manifest(spark, str(tmp_path))
    altered = F.when(F.col("doc_id") % 2 == 0, F.lit(digest("other"))).otherwise(F.col("leaf"))
    got = manifest.verify_rows(proven.withColumn("presented", altered), "presented").collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got), key=str) == sorted(expected(rows), key=str)
    assert all(r.verified == (r.doc_id is None or r.doc_id % 2 == 1) for r in got)


def test_manifest_of_nothing_is_empty(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.dataset_manifest(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("count", [1, 2, 3, 4, 9, 10, 28, 6561])
def test_streamed_witnesses_equal_those_of_the_whole_tree(count):
    leaves = [digest(str(i)) for i in range(count)]
    grown = manifest.OpenTree(manifest.levels_of(count))
    for leaf in leaves:
        grown.append(leaf)
    root, siblings = tree(leaves)
    assert grown.close() == root and grown.witnesses == siblings
