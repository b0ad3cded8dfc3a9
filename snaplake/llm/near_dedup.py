"""Near-duplicate detection: circulant MinHash finds candidates, full shingle sets confirm every link.

Two permutations make all coordinates of a signature: the first scatters shingles over the slots of a
ring, the second ranks the slots, and coordinate k reads the ranks shifted by k places. Bands of
coordinates that agree put documents into one bucket. Buckets only say which documents can be similar:
links come from comparing whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.llm.words import mix, shingle_sets, text_blocks, words_of
from snaplake.operators.components import connected_components
from snaplake.session import cut_lineage

# Of two documents as similar as 0.85 (0.8), fewer than 1 in 10 million (1 in 100,000) share no band.
BANDS = 30
BAND_ROWS = 5
RING_SLOTS = 1 << 20
# Documents of one candidate cluster are compared in blocks of about this many shingles and documents a side.
BLOCK_SHINGLES = 100_000
BLOCK_DOCUMENTS = 2_000


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): one row per document.

    Two documents are linked when their sets of distinct shingles have a Jaccard similarity of at least
    `percent` / 100. component_id is the smallest id that links lead to, and that document is kept. A text
    with fewer words than a shingle is one shingle; a text without words, or null, is linked with nothing.

    Documents with equal sets are one class, so copies are compared once. Each candidate cluster is first
    compared with its most central document, which settles groups of close copies in one linear pass.
    Only documents that this leaves unlinked are compared with the rest of their cluster, block by block,
    so that no task holds a whole cluster.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketches = cut_lineage(texts.mapInArrow(_sketch(shingle_words), "doc_id bigint, n_shingles bigint, set_hash binary, bands array<bigint>"))
    classes = (
        sketches.where("n_shingles > 0")
        .groupBy("set_hash")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("set_hash", "first_id")
    )
    placed = sketches.join(classes, "set_hash", "left").select(
        "doc_id", "n_shingles", "bands", F.coalesce("first_id", "doc_id").alias("first_id")
    )
    links = _confirmed_links(texts, placed.where("doc_id = first_id and n_shingles > 0"), shingle_words, percent)
    components = connected_components(links).select(F.col("node").alias("first_id"), "component")
    component = F.coalesce("component", "first_id")
    return placed.join(components, "first_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def _confirmed_links(texts: DataFrame, classes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (src, dst) whose connected components are those of all similar pairs among `classes`."""
    keys = cut_lineage(classes.select("doc_id", F.explode("bands").alias("band")))
    buckets = keys.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("members")).where("members > 1")
    hits = keys.join(buckets, "band").groupBy("doc_id", "leader").agg(F.sum("members").alias("closeness"))
    hits = cut_lineage(hits)
    closeness = hits.groupBy("doc_id").agg(F.sum("closeness").alias("closeness"))
    clusters = connected_components(hits, "doc_id", "leader").select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    clusters = clusters.join(closeness, "doc_id")

    members = cut_lineage(
        texts.join(clusters, "doc_id").mapInArrow(_sets(shingle_words), "doc_id bigint, cluster bigint, closeness bigint, shingles array<bigint>")
    )
    blocks = F.greatest(F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES), F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS))
    centres = members.groupBy("cluster").agg(F.max_by("doc_id", F.struct("closeness", "doc_id")).alias("centre"), blocks.alias("parts"))
    centre_sets = members.select(F.col("doc_id").alias("centre"), F.col("shingles").alias("centre_shingles"))
    shared = F.size(F.array_intersect("shingles", "centre_shingles"))
    either = F.size("shingles") + F.size("centre_shingles") - shared
    compared = cut_lineage(
        members.join(centres.join(centre_sets, "centre"), "cluster").select(
            "doc_id", "cluster", "centre", "parts", (shared * 100 >= either * percent).alias("linked")
        )
    )

    open_docs = compared.where("not linked").select("doc_id")
    open_clusters = compared.where("not linked").select("cluster", "parts").distinct()
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    dealt = (
        members.join(open_clusters, "cluster")
        .select("cluster", "doc_id", "shingles", "parts", part.alias("part"))
    )
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1))
    asking = dealt.join(open_docs, "doc_id", "left_semi").select(
        "cluster", F.col("part").alias("left_part"), every_part.alias("right_part"), "doc_id", "shingles", F.lit(True).alias("asks")
    )
    asked = dealt.select(
        "cluster", every_part.alias("left_part"), F.col("part").alias("right_part"), "doc_id", "shingles", F.lit(False).alias("asks")
    )
    found = (
        asking.unionByName(asked)
        .groupBy("cluster", "left_part", "right_part")
        .applyInArrow(_compare_block(percent), "src bigint, dst bigint")
    )
    central = compared.where("linked and doc_id <> centre").select(F.col("doc_id").alias("src"), F.col("centre").alias("dst"))
    return central.unionByName(found)


def signature_ring(slots: int = RING_SLOTS, width: int = BANDS * BAND_ROWS) -> np.ndarray:
    """For each slot of the ring, its ranks under the second permutation shifted by 0 to `width` - 1 places."""
    ranks = np.random.default_rng(20_240_229).permutation(slots).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate((ranks, ranks[: width - 1])), width)


def band_keys(shingles: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """The bucket keys of one set of shingle hashes. The hash itself is the first permutation."""
    slots = (mix(shingles) >> np.uint64(64 - (len(ring) - 1).bit_length())).astype(np.int64)
    signature = np.full(ring.shape[1], np.iinfo(np.uint32).max, np.uint32)
    for begin in range(0, len(slots), 4096):
        np.minimum(signature, ring[slots[begin : begin + 4096]].min(axis=0), out=signature)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in signature.reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def _sketch(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ring = signature_ring()
        for batch in batches:
            sizes, hashes, bands = [], [], []
            for block in text_blocks(batch.column("text")):
                for shingles in shingle_sets(words_of(block), shingle_words):
                    sizes.append(len(shingles))
                    sums = (shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64), np.uint64(len(shingles)))
                    hashes.append(np.array(sums).tobytes())
                    bands.append(band_keys(shingles, ring) if len(shingles) else np.empty(0, np.int64))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()), _lists(bands)],
                ["doc_id", "n_shingles", "set_hash", "bands"],
            )

    return run


def _sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                rows = batch.slice(block.first_row, len(block))
                sets = [shingles.view(np.int64) for shingles in shingle_sets(words_of(block), shingle_words)]
                yield pa.record_batch(
                    [rows.column("doc_id"), rows.column("cluster"), rows.column("closeness"), _lists(sets)],
                    ["doc_id", "cluster", "closeness", "shingles"],
                )

    return run


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int64), *arrays])))


def _compare_block(percent: int):
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        asks = block.column("asks").to_numpy()
        ids = block.column("doc_id").to_numpy()
        sets = block.column("shingles").combine_chunks()
        linked = similar_pairs(sets.flatten().to_numpy(), np.diff(sets.offsets.to_numpy()), asks, percent)
        smallest = np.empty_like(ids)
        smallest[asks], smallest[~asks] = spanning_labels(linked, ids[asks], ids[~asks])
        return pa.table({"src": ids, "dst": smallest})

    return run


def similar_pairs(shingles: np.ndarray, sizes: np.ndarray, asks: np.ndarray, percent: int) -> np.ndarray:
    """A matrix saying which asking set (row) is similar to which other set (column)."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, code, count = np.unique(shingles, return_inverse=True, return_counts=True)
    common = count > 1
    column = np.cumsum(common) - 1
    inside = common[code]
    owner, code = owner[inside], column[code[inside]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    shared = np.zeros((int(asks.sum()), int((~asks).sum())), np.float32)
    width = 4096
    for begin in range(0, int(common.sum()), width):
        a, b = np.searchsorted(code, (begin, begin + width))
        holds = np.zeros((len(sizes), width), np.float32)
        holds[owner[a:b], code[a:b] - begin] = 1
        shared += holds[asks] @ holds[~asks].T
    either = sizes[asks][:, None] + sizes[~asks][None, :] - shared
    return (shared > 0) & (shared * 100 >= either * percent)


def spanning_labels(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For row and column documents, the smallest id reachable through the links of the matrix.

    A document on both sides has two labels; as links, they join the two.
    """
    top = np.iinfo(np.int64).max
    row_label, column_label = rows.copy(), columns.copy()
    while True:
        new_rows = np.minimum(row_label, np.where(linked, column_label[None, :], top).min(axis=1, initial=top))
        new_columns = np.minimum(column_label, np.where(linked, new_rows[:, None], top).min(axis=0, initial=top))
        if (new_rows == row_label).all() and (new_columns == column_label).all():
            return row_label, column_label
        row_label, column_label = new_rows, new_columns
