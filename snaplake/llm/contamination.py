"""Benchmark items that stand inside training documents.

Items are short and documents may be very long, so the two have little in common as whole sets. What is
searched for is containment: the share of an item's shingles that a document holds. Items are partitioned
by size. Each partition has its own number of MinHash values per item and its own number of values that a
document must hold to become a candidate. Candidates are then checked on their full shingle texts.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.session import bounded_broadcast, cut_lineage

# (largest number of shingles, MinHash values): longer items get more values, which tells a document that
# quotes a part from one that holds the item. The last partition has no largest size.
SIZE_PARTITIONS = ((16, 16), (64, 16), (512, 24), (None, 32))
# How often a document that holds just enough of an item may be missed.
MISS_CHANCE = 1e-5


def required_hits(values: int, percent: int) -> int:
    """The most hits out of `values` that a document holding `percent` of an item reaches almost surely."""
    share, missed = percent / 100, 0.0
    for hits in range(values + 1):
        missed += comb(values, hits) * share**hits * (1 - share) ** (values - hits)
        if missed > MISS_CHANCE:
            return max(hits, 1)
    return values


def word_list(text: str) -> Column:
    """The lower-cased words of a text: runs of letters and digits. Null counts as empty."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(words: str, size: int, form) -> Column:
    """`form` of each run of `size` words; fewer words are one run, and no words none (null)."""
    starts = F.when(F.size(words) > 0, F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1))))
    return F.transform(starts, lambda start: form(F.slice(F.col(words), start, size)))


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """(doc_id, item_id, item_shingles, shared_shingles): items of which a document holds `percent` or more.

    Case and punctuation don't count. An item shorter than a shingle is one shingle and is looked for among the
    documents' runs of as many words, so a common phrase is found very often. Null and empty texts hold nothing and are held by nothing. Repeated
    rows of either table count once. Item tables are broadcast when they are counted to be small, and
    joined by shuffle otherwise.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), word_list(text).alias("words"))
    item_words = items.select(F.col(item_id).alias("item_id"), word_list(item_text).alias("words"))
    sizes_used = [shingle_words]
    sizes_used += [r.n for r in item_words.select(F.size("words").alias("n")).where(F.col("n").between(1, shingle_words - 1)).distinct().collect()]
    runs = lambda form: F.explode(F.concat(*[shingles("words", size, form) for size in sizes_used]))
    item_shingles = cut_lineage(
        item_words.select("item_id", F.explode(shingles("words", shingle_words, lambda run: F.concat_ws(" ", run))).alias("shingle")).distinct()
    )

    sizes = item_shingles.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_shingles"))
    values, hits = F.lit(None).cast("int"), F.lit(None).cast("int")
    for largest, count in reversed(SIZE_PARTITIONS):
        fits = F.lit(True) if largest is None else F.col("item_shingles") <= largest
        values = F.when(fits, count).otherwise(values)
        hits = F.when(fits, required_hits(count, percent)).otherwise(hits)
    all_values = F.ceil(F.col("item_shingles") * percent / 100).cast("int")
    sizes = sizes.withColumns({"values": values, "hits": F.when(F.col("item_shingles") <= values, all_values).otherwise(hits)})
    hashed = item_shingles.select("item_id", F.xxhash64(F.split("shingle", " ")).alias("hash")).distinct()
    smallest = hashed.groupBy("item_id").agg(F.sort_array(F.collect_list("hash")).alias("hashes")).join(sizes, "item_id")
    sketches = smallest.select("item_id", "hits", F.explode(F.slice("hashes", F.lit(1), F.col("values"))).alias("hash"))

    probes = texts.select("doc_id", runs(F.xxhash64).alias("hash"))
    candidates = (
        probes.join(bounded_broadcast(sketches), "hash")
        .groupBy("doc_id", "item_id", "hits", "hash")
        .agg(F.lit(1).alias("hit"))
        .groupBy("doc_id", "item_id", "hits")
        .agg(F.sum("hit").alias("found"))
        .where("found >= hits")
        .select("doc_id", "item_id")
    )
    candidates = cut_lineage(candidates)

    suspects = texts.join(bounded_broadcast(candidates.select("doc_id").distinct()), "doc_id", "left_semi")
    held = suspects.select("doc_id", runs(lambda run: F.concat_ws(" ", run)).alias("shingle"))
    return (
        held.join(bounded_broadcast(item_shingles), "shingle")
        .distinct()
        .groupBy("doc_id", "item_id")
        .agg(F.count(F.lit(1)).alias("shared_shingles"))
        .join(candidates, ["doc_id", "item_id"], "left_semi")
        .join(sizes, "item_id")
        .where(F.col("shared_shingles") * 100 >= F.col("item_shingles") * percent)
        .select("doc_id", "item_id", "item_shingles", "shared_shingles")
    )
