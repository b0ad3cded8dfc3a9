"""Finding similar sets of words without comparing every set with every other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.session import cut_lineage


def similar_sets(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """(left, right, similarity) of the sets that have at least `percent` in a hundred of their words in common.

    Both frames hold sets as arrays without repeats in their column `words`; equal ones are compared once and
    empty ones match nothing. similarity is the words in both over the words in either.

    Sets as similar as this share one of their rarest words: of n words, all but `percent` in a hundred and one
    more. So only those are indexed, and words that are in very many sets hardly ever are.
    """
    sides = left.select(F.array_sort("words").alias("words"), F.lit(True).alias("asks")).unionByName(
        right.select(F.array_sort("words").alias("words"), F.lit(False).alias("asks"))
    )
    sets = cut_lineage(sides.where(F.size("words") > 0).distinct())
    placed = sets.select("words", "asks", F.explode("words").alias("word"))
    frequency = placed.groupBy("word").agg(F.count(F.lit(1)).alias("sets"))
    by_rarity = placed.join(frequency, "word").groupBy("words", "asks").agg(F.sort_array(F.collect_list(F.struct("sets", "word"))).alias("ranked"))
    size = F.size("words")
    indexed = cut_lineage(
        by_rarity.select("words", "asks", F.explode(F.slice("ranked.word", F.lit(1), (size - F.ceil(size * percent / 100) + 1).cast("int"))).alias("word"))
    )
    asking = indexed.where("asks").select("word", F.col("words").alias("left"))
    asked = indexed.where("not asks").select("word", F.col("words").alias("right"))
    sizes_fit = (F.size("left") * 100 >= F.size("right") * percent) & (F.size("right") * 100 >= F.size("left") * percent)
    shared = F.size(F.array_intersect("left", "right"))
    pairs = asking.join(asked, "word").where(sizes_fit).select("left", "right").distinct().withColumn("shared", shared)
    either = F.size("left") + F.size("right") - F.col("shared")
    return pairs.where(F.col("shared") * 100 >= either * percent).select("left", "right", (F.col("shared") / either).alias("similarity"))
