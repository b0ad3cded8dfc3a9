"""Training texts from logged conversations.

A chat log often stores the whole conversation again at every turn, so that short logs are the beginning
of longer ones. Only the longest logs are worth training on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.session import cut_lineage


def maximal_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, place, role, text): the turns of conversations that no longer conversation begins with.

    Each turn gets a 128-bit hash of its conversation up to there. A conversation whose last hash stands
    inside another one is the beginning of that one and is dropped; of equal conversations the smallest id
    stays. Rows that are equal in every column count once; different rows with one turn number follow each
    other by role and text. A null role or text differs from an empty one. Rows without a conversation id
    are left out.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
    ).where("conv_id is not null").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.withColumn("place", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)

    def prefix_hash(seed: int) -> Column:
        # The place is part of each turn's hash, so combining them keeps the order.
        return F.bit_xor(F.xxhash64(F.lit(seed), "place", F.col("role").isNull(), "role", F.col("text").isNull(), "text")).over(so_far)

    hashed = cut_lineage(
        placed.select("conv_id", "place", "role", "text", prefix_hash(1).alias("hash_1"), prefix_hash(2).alias("hash_2"), F.lead("place").over(order).isNull().alias("last"))
    )
    key = ["place", "hash_1", "hash_2"]
    whole = hashed.where("last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    beginnings = hashed.where("not last").select(*key).distinct()
    kept = whole.join(beginnings, key, "left_anti").select("conv_id")
    return hashed.join(kept, "conv_id", "left_semi").select("conv_id", "place", "role", "text")


def render_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text): each conversation as one text in which every turn names its role.

    Marks of the format inside a turn are broken up, so that no turn can pose as another one.
    """
    said = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")
    line = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("unknown")), F.lit("\n"), said, F.lit("<|im_end|>\n"))
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", line.alias("line")))).alias("lines"))
        .select("conv_id", F.size("lines").alias("n_turns"), F.array_join("lines.line", "").alias("text"))
    )
