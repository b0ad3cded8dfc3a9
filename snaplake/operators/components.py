"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.session import cut_lineage, stored


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): each node of `edges` with the smallest node it is connected to.

    Min-label propagation with pointer jumping: each round a node takes the smallest label among itself
    and its neighbours, then the label of that label, so labels travel exponentially fast along chains.
    Rounds end when no label changes. Each round's state is a table in the shared work folder and says whether a
    label changed, so the stop test reads the stored round. A checkpoint would also keep what the planner knows of
    earlier rounds, and planning would take twice as long with each one. A node with very many edges costs
    one partial row per task in the grouping, and its join partition is split by adaptive execution.
    """
    pairs = edges.select(F.col(src).alias("node"), F.col(dst).alias("other"))
    links = cut_lineage(pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct())
    labels = cut_lineage(
        links.groupBy("node").agg(F.min("other").alias("label")).select("node", F.least("node", "label").alias("label"))
    )
    while True:
        offers = links.join(labels.select(F.col("node").alias("other"), "label"), "other").select(
            "node", "label", F.lit(None).cast(labels.schema["label"].dataType).alias("old")
        )
        mine = labels.select("node", "label", F.col("label").alias("old"))
        best = mine.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        via = labels.select(F.col("node").alias("label"), F.col("label").alias("via"))
        jumped = best.join(via, "label", "left").select("node", F.least("label", F.coalesce("via", "label")).alias("label"), "old")
        state = stored(jumped.select("node", "label", (F.col("label") != F.col("old")).alias("changed")), "components")
        labels = state.select("node", "label")
        if state.where("changed").isEmpty():
            return labels.withColumnRenamed("label", "component")
