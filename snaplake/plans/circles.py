"""Circles of people and companies that are tied to each other many times over, as nominee networks are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplake.operators.components import connected_components
from snaplake.plans.ownership import active_controllers
from snaplake.plans.persons import match_persons
from snaplake.session import cut_lineage


def person_company_ties(records: DataFrame) -> DataFrame:
    """(person, company): each person, recognised across records, with each company that an active record ties them to."""
    people = match_persons(records).select("link", F.col("person_id").alias("person")).distinct()
    return active_controllers(records).join(people, "link").select("person", "company").distinct()


def core_numbers(links: DataFrame) -> DataFrame:
    """(node, core): the largest k for which a node is in a set whose members are each linked to k others of it.

    `links` are (node, other), each link in both directions once. A node starts from its number of links and
    then takes, round after round, the largest k for which k of its neighbours stand at k or more; where no node
    changes, that is its core number. A node's neighbours are counted by where they stand, and what stands above
    the node counts as level with it, so even a node with very many links comes down to a few rows.
    """
    cores = cut_lineage(links.groupBy("node").agg(F.count(F.lit(1)).alias("core")))
    from_above = Window.partitionBy("node").orderBy(F.desc("level"))
    while True:
        own = cores.select("node", "core")
        neighbours = links.join(own.select(F.col("node").alias("other"), F.col("core").alias("level")), "other").join(own, "node")
        levels = neighbours.groupBy("node", "core", F.least("level", "core").alias("level")).agg(F.count(F.lit(1)).alias("n"))
        reached = levels.withColumn("so_far", F.sum("n").over(from_above))
        lowered = reached.groupBy("node", F.col("core").alias("before")).agg(F.max(F.least("level", "so_far")).alias("core"))
        cores = cut_lineage(lowered)
        if cores.where("core < before").isEmpty():
            return cores.select("node", "core")


def dense_circles(ties: DataFrame) -> DataFrame:
    """(member, is_company, k, circle, persons, companies) for every person and company of `ties` (person, company).

    A circle of order k is a connected set in which each member is tied to at least k others of it, as large as
    it can be. k is the highest order of a member's circles, circle the smallest company number of that one, and
    persons and companies are how many of each it has.
    """
    member = lambda column, is_company: F.struct(F.lit(is_company).alias("is_company"), F.col(column).alias("member"))
    pairs = ties.select(member("person", False).alias("node"), member("company", True).alias("other")).distinct()
    links = cut_lineage(pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other"))))
    cores = cut_lineage(core_numbers(links))
    # A tie belongs to the circles of all orders up to the lower one of its two ends.
    ends = links.where("not node.is_company").join(cores, "node").join(cores.select(F.col("node").alias("other"), F.col("core").alias("other_core")), "other")
    orders = ends.select("node", "other", F.explode(F.sequence(F.lit(1).cast("bigint"), F.least("core", "other_core"))).alias("k"))
    at = lambda column: F.struct("k", column + ".is_company", column + ".member")
    placed = cut_lineage(connected_components(orders.select(at("node").alias("src"), at("other").alias("dst"))).select("node.*", "component"))
    circles = placed.groupBy("component").agg(
        F.min(F.when(F.col("is_company"), F.col("member"))).alias("circle"),
        F.count_if(~F.col("is_company")).alias("persons"),
        F.count_if("is_company").alias("companies"),
    )
    highest = cores.select("node.*", F.col("core").alias("k"))
    return (
        placed.join(highest, ["is_company", "member", "k"])
        .join(circles, "component")
        .select("member", "is_company", F.col("k").cast("int").alias("k"), "circle", "persons", "companies")
    )
