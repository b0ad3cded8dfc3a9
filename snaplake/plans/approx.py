"""Approximate summaries with stated error bounds, computed in one aggregation pass each.

Distinct counts use HyperLogLog++ (`approx_count_distinct`) with a 1% standard error, so the 5%
bound holds with a wide margin. Quantiles use `percentile_approx`, whose rank error is at most
1/accuracy of the group size; the default accuracy of 10,000 keeps it far inside 1%. Both merge
partial sketches map-side, so a hot group costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.functions.text import normalize_company_number, normalize_name
from snaplake.plans.controllers import identifiable_individuals, person_key_columns
from snaplake.plans.records import is_active
from snaplake.registry import KIND_INDIVIDUAL, NO_DATA

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000


def approx_birth_year_quantiles(records: DataFrame) -> DataFrame:
    """Per snapshot: individuals with a birth year, and the quartiles of their birth years."""
    people = records.where((F.col("kind") == KIND_INDIVIDUAL) & (F.col("birth_year") > 0))
    q = F.percentile_approx("birth_year", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        people.groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "snapshot_date",
            "n",
            F.col("_q")[0].cast("int").alias("q25"),
            F.col("_q")[1].cast("int").alias("q50"),
            F.col("_q")[2].cast("int").alias("q75"),
        )
    )


def approx_controllers_quantiles(records: DataFrame) -> DataFrame:
    """How active controllers spread over the latest snapshot's companies (median, p90, p99, max)."""
    per_company = (
        records
        .where(is_active())
        .groupBy(normalize_company_number("company_number").alias("company_number"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    q = F.percentile_approx("active", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return per_company.agg(F.count(F.lit(1)).alias("companies"), q.alias("_q"), F.max("active").alias("max_active")).select(
        "companies",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
        "max_active",
    )


def approx_top_localities(records: DataFrame, k: int = 10) -> DataFrame:
    """The k most common address localities of the latest snapshot (case and spacing ignored).

    Counting every locality is one partially aggregated group-by; the top k is then taken without
    a global sort. The counts are exact, which is inside any stated error.
    """
    latest = records.where(F.col("locality") != NO_DATA)
    counts = latest.groupBy(normalize_name("locality").alias("locality")).agg(
        F.count(F.lit(1)).alias("count_estimate")
    )
    return counts.orderBy(F.col("count_estimate").desc(), F.col("locality")).limit(k)


def approx_distinct_persons(records: DataFrame) -> DataFrame:
    """Per snapshot: estimated distinct individual persons (name and birth month/year key)."""
    people = identifiable_individuals(records).select("snapshot_date", F.struct(*person_key_columns()).alias("p"))
    return people.groupBy("snapshot_date").agg(
        F.approx_count_distinct(F.to_json("p"), DISTINCT_RSD).alias("persons")
    )


def approx_distinct_companies(classified: DataFrame) -> DataFrame:
    """Per snapshot: estimated distinct company numbers of accepted lines (trimmed, upper-cased)."""
    return (
        classified.where(F.col("reason").isNull())
        .groupBy("snapshot_date")
        .agg(F.approx_count_distinct(normalize_company_number("company_number"), DISTINCT_RSD).alias("companies"))
    )


# A sketch keeps at most 2^18 hashes (2 MB), which puts the standard error at 0.2%.
SKETCH_SIZE = 18


def link_sketches(observations: DataFrame) -> DataFrame:
    """(snapshot_date, sketch): one summary of each snapshot's distinct links, of bounded size.

    Repeats and row order don't matter, and a new snapshot only adds its own row.
    """
    return observations.groupBy("snapshot_date").agg(F.theta_sketch_agg("link", SKETCH_SIZE).alias("sketch"))


def links_missing_elsewhere(sketches: DataFrame) -> DataFrame:
    """(listed_on, missing_on, links): per ordered pair of dates, the estimated links on the first but not on the second.

    Answers come from the stored sketches alone. Every sketch is sent to each other date, of which there is one
    a snapshot.
    """
    dates = [r.snapshot_date for r in sketches.select("snapshot_date").collect()]
    to_others = F.explode(F.filter(F.array(*map(F.lit, dates)).cast("array<date>"), lambda day: day != F.col("snapshot_date")))
    listed = sketches.select(F.col("snapshot_date").alias("listed_on"), F.col("sketch").alias("listed"), to_others.alias("missing_on"))
    others = sketches.select(F.col("snapshot_date").alias("missing_on"), F.col("sketch").alias("other"))
    links = F.theta_sketch_estimate(F.theta_difference("listed", "other"))
    return listed.join(others, "missing_on").select("listed_on", "missing_on", links.alias("links"))
