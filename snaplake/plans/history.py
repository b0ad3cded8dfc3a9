"""History across every stored snapshot: the flat current state, the nested snapshot and the lines.

An observation says that a controller link was present on a date (with its etag, kind and
notification date). The three stored shapes are brought to one observation frame, after which
first appearances, disappearances, versions and merges are joins and aggregations keyed by link.
The list of observed dates is tiny (one per snapshot), so pairing each date with its neighbour is a
window over that list alone; per-link windows cover one row per observed date at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions.dates import lenient_date
from snaplake.registry import EPOCH, FLAT_COLUMNS, NO_DATA

def observations(current: DataFrame, nested: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every (link, snapshot_date, etag, kind, notified_on) observation of the three shapes.

    current  - flat current state: link, etag, kind, notified_on (DATE) and loaded_on as the date;
               'No data provided' kind and the 1970-01-01 notification date read as missing.
    nested   - nested snapshot: data.links.self, data.etag, data.kind, data.notified_on (text).
    accepted - accepted typed lines: company_number, data (typed) and snapshot_date.
    Null links and 'No data provided' links are dropped; etag stays as given (null allowed).
    """
    cur = current.select(
        F.col("link"),
        F.col("loaded_on").alias("snapshot_date"),
        F.col("etag"),
        F.when(F.col("kind") != NO_DATA, F.col("kind")).alias("kind"),
        F.when(F.col("notified_on") != F.lit(EPOCH), F.col("notified_on")).alias("notified_on"),
    )
    nest = nested.select(
        F.col("data.links.self").alias("link"),
        F.col("snapshot_date"),
        F.col("data.etag").alias("etag"),
        F.col("data.kind").alias("kind"),
        lenient_date(F.col("data.notified_on")).alias("notified_on"),
    )
    lines = accepted.select(
        F.col("data.links.self").alias("link"),
        F.col("snapshot_date"),
        F.col("data.etag").alias("etag"),
        F.col("data.kind").alias("kind"),
        lenient_date(F.col("data.notified_on")).alias("notified_on"),
    )
    allobs = cur.unionByName(nest).unionByName(lines)
    return allobs.where(F.col("link").isNotNull() & (F.col("link") != NO_DATA))


def kind_counts(current: DataFrame, nested: DataFrame, accepted: DataFrame) -> DataFrame:
    """Records per date and kind (null kind included) across the three stored shapes; repeats count."""
    cur = current.select(
        F.col("loaded_on").alias("snapshot_date"), F.when(F.col("kind") != NO_DATA, F.col("kind")).alias("kind")
    )
    nest = nested.select("snapshot_date", F.col("data.kind").alias("kind"))
    lines = accepted.select("snapshot_date", F.col("data.kind").alias("kind"))
    return (
        cur.unionByName(nest)
        .unionByName(lines)
        .groupBy("snapshot_date", "kind")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def _date_steps(dates: DataFrame) -> DataFrame:
    """(snapshot_date, previous_date, next_date, idx) for the tiny list of observed dates."""
    w = Window.orderBy("snapshot_date")
    return dates.select(
        "snapshot_date",
        F.lag("snapshot_date").over(w).alias("previous_date"),
        F.lead("snapshot_date").over(w).alias("next_date"),
        F.row_number().over(w).alias("idx"),
    )


def new_controllers_by_snapshot(obs: DataFrame) -> DataFrame:
    """Per observed date except the earliest: links seen for the first time, and links gone since
    the previous observed date."""
    seen = obs.select("link", "snapshot_date").distinct()
    steps = _date_steps(seen.select("snapshot_date").distinct())
    first = seen.groupBy("link").agg(F.min("snapshot_date").alias("snapshot_date"))
    new = first.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("new_links"))
    # A link seen on date d is gone on next(d) when it is not seen on next(d).
    on_next = seen.join(steps.select("snapshot_date", "next_date"), "snapshot_date").where(
        F.col("next_date").isNotNull()
    )
    gone = (
        on_next.join(
            seen.select("link", F.col("snapshot_date").alias("next_date")), ["link", "next_date"], "left_anti"
        )
        .groupBy(F.col("next_date").alias("snapshot_date"))
        .agg(F.count(F.lit(1)).alias("gone_links"))
    )
    return (
        steps.where(F.col("previous_date").isNotNull())
        .select("snapshot_date")
        .join(new, "snapshot_date", "left")
        .join(gone, "snapshot_date", "left")
        .select(
            "snapshot_date",
            F.coalesce("new_links", F.lit(0)).cast("long").alias("new_links"),
            F.coalesce("gone_links", F.lit(0)).cast("long").alias("gone_links"),
        )
    )


def notification_lag(obs: DataFrame) -> DataFrame:
    """Days from notification to first listing, for links first observed after the earliest date.

    A link's smallest (date, notification) is all that is needed of it, so observations are read once and
    combined before they are shuffled.
    """
    # Nulls come first in an order, so a missing notification is put behind the others by a flag.
    seen = F.struct("snapshot_date", F.col("notified_on").isNull().alias("missing"), "notified_on")
    first = obs.where(F.col("snapshot_date").isNotNull()).groupBy("link").agg(F.min(seen).alias("first")).select("link", "first.*")
    # Observations without a link tell of no link's lag, only of their date.
    lag = F.when(F.col("link").isNotNull(), F.datediff("snapshot_date", "notified_on"))
    by_date = (
        first.select("snapshot_date", lag.alias("lag"))
        .groupBy("snapshot_date")
        .agg(
            F.count("lag").alias("links"),
            F.min("lag").cast("int").alias("min_lag"),
            F.max("lag").cast("int").alias("max_lag"),
            F.avg("lag").alias("mean_lag"),
            F.count(F.when(F.col("lag") < 0, F.lit(1))).alias("future"),
        )
    )
    # One row per observed date is left, the earliest among them.
    earliest = F.min("snapshot_date").over(Window.partitionBy())
    return by_date.withColumn("earliest", earliest).where("snapshot_date > earliest and links > 0").drop("earliest")


def history_scd2(obs: DataFrame) -> DataFrame:
    """Versions of every link: maximal runs of consecutive observed dates with one etag.

    Several etags of a link on one date resolve to the greatest; a null etag reads as
    'No data provided'. valid_to is the observed date following the run, null when the run reaches
    the last observed date.
    """
    # Every later step is keyed by link (the per-date choice, the window over a link's dates and
    # the grouping of runs), so one shuffle on link serves all of them. A link is one controller,
    # so no link is hot.
    per_day = (
        obs.repartition("link")
        .groupBy("link", "snapshot_date")
        .agg(F.max(F.coalesce(F.col("etag"), F.lit(NO_DATA))).alias("etag"))
    )
    steps = _date_steps(obs.select("snapshot_date").distinct())
    dated = per_day.join(steps.select("snapshot_date", "idx", "next_date"), "snapshot_date")
    w = Window.partitionBy("link").orderBy("idx")
    prev_idx = F.lag("idx").over(w)
    prev_etag = F.lag("etag").over(w)
    starts = dated.withColumn(
        "_start", (prev_idx.isNull() | (prev_idx != F.col("idx") - 1) | (prev_etag != F.col("etag"))).cast("int")
    )
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = runs.groupBy("link", "_run").agg(
        F.first("etag").alias("etag"),
        F.min("snapshot_date").alias("valid_from"),
        F.max_by("next_date", "idx").alias("valid_to"),
    )
    return versions.select("link", "etag", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def dedup_records(accepted_flat: DataFrame) -> DataFrame:
    """One row per (snapshot_date, link) of accepted rows, flagging links whose copies disagree.

    company_number and etag come from the latest copy (landed_at, then line_no); the copies
    disagree when the smallest and largest of their 27 columns differ, which Spark computes with
    map-side partial aggregation.
    """
    whole = F.struct(*[F.col(c) for c in FLAT_COLUMNS])
    order = F.struct("landed_at", "line_no")
    return (
        accepted_flat.where(F.col("link") != NO_DATA)
        .groupBy("snapshot_date", "link")
        .agg(
            F.max_by(F.struct("company_number", "etag"), order).alias("_latest"),
            F.count(F.lit(1)).alias("copies"),
            (F.min(whole) != F.max(whole)).alias("conflicting"),
        )
        .select("snapshot_date", "link", "_latest.company_number", "_latest.etag", "copies", "conflicting")
    )


def upsert_current(current: DataFrame, records: DataFrame, snapshot_date) -> DataFrame:
    """Merge one snapshot's records (one per link) into the flat current state, keyed by link.

    The state's identical rows are collapsed first. A state link present in the snapshot takes the
    snapshot's record: 'updated' when the etag differs (loaded_on becomes the snapshot date), else
    'unchanged' (state row and loaded_on kept). A snapshot link absent from the state is 'inserted'
    with loaded_on the snapshot date; a state link absent from the snapshot is 'kept'. Nothing is
    deleted. Links compare exactly. Rows with the link 'No data provided' match nothing, so they are
    added beside the join instead of meeting in one of its tasks.
    """
    cols = FLAT_COLUMNS + ["loaded_on"]
    state = current.select(*cols).distinct()
    newest = records.where(F.col("snapshot_date") == F.lit(snapshot_date)).select(
        *FLAT_COLUMNS, F.col("snapshot_date").alias("loaded_on")
    )
    old = state.select(*[F.col(c).alias("o_" + c) for c in cols])
    new = newest.select(*[F.col(c).alias("n_" + c) for c in cols])
    merged = (
        old.where(F.col("o_link") != NO_DATA)
        .join(new.where(F.col("n_link") != NO_DATA), F.col("o_link") == F.col("n_link"), "full_outer")
        .unionByName(old.where(F.col("o_link") == NO_DATA), allowMissingColumns=True)
        .unionByName(new.where(F.col("n_link") == NO_DATA), allowMissingColumns=True)
    )
    change = (
        F.when(F.col("o_link").isNull(), F.lit("inserted"))
        .when(F.col("n_link").isNull(), F.lit("kept"))
        .when(F.col("o_etag") != F.col("n_etag"), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    take_new = change.isin("inserted", "updated")
    return merged.select(
        *[F.when(take_new, F.col("n_" + c)).otherwise(F.col("o_" + c)).alias(c) for c in cols],
        change.alias("change"),
    )
