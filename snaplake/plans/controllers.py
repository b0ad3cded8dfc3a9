"""Analyses of controllers over snapshot records (see snaplake.plans.records).

Every function takes a snapshot-records frame and returns a small result; the functions about
"the latest snapshot" expect the records of that one snapshot
(snaplake.plans.records.latest_snapshot_records), so only its lines are ever read. Grouping by company is
skew-prone (one company may hold a large share of all records), so the company-level results are
plain aggregations, which Spark pre-aggregates on the map side, never windows or collected lists
of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions.text import normalize_company_number, normalize_name, unicode_trim
from snaplake.plans.records import is_active
from snaplake.registry import (
    EPOCH,
    FLAT_COLUMNS,
    KIND_CORPORATE,
    KIND_INDIVIDUAL,
    KIND_LEGAL,
    KIND_STATEMENT,
    KIND_SUPER_SECURE,
    NO_DATA,
)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def controllers_per_company(records: DataFrame) -> DataFrame:
    """Per snapshot and company: active, ceased and statement records."""
    statement = F.col("kind") == KIND_STATEMENT
    return (
        records.withColumn("company_number", normalize_company_number("company_number"))
        .groupBy("snapshot_date", "company_number")
        .agg(
            _count_if(is_active()).alias("active"),
            _count_if(~statement & ~is_active()).alias("ceased"),
            _count_if(statement).alias("statements"),
        )
    )


def companies_without_individual(records: DataFrame) -> DataFrame:
    """Companies of the latest snapshot with active controllers, none of them an individual."""
    latest = records.where(is_active())
    kind = F.col("kind")
    per_company = (
        latest.withColumn("company_number", normalize_company_number("company_number"))
        .groupBy("company_number")
        .agg(
            F.count(F.lit(1)).alias("active"),
            _count_if(kind == KIND_CORPORATE).alias("corporate"),
            _count_if(kind == KIND_LEGAL).alias("legal"),
            _count_if(kind == KIND_SUPER_SECURE).alias("super_secure"),
            _count_if(kind == KIND_INDIVIDUAL).alias("_individual"),
        )
    )
    return per_company.where(F.col("_individual") == 0).drop("_individual")


def natures_of_control_counts(records: DataFrame) -> DataFrame:
    """Per snapshot, kind and nature of control: records whose list holds it (once per record)."""
    natures = F.array_distinct(F.col("natures_of_control"))
    return (
        records.select("snapshot_date", "kind", F.explode_outer(natures).alias("nature"))
        .groupBy("snapshot_date", "kind", "nature")
        .agg(F.count(F.lit(1)).alias("controllers"))
    )


def birth_decade_distribution(records: DataFrame) -> DataFrame:
    """Latest snapshot's individuals by birth decade: distinct persons and records."""
    people = records.where(F.col("kind") == KIND_INDIVIDUAL)
    year = F.col("birth_year")
    decade = F.when(year != 0, year - year % 10).cast("int")
    key = F.struct(
        F.lower(unicode_trim("forename")),
        F.lower(unicode_trim("surname")),
        F.col("birth_month"),
        F.col("birth_year"),
    )
    return (
        people.select(decade.alias("decade"), key.alias("person"))
        .groupBy("decade")
        .agg(F.count_distinct("person").alias("persons"), F.count(F.lit(1)).alias("records"))
    )


def residence_country_counts(records: DataFrame) -> DataFrame:
    """Latest snapshot's individuals by country of residence, ignoring case and spacing."""
    people = records.where(F.col("kind") == KIND_INDIVIDUAL)
    country = F.when(F.col("country_of_residence") != NO_DATA, normalize_name("country_of_residence"))
    return people.groupBy(country.alias("country")).agg(F.count(F.lit(1)).alias("records"))


def person_key_columns() -> list[F.Column]:
    """forename, surname (trimmed, inner runs one space, lower-cased), birth_month, birth_year."""
    return [
        normalize_name("forename").alias("forename"),
        normalize_name("surname").alias("surname"),
        F.col("birth_month"),
        F.col("birth_year"),
    ]


def identifiable_individuals(records: DataFrame) -> DataFrame:
    """Individual records that carry a usable person key."""
    return records.where(
        (F.col("kind") == KIND_INDIVIDUAL)
        & (F.col("birth_year") != 0)
        & (F.col("forename") != NO_DATA)
        & (F.col("surname") != NO_DATA)
    )


def persons_with_many_companies(records: DataFrame, min_companies: int = 3) -> DataFrame:
    """Individuals actively controlling at least `min_companies` companies in the latest snapshot.

    Person-company pairs are made distinct first, so a person's group holds one row per company.
    """
    people = identifiable_individuals(records.where(is_active()))
    pairs = people.select(
        *person_key_columns(), normalize_company_number("company_number").alias("company_number")
    ).distinct()
    key = ["forename", "surname", "birth_month", "birth_year"]
    return (
        pairs.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("companies"),
            F.sort_array(F.collect_list("company_number")).alias("company_numbers"),
        )
        .where(F.col("companies") >= min_companies)
    )


def statement_companies(records: DataFrame) -> DataFrame:
    """Companies of the latest snapshot with a statement and no active controller."""
    latest = records.withColumn("company_number", normalize_company_number("company_number"))
    is_statement = F.col("kind") == KIND_STATEMENT
    per_company = latest.groupBy("company_number").agg(
        _count_if(is_statement).alias("statements"),
        _count_if(is_active()).alias("_active"),
        F.sort_array(F.collect_set(F.when(is_statement, F.col("statement")))).alias("statement_texts"),
    )
    return per_company.where((F.col("statements") > 0) & (F.col("_active") == 0)).select(
        "company_number", "statements", "statement_texts"
    )


def ceased_consistency(records: DataFrame) -> DataFrame:
    """Records (of the latest snapshot) whose ceased flag, cessation date and snapshot date disagree."""
    latest = records
    epoch = F.lit(EPOCH)
    issue = (
        F.when(F.col("ceased_on") > F.col("snapshot_date"), F.lit("date_in_future"))
        .when(F.col("ceased") & (F.col("ceased_on") == epoch), F.lit("flag_without_date"))
        .when(~F.col("ceased") & (F.col("ceased_on") > epoch), F.lit("date_without_flag"))
    )
    return (
        latest.select("link", "company_number", "ceased", "ceased_on", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def future_notifications(records: DataFrame) -> DataFrame:
    """Records notified after the date of the snapshot that contains them."""
    return records.where(
        (F.col("notified_on") != F.lit(EPOCH)) & (F.col("notified_on") > F.col("snapshot_date"))
    ).select(
        "snapshot_date",
        "link",
        "company_number",
        "notified_on",
        F.datediff("notified_on", "snapshot_date").cast("int").alias("days_ahead"),
    )


def latest_psc_by_link(records: DataFrame) -> DataFrame:
    """Each link's record from its latest snapshot, with first and last dates seen."""
    rest = [c for c in FLAT_COLUMNS if c != "link"]
    agg = records.groupBy("link").agg(
        F.max_by(F.struct(*rest), F.col("snapshot_date")).alias("_r"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
    )
    return agg.select(*[F.col(f"_r.{c}") if c != "link" else F.col("link") for c in FLAT_COLUMNS], "first_seen", "last_seen")


def date_steps(spark, dates: list) -> DataFrame:
    """(snapshot_date, previous_date, next_date) for a list of snapshot dates.

    The list holds one date per delivered snapshot, so it is built on the driver as a tiny frame
    whose size is known, and joins against it are broadcast.
    """
    days = sorted(set(d for d in dates if d is not None))
    rows = [(d, days[i - 1] if i else None, days[i + 1] if i + 1 < len(days) else None) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, "snapshot_date date, previous_date date, next_date date")


def snapshot_diff(records: DataFrame, dates: list) -> DataFrame:
    """Links added, removed or changed (by etag) between consecutive snapshot dates.

    `dates` are the snapshot dates to pair (those of the lines, even a date without records). Each
    record plays two roles: the "after" side of the pair ending on its date and the "before" side
    of the pair starting there. Tagging both roles and grouping by (pair, link) gives every link's
    two sides in one grouped aggregation, so the records are shuffled once and never self-joined.
    """
    steps = F.broadcast(date_steps(records.sparkSession, dates))
    side = F.struct("company_number", "etag")
    tagged = records.select("snapshot_date", "link", side.alias("_v")).join(steps, "snapshot_date").select(
        "link",
        F.explode(
            F.array(
                F.struct(F.col("snapshot_date").alias("pair"), F.lit(False).alias("before"), F.col("_v").alias("v")),
                F.struct(F.col("next_date").alias("pair"), F.lit(True).alias("before"), F.col("_v").alias("v")),
            )
        ).alias("t"),
    )
    paired = (
        tagged.where(F.col("t.pair").isNotNull())
        .groupBy(F.col("t.pair").alias("snapshot_date"), "link")
        .agg(
            F.max(F.when(F.col("t.before"), F.col("t.v"))).alias("b"),
            F.max(F.when(~F.col("t.before"), F.col("t.v"))).alias("a"),
        )
        .join(steps.select("snapshot_date", "previous_date"), "snapshot_date")
        .where(F.col("previous_date").isNotNull())
    )
    change = (
        F.when(F.col("b").isNull(), F.lit("added"))
        .when(F.col("a").isNull(), F.lit("removed"))
        .when(F.col("b.etag") != F.col("a.etag"), F.lit("changed"))
    )
    return paired.select(
        "snapshot_date",
        "previous_date",
        "link",
        F.coalesce(F.col("a.company_number"), F.col("b.company_number")).alias("company_number"),
        change.alias("change"),
        F.col("b.etag").alias("etag_before"),
        F.col("a.etag").alias("etag_after"),
    ).where(F.col("change").isNotNull())


def company_controller_changes(diff: DataFrame) -> DataFrame:
    """Per company and consecutive pair of snapshots: controllers added, removed and changed.

    `diff` is the output of snapshot_diff. Company numbers are compared in their normalised form.
    Counting is a partially aggregated group-by, so a company with very many controllers costs one
    partial row per task.
    """
    change = F.col("change")
    return (
        diff.withColumn("company_number", normalize_company_number("company_number"))
        .groupBy("snapshot_date", "previous_date", "company_number")
        .agg(
            _count_if(change == "added").alias("added"),
            _count_if(change == "removed").alias("removed"),
            _count_if(change == "changed").alias("changed"),
        )
    )


def verification_overdue(records: DataFrame) -> DataFrame:
    """Active individual controllers (of one snapshot) whose identity verification statement was
    due before the snapshot date and has not been made (no statement date)."""
    due = F.col("appointment_verification_statement_due_on")
    made = F.col("appointment_verification_statement_date")
    return records.where(
        is_active()
        & (F.col("kind") == KIND_INDIVIDUAL)
        & (due != F.lit(EPOCH))
        & (due < F.col("snapshot_date"))
        & (made == F.lit(EPOCH))
    ).select(
        "snapshot_date",
        "link",
        "company_number",
        "appointment_verification_statement_due_on",
        F.datediff("snapshot_date", due).cast("int").alias("days_overdue"),
    )


def controller_tenure(records: DataFrame, dates: list) -> DataFrame:
    """Per controller link: first and last snapshot listing it, how many snapshots list it, its
    longest run of consecutive snapshots, and whether the latest snapshot lists it.

    `dates` are all snapshot dates (those of the lines). A link's runs are found with a window per
    link over its own listing dates, which are at most one per snapshot, so no group grows with the
    data beyond the number of snapshots.
    """
    from pyspark.sql import Window

    days = sorted(set(d for d in dates if d is not None))
    spark = records.sparkSession
    index = F.broadcast(spark.createDataFrame([(d, i) for i, d in enumerate(days)], "snapshot_date date, idx int"))
    seen = records.select("link", "snapshot_date").distinct().join(index, "snapshot_date")
    run = F.col("idx") - F.row_number().over(Window.partitionBy("link").orderBy("idx"))
    runs = seen.withColumn("_run", run).groupBy("link", "_run").agg(
        F.min("snapshot_date").alias("_from"), F.max("snapshot_date").alias("_to"), F.count(F.lit(1)).alias("_len")
    )
    latest = days[-1] if days else None
    return runs.groupBy("link").agg(
        F.min("_from").alias("first_seen"),
        F.max("_to").alias("last_seen"),
        F.sum("_len").alias("snapshots"),
        F.max("_len").alias("longest_run"),
    ).select(
        "link", "first_seen", "last_seen", "snapshots", "longest_run",
        (F.col("last_seen") == F.lit(latest)).alias("listed_in_latest"),
    )


def sanctioned_controllers(lines: DataFrame) -> DataFrame:
    """Snapshot records (of the given lines) whose line marks the controller as sanctioned.

    `data.is_sanctioned` lies outside the fixed record layout, so it is read from the parsed line
    itself; only a JSON `true` counts (text such as "true" does not). The per-link choice of the
    latest copy is the same as for every snapshot record.
    """
    from snaplake.operators.lines import deal_lines, parse_typed
    from snaplake.operators.project import project_record
    from snaplake.plans.records import latest_per_link

    flag = F.try_variant_get(F.col("_parsed"), "$[0].data.is_sanctioned", "variant")
    sanctioned = (F.schema_of_variant(flag) == "BOOLEAN") & F.try_variant_get(flag, "$", "boolean")
    classified = parse_typed(deal_lines(lines), keep_parsed=True)
    accepted = classified.where(F.col("reason").isNull()).withColumn("_sanctioned", F.coalesce(sanctioned, F.lit(False)))
    flat = project_record(accepted, keep=["snapshot_date", "landed_at", "line_no", "_sanctioned"], validated=True)
    latest = latest_per_link(flat, ["company_number", "name", "kind", "_sanctioned"])
    return latest.where("_sanctioned").select("snapshot_date", "link", "company_number", "name", "kind")


def record_field_changes(records: DataFrame, dates: list) -> DataFrame:
    """One row per field that differs between a controller's records of two consecutive snapshot dates.

    Columns: snapshot_date, previous_date, link, field, value_before, value_after, etag_changed. Values are
    compared and given as text; natures_of_control as its distinct elements in order. `dates` are the
    snapshot dates to pair. Records come partitioned by link, so looking back at a link's previous record
    needs no further shuffle, and a link has one record a snapshot.
    """
    natures = F.array_join(F.array_sort(F.array_distinct("natures_of_control")), ", ")
    listed = F.when(F.size("natures_of_control") > 0, natures).otherwise(NO_DATA)
    fields = {name: F.col(name).cast("string") for name in FLAT_COLUMNS if name not in ("link", "etag")}
    fields["natures_of_control"] = listed
    texts = records.select("snapshot_date", "link", "etag", F.array(*fields.values()).alias("after"))
    by_date = Window.partitionBy("link").orderBy("snapshot_date")
    before = {name: F.lag(column).over(by_date) for name, column in (("before", "after"), ("etag_before", "etag"), ("date_before", "snapshot_date"))}
    steps = F.broadcast(date_steps(records.sparkSession, dates).select("snapshot_date", "previous_date"))
    pairs = texts.withColumns(before).join(steps, "snapshot_date").where("date_before = previous_date")
    names = F.array(*map(F.lit, fields))
    compared = F.arrays_zip(names.alias("field"), F.col("before").alias("value_before"), F.col("after").alias("value_after"))
    changed = F.filter(compared, lambda field: ~field["value_before"].eqNullSafe(field["value_after"]))
    return pairs.select(
        "snapshot_date", "previous_date", "link", F.inline(changed).alias("field", "value_before", "value_after"), (F.col("etag") != F.col("etag_before")).alias("etag_changed")
    )


def disclosure_gaps(records: DataFrame) -> DataFrame:
    """Per company, each longest run of days on which none of its records was in force.

    Columns: company_number, gap_from, gap_to, days, still_open (the gap reaches the snapshot's date) and
    certain (every record of the company says when it was in force). A record is in force from its
    notification to the day before it ceased. The days from a company's first notification to the
    snapshot's date are looked at.

    Records are combined by their first day before a company's days are put in order, so a company with very
    many records costs at most one row for each day.
    """
    epoch, last_day = F.lit(EPOCH), F.col("snapshot_date")
    unknown = (F.col("notified_on") == epoch) | (F.col("ceased") & (F.col("ceased_on") == epoch))
    # `until` is the first day no longer in force.
    until = F.when(F.col("ceased_on") == epoch, F.date_add(last_day, 1)).otherwise(F.least("ceased_on", F.date_add(last_day, 1)))
    company = ["snapshot_date", "company_number"]
    days = (
        records.select(
            "snapshot_date",
            normalize_company_number("company_number").alias("company_number"),
            F.when(~unknown, F.col("notified_on")).alias("start"),
            until.alias("until"),
        )
        .groupBy(*company, "start")
        .agg(F.max("until").alias("until"))
        .withColumn("certain", F.every(F.col("start").isNotNull()).over(Window.partitionBy(*company)))
        .where(F.col("start") <= last_day)
    )
    in_order = Window.partitionBy(*company).orderBy("start")
    # A record that ceased at once covers no day; only as the first one does it matter, as it opens the history.
    days = days.withColumn("place", F.row_number().over(in_order)).where("place = 1 or until > start")
    covered = F.greatest(F.max("until").over(in_order), F.min("start").over(in_order))
    following = F.lead("start", 1).over(in_order)
    gaps = days.select(
        *company, "certain", covered.alias("gap_from"), F.date_sub(F.coalesce(following, F.date_add(last_day, 1)), 1).alias("gap_to")
    )
    return gaps.where("gap_from <= gap_to").select(
        "company_number",
        "gap_from",
        "gap_to",
        (F.datediff("gap_to", "gap_from") + 1).alias("days"),
        (F.col("gap_to") == last_day).alias("still_open"),
        "certain",
    )


def controllers_in_force(records: DataFrame, months: int = 3) -> DataFrame:
    """(on_date, company_number, link, kind, controllers): who controlled each company on the first day of every quarter.

    A record of one snapshot is in force from its notification to the day before it ceased; those of unknown
    period and statements are left out. controllers counts the company's records in force that day. `months`
    is the distance between the days looked at, which start from a January.

    Records are counted by company and day first. They then meet one row for each company, which lists its
    counted days, and take from it the days they cover. So the many rows of the result are never joined.
    """
    epoch, last_day = F.lit(EPOCH), F.col("snapshot_date")
    known = (F.col("notified_on") != epoch) & ~(F.col("ceased") & (F.col("ceased_on") == epoch))
    until = F.when(F.col("ceased_on") == epoch, last_day).otherwise(F.least(F.date_sub("ceased_on", 1), last_day))
    year = F.trunc("notified_on", "year")
    every_day = F.sequence(year, F.greatest(F.col("until"), year), F.make_interval(months=F.lit(months)))
    covers = lambda day: (day >= F.col("notified_on")) & (day <= F.col("until"))
    held = records.where((F.col("kind") != KIND_STATEMENT) & known).select(
        normalize_company_number("company_number").alias("company_number"), "link", "kind", "notified_on", until.alias("until")
    )
    counts = (
        held.select("company_number", F.explode(F.filter(every_day, covers)).alias("on_date"))
        .groupBy("company_number", "on_date")
        .agg(F.count(F.lit(1)).alias("controllers"))
    )
    days = counts.groupBy("company_number").agg(F.collect_list(F.struct("on_date", "controllers")).alias("days"))
    in_force = held.join(days, "company_number").select(
        "company_number", "link", "kind", F.inline(F.filter("days", lambda day: covers(day["on_date"])))
    )
    return in_force.select("on_date", "company_number", "link", "kind", "controllers")
