"""Runnable jobs: each takes a SparkSession and the folder holding the lake's tables.

A job reads the stored tables it needs (`<tables_dir>/<name>.parquet`), runs the library's
operators on them and returns the result as a DataFrame. Jobs that write outputs write them to a
fresh folder under the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.casts import lenient_int
from snaplake.functions.dates import lenient_date
from snaplake.operators import lines as lines_ops
from snaplake.operators import project, reshape, serialize, typed
from snaplake.plans import approx, circles, graph, ingest, landing
from snaplake.plans import controllers as ctl
from snaplake.plans import history as hist
from snaplake.plans import ownership, persons
from snaplake.plans import quality as qa
from snaplake.plans.records import (
    ACTIVITY,
    accepted_flat,
    classified_lines,
    latest_per_link,
    latest_snapshot_date,
    latest_snapshot_records,
    snapshot_records,
)
from snaplake.registry import (
    FLAT_COLUMNS,
    FLAT_DATE_COLUMNS,
    FLAT_LAYOUT,
    FLAT_TEXT_COLUMNS,
    LONG_DATE_COLUMNS,
    LONG_INT_CASTS,
    NO_DATA,
    UNICODE_WHITESPACE,
)
from snaplake.session import cut_lineage, stored, work_dir
from snaplake.sinks import clustered, files
from snaplake.streaming import lines as streams
from snaplake.sources import parts
from snaplake.sources.tables import read_table, table_path


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "psc_lines")


def _records(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Snapshot records with the columns that a report reads (beside snapshot_date and link)."""
    return snapshot_records(_lines(spark, tables_dir), list(columns))


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classified_lines(_lines(spark, tables_dir))


def _latest(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """As `_records`, of the latest snapshot only (its lines alone are read)."""
    return latest_snapshot_records(_lines(spark, tables_dir), list(columns))


# The columns that tell one person from another.
PERSON = ["kind", "forename", "surname", "birth_month", "birth_year"]


# --- controller analyses over snapshot records -------------------------------------------------


def controllers_per_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctl.controllers_per_company(_records(spark, tables_dir, "company_number", *ACTIVITY))


def companies_without_individual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctl.companies_without_individual(_latest(spark, tables_dir, "company_number", *ACTIVITY))


def natures_of_control_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctl.natures_of_control_counts(_records(spark, tables_dir, "kind", "natures_of_control"))


def birth_decade_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctl.birth_decade_distribution(_latest(spark, tables_dir, *PERSON))


def residence_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctl.residence_country_counts(_latest(spark, tables_dir, "kind", "country_of_residence"))


def persons_with_many_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctl.persons_with_many_companies(_latest(spark, tables_dir, "company_number", "ceased", "ceased_on", *PERSON), min_companies=3)


def statement_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctl.statement_companies(_latest(spark, tables_dir, "company_number", "statement", *ACTIVITY))


def ceased_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctl.ceased_consistency(_latest(spark, tables_dir, "company_number", "ceased", "ceased_on"))


def future_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctl.future_notifications(_records(spark, tables_dir, "company_number", "notified_on"))


def latest_psc_by_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctl.latest_psc_by_link(_records(spark, tables_dir, *FLAT_COLUMNS))


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    dates = [r[0] for r in lines.select("snapshot_date").distinct().collect()]
    return ctl.snapshot_diff(snapshot_records(lines, ["company_number", "etag"]), dates)


def company_controller_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company and consecutive pair of line snapshots: controllers added, removed, changed."""
    lines = _lines(spark, tables_dir)
    dates = [r[0] for r in lines.select("snapshot_date").distinct().collect()]
    return ctl.company_controller_changes(ctl.snapshot_diff(snapshot_records(lines, ["company_number", "etag"]), dates))


def record_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every changed field of every controller between consecutive line snapshots, before and after."""
    lines = _lines(spark, tables_dir)
    dates = [r[0] for r in lines.select("snapshot_date").distinct().collect()]
    return ctl.record_field_changes(snapshot_records(lines, [*FLAT_COLUMNS, "natures_of_control"]), dates)


def disclosure_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a company of the latest snapshot had neither a controller nor a statement in force."""
    return ctl.disclosure_gaps(_latest(spark, tables_dir, "company_number", "notified_on", "ceased", "ceased_on"))


def match_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A person id for every individual's record of the latest snapshot, despite spelling variants."""
    return persons.match_persons(_latest(spark, tables_dir, "company_number", *PERSON))


def controllers_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who controlled each company on the first day of every quarter, by the latest snapshot."""
    # The records are read for the rows and for their counts. As a table their size is known, so joins don't broadcast them.
    return ctl.controllers_in_force(stored(_latest(spark, tables_dir, "company_number", "notified_on", *ACTIVITY), "records"))


def match_corporate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register companies behind corporate controllers without a usable registration number, by name."""
    return ownership.match_corporate_names(_latest(spark, tables_dir, "company_number", "registration_number", "name", *ACTIVITY))


def effective_control_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who owns more than a quarter of each company through all chains of companies, between two bounds."""
    columns = ["company_number", "registration_number", "natures_of_control", "ceased", "ceased_on", *PERSON]
    return ownership.effective_shares(ownership.share_holdings(stored(_latest(spark, tables_dir, *columns), "records")))


def controller_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per controller link: first and last line snapshot, snapshots listing it, longest unbroken run."""
    lines = _lines(spark, tables_dir)
    dates = [r[0] for r in lines.select("snapshot_date").distinct().collect()]
    return ctl.controller_tenure(snapshot_records(lines, ["line_no"]), dates)


def sanctioned_controllers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Controllers of the latest snapshot whose record marks them as sanctioned."""
    lines = _lines(spark, tables_dir)
    day = latest_snapshot_date(lines)
    return ctl.sanctioned_controllers(lines.where(F.col("snapshot_date") == F.lit(day)))


def verification_overdue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active individuals of the latest snapshot whose verification statement is overdue."""
    verification = ["appointment_verification_statement_date", "appointment_verification_statement_due_on"]
    return ctl.verification_overdue(_latest(spark, tables_dir, "company_number", *ACTIVITY, *verification))


# --- line and delivery quality -----------------------------------------------------------------


def line_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.line_accounting(_lines(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.reject_summary(_lines(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.duplicate_lines(_lines(spark, tables_dir))


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.late_files(_lines(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.redelivered_files(_lines(spark, tables_dir))


def reconcile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, the record count on its summary line against the lines received."""
    return qa.reconcile_totals(_lines(spark, tables_dir))


def company_number_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.company_number_audit(_classified(spark, tables_dir))


def field_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.field_fill_rates(_classified(spark, tables_dir))


def date_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.date_format_audit(_lines(spark, tables_dir))


def long_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.long_fanout(_lines(spark, tables_dir))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.schema_drift(_lines(spark, tables_dir))


# --- nested records ----------------------------------------------------------------------------


def _nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "psc_nested")


def flatten_structs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.flatten_structs(_nested(spark, tables_dir))


# psc_nested's leaves in stored order, as (bare name, DuckDB path) pairs; used by the reference SQL
# of the flattening, exploding and casting jobs below.
_NESTED_LEAVES = [
    ("company_number", "company_number"),
    ("snapshot_date", "snapshot_date"),
    *[(n, f"data['{n}']") for n in ["name", "kind", "etag", "ceased", "ceased_on", "notified_on",
                                    "country_of_residence", "nationality", "natures_of_control", "statement"]],
    *[(n, f"data['name_elements']['{n}']") for n in ["forename", "surname", "title", "middle_name"]],
    *[(n, f"data['date_of_birth']['{n}']") for n in ["month", "year"]],
    *[(n, f"data['address']['{n}']") for n in ["address_line_1", "address_line_2", "country", "locality",
                                              "postal_code", "premises", "region"]],
    *[(n, f"data['identification']['{n}']") for n in ["country_registered", "legal_authority", "legal_form",
                                                      "place_registered", "registration_number"]],
    *[(n, f"data['verification_details']['{n}']") for n in [
        "appointment_verification_statement_date", "appointment_verification_statement_due_on",
        "anti_money_laundering_supervisory_bodies", "identity_verified_on", "appointment_verification_start_on",
        "appointment_verification_end_on"]],
    ("self", "data['links']['self']"),
]
_NESTED_LISTS = ["natures_of_control", "anti_money_laundering_supervisory_bodies"]

# Reference SQL (DuckDB) for flatten_structs over psc_nested.
FLATTEN_NESTED_SQL = "SELECT " + ", ".join(f"{path} AS {name}" for name, path in _NESTED_LEAVES) + " FROM psc_nested"


def _exploded_sql(select_list: str) -> str:
    """Each list leaf unnested in turn, a null or empty list giving one null row."""
    inner = FLATTEN_NESTED_SQL
    for lst in _NESTED_LISTS:
        others = ", ".join(n for n, _ in _NESTED_LEAVES if n != lst)
        inner = (
            f"SELECT {others}, unnest(CASE WHEN {lst} IS NULL OR len({lst}) = 0 THEN [NULL::VARCHAR] "
            f"ELSE {lst} END) AS {lst} FROM ({inner})"
        )
    return f"SELECT {select_list} FROM ({inner})"


# Reference SQL (DuckDB) for normalize_nested.
NORMALIZE_NESTED_SQL = _exploded_sql(", ".join(n for n, _ in _NESTED_LEAVES))


def explode_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.explode_lists(read_table(spark, tables_dir, "embeddings"))


# Reference SQL (DuckDB) for explode_lists over the embeddings table.
EXPLODE_EMBEDDINGS_SQL = """
SELECT vec_id,
       unnest(CASE WHEN embedding IS NULL OR len(embedding) = 0 THEN [NULL::FLOAT] ELSE embedding END) AS embedding,
       label
FROM embeddings
"""


def normalize_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.normalize_nested(_nested(spark, tables_dir))


def cast_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = reshape.flatten_structs(_nested(spark, tables_dir))
    return reshape.cast_types(flat, LONG_INT_CASTS, LONG_DATE_COLUMNS)


def lenient_int_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    n = _nested(spark, tables_dir)
    return n.select(
        "company_number",
        F.col("data.links.self").alias("link"),
        lenient_int(F.col("data.date_of_birth.month"), "tinyint").alias("month"),
        lenient_int(F.col("data.date_of_birth.year"), "tinyint").alias("year"),
    )


# Reference SQL (DuckDB) for lenient_int_cast.
LENIENT_INT_CAST_SQL = """
SELECT company_number, data['links']['self'] AS link,
       TRY_CAST(data['date_of_birth']['month'] AS TINYINT) AS month,
       TRY_CAST(data['date_of_birth']['year'] AS TINYINT) AS year
FROM psc_nested
"""


def lenient_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    n = _nested(spark, tables_dir)
    return n.select(
        "company_number",
        F.col("data.links.self").alias("link"),
        lenient_date(F.col("data.notified_on")).alias("notified_on"),
        lenient_date(F.col("data.ceased_on")).alias("ceased_on"),
    )


def _ymd_sql(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN TRY_CAST("
        f"split_part({text}, '-', 1) || '-' || lpad(split_part({text}, '-', 2), 2, '0') || '-' || "
        f"lpad(split_part({text}, '-', 3), 2, '0') AS DATE) END"
    )


# Reference SQL (DuckDB) for lenient_date_parse.
LENIENT_DATE_PARSE_SQL = f"""
SELECT company_number, data['links']['self'] AS link,
       {_ymd_sql("data['notified_on']")} AS notified_on,
       {_ymd_sql("data['ceased_on']")} AS ceased_on
FROM psc_nested
"""


def _flat_sql(defaults: bool) -> str:
    """DuckDB select list of the 27 flat columns from psc_nested, with or without defaults."""
    cols = []
    for name, path, kind in FLAT_LAYOUT:
        parts = path.split(".")
        ref = parts[0] + "".join(f"['{p}']" for p in parts[1:])
        if kind == "date":
            ref = _ymd_sql(ref)
        if defaults:
            default = {"string": "'No data provided'", "date": "DATE '1970-01-01'", "boolean": "false", "int": "0"}[kind]
            ref = ref if name == "company_number" else f"coalesce({ref}, {default})"
        cols.append(f"{ref} AS {name}")
    return ",\n       ".join(cols)


def _dates_valid_sql() -> str:
    checks = []
    for _, path, kind in FLAT_LAYOUT:
        if kind == "date":
            parts = path.split(".")
            ref = parts[0] + "".join(f"['{p}']" for p in parts[1:])
            checks.append(f"({ref} IS NULL OR {_ymd_sql(ref)} IS NOT NULL)")
    return " AND ".join(checks)


# Reference SQL (DuckDB) for cast_types: month and year to TINYINT, the seven dates parsed leniently.
CAST_TYPES_SQL = "SELECT " + ", ".join(
    f"TRY_CAST({name} AS TINYINT) AS {name}" if name in LONG_INT_CASTS
    else f"{_ymd_sql(name)} AS {name}" if name in LONG_DATE_COLUMNS
    else name
    for name, _ in _NESTED_LEAVES
) + f" FROM ({FLATTEN_NESTED_SQL})"


def _nested_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    n = _nested(spark, tables_dir)
    return project.flat_layout(n.where(F.col("data").isNotNull()))


def fill_missing_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = project.fill_missing_strings(_nested_flat(spark, tables_dir))
    return flat.select("company_number", *FLAT_TEXT_COLUMNS)


def fill_missing_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = project.fill_missing_dates(_nested_flat(spark, tables_dir))
    return flat.select("company_number", "link", *FLAT_DATE_COLUMNS)


def fill_missing_scalars(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = project.fill_missing_scalars(_nested_flat(spark, tables_dir))
    return flat.select("company_number", "link", "ceased", "birth_month", "birth_year")


# Reference SQL (DuckDB) for project_record: valid rows of psc_nested in the flat layout with defaults.
PROJECT_RECORD_SQL = f"""
SELECT {_flat_sql(True)}
FROM psc_nested WHERE data IS NOT NULL AND {_dates_valid_sql()}
"""

# Reference SQL (DuckDB) for fill_missing_strings.
FILL_MISSING_STRINGS_SQL = f"""
SELECT company_number, {", ".join(f"coalesce({c}, 'No data provided') AS {c}" for c in FLAT_TEXT_COLUMNS)}
FROM (SELECT {_flat_sql(False)} FROM psc_nested WHERE data IS NOT NULL)
"""

# Reference SQL (DuckDB) for fill_missing_dates.
FILL_MISSING_DATES_SQL = f"""
SELECT company_number, link, {", ".join(f"coalesce({c}, DATE '1970-01-01') AS {c}" for c in FLAT_DATE_COLUMNS)}
FROM (SELECT {_flat_sql(False)} FROM psc_nested WHERE data IS NOT NULL)
"""

# Reference SQL (DuckDB) for fill_missing_scalars.
FILL_MISSING_SCALARS_SQL = """
SELECT company_number, data['links']['self'] AS link, coalesce(data['ceased'], false) AS ceased,
       coalesce(data['date_of_birth']['month'], 0) AS birth_month,
       coalesce(data['date_of_birth']['year'], 0) AS birth_year
FROM psc_nested WHERE data IS NOT NULL
"""


def project_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project.project_record(_nested(spark, tables_dir))



def nested_to_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serialize.to_json_lines(_nested(spark, tables_dir), ["company_number", "data"], keep=["company_number"])


# --- history across stored snapshots -----------------------------------------------------------


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _classified(spark, tables_dir).where(F.col("reason").isNull())


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All observations, stored in their few columns: the history jobs read them more than once, and
    the lines are to be parsed only once."""
    return cut_lineage(
        hist.observations(
            read_table(spark, tables_dir, "psc_current"), _nested(spark, tables_dir), _accepted(spark, tables_dir)
        )
    )


def kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.kind_counts(
        read_table(spark, tables_dir, "psc_current"), _nested(spark, tables_dir), _accepted(spark, tables_dir)
    )


def new_controllers_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.new_controllers_by_snapshot(_observations(spark, tables_dir))


def notification_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    sources = read_table(spark, tables_dir, "psc_current"), _nested(spark, tables_dir), _accepted(spark, tables_dir)
    return hist.notification_lag(hist.observations(*sources))


def psc_history_scd2(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the versioned history and write it as a table; returns the table as read back."""
    history = hist.history_scd2(_observations(spark, tables_dir))
    target = out_dir or work_dir(spark, "psc_history")
    history.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def dedup_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.dedup_records(accepted_flat(_classified(spark, tables_dir)))


def upsert_current(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the newest line snapshot into the current state and write the new state."""
    lines = _lines(spark, tables_dir)
    day = lines.agg(F.max("snapshot_date")).first()[0]
    # The records are read twice, those with a link and those without; their lines are to be parsed only once.
    accepted = stored(accepted_flat(classified_lines(lines.where(F.col("snapshot_date") == F.lit(day)))), "accepted")
    newest = latest_per_link(accepted).unionByName(accepted.where(F.col("link") == NO_DATA))
    merged = hist.upsert_current(read_table(spark, tables_dir, "psc_current"), newest, day)
    target = out_dir or work_dir(spark, "psc_current")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# --- approximate summaries ---------------------------------------------------------------------


def approx_birth_year_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_birth_year_quantiles(_records(spark, tables_dir, "kind", "birth_year"))


def approx_controllers_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_controllers_quantiles(_latest(spark, tables_dir, "company_number", *ACTIVITY))


def approx_top_localities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_localities(_latest(spark, tables_dir, "locality"))


def approx_distinct_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_persons(_records(spark, tables_dir, *PERSON))


def approx_distinct_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_companies(_classified(spark, tables_dir))


def snapshot_set_sketches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimated controllers that one snapshot lists and another doesn't, from one stored summary per snapshot."""
    target = out_dir or work_dir(spark, "link_sketches")
    sources = read_table(spark, tables_dir, "psc_current"), _nested(spark, tables_dir), _accepted(spark, tables_dir)
    approx.link_sketches(hist.observations(*sources)).write.parquet(target)
    return approx.links_missing_elsewhere(spark.read.parquet(target))


# --- control graph -----------------------------------------------------------------------------


def corporate_control_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.corporate_control_edges(_latest(spark, tables_dir, "company_number", "registration_number", *ACTIVITY))


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cut_lineage(corporate_control_edges(spark, tables_dir))


def company_control_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.control_groups(_edges(spark, tables_dir))


def ownership_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.ownership_cycles(_edges(spark, tables_dir))


def ultimate_controller(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.ultimate_controllers(_edges(spark, tables_dir))


def trace_to_individuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every company, the nearest company up its control chain that an individual controls."""
    records = cut_lineage(_latest(spark, tables_dir, "company_number", "registration_number", *ACTIVITY))
    return graph.trace_to_individuals(records, graph.corporate_control_edges(records))


def gatekeeper_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every company, the companies that all control over it passes through, and how many depend on it."""
    return graph.gatekeepers(corporate_control_edges(spark, tables_dir))


def dense_control_circles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The densest circle of people and companies that each person and company of the latest snapshot is in."""
    records = cut_lineage(_latest(spark, tables_dir, "company_number", "registration_number", "ceased", "ceased_on", *PERSON))
    return circles.dense_circles(circles.person_company_ties(records))


# --- archives, landing and ingestion -----------------------------------------------------------

# The recorded download responses cover this snapshot of 31 parts, requested from this address.
RESPONSES_SNAPSHOT = "2026-01-26"
RESPONSES_PARTS = 31
RESPONSES_BASE_URL = "https://snapshots.register.example"


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "psc_parts")


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def fetch_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    manifest = parts.snapshot_manifest(spark, RESPONSES_SNAPSHOT, RESPONSES_PARTS, RESPONSES_BASE_URL)
    st = landing.fetch_status(manifest, _responses(spark, tables_dir), latest=False)
    return st.select("part", "file_name", "http_status", "n_bytes", "status", "error")


def land_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    root = out_dir or work_dir(spark, "raw_zone")
    return landing.land_snapshot(spark, _responses(spark, tables_dir), root, RESPONSES_SNAPSHOT, RESPONSES_PARTS)


def land_raw(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    root = out_dir or work_dir(spark, "raw_zone")
    return landing.land_raw(_responses(spark, tables_dir), root)


def resume_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    root = out_dir or work_dir(spark, "raw_zone")
    return landing.resume_landing(
        spark, _listing(spark, tables_dir), _responses(spark, tables_dir), root, RESPONSES_SNAPSHOT, RESPONSES_PARTS
    )


def pending_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.pending_parts(
        _listing(spark, tables_dir), spark, RESPONSES_SNAPSHOT, RESPONSES_PARTS, base_url=RESPONSES_BASE_URL
    )


def snapshot_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.snapshot_completeness(_listing(spark, tables_dir))


def snapshot_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full part manifest of every snapshot seen in the extracted lines.

    Each (snapshot_date, total_parts) found in the lines gives one row per part 1..total_parts with
    its file name and download address, so a rerun can compare what was delivered with what exists.
    """
    seen = _lines(spark, tables_dir).select("snapshot_date", "total_parts").distinct()
    return parts.manifest_for(seen, base_url=RESPONSES_BASE_URL)


# Reference SQL (DuckDB) for snapshot_manifest.
SNAPSHOT_MANIFEST_SQL = f"""
SELECT snapshot_date, CAST(p AS INTEGER) AS part, total_parts,
       'psc-snapshot-' || strftime(snapshot_date, '%Y-%m-%d') || '_' || p || 'of' || total_parts || '.zip' AS file_name,
       '{RESPONSES_BASE_URL}/psc-snapshot-' || strftime(snapshot_date, '%Y-%m-%d') || '_' || p || 'of' || total_parts || '.zip' AS url
FROM (SELECT DISTINCT snapshot_date, total_parts FROM psc_lines WHERE snapshot_date IS NOT NULL AND total_parts > 0) s,
     range(1, total_parts + 1) t(p)
"""


def read_ndjson_inferred(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every JSON-object line of every snapshot parsed with one schema inferred over all of them.

    Nested objects stay structs and lists stay lists; dates stay text. Each row keeps its line's
    snapshot_date, source_file and line_no.
    """
    return ingest.read_ndjson_inferred(spark, _lines(spark, tables_dir), out_dir or work_dir(spark, "inferred"))


def zip_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parts.archive_members(_responses(spark, tables_dir))


def read_zip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.read_zip_lines(_responses(spark, tables_dir), member="stem")


def ingest_wide(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return ingest.ingest_wide(spark, _responses(spark, tables_dir), out_dir or work_dir(spark, "ingest_wide"))


def ingest_from_raw_zone(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the snapshot's usable archives that the raw zone lacks, then build the flat table from the zone alone.

    <out_dir> holds the zone. A run on the same folder lands only what is still missing. Every run writes its
    tables (a status row per part, flat and rejects) to a folder of its own under <out_dir>/runs.
    """
    target = out_dir or work_dir(spark, "ingest_from_raw_zone")
    status = landing.complete_zone(spark, _responses(spark, tables_dir), target, RESPONSES_SNAPSHOT, RESPONSES_PARTS)
    tables = f"{target}/runs/{uuid.uuid4().hex}"
    status.write.parquet(f"{tables}/status")
    year, month, day = RESPONSES_SNAPSHOT.split("-")
    return ingest.ingest_wide_from_zone(spark, target, tables, f"raw/year={year}/month={month}/day={day}")


def ingest_long(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    target = out_dir or work_dir(spark, "ingest_long")
    return ingest.ingest_long(spark, _responses(spark, tables_dir), target, zone_root=f"{target}/zone")


def ingest_wide_from_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    target = out_dir or work_dir(spark, "ingest_wide_from_lines")
    return ingest.ingest_wide_from_lines(spark, _lines(spark, tables_dir), target)


def ingest_long_from_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    target = out_dir or work_dir(spark, "ingest_long_from_lines")
    return ingest.ingest_long_from_lines(spark, _lines(spark, tables_dir), target)


def write_clustered(spark: SparkSession, tables_dir: str, out_dir: str | None = None, rows_per_file: int = 1_000_000) -> DataFrame:
    """The flat table of every snapshot, stored once for lookups by company number and by notification date.

    Each run writes a new version to a folder of its own below `out_dir`: the table, and what a lookup of each
    kind reads of it.
    """
    version = f"{out_dir or work_dir(spark, 'clustered')}/{uuid.uuid4().hex}"
    keys = ("company_number", "notified_on")
    stored = clustered.write_clustered(ingest_wide_from_lines(spark, tables_dir), f"{version}/flat", keys, rows_per_file)
    clustered.lookup_costs(stored, keys).write.parquet(f"{version}/lookups")
    return stored


def drop_blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_ops.drop_blank_lines(_lines(spark, tables_dir))


# Reference SQL (DuckDB) for drop_blank_lines: the same Unicode White_Space set is trimmed.
DROP_BLANK_LINES_SQL = f"""
SELECT source_file, member, line_no, snapshot_date, part, total_parts, landed_at, v AS value
FROM (SELECT *, trim(value, '{UNICODE_WHITESPACE}') AS v FROM psc_lines)
WHERE length(v) > 0
"""


def parse_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _classified(spark, tables_dir)
    return c.select("source_file", "line_no", "landed_at", "snapshot_date", "company_number", "reason")


def split_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, rejected = lines_ops.split_rejects(_classified(spark, tables_dir))
    return rejected.select("source_file", "line_no", "snapshot_date", "value", "reason")


def write_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every accepted line's flat record (27 columns) written as CSV and read back."""
    target = out_dir or work_dir(spark, "flat_csv")
    flat = accepted_flat(_classified(spark, tables_dir)).select(*[f.name for f in ingest.FLAT_SCHEMA.fields])
    files.write_csv(flat, target)
    return files.read_csv(spark, target, ingest.FLAT_SCHEMA)


def write_parquet(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The long table of every line snapshot, with each line's file number, written as Parquet
    partitioned by snapshot_date and part (replacing only those partitions), and read back."""
    target = out_dir or work_dir(spark, "long_parquet")
    keep = ["snapshot_date", "source_file", "line_no", "part"]
    long, _ = ingest.long_from_lines(spark, _lines(spark, tables_dir), keep)
    return ingest.written_long(spark, long, f"{target}/long", ["snapshot_date", "part"])


def flatten_event_props(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The properties of every event as columns; text that is not exactly one JSON object gives nulls."""
    props = F.trim("props", F.lit(" \t\r\n"))
    events = typed.parse_json_once(read_table(spark, tables_dir, "events").select("event_id", props.alias("value")))
    events = events.select("event_id", F.when(typed.is_single_json_object(), F.col("value")).alias("value"))
    schema = ingest.infer_json_schema(events)
    parsed = events.select("event_id", F.from_json("value", schema).alias("props"))
    return reshape.flatten_structs(parsed)


def unknown_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.unknown_fields(_lines(spark, tables_dir))


# --- streaming over the landed lines -----------------------------------------------------------


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    base = work_dir(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


def _line_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.line_stream(spark, table_path(tables_dir, "psc_lines"))


def stream_ingest_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_ingest_wide")
    streams.ingest_wide_stream(_line_stream(spark, tables_dir), out, ck)
    return spark.read.parquet(f"{out}/flat").drop("batch_id")


def stream_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_reject_counts")
    streams.reject_counts_stream(_line_stream(spark, tables_dir), out, ck)
    return streams.read_newest_result(spark, out)


def stream_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_latest_state")
    streams.latest_state_stream(_line_stream(spark, tables_dir), out, ck)
    return streams.read_latest_state(spark, out)


def stream_dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_dedup_lines")
    streams.dedup_lines_stream(_line_stream(spark, tables_dir), out, ck)
    return streams.read_dedup_lines(spark, out)


def stream_snapshot_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_snapshot_completeness")
    streams.snapshot_completeness_stream(_line_stream(spark, tables_dir), out, ck)
    return streams.read_newest_result(spark, out)
