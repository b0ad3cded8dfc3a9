"""Whole jobs over the sample tables: the laws they promise and the bounds of the estimates."""

import pytest
from pyspark.sql import functions as F

from snaplake import jobs
from snaplake.functions.text import normalize_company_number
from snaplake.plans.records import snapshot_records
from snaplake.registry import FLAT_COLUMNS
from snaplake.sources.tables import read_table


def test_line_accounting_law(spark, odd_dir):
    rows = jobs.line_accounting(spark, odd_dir).collect()
    assert rows and all(r.blank + r.accepted + r.rejected == r.lines for r in rows)
    total = read_table(spark, odd_dir, "psc_lines").count()
    assert sum(r.lines for r in rows) == total


def test_wide_from_lines_law(spark, odd_dir, tmp_path):
    flat = jobs.ingest_wide_from_lines(spark, odd_dir, str(tmp_path / "wide"))
    rejects = spark.read.parquet(str(tmp_path / "wide" / "rejects"))
    lines = read_table(spark, odd_dir, "psc_lines")
    blank = lines.where(F.length(F.regexp_replace("value", r"^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$", "")) == 0).count()
    assert flat.count() + rejects.count() + blank == lines.count()
    nulls = flat.select([F.count(F.when(F.col(c).isNull(), 1)) for c in FLAT_COLUMNS]).first()
    assert sum(nulls) == 0


def test_long_fanout_predicts_long_rows(spark, odd_dir, tmp_path):
    predicted = {r.snapshot_date: r.long_rows for r in jobs.long_fanout(spark, odd_dir).collect()}
    long = jobs.ingest_long_from_lines(spark, odd_dir, str(tmp_path / "long"))
    actual = {r.snapshot_date: r["count"] for r in long.groupBy("snapshot_date").count().collect()}
    assert predicted == actual


def test_write_csv_reads_back_unchanged(spark, odd_dir, tmp_path):
    from snaplake.plans.records import accepted_flat, classified_lines

    back = jobs.write_csv(spark, odd_dir, str(tmp_path / "csv"))
    want = accepted_flat(classified_lines(read_table(spark, odd_dir, "psc_lines"))).select(*FLAT_COLUMNS)
    assert back.exceptAll(want).isEmpty() and want.exceptAll(back).isEmpty()


def test_write_parquet_reads_back_unchanged(spark, odd_dir, tmp_path):
    back = jobs.write_parquet(spark, odd_dir, str(tmp_path / "pq"))
    long = jobs.ingest_long_from_lines(spark, odd_dir, str(tmp_path / "long"))
    assert back.count() == long.count()
    assert "part" in back.columns and "year" in back.columns


def test_distinct_estimates_within_five_percent(spark, small_dir):
    lines = read_table(spark, small_dir, "psc_lines")
    est = {r.snapshot_date: r.companies for r in jobs.approx_distinct_companies(spark, small_dir).collect()}
    classified = jobs.classified_lines(lines).where(F.col("reason").isNull())
    exact = {
        r.snapshot_date: r.n
        for r in classified.groupBy("snapshot_date")
        .agg(F.count_distinct(normalize_company_number("company_number")).alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantile_ranks_within_bound(spark, small_dir):
    recs = snapshot_records(read_table(spark, small_dir, "psc_lines"))
    people = recs.where((F.col("kind") == "individual-person") & (F.col("birth_year") > 0))
    for r in jobs.approx_birth_year_quantiles(spark, small_dir).collect():
        years = sorted(x[0] for x in people.where(F.col("snapshot_date") == r.snapshot_date).select("birth_year").collect())
        n = len(years)
        assert r.n == n
        for q, v in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            ranks = [i for i, y in enumerate(years, start=1) if y == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize(
    "name",
    ["controllers_per_company", "companies_without_individual", "statement_companies", "snapshot_diff",
     "corporate_control_edges", "schema_drift", "unknown_fields", "date_format_audit", "kind_counts",
     "psc_history_scd2", "upsert_current", "dedup_records"],
)
def test_jobs_run_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert df.count() >= 0


def test_raw_zone_gives_the_same_flat_table_as_the_responses(spark, odd_dir, tmp_path):
    direct = jobs.ingest_wide(spark, odd_dir, str(tmp_path / "direct"))
    landed = jobs.ingest_from_raw_zone(spark, odd_dir, str(tmp_path / "landed"))
    records = landed.drop("snapshot_date", "part", "line_no")
    assert not direct.isEmpty()
    assert direct.exceptAll(records).isEmpty() and records.exceptAll(direct).isEmpty()
    assert landed.select("part", "line_no").distinct().count() == landed.count()

    again = jobs.ingest_from_raw_zone(spark, odd_dir, str(tmp_path / "landed"))
    assert landed.exceptAll(again).isEmpty() and again.exceptAll(landed).isEmpty()
    runs = spark.read.option("recursiveFileLookup", "true").parquet(*map(str, (tmp_path / "landed" / "runs").glob("*/status")))
    counts = {r.status: r["count"] for r in runs.groupBy("status").count().collect()}
    assert counts["landed"] == counts["kept"] > 0 and sum(counts.values()) == 62


def test_reports_shuffle_only_the_columns_they_read(spark, odd_dir):
    plan = jobs.controllers_per_company(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    repartitioned = plan[plan.index("RepartitionByExpression") :].split("\n")[1]
    assert "company_number" in repartitioned
    assert not any(name in repartitioned for name in ("postal_code", "surname", "etag", "natures_of_control"))


def test_history_parses_the_lines_once(spark, odd_dir):
    plan = jobs.new_controllers_by_snapshot(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "parse_json" not in plan and "psc_lines" not in plan


def test_controllers_in_force_are_not_broadcast(spark, small_dir, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    try:
        jobs.controllers_in_force(spark, small_dir).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
