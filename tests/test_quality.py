"""Line-quality reports against plain-Python versions over the same classified lines."""

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from snaplake import jobs
from snaplake.plans.records import classified_lines, latest_snapshot_records
from snaplake.registry import UNICODE_WHITESPACE
from snaplake.sources.tables import read_table

VALID = re.compile(r"^([0-9]{8}|[A-Z]{2}[0-9]{6})$")


@pytest.fixture(scope="module")
def folder(tables_root):
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="module")
def classified(spark, folder):
    return classified_lines(read_table(spark, folder, "psc_lines")).select(
        "source_file", "landed_at", "snapshot_date", "reason", "company_number"
    ).collect()


def test_line_accounting(spark, folder, classified):
    lines = read_table(spark, folder, "psc_lines").select("source_file", "landed_at", "snapshot_date", "value").collect()
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in lines:
        w = want[(r.source_file, r.landed_at)]
        w[0] += 1
        if r.value.strip(UNICODE_WHITESPACE) == "":
            w[1] += 1
    for r in classified:
        want[(r.source_file, r.landed_at)][2 if r.reason is None else 3] += 1
    got = {(r.source_file, r.landed_at): [r.lines, r.blank, r.accepted, r.rejected] for r in jobs.line_accounting(spark, folder).collect()}
    assert got == dict(want)


def test_reject_summary(spark, folder, classified):
    rejects, files, non_blank = Counter(), defaultdict(set), Counter()
    for r in classified:
        non_blank[r.snapshot_date] += 1
        if r.reason is not None:
            rejects[(r.snapshot_date, r.reason)] += 1
            files[(r.snapshot_date, r.reason)].add(r.source_file)
    got = {(r.snapshot_date, r.reason): (r.rejects, r.files, round(r.share, 12)) for r in jobs.reject_summary(spark, folder).collect()}
    assert got == {k: (n, len(files[k]), round(n / non_blank[k[0]], 12)) for k, n in rejects.items()}


def test_company_number_audit(spark, folder, classified):
    lines, values = Counter(), defaultdict(set)
    for r in classified:
        if r.reason is not None:
            continue
        raw = r.company_number
        if VALID.match(raw):
            fmt = "valid"
        elif VALID.match(raw.strip(UNICODE_WHITESPACE).upper()):
            fmt = "fixable"
        else:
            fmt = "other"
        lines[(r.snapshot_date, fmt)] += 1
        values[(r.snapshot_date, fmt)].add(raw)
    got = {(r.snapshot_date, r.format): (r.lines, r.distinct_values) for r in jobs.company_number_audit(spark, folder).collect()}
    assert got == {k: (n, len(values[k])) for k, n in lines.items()}


def test_latest_snapshot_filter_reaches_the_scan(spark, folder):
    recs = latest_snapshot_records(read_table(spark, folder, "psc_lines"))
    plan = recs._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(snapshot_date", plan) or "EqualTo(snapshot_date" in plan
    day = recs.select(F.max("snapshot_date")).first()[0]
    assert recs.where(F.col("snapshot_date") != day).isEmpty()


def test_landing_time_reports_ignore_the_session_time_zone(spark, folder, tmp_path):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        late = {r.source_file: r.days_after for r in jobs.late_files(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert late == {r.source_file: r.days_after for r in jobs.late_files(spark, folder).collect()}

    from conftest import lines_frame
    from fixtures_data import REJECTED
    from snaplake.streaming import lines as streams
    import glob as g
    import shutil

    landing = tmp_path / "landing"
    df = lines_frame(spark, [REJECTED[0][0]], landed_at="2026-01-05 06:10:00")
    df.coalesce(1).write.parquet(str(tmp_path / "staged"))
    landing.mkdir()
    shutil.copy(g.glob(str(tmp_path / "staged" / "part-*.parquet"))[0], landing / "f.parquet")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        streams.reject_counts_stream(streams.line_stream(spark, str(landing)), str(tmp_path / "out"), str(tmp_path / "ck"))
        start = streams.read_newest_result(spark, str(tmp_path / "out")).first().window_start
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (start.hour, start.minute) == (6, 0)
