"""Zip archives: member choice, line splitting, inspection, landing and fetching."""

import datetime as dt
import hashlib
import io
import os
import zipfile
from snaplake.plans.ingest import read_zip_lines

NAME = "psc-snapshot-2026-01-05_1of31.zip"
STEM = "psc-snapshot-2026-01-05_1of31.txt"


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def _responses(spark, rows):
    """rows: (fetch_id, file_name, requested_at hour, http_status, body)"""
    data = [
        (fid, name, f"https://example.invalid/{name}", dt.datetime(2026, 1, 26, hour), status, "application/zip", body)
        for fid, name, hour, status, body in rows
    ]
    return spark.createDataFrame(
        data,
        "fetch_id bigint, file_name string, url string, requested_at timestamp_ntz, http_status int, "
        "content_type string, body binary",
    )


def test_member_by_stem_or_first_and_line_splitting(spark):
    body = _zip([("other.txt", b"first member\n"), (STEM, b"a\r\nb\n\n\xff\xfe bad\nlast")])
    resp = _responses(spark, [(1, NAME, 1, 200, body)])
    stem = sorted((r.line_no, r.value, r.valid_utf8) for r in read_zip_lines(resp, "stem").collect())
    assert stem == [(1, "a\r", True), (2, "b", True), (3, "", True), (4, None, False), (5, "last", True)]
    first = read_zip_lines(resp, "first").collect()
    assert [(r.member, r.value) for r in first] == [("other.txt", "first member")]


def test_missing_member_is_reported(spark):
    resp = _responses(spark, [(1, NAME, 1, 200, _zip([("readme.txt", b"x")]))])
    rows = read_zip_lines(resp, "stem").collect()
    assert [(r.line_no, r.value, r.error) for r in rows] == [(None, None, "member_missing")]


def test_unusable_responses_give_no_lines(spark):
    good = _zip([(STEM, b"x\n")])
    resp = _responses(
        spark,
        [
            (1, NAME, 1, 200, b"<html>not a zip</html>"),
            (2, "psc-snapshot-2026-01-05_2of31.zip", 1, 200, good[: len(good) // 2]),
            (3, "psc-snapshot-2026-01-05_3of31.zip", 1, 404, b"not found"),
        ],
    )
    assert read_zip_lines(resp, "first").count() == 0


def test_latest_good_response_is_used(spark):
    old = _zip([(STEM, b"old\n")])
    new = _zip([(STEM, b"new\n")])
    resp = _responses(spark, [(1, NAME, 1, 200, old), (2, NAME, 2, 200, new), (3, NAME, 3, 503, b"busy")])
    assert [r.value for r in read_zip_lines(resp, "stem").collect()] == ["new"]


def test_ingest_long_from_archives(spark, tmp_path):
    from snaplake.plans.ingest import ingest_long

    line = b'{"company_number":"00000001","data":{"natures_of_control":["a","b"],"date_of_birth":{"month":3,"year":1975}}}'
    good = _zip([(STEM, line + b"\n\n" + line + b"\r\n")])
    resp = _responses(spark, [(1, NAME, 1, 200, good)])
    out = ingest_long(spark, resp, str(tmp_path / "long"), zone_root=str(tmp_path / "zone"))
    rows = out.collect()
    assert len(rows) == 4 and {r.natures_of_control for r in rows} == {"a", "b"}
    assert {(r.snapshot_date, r.part, r.month, r.year) for r in rows} == {(dt.date(2026, 1, 5), 1, 3, None)}
    assert os.path.exists(tmp_path / "zone" / "raw/year=2026/month=01/day=05" / NAME)

    # A broken line and invalid text are made up for the test; both are set aside.
    mixed = _responses(spark, [(1, NAME, 1, 200, _zip([(STEM, line + b"\n{broken\n\xff\n")]))])
    assert ingest_long(spark, mixed, str(tmp_path / "long2")).count() == 2
    rejects = spark.read.parquet(str(tmp_path / "long2" / "rejects")).collect()
    assert sorted((r.line_no, r.reason) for r in rejects) == [(2, "malformed_json"), (3, "malformed_json")]

    other = _responses(spark, [(1, NAME, 1, 200, _zip([("other.txt", line)]))])
    assert ingest_long(spark, other, str(tmp_path / "long3")).count() == 0
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "long3" / "rejects")).collect()] == ["member_missing"]


def test_ingest_wide_from_archives_accounts_for_every_line(spark, tmp_path):
    from snaplake.plans.ingest import ingest_wide

    good = b'{"company_number":"00000001","data":{"name":"A, \\"B\\"","links":{"self":"/c/1"}}}'
    bad = b'{"company_number":13,"data":{}}'
    # Invented member: good lines, a CRLF end, blank lines, a rejected line and invalid UTF-8.
    member = good + b"\r\n \t\n" + bad + b"\n\xff\xfe\n\n" + good
    resp = _responses(spark, [(1, NAME, 1, 200, _zip([("other-name.txt", member)]))])
    out_dir = str(tmp_path / "wide")
    flat = ingest_wide(spark, resp, out_dir)
    rejects = spark.read.parquet(out_dir + "/rejects")
    assert flat.count() == 2 and {r.name for r in flat.collect()} == {'A, "B"'}
    assert sorted((r.line_no, r.reason) for r in rejects.collect()) == [(3, "type_mismatch"), (4, "malformed_json")]
    lines_read, blank = 6, 2
    assert flat.count() + rejects.count() + blank == lines_read
