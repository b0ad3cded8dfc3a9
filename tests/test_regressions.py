"""Cases that once gave wrong results: odd keys, odd line ends, long chains, and tables stored as folders."""

import shutil

import pytest

from conftest import lines_frame
from snaplake import jobs
from snaplake.operators.lines import drop_blank_lines
from snaplake.operators.typed import classify_lines


def _record(number="00000001", link="/a/1", more=""):
    return f'{{"company_number":"{number}","data":{{"etag":"e","links":{{"self":"{link}"}}{more}}}}}'


def test_trailing_text_that_closes_the_wrapping_is_rejected(spark):
    # The trailing text is made up for the test.
    lines = lines_frame(spark, [_record() + ",0] junk", _record(), _record(more=',"notes":"1,0] x"')])
    got = {r.line_no: r.reason for r in classify_lines(drop_blank_lines(lines)).collect()}
    assert got == {1: "malformed_json", 2: None, 3: None}


def test_long_table_can_be_written_by_the_caller(spark, tmp_path):
    texts = [
        '{"company_number":"1","data":{"natures_of_control":["a","b"],"date_of_birth":{"month":"3"}}}',
        '{"Company_Number":"2",\r"data":{"date_of_birth":{"month":4}}}',
        "{broken",
    ]
    lines_frame(spark, texts).write.parquet(str(tmp_path / "psc_lines.parquet"))
    for name, job in (("long", jobs.ingest_long_from_lines), ("pq", jobs.write_parquet)):
        job(spark, str(tmp_path), str(tmp_path / name)).write.parquet(str(tmp_path / f"{name}_again"))
        rows = jobs.ingest.case_sensitive_session(spark).read.parquet(str(tmp_path / f"{name}_again")).collect()
        got = sorted((r["company_number"], r["Company_Number"], r["natures_of_control"], r["month"]) for r in rows if r["company_number"])
        assert got == [("1", None, "a", 3), ("1", None, "b", 3)]
        assert [r["month"] for r in rows if r["Company_Number"] == "2"] == [4]
        assert "_corrupt_record" not in rows[0].asDict()
    nested = jobs.read_ndjson_inferred(spark, str(tmp_path), str(tmp_path / "nested"))
    nested.write.parquet(str(tmp_path / "nested_again"))
    assert nested.count() == 2


def test_flat_ingestion_of_a_table_without_an_accepted_line(spark, tmp_path):
    lines_frame(spark, ["{broken", " "]).write.parquet(str(tmp_path / "psc_lines.parquet"))
    out = jobs.ingest_wide_from_lines(spark, str(tmp_path), str(tmp_path / "out"))
    assert out.count() == 0 and out.columns[0] == "company_number"


def test_upsert_inserts_records_without_a_link(spark, small_dir, tmp_path):
    shutil.copy(f"{small_dir}/psc_current.parquet", tmp_path / "psc_current.parquet")
    lines_frame(spark, ['{"company_number":"00000001","data":{"name":"A"}}']).write.parquet(str(tmp_path / "psc_lines.parquet"))
    got = jobs.upsert_current(spark, str(tmp_path), str(tmp_path / "out")).where("change = 'inserted'").collect()
    assert [(r.company_number, r.name) for r in got] == [("00000001", "A")]


@pytest.mark.parametrize("job", ["stream_reject_counts", "stream_snapshot_completeness", "stream_dedup_lines"])
def test_streams_read_a_file_and_a_folder_alike(spark, small_dir, tmp_path, job):
    lines = spark.read.parquet(f"{small_dir}/psc_lines.parquet")
    lines.repartition(3).write.parquet(str(tmp_path / "psc_lines.parquet"))
    results = [sorted(map(str, getattr(jobs, job)(spark, where).collect())) for where in (small_dir, str(tmp_path))]
    assert results[0] and results[0] == results[1]
