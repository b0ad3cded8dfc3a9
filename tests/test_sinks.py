"""CSV and Parquet writers: exact round trips and partition replacement."""

import datetime as dt
import glob
import os

from conftest import lines_frame
from fixtures_data import VALID
from snaplake.plans.ingest import FLAT_SCHEMA
from snaplake.plans.records import accepted_flat, classified_lines
from snaplake.sinks.files import read_csv, write_csv, write_parquet


def _csv_text(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*.csv")))
    return "".join(open(p, encoding="utf-8", newline="").read() for p in parts)


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    flat = accepted_flat(classified_lines(lines_frame(spark, VALID))).select(*FLAT_SCHEMA.fieldNames())
    extra = spark.createDataFrame(
        [("  padded  ", 'say "hi"', "a,b", "two\nlines", "cr\rhere", "", "\tTab")],
        "a string, b string, c string, d string, e string, f string, g string",
    )
    target = str(tmp_path / "flat")
    write_csv(flat.repartition(1), target)
    back = read_csv(spark, target, FLAT_SCHEMA)
    assert sorted(back.collect()) == sorted(flat.collect())

    t2 = str(tmp_path / "extra")
    write_csv(extra.repartition(1), t2)
    assert sorted(read_csv(spark, t2, extra.schema).collect()) == sorted(extra.collect())


def test_csv_text_uses_minimal_quoting(spark, tmp_path):
    df = spark.createDataFrame(
        [("plain", " padded ", 'q"uote', "com,ma", "", True, dt.date(2016, 4, 6), 7)],
        "a string, b string, c string, d string, e string, f boolean, g date, h int",
    )
    target = str(tmp_path / "csv")
    write_csv(df.repartition(1), target)
    text = _csv_text(target)
    assert text == 'a,b,c,d,e,f,g,h\nplain, padded ,"q""uote","com,ma",,true,2016-04-06,7\n'


def test_parquet_replaces_only_written_partitions(spark, tmp_path):
    target = str(tmp_path / "long")
    a = spark.createDataFrame([(dt.date(2026, 1, 5), 1, 3, 1975), (dt.date(2026, 1, 12), 1, 4, 1980)],
                              "snapshot_date date, part int, month int, year int")
    write_parquet(a, target, partition_by=["snapshot_date", "part"])
    b = spark.createDataFrame([(dt.date(2026, 1, 12), 1, 5, 1990)], a.schema)
    write_parquet(b, target, partition_by=["snapshot_date", "part"])
    back = sorted(tuple(r) for r in spark.read.parquet(target).select("snapshot_date", "part", "month", "year").collect())
    assert back == [(dt.date(2026, 1, 5), 1, 3, 1975), (dt.date(2026, 1, 12), 1, 5, 1990)]
    # Birth month and year are data columns, never folder names, so they survive the read.
    assert not glob.glob(os.path.join(target, "**", "year=*"), recursive=True)


def test_long_table_birth_year_width_is_a_parameter(spark):
    from conftest import lines_frame
    from fixtures_data import VALID
    from snaplake.plans.ingest import long_from_lines

    lines = lines_frame(spark, VALID)
    keep = ["line_no"]
    narrow, _ = long_from_lines(spark, lines, keep)
    wide, _ = long_from_lines(spark, lines, keep, {"month": "tinyint", "year": "smallint"})
    assert {r.year for r in narrow.where("line_no = 1").collect()} == {None}
    assert {r.year for r in wide.where("line_no = 1").collect()} == {1975}
    assert narrow.count() == wide.count() == 12
