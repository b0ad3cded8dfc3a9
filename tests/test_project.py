"""The flat projection with its defaults, and the lenient casts."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import lines_frame
from fixtures_data import VALID
from snaplake.functions import lenient_date, lenient_int
from snaplake.operators import project
from snaplake.operators.reshape import cast_types
from snaplake.plans.records import accepted_flat, classified_lines
from snaplake.registry import FLAT_COLUMNS, NO_DATA

EPOCH = dt.date(1970, 1, 1)


def _flat(spark):
    flat = accepted_flat(classified_lines(lines_frame(spark, VALID)))
    return {r.line_no: r for r in flat.collect()}


def test_flat_layout_has_27_columns_in_order(spark):
    flat = accepted_flat(classified_lines(lines_frame(spark, VALID)))
    assert flat.columns[:27] == FLAT_COLUMNS
    assert len(FLAT_COLUMNS) == 27


def test_defaults_of_the_flat_layout(spark):
    rows = _flat(spark)
    assert len(rows) == 6
    r1 = rows[1]
    assert (r1.birth_year, r1.birth_month, r1.ceased, r1.ceased_on) == (1975, 3, False, EPOCH)
    assert r1.address_line_2 == NO_DATA and r1.link == "/company/00000001/1"
    r2 = rows[2]
    assert r2.ceased is False and r2.ceased_on == dt.date(2020, 1, 31)
    assert r2.birth_month == 0 and r2.registration_number == "007"
    assert r2.name == 'Acme "Holdings", Ltd'
    r3 = rows[3]
    assert all(getattr(r3, c) == NO_DATA for c in ["name", "kind", "title", "locality", "etag", "link"])
    assert (r3.ceased, r3.birth_month, r3.birth_year, r3.notified_on) == (False, 0, 0, EPOCH)
    r4 = rows[4]
    assert r4.ceased is True
    assert r4.appointment_verification_statement_date == dt.date(2025, 12, 1)
    assert r4.appointment_verification_statement_due_on == dt.date(2025, 12, 15)
    r5 = rows[5]
    assert r5.name == "" and r5.kind == " padded " and r5.notified_on == dt.date(2016, 4, 6)
    assert r5.address_line_1 == NO_DATA
    r6 = rows[6]
    assert (r6.company_number, r6.birth_month, r6.birth_year, r6.etag) == ("00000001", 12, 0, NO_DATA)


def test_flat_table_holds_no_nulls(spark):
    flat = accepted_flat(classified_lines(lines_frame(spark, VALID))).select(*FLAT_COLUMNS)
    nulls = flat.select([F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in FLAT_COLUMNS]).first()
    assert all(v == 0 for v in nulls)


def test_project_record_skips_null_data_and_bad_dates(spark):
    nested = spark.createDataFrame(
        [("A", None), ("B", {"notified_on": "2016-02-30"}), ("C", {"notified_on": "2016-4-6"})],
        "company_number string, data struct<notified_on: string, ceased_on: string, name: string>",
    )
    nested = nested.withColumn(
        "data",
        F.when(
            F.col("data").isNotNull(),
            F.struct(
                F.col("data.notified_on").alias("notified_on"),
                F.col("data.ceased_on").alias("ceased_on"),
                F.col("data.name").alias("name"),
                F.lit(None).cast("boolean").alias("ceased"),
                F.lit(None).cast("string").alias("kind"),
                F.lit(None).cast("string").alias("etag"),
                F.lit(None).cast("string").alias("country_of_residence"),
                F.lit(None).cast("struct<forename:string,surname:string,title:string>").alias("name_elements"),
                F.lit(None).cast("struct<month:int,year:int>").alias("date_of_birth"),
                F.lit(None)
                .cast(
                    "struct<address_line_1:string,address_line_2:string,country:string,locality:string,"
                    "postal_code:string,premises:string>"
                )
                .alias("address"),
                F.lit(None)
                .cast(
                    "struct<country_registered:string,legal_authority:string,legal_form:string,"
                    "place_registered:string,registration_number:string>"
                )
                .alias("identification"),
                F.lit(None)
                .cast(
                    "struct<appointment_verification_statement_date:string,"
                    "appointment_verification_statement_due_on:string>"
                )
                .alias("verification_details"),
                F.lit(None).cast("struct<self:string>").alias("links"),
            ),
        ),
    )
    out = project.project_record(nested).collect()
    assert [r.company_number for r in out] == ["C"]
    assert out[0].notified_on == dt.date(2016, 4, 6) and out[0].name == NO_DATA


def test_lenient_int_cast(spark):
    df = spark.createDataFrame([(12,), (127,), (128,), (1975,), (-129,), (None,)], "v int")
    assert [r[0] for r in df.select(lenient_int("v", "tinyint")).collect()] == [12, 127, None, None, None, None]
    assert [r[0] for r in df.select(lenient_int("v", "smallint")).collect()][3] == 1975


def test_lenient_date_parse(spark):
    texts = ["2016-04-06", "2016-4-6", "2016-02-30", "2016", "06/04/2016", "2016-04-06T10:00:00", "", " 2016-04-06", None,
             "2016-004-06", "12016-04-06"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_date("t")).collect()]
    d = dt.date(2016, 4, 6)
    assert got == [d, d, None, None, None, None, None, None, None, None, None]


def test_cast_types_by_name(spark):
    df = spark.createDataFrame([("x", 3, 1975, "2016-4-6", "bad")], "a string, month int, year int, notified_on string, ceased_on string")
    out = cast_types(df, {"month": "tinyint", "year": "tinyint"}, ["notified_on", "ceased_on", "identity_verified_on"])
    assert out.columns == df.columns
    assert dict(out.dtypes) == {"a": "string", "month": "tinyint", "year": "tinyint", "notified_on": "date", "ceased_on": "date"}
    assert tuple(out.first()) == ("x", 3, None, dt.date(2016, 4, 6), None)
    none = spark.createDataFrame([("x",)], "a string")
    assert cast_types(none, {"month": "tinyint"}, ["notified_on"]) is none


def test_fill_keeps_empty_text(spark):
    df = spark.createDataFrame([(None, "", " ")], "name string, kind string, etag string")
    out = project.fill_missing_strings(df, ["name", "kind", "etag"]).first()
    assert tuple(out) == (NO_DATA, "", " ")
