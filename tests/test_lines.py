"""Blank-line removal, typed classification and the accepted/rejected split."""

from pyspark.sql import functions as F

from conftest import lines_frame
from fixtures_data import BLANK, REJECTED, VALID
from snaplake.functions.dates import lenient_date
from snaplake.operators.lines import drop_blank_lines, parse_typed, split_rejects


def test_drop_blank_lines_trims_unicode_whitespace(spark):
    texts = BLANK + ["  a b  ", "\tx\r", "　y ", "z"]
    out = drop_blank_lines(lines_frame(spark, texts))
    assert [r.value for r in out.orderBy("line_no").collect()] == ["a b", "x", "y", "z"]


def test_drop_blank_lines_is_idempotent_and_keeps_repeats(spark):
    df = lines_frame(spark, ["a", "a", " ", "b "])
    once = drop_blank_lines(df)
    twice = drop_blank_lines(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == 3


def test_valid_lines_are_accepted(spark):
    out = parse_typed(lines_frame(spark, VALID))
    rows = out.orderBy("line_no").collect()
    assert [r.reason for r in rows] == [None] * len(VALID)
    assert [r.company_number for r in rows] == ["00000001", "ZZ000002", "00000003", "00000004", "00000005", "00000001"]


def test_rejected_lines_get_their_reason(spark):
    texts = [t for t, _ in REJECTED]
    out = parse_typed(lines_frame(spark, texts)).orderBy("line_no").collect()
    got = [(r.value, r.reason) for r in out]
    assert got == REJECTED
    assert all(r.company_number is None for r in out)


def test_padded_line_is_judged_after_trimming(spark):
    out = parse_typed(lines_frame(spark, ["  " + VALID[2] + "\r", "\t"])).collect()
    assert len(out) == 1 and out[0].reason is None


def test_split_rejects_partitions_every_line(spark):
    texts = VALID + [t for t, _ in REJECTED] + BLANK
    classified = parse_typed(lines_frame(spark, texts))
    accepted, rejected = split_rejects(classified)
    assert accepted.count() == len(VALID)
    assert rejected.count() == len(REJECTED)
    assert accepted.count() + rejected.count() + len(BLANK) == len(texts)


def test_classification_parses_each_line_once(spark):
    classified = parse_typed(lines_frame(spark, VALID))
    plan = classified.where(F.col("reason").isNull())._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
    assert plan.count("from_json(") == 1


def test_line_steps_need_no_shuffle(spark):
    from snaplake.plans.records import accepted_flat, classified_lines

    flat = accepted_flat(classified_lines(lines_frame(spark, VALID)))
    plan = flat._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_spread_leaves_large_inputs_alone(spark):
    from snaplake.session import spread

    cores = spark.sparkContext.defaultParallelism
    many = spark.range(0, 1000, numPartitions=cores * 2)
    assert spread(many) is many
    one = spark.range(0, 1000, numPartitions=1)
    assert spread(one).rdd.getNumPartitions() == cores


def test_record_of_a_line_is_cast_once(spark):
    lines = spark.createDataFrame([('{"company_number": "1", "data": {"name": "A"}}',)], "value string")
    records = parse_typed(lines).select("company_number", "data")
    assert records._jdf.queryExecution().optimizedPlan().toString().count("$[0]") == 1
    assert records.select("company_number", "data.name").collect() == [("1", "A")]


def test_dates_with_anything_after_them_are_none(spark):
    texts = ["2016-2-29", "2015-2-29", "2016-02-01\n", "2016-02-01T00", "2016-02", "02016-02-01"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").where(lenient_date("t").isNotNull()).collect()
    assert found == [("2016-2-29",)]


def test_filters_on_records_repeat_no_step(spark):
    from snaplake.plans.records import accepted_flat

    flat = accepted_flat(parse_typed(lines_frame(spark, VALID))).where("link <> 'x' and kind <> 'y'")
    plan = flat._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("$[0]") == 1
    assert plan.count("from_json(") == 1


def test_lines_in_few_partitions_are_dealt_over_all_cores(spark):
    from snaplake.operators.lines import deal_lines

    cores = spark.sparkContext.defaultParallelism
    # Many partitions, but one holds every row, as with a file of one row group.
    held = spark.range(0, 100_000, numPartitions=cores * 2).where("id < 1000").selectExpr("id as line_no", "'{}' as value")
    dealt = deal_lines(held)
    filled = dealt.groupBy(F.spark_partition_id()).count().count()
    assert filled == cores
    assert sorted(dealt.collect()) == sorted(held.collect())
    assert deal_lines(dealt) is dealt


def test_schema_of_parsed_lines_is_that_of_their_text(spark):
    from snaplake.operators.typed import json_object_lines, record_variant
    from snaplake.plans.ingest import infer_json_schema

    texts = ['{"a": 1, "B": {"c": [null]}, "d": {}}', '{"a": "x", "b": {"c": 1.5}}', '{"a": 2} more', "[1]"]
    objects = json_object_lines(lines_frame(spark, texts))
    schema = infer_json_schema(objects, record_variant())
    assert schema == infer_json_schema(objects.select("value"))
    assert sorted(schema.fieldNames()) == ["B", "a", "b"]
