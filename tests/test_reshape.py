"""Flattening structs, exploding lists and the long layout."""

import pytest
from pyspark.sql import functions as F

from snaplake.operators.reshape import DuplicateLeafError, explode_lists, flatten_structs, normalize_nested, order_fields


def _json(spark, text, schema=None):
    df = spark.createDataFrame([(text,)], "j string")
    schema = schema or F.schema_of_json(F.lit(text))
    return df.select(F.from_json("j", schema).alias("r")).select("r.*")


def test_flatten_in_place_and_in_order(spark):
    df = _json(spark, '{"a":1,"s":{"b":2,"t":{"c":3}},"z":4}', "a int, s struct<b: int, t: struct<c: int>>, z int")
    out = flatten_structs(df)
    assert out.columns == ["a", "b", "c", "z"]
    assert tuple(out.first()) == (1, 2, 3, 4)


def test_flatten_clash_names_both_paths_or_prefixes(spark):
    df = _json(spark, '{"x":{"n":1},"y":{"n":2}}', "x struct<n: int>, y struct<n: int>")
    with pytest.raises(DuplicateLeafError, match="x.n.*y.n"):
        flatten_structs(df)
    assert flatten_structs(df, prefix_paths=True).columns == ["x_n", "y_n"]


def test_flatten_clash_ignores_case(spark):
    df = _json(spark, '{"x":{"N":1},"y":{"n":2}}', "x struct<N: int>, y struct<n: int>")
    with pytest.raises(DuplicateLeafError):
        flatten_structs(df)


def test_flatten_keeps_dotted_names_and_null_structs(spark):
    df = _json(spark, '{"s":{"a.b":1}}', "s struct<`a.b`: int>")
    out = flatten_structs(df)
    assert out.columns == ["a.b"] and out.first()[0] == 1
    nul = spark.createDataFrame([(None,)], "s struct<a: int, b: string>")
    assert tuple(flatten_structs(nul).first()) == (None, None)


def test_explode_gives_cross_product(spark):
    df = spark.createDataFrame([(["p", "q"], ["x", "y", "z"])], "a array<string>, b array<string>")
    assert explode_lists(df).count() == 6


def test_explode_keeps_a_row_for_null_or_empty(spark):
    df = spark.createDataFrame([(1, []), (2, None), (3, [None, "v", "v"])], "id int, a array<string>")
    rows = sorted((r.id, r.a or "") for r in explode_lists(df).collect())
    assert rows == [(1, ""), (2, ""), (3, ""), (3, "v"), (3, "v")]


def test_explode_list_of_lists_loses_one_level(spark):
    df = spark.createDataFrame([([[1, 2], [3]],)], "m array<array<int>>")
    out = explode_lists(df)
    assert out.count() == 2 and dict(out.dtypes)["m"] == "array<int>"


def test_normalize_list_of_structs_ends_as_struct(spark):
    df = spark.createDataFrame([([(1,), (2,)],)], "l array<struct<k: int>>")
    out = normalize_nested(df)
    assert out.count() == 2 and dict(out.dtypes)["l"] == "struct<k:int>"


def test_order_fields_follows_layout(spark):
    from pyspark.sql import types as T

    schema = T._parse_datatype_string("a int, data struct<z: int, kind: string, name: string>")
    out = order_fields(schema, {"data": ["name", "kind"]})
    assert [f.name for f in out["data"].dataType.fields] == ["name", "kind", "z"]
    assert [f.name for f in out.fields] == ["a", "data"]


def test_event_properties_of_unparsable_text_are_null(spark, tmp_path):
    from snaplake import jobs

    # Made-up property texts: only the first two are exactly one JSON object.
    texts = ['{"k":5}', ' {"k":8,"u":{"w":"x"}}\n', '{"k":6} trailing', "{'k':7}", '{"k":9},0] more', "[1]", "", None]
    rows = [(i, text) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "event_id bigint, props string").write.parquet(str(tmp_path / "events.parquet"))
    got = jobs.flatten_event_props(spark, str(tmp_path))
    assert got.columns == ["event_id", "k", "w"]
    assert sorted(map(tuple, got.collect())) == [(0, 5, None), (1, 8, "x"), *[(i, None, None) for i in range(2, 8)]]
