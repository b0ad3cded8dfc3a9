"""The corpus pipeline on small made-up documents: what each stage drops, and tables without content."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(rng, count, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count))


def stored(spark, folder, rows, items):
    # The extra column bears the name that stages would give their row numbers.
    spark.createDataFrame(rows, DOCS).withColumn("row", F.lit("clash")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_decides_on_rows(spark, tmp_path):
    rng = random.Random(13)
    texts = [words(rng, 60) for _ in range(40)]
    item = words(rng, 15)
    rows = [(i, text, "aa", "s", 1) for i, text in enumerate(texts)]
    repeated = rows[0]
    same_id = (1, words(rng, 60), "aa", "s", 1)  # another text under the id of a copied document
    near = (101, texts[3] + " end", "aa", "s", 1)
    leak = (102, f"{words(rng, 200)} {item} {words(rng, 200)}", "aa", "s", 1)
    rows += [repeated, same_id, (100, texts[1], None, None, None), near, leak, (103, None, "aa", "s", 0), (104, "12 34 !", "aa", "s", 7), (None, texts[5], "aa", "s", 1)]
    stored(spark, tmp_path, rows, [(1, item), (2, None), (3, texts[7].split()[0])])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for place, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{place}")
        docs = spark.read.parquet(f"{tmp_path}/{place}")
        assert docs.columns == [*DOCS.replace(",", "").split()[::2], "row"], name
    kept = sorted(r.text for r in docs.collect())
    one_of_two = {texts[3], near[1]} & set(kept)
    assert len(one_of_two) == 1
    assert kept == sorted([*(t for i, t in enumerate(texts) if i != 3), same_id[1], *one_of_two])


def test_whole_pipeline_with_and_without_documents(spark, tmp_path):
    assert os.environ["TOKENIZER_DIR"]
    rows = [(i, words(random.Random(i), 30), None, "s", 1) for i in range(5)]
    for name, some in (("some", rows), ("none", [])):
        folder = tmp_path / name
        stored(spark, folder, some, [(1, "one two three four five six")] if some else [])
        tokens = corpus_pipeline.run(spark, str(folder)).collect()
        assert sorted(r.doc_id for r in tokens) == [row[0] for row in some] and all(r.n_tokens == len(r.ids) > 30 for r in tokens)
