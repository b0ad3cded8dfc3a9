"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept, stored as Parquet, and decides on all of them.
All stages but the last return the columns of `documents`. Stages decide on rows, not on ids: of a row stored
twice one stays, and different texts under one id are judged apart.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm import contamination, exact_dedup, language, near_dedup, tokens
from snaplake.session import work_dir
from snaplake.sources.tables import read_table


# A text whose most probable language is less probable than this is in none of the languages learnt.
LEAST_PROBABILITY = 0.35


def without(docs: DataFrame, found: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """`docs` without the rows that `found` names, given them with a row number and that column's name.

    Rows are numbered by their place in the stored table, so a second reading, or one after a lost executor,
    gives the same numbers.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    return numbered.join(found(numbered, row), row, "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language is recognised: texts without letters and those that the network is unsure of.

    Without any labelled document there is no language to recognise, and only texts without letters go.
    """
    model = language.train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = language.predict_language(docs, model, lang="_lang", score="_score")
    return known.where((F.col("_lang") != language.UNDETERMINED) & (F.col("_score") >= LEAST_PROBABILITY)).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one stored first."""
    return without(docs, lambda rows, row: exact_dedup.exact_duplicates(rows, row).where("not kept").select(F.col("doc_id").alias(row)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = "not kept and n_shingles > 0"
    return without(docs, lambda rows, row: near_dedup.near_duplicates(rows, row).where(copies).select(F.col("doc_id").alias(row)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Items of fewer than five words are common phrases and don't count."""
    items = read_table(spark, tables_dir, "benchmark").where(F.size(contamination.word_list("text")) >= 5)
    return without(docs, lambda rows, row: contamination.contained_items(rows, items, row).select(F.col("doc_id").alias(row)).distinct())


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids): the token ids to train on."""
    vocabulary = tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return tokens.encode(docs.select("doc_id", "text"), vocabulary).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written below the shared work folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus_pipeline")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
