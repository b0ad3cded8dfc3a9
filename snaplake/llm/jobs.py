"""One job per corpus operation: reads the stored tables below a folder and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm import (
    chat,
    contamination,
    exact_dedup,
    language,
    manifest,
    near_dedup,
    pitman_yor,
    quality_rules,
    spelling,
    surrogates,
    token_counts,
    tokens,
    toxicity,
)
from snaplake.sources.tables import read_table


def held_out(modulus: int, remainder: int):
    """Whether a document belongs to the fold that models never learn from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(modulus)) == remainder


def token_round_trip(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and digests of the ids and of the decoded text."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vocabulary = tokens.read_vocabulary(path)
    encoded = tokens.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return tokens.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the newest document of equal text, which is the one that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies: three-word shingles, similarity of 0.85 or more."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents of four folds in five."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out(5, 0))
    model = language.train_language_model(docs.where("not held_out"))
    return language.predict_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from confirmed toxic ones and unlabelled text of four folds in five."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("held_out", held_out(5, 0))
    labels = read_table(spark, tables_dir, "labels").where(~held_out(5, 0) & F.col("toxic").isNotNull())
    share = labels.agg(F.avg("toxic")).first()[0]
    model = toxicity.train_toxicity_model(docs.where("not held_out"), labels.where("toxic = 1"), share or 0.0)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that stands inside a document, with the share of it found there."""
    return contamination.contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def documents_with_surrogates(spark: SparkSession, tables_dir: str, key: str = "replace this key in production") -> DataFrame:
    """Every document with its personal data replaced by consistent surrogates."""
    return surrogates.replace_personal_data(read_table(spark, tables_dir, "documents"), key)


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation that isn't the beginning of a longer one, as a training text."""
    return chat.render_conversations(chat.maximal_conversations(read_table(spark, tables_dir, "conversations")))


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is under a language model of six folds in seven."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = pitman_yor.train(docs.where(~held_out(7, 2)))
    scores = pitman_yor.score(docs, model)
    return scores.select(
        "doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Merkle manifest of all documents: each one's leaf and witness, the root of its source and that of all."""
    docs = read_table(spark, tables_dir, "documents")
    leaves = docs.select("doc_id", "source", document_leaf().alias("leaf"))
    return manifest.attach_witnesses(leaves, group="source", order="doc_id")


def document_leaf(text: Column | None = None) -> Column:
    """The digest that stands for a document in the manifest, with its own text or the one given."""
    return manifest.record_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], F.col("text") if text is None else text)


def token_counts_after_edits(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every document's token count before and after its stored edits, and the characters encoded for them."""
    ranks = token_counts.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    change = F.struct("edit_id", "start", "length", "replacement")
    edits = read_table(spark, tables_dir, "document_edits").groupBy("doc_id").agg(F.sort_array(F.collect_list(change)).alias("edits"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text").join(edits, "doc_id", "left")
    counted = token_counts.count_tokens(docs, ranks).withColumn("n_tokens_before", token_counts.n_tokens())
    edited = token_counts.apply_edits(counted, ranks)
    return edited.select(
        "doc_id", "n_tokens_before", token_counts.n_tokens().alias("n_tokens"), F.length("text").alias("n_chars"), "encoded_chars"
    )


def word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frequent word of the documents with the far more frequent spelling that it is probably meant to be."""
    return spelling.spelling_variants(spelling.count_words(read_table(spark, tables_dir, "documents")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt from the labelled documents of four folds in five."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("held_out", held_out(5, 0))
    model = quality_rules.train_quality_model(docs.where("not held_out"), read_table(spark, tables_dir, "labels"))
    return quality_rules.score_quality(docs, model).select(
        "doc_id", "held_out", "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted")
    )
