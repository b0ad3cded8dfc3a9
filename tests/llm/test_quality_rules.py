"""Quality rules against direct computation and on held-out texts, on small made-up rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaplake.llm import jobs, quality_rules

DOCS = "doc_id bigint, text string"
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "one"), (6, "x" * 50_000), (7, "word " * 30_000), (8, "Ünï ² 日本語　z 12,5!\n\nA  b")]


def made_up_texts(count):
    """Half are prose-like; the others repeat one word or carry a symbol after each."""
    rng, rows = random.Random(count), []
    for i in range(count):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 200))]
        spoilt = [lambda: words[:1] * len(words), lambda: [w + "|" for w in words]][i // 2 % 2]
        rows.append((100 + i, " ".join(words if i % 2 else spoilt())))
    return rows


def statistics_of(text):
    text = text or ""
    words, length = [w for w in re.split(r"[ \t\n\x0b\f\r]+", text) if w], max(len(text), 1)
    return {
        "words": len(words),
        "word_length": len(text) / max(len(words), 1),
        "distinct_words": len(set(words)) / max(len(words), 1),
        "distinct_lines": len(set(text.split("\n"))) / len(text.split("\n")),
        "symbols": sum(not c.isalnum() and not c.isspace() for c in text) / length,
        "capitals": sum(c.isupper() for c in text) / length,
        "digits": sum(c.isnumeric() and not "一" <= c <= "鿿" for c in text) / length,
    }


def test_statistics_and_compiled_scores_equal_direct_computation(spark):
    rows = [row for row in ODD if row[0] != 8] + [(8, "Ünï ² z 12,5!\n\nA  b")] + made_up_texts(40)
    docs = spark.createDataFrame(rows, DOCS).withColumns({"score": F.lit("clash"), "statistics": F.lit(1), "row": F.lit(2)})
    rules = {frozenset({("words", True, 3.0), ("symbols", False, 0.1)}): 1.5, frozenset({("distinct_words", False, 0.5)}): -2.0, frozenset({("capitals", True, 0.05)}): 0.7}
    model = quality_rules.QualityModel(rules, -0.25)
    measured = {name: c.alias(name) for name, c in quality_rules.text_statistics(F.col("text")).items()}
    found = {r.doc_id: r for r in docs.select("doc_id", *measured.values()).collect()}
    scored = quality_rules.score_quality(docs, model)
    assert scored.columns == ["doc_id", "text", "statistics", "row", "score"]
    scores = {r.doc_id: r.score for r in scored.collect()}
    for doc_id, text in rows:
        expected = statistics_of(text)
        assert found[doc_id].asDict() == pytest.approx({"doc_id": doc_id, **expected})
        holds = [all((expected[name] > limit) == above for name, above, limit in rule) for rule in rules]
        assert scores[doc_id] == pytest.approx(1 / (1 + np.exp(0.25 - np.dot(holds, list(rules.values())))))


def test_quality_of_held_out_texts(spark, tmp_path):
    rows = made_up_texts(1000) + ODD
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, i % 2) for i, _ in rows if i >= 100] + [(100, None), (None, 1), (5000, 1)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    got = {r.doc_id: r for r in jobs.document_quality(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    tested = [r for r in got.values() if r.held_out and r.doc_id >= 100]
    assert len(tested) > 100 and np.mean([r.predicted == r.doc_id % 2 for r in tested]) > 0.97


def test_tables_without_labels_or_texts_have_a_defined_result(spark, tmp_path):
    docs = spark.createDataFrame(ODD, DOCS)
    labels = spark.createDataFrame([(4, 1), (5, 1), (6, 1)], "doc_id bigint, quality int")
    model = quality_rules.train_quality_model(docs, labels.where("false"))
    assert {r.score for r in quality_rules.score_quality(docs, model).collect()} == {0.5}
    one_kind = quality_rules.train_quality_model(docs, labels)
    assert {round(r.score, 6) for r in quality_rules.score_quality(docs, one_kind).collect()} == {0.8}
    assert quality_rules.score_quality(docs.where("false"), model).count() == 0
    assert quality_rules.train_quality_model(docs.where("false"), labels).rules == {}
