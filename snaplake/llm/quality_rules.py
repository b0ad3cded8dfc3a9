"""Quality scores by readable rules over text statistics.

Shallow decision trees are grown on the statistics of labelled texts, and every path from a root to a node is
taken out as a rule, such as `symbols > 0.06 and words > 40`. A logistic model with a lasso penalty keeps the
few rules that matter. Statistics and rules are Spark column expressions, so scoring is one pass over the
texts without Python, and `QualityModel.rules` says why a text got its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A rule is a set of conditions (statistic, is above, threshold) that must all hold.
Rule = frozenset[tuple[str, bool, float]]


@dataclass
class QualityModel:
    """The weight of each rule in the log odds of good quality, and the log odds when none holds."""

    rules: dict[Rule, float]
    bias: float


def text_statistics(text: Column) -> dict[str, Column]:
    """What rules can refer to, over the whole text. Shares are 0 for a text without characters; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda word: word != "")
    lines = F.split(text, "\n")
    length, count = F.greatest(F.length(text), F.lit(1)), F.greatest(F.size(words), F.lit(1))
    return {
        "words": F.size(words).cast("double"),
        "word_length": F.length(text) / count,
        "distinct_words": F.size(F.array_distinct(words)) / count,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "symbols": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\p{N}\s]")) / length,
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) / length,
        "digits": F.regexp_count(text, F.lit(r"\p{N}")) / length,
    }


def train_quality_model(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", sample: int = 20_000
) -> QualityModel:
    """Learn from `docs` with a `label` of 0 or 1 in `labels`.

    At most `sample` labelled documents, chosen by a hash of their id, are learnt from; only their statistics
    leave the cluster. Of several labels of one document the largest counts. With labels of one kind only, or
    none, the model has no rules and gives every text the share of good ones (0.5 without labels).
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("doc_id")).agg(F.max(label).alias("label"))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    chosen = known.join(texts.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(sample)
    found = texts.join(F.broadcast(chosen), "doc_id").select("label", *[c.alias(name) for name, c in text_statistics(F.col("text")).items()])
    table = found.toPandas().sort_values(found.columns)
    return fit(table.drop(columns="label").to_numpy(float), table["label"].to_numpy(float), found.columns[1:])


def fit(values: np.ndarray, good: np.ndarray, names: list[str], trees: int = 40, depth: int = 3, penalty: float = 1e-3) -> QualityModel:
    """Grow trees one after the other on what the earlier ones get wrong, then weigh their rules."""
    start = float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1)))
    if not 0 < good.sum() < len(good):
        return QualityModel({}, start)
    rng, odds, rules = np.random.default_rng(1), np.full(len(good), start), {}
    for _ in range(trees):
        drawn = np.flatnonzero(rng.random(len(good)) < 0.5)
        wrong = good - 1 / (1 + np.exp(-odds))
        for rule, rows, leaf in grow(values, wrong, drawn, np.arange(len(good)), names, depth):
            rules[rule] = rows
            if leaf and len(np.intersect1d(rows, drawn)):
                odds[rows] += wrong[np.intersect1d(rows, drawn)].mean()
    holds = np.zeros((len(good), len(rules)), np.float32)
    for column, rows in enumerate(rules.values()):
        holds[rows, column] = 1
    weights, bias = lasso(holds, good, start, penalty)
    return QualityModel({rule: float(weight) for rule, weight in zip(rules, weights) if weight}, bias)


def grow(
    values: np.ndarray, wrong: np.ndarray, drawn: np.ndarray, rows: np.ndarray, names: list[str], depth: int, path: Rule = frozenset()
) -> Iterator[tuple[Rule, np.ndarray, bool]]:
    """The (rule, rows it holds for, is a leaf) of each node below a root of a regression tree fitted on the `drawn` rows."""
    best = (1e-6, None)
    for column in range(values.shape[1] if depth and len(drawn) >= 20 else 0):
        seen = values[drawn, column]
        for threshold in np.unique(np.quantile(seen, np.linspace(0.02, 0.98, 33))):
            above = seen > threshold
            if 5 <= above.sum() <= len(seen) - 5:
                apart = wrong[drawn][above].mean() - wrong[drawn][~above].mean()
                gain = apart**2 * above.mean() * (1 - above.mean()) * len(seen)
                best = max(best, (gain, (column, float(threshold))), key=lambda found: found[0])
    if best[1] is None:
        if path:
            yield path, rows, True
        return
    if path:
        yield path, rows, False
    column, threshold = best[1]
    for above in (True, False):
        # A later condition on the same side of a statistic is the narrower one.
        wider = {condition for condition in path if condition[:2] == (names[column], above)}
        side = lambda part: part[(values[part, column] > threshold) == above]
        yield from grow(values, wrong, side(drawn), side(rows), names, depth - 1, path - wider | {(names[column], above, threshold)})


def lasso(holds: np.ndarray, good: np.ndarray, bias: float, penalty: float, steps: int = 1000) -> tuple[np.ndarray, float]:
    """Logistic weights by accelerated descent; those that barely help become exactly zero."""
    rate = 4 / (np.linalg.norm(holds, 2) ** 2 / len(good) + 1)
    weights = ahead = np.zeros(holds.shape[1])
    bias_ahead = bias
    for step in range(steps):
        miss = 1 / (1 + np.exp(-(holds @ ahead + bias_ahead))) - good
        moved = ahead - rate * (miss @ holds) / len(good)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        moved_bias = bias_ahead - rate * miss.mean()
        pace = step / (step + 3)
        ahead, bias_ahead = moved + pace * (moved - weights), moved_bias + pace * (moved_bias - bias)
        weights, bias = moved, moved_bias
    return weights, float(bias)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """`docs` with each whole text's quality from 0 to 1 in `score`, which replaces a column of that name."""
    statistics = F.struct(*[c.alias(name) for name, c in text_statistics(F.col(text)).items()])
    kept = [c for c in docs.columns if c != score]
    measured = docs.select(F.struct(*kept).alias("row"), statistics.alias("statistics"))
    odds = F.lit(model.bias)
    for rule, weight in sorted(model.rules.items(), key=lambda found: sorted(found[0])):
        odds = odds + F.when(rule_column(rule, F.col("statistics")), weight).otherwise(0.0)
    return measured.select("row.*", (1 / (1 + F.exp(-odds))).alias(score))


def rule_column(rule: Rule, statistics: Column) -> Column:
    """Whether all conditions of a rule hold."""
    conditions = [statistics[name] > threshold if above else statistics[name] <= threshold for name, above, threshold in sorted(rule)]
    return reduce(Column.__and__, conditions)
