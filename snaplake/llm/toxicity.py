"""Toxicity scores from positive and unlabelled texts.

Only confirmed toxic texts carry a label; everything else is a mix. The classifier minimises a risk
estimate that takes the toxic share of the mix out again, and never lets the harmless part of the risk
fall below zero, so that it does not learn to call every unlabelled text harmless.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.llm.words import NOT_LETTERS, Block, hash_ranges, text_blocks, words_of

BUCKETS = 1 << 18
# Word beginnings of these lengths in bytes are features beside whole words, which covers inflected forms.
STEMS = (4, 5, 6)


@dataclass
class ToxicityModel:
    """A weight for each feature bucket, and the score of a text without features."""

    weights: np.ndarray
    bias: float


def features(block: Block) -> list[np.ndarray]:
    """Each document's distinct feature buckets: its words and their beginnings, without regard to case."""
    words = words_of(block, NOT_LETTERS)
    kinds = [words.hashes]
    owners = [np.repeat(np.arange(len(block)), np.diff(words.offsets))]
    for size in STEMS:
        longer = words.ends - words.starts > size
        kinds.append(hash_ranges(block.data, words.starts[longer], words.starts[longer] + size) + np.uint64(size))
        owners.append(owners[0][longer])
    buckets = (np.concatenate(kinds) % np.uint64(BUCKETS)).astype(np.int64)
    marked = np.unique(np.concatenate(owners) * BUCKETS + buckets)
    edges = np.searchsorted(marked, np.arange(len(block) + 1) * BUCKETS)
    return np.split((marked % BUCKETS).astype(np.int32), edges[1:-1])


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    toxic_share: float,
    doc_id: str = "doc_id",
    text: str = "text",
    positives: int = 2000,
    unlabelled: int = 4000,
) -> ToxicityModel:
    """Fit the classifier.

    `confirmed` holds the ids of texts known to be toxic, and `toxic_share` is their expected share among
    all texts. At most `positives` of the confirmed and `unlabelled` of all `docs` are learnt from, chosen
    by a hash of the id; these bounds keep the sample small enough for one machine. When either set is empty,
    there is nothing to tell apart, and the model gives every text the expected share.
    """
    ids = docs.select(F.col(doc_id).alias("doc_id"))
    order = F.xxhash64("doc_id", F.lit("sample"))
    known = confirmed.select(F.col(doc_id).alias("doc_id")).distinct().orderBy(order, "doc_id").limit(positives)
    mixed = ids.orderBy(order, "doc_id").limit(unlabelled)
    # Both samples have a fixed largest size, so they can be broadcast to the one scan of the texts.
    chosen = known.select("doc_id", F.lit(True).alias("toxic")).unionByName(mixed.select("doc_id", F.lit(False).alias("toxic")))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = texts.select("doc_id", "toxic", F.arrow_udf(feature_lists, "array<int>")("text").alias("features")).toArrow().to_pandas()
    sample = sample.sort_values(["toxic", "doc_id"])
    toxic = sample["toxic"].to_numpy(bool)
    if toxic.all() or not toxic.any():
        share = min(max(toxic_share, 1e-6), 1 - 1e-6)
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    return fit(list(sample["features"]), toxic, toxic_share)


def feature_lists(texts: pa.Array) -> pa.Array:
    found = [f for block in text_blocks(texts) for f in features(block)]
    offsets = np.concatenate(([0], np.cumsum([len(f) for f in found]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *found])))


def fit(found: list[np.ndarray], toxic: np.ndarray, toxic_share: float, steps: int = 200, rate: float = 0.3, sparsity: float = 5e-4) -> ToxicityModel:
    """Minimise the non-negative risk by accelerated descent; weights that barely help are held at zero.

    Features of fewer than three texts are left out.
    """
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    used, feature, texts = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    common = texts >= 3
    row, feature, used = row[common[feature]], (np.cumsum(common) - 1)[feature[common[feature]]], used[common]
    weights, ahead = np.zeros(len(used)), np.zeros(len(used))
    bias = bias_ahead = -2.0
    for _ in range(steps):
        scores = np.bincount(row, ahead[feature], len(found)) + bias_ahead
        chance = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
        loss = np.logaddexp(0, scores)
        harmless_risk = loss[~toxic].mean() - toxic_share * loss[toxic].mean()
        pull = np.where(toxic, -toxic_share * chance / toxic.sum(), chance / (~toxic).sum())
        if harmless_risk < 0:
            pull = -pull
        else:
            pull += np.where(toxic, toxic_share * (chance - 1) / toxic.sum(), 0)
        moved = ahead - rate * np.bincount(feature, pull[row], len(used))
        moved = np.sign(moved) * np.maximum(np.abs(moved) - rate * sparsity, 0)
        moved_bias = bias_ahead - 0.2 * rate * pull.sum()
        ahead, bias_ahead = moved + 0.9 * (moved - weights), moved_bias + 0.9 * (moved_bias - bias)
        weights, bias = moved, moved_bias
    table = np.zeros(BUCKETS, np.float32)
    table[used] = weights
    return ToxicityModel(table, float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """`docs` with each whole text's toxicity from 0 to 1 in `score`, which replaces a column of that name.

    Null and empty texts get the score of a text without any word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            sums = [float(model.weights[f].sum()) for block in text_blocks(texts) for f in features(block)]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float) + model.bias, -30, 30))), pa.float64())

    return docs.withColumn(score, toxicity(F.col(text)))
