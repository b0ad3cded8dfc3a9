"""Language identification with a byte convolutional network.

The network reads windows of a fixed number of bytes: filters of several widths slide over the bytes'
embeddings, each filter keeps its strongest response, and a softmax over those gives the languages'
probabilities. It is trained in numpy on a bounded sample; prediction covers every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplake.llm.words import text_blocks
from snaplake.session import bounded_broadcast, cut_lineage

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 8
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Trained weights; `languages` names the outputs."""

    languages: list[str]
    bytes_: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def tables(self) -> dict[int, list[np.ndarray]]:
        """Each filter bank as sums of lookups: one table for each pair of bytes, one for an odd last byte."""
        banks = {}
        for width, weights in self.filters.items():
            part = np.einsum("be,kef->kbf", self.bytes_, weights.reshape(width, EMBEDDING, FILTERS))
            banks[width] = [
                (part[k][:, None] + part[k + 1][None, :]).reshape(-1, FILTERS) if k + 1 < width else part[k]
                for k in range(0, width, 2)
            ]
        return banks

    def probabilities(self, windows: np.ndarray, banks: dict[int, list[np.ndarray]]) -> np.ndarray:
        """One row of language probabilities for each row of bytes."""
        pooled = np.empty((len(windows), len(WIDTHS) * FILTERS), np.float32)
        for begin in range(0, len(windows), 32):
            some = windows[begin : begin + 32]
            pairs = some[:, :-1].astype(np.intp) * 256 + some[:, 1:]
            for i, width in enumerate(WIDTHS):
                places = WINDOW - width + 1
                response = np.take(banks[width][0], pairs[:, :places], axis=0)
                for k, table in zip(range(2, width, 2), banks[width][1:]):
                    source = pairs if k + 1 < width else some
                    response += np.take(table, source[:, k : k + places], axis=0)
                pooled[begin : begin + 32, i * FILTERS : (i + 1) * FILTERS] = response.max(axis=1)
        return softmax(np.maximum(pooled + self.bias, 0) @ self.out + self.out_bias)


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(windows, document, length): documents cut into windows; the last one of each is filled up with zeros."""
    counts = -(-np.diff(offsets) // WINDOW)
    document = np.repeat(np.arange(len(counts)), counts)
    start = offsets[:-1][document] + (np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    length = np.minimum(offsets[1:][document] - start, WINDOW)
    place = np.arange(WINDOW)
    inside = place < length[:, None]
    windows = np.where(inside, data[np.minimum(start[:, None] + place, max(len(data) - 1, 0))], 0) if len(data) else np.empty((0, WINDOW))
    return windows.astype(np.uint8), document, length


def train_language_model(
    examples: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = 1000, windows_per_text: int = 3, epochs: int = 8
) -> LanguageModel:
    """Fit the network on labelled texts.

    At most `texts_per_language` different texts of each language are used, chosen by a hash of their content,
    with up to `windows_per_text` windows spread over each whole text. Rows without text or language teach
    nothing. When no row is left, the model knows no language and finds every text undetermined.
    """
    rows = examples.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("content"))
    rows = rows.where("text is not null and lang is not null")
    # Copies of a text are one example. Each task passes on only its first hashes of a language.
    first = F.row_number().over(Window.partitionBy("lang").orderBy("content")) <= texts_per_language
    chosen = cut_lineage(rows.select("lang", "content").distinct().withColumn("first", first).where("first").drop("first"))
    languages = sorted(r.lang for r in chosen.select("lang").distinct().collect())

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                cut, document, _ = cut_windows(block.data, block.offsets)
                count = np.bincount(document, minlength=len(block))
                step = np.maximum(count // windows_per_text, 1)
                place = np.arange(len(document)) - np.repeat(np.cumsum(count) - count, count)
                chosen = np.flatnonzero((place % step[document] == 0) & (place < step[document] * windows_per_text))
                yield pa.record_batch(
                    [pa.array([w.tobytes() for w in cut[chosen]], pa.binary()), batch.column("lang").take(pa.array(document[chosen] + block.first_row))],
                    ["window", "lang"],
                )

    texts = rows.join(bounded_broadcast(chosen), ["lang", "content"], "left_semi").dropDuplicates(["lang", "content"]).select("text", "lang")
    sample = texts.mapInArrow(windows, "window binary, lang string").toArrow().to_pandas()
    return fit(sample, languages, epochs)


def fit(sample: pd.DataFrame, languages: list[str], epochs: int, batch: int = 128, rate: float = 0.01) -> LanguageModel:
    """Train by Adam on cross entropy. The rows' order and the first weights come from a fixed seed."""
    sample = sample.sort_values(["lang", "window"])
    x = np.frombuffer(b"".join(sample["window"]), np.uint8).reshape(-1, WINDOW)
    y = sample["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    rng = np.random.default_rng(1)
    weights = {"bytes": rng.normal(0, 0.5, (256, EMBEDDING)), "bias": np.zeros(len(WIDTHS) * FILTERS)}
    weights |= {width: rng.normal(0, (width * EMBEDDING) ** -0.5, (width * EMBEDDING, FILTERS)) for width in WIDTHS}
    weights |= {"out": rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))), "out_bias": np.zeros(len(languages))}
    weights = {name: w.astype(np.float32) for name, w in weights.items()}
    mean = {name: np.zeros_like(w) for name, w in weights.items()}
    square = {name: np.zeros_like(w) for name, w in weights.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for begin in range(0, len(x), batch):
            rows = order[begin : begin + batch]
            step += 1
            for name, slope in _slopes(weights, x[rows], y[rows]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.999 * square[name] + 0.001 * slope**2
                size = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
                weights[name] -= np.float32(rate) * size
    return LanguageModel(languages, weights["bytes"], {w: weights[w] for w in WIDTHS}, weights["bias"], weights["out"], weights["out_bias"])


def _slopes(weights: dict, x: np.ndarray, y: np.ndarray) -> dict:
    """Gradients of the mean cross entropy; only each filter's strongest place passes one back."""
    embedded = weights["bytes"][x].reshape(len(x), -1)
    views, best, pooled = {}, {}, []
    for width in WIDTHS:
        views[width] = np.lib.stride_tricks.sliding_window_view(embedded, width * EMBEDDING, axis=1)[:, ::EMBEDDING]
        response = views[width] @ weights[width]
        best[width] = response.argmax(axis=1)
        pooled.append(np.take_along_axis(response, best[width][:, None], axis=1)[:, 0])
    before = np.concatenate(pooled, axis=1) + weights["bias"]
    hidden = np.maximum(before, 0)
    error = softmax(hidden @ weights["out"] + weights["out_bias"])
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    back = (error @ weights["out"].T) * (before > 0)
    slopes = {"out": hidden.T @ error, "out_bias": error.sum(axis=0), "bias": back.sum(axis=0), "bytes": np.zeros_like(weights["bytes"])}
    for i, width in enumerate(WIDTHS):
        part = back[:, i * FILTERS : (i + 1) * FILTERS]
        seen = views[width][np.arange(len(x))[:, None], best[width]]
        slopes[width] = np.einsum("nfe,nf->ef", seen, part)
        to_bytes = part[:, :, None] * weights[width].T[None]
        at = x[np.arange(len(x))[:, None, None], best[width][:, :, None] + np.arange(width)]
        np.add.at(slopes["bytes"], at.ravel(), to_bytes.reshape(-1, EMBEDDING))
    return slopes


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """`docs` with the language of each whole text and its probability; they replace columns of those names.

    The probability is the mean over all of a text's windows, by length. A text that is null or has no
    letter is 'und' with a score of 0, and so is every text for a model without languages.
    """
    if not model.languages:
        return docs.withColumns({lang: F.lit(UNDETERMINED), score: F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        banks = model.tables()
        for texts in batches:
            means = []
            for block in text_blocks(texts):
                windows, document, length = cut_windows(block.data, block.offsets)
                chances = model.probabilities(windows, banks) * length[:, None]
                sums = np.stack([np.bincount(document, column, len(block)) for column in chances.T], axis=1)
                means.append(sums / np.maximum(np.diff(block.offsets), 1)[:, None])
            means = np.concatenate(means) if means else np.empty((0, len(model.languages)))
            names = np.array(model.languages, object)[means.argmax(axis=1)]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(means.max(axis=1, initial=0).astype(float))], ["lang", "score"])

    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return (
        docs.withColumn("_language", predict(F.col(text)))
        .withColumns(
            {
                lang: F.when(readable, F.col("_language.lang")).otherwise(UNDETERMINED),
                score: F.when(readable, F.least(F.col("_language.score"), F.lit(1.0))).otherwise(0.0),
            }
        )
        .drop("_language")
    )
