"""Byte-pair encoding of whole texts and the way back, through tables of distinct words and of pieces.

For vocabularies that drop white space and mark word ends, a text's ids are the ids of its words one
after the other. So Spark splits texts into words, each distinct word of an Arrow batch is encoded once,
and the ids return to every place where the word stands.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Words encoded, and texts decoded, at a time: it bounds what a batch needs beside its input and output.
WORDS_AT_ONCE = 10_000
TEXTS_AT_ONCE = 500


def read_vocabulary(path: str) -> str:
    """The tokenizer file's JSON with truncation and padding switched off."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    if settings.get("decoder") is not None or not settings["model"].get("end_of_word_suffix"):
        raise ValueError("only vocabularies with marked word ends and no decoder can be encoded word by word")
    settings["truncation"] = settings["padding"] = None
    return json.dumps(settings)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """`docs` with the token ids of each whole text in `ids`, which replaces a column of that name.

    `vocabulary` is what `read_vocabulary` returns. Strings of special tokens in a text become those
    tokens. Null, empty and blank texts have no ids.
    """
    shared = _share(docs.sparkSession, vocabulary)

    @F.arrow_udf("array<int>")
    def word_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(shared.value)
        for words in batches:
            places = words.flatten().dictionary_encode()
            table = [pa.array([], pa.list_(pa.int32()))]
            for begin in range(0, len(places.dictionary), WORDS_AT_ONCE):
                distinct = places.dictionary.slice(begin, WORDS_AT_ONCE).to_pylist()
                encoded = tokenizer.encode_batch_fast(distinct, add_special_tokens=False)
                table.append(pa.array([word.ids for word in encoded], pa.list_(pa.int32())))
            placed = pa.concat_arrays(table).take(places.indices)
            first_word = pc.subtract(words.offsets, words.offsets[0])
            yield pa.ListArray.from_arrays(placed.offsets.take(first_word), placed.values)

    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE), "")
    return docs.withColumn(ids, word_ids(words))


def decode(docs: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """`docs` with the text of each list of `ids` in `text`, which replaces a column of that name.

    Each id is looked up in the table of pieces; pieces are joined by a space. Null lists give an empty text.
    """
    shared = _share(docs.sparkSession, vocabulary)

    @F.arrow_udf("string")
    def pieces_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(shared.value)
        pieces = pa.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())])
        for batch in batches:
            texts = [pa.array([], pa.string())]
            for begin in range(0, len(batch), TEXTS_AT_ONCE):
                lists = batch.slice(begin, TEXTS_AT_ONCE)
                first = pc.subtract(lists.offsets, lists.offsets[0])
                texts.append(pc.binary_join(pa.ListArray.from_arrays(first, pieces.take(lists.flatten())), " "))
            yield pa.concat_arrays(texts)

    return docs.withColumn(text, pieces_text(F.coalesce(F.col(ids), F.array().cast("array<int>"))))


def _share(spark: SparkSession, vocabulary: str):
    return spark.sparkContext.broadcast(vocabulary)


def _tokenizer(vocabulary: str):
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary)
