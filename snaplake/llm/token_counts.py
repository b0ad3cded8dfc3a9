"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments at places where a token always ends, and a tree over the segments holds how
many characters and tokens each subtree has. An edit encodes only the segments that it touches, with the
characters around them that could change a cut, and corrects the sums on the way up to the root.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENT_CHARS = 256
# Splitting of byte-level vocabularies: words and numbers take one space before them.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# So a token always ends between a character and the single space before the next one.
CUT = re.compile(r"(?<=\S) (?=\S)")
TREE = "struct<chars: array<int>, tokens: array<int>>"


class SegmentTree:
    """Sums of characters and tokens by segment: node 1 is the root and node n has the children 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2

    @classmethod
    def of(cls, segments: list[str], count) -> SegmentTree:
        leaves = 1 << max(len(segments) - 1, 0).bit_length()
        rest = [0] * (leaves - len(segments))
        tree = cls([0] * leaves + [len(s) for s in segments] + rest, [0] * leaves + [count(s) for s in segments] + rest)
        for node in range(leaves - 1, 0, -1):
            tree._add_up(node)
        return tree

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """(node, first character) of the segment that holds the character at `place`."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place - start >= self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(self, text: str, start: int, length: int, replacement: str, count) -> tuple[str, int]:
        """Replace `length` characters at `start`; returns the new text and how many characters were encoded."""
        start = min(max(start, 0), len(text))
        length = min(max(length, 0), len(text) - start)
        edited = text[:start] + replacement + text[start + length :]
        # A cut depends on the characters beside its space, so the region reaches past the edit on both sides.
        first, region_start = self.leaf_at(max(start - 2, 0))
        last, last_start = self.leaf_at(max(min(start + length, len(text) - 1), 0))
        region_end = last_start + self.chars[last] + len(replacement) - length
        segments = cut_segments(edited[region_start:region_end])
        slots = last - first + 1
        segments[slots - 1 :] = ["".join(segments[slots - 1 :])]
        for node in range(first, last + 1):
            segment = segments[node - first] if node - first < len(segments) else ""
            self.chars[node], self.tokens[node] = len(segment), count(segment)
        low, high = first // 2, last // 2
        while low:
            for node in range(low, high + 1):
                self._add_up(node)
            low, high = low // 2, high // 2
        return edited, region_end - region_start


def cut_segments(text: str) -> list[str]:
    """Cut a text into segments of at least SEGMENT_CHARS characters, the last one excepted, at safe places."""
    segments, start = [], 0
    while cut := CUT.search(text, start + SEGMENT_CHARS):
        segments.append(text[start : cut.start()])
        start = cut.start()
    return [*segments, text[start:]]


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 piece and its rank in each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def token_counter(ranks: dict[bytes, int]):
    """A function that counts the tokens of a text; strings of special tokens are ordinary text."""
    import tiktoken

    encoding = tiktoken.Encoding("counts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def n_tokens(tree: str = "tree") -> Column:
    """The token count of a text with this tree."""
    return F.get(F.col(tree)["tokens"], F.lit(1)).cast("bigint")


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", tree: str = "tree") -> DataFrame:
    """`docs` with each whole text's tree in `tree`, which replaces a column of that name. Null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf(TREE)
    def build(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = token_counter(shared.value)
        for texts in batches:
            yield _trees([SegmentTree.of(cut_segments(t.as_py() or ""), count) for t in texts])

    return docs.withColumn(tree, build(F.col(text)))


def apply_edits(docs: DataFrame, ranks: dict[bytes, int], edits: str = "edits", text: str = "text", tree: str = "tree", encoded: str = "encoded_chars") -> DataFrame:
    """`docs` with `text` and `tree` after each row's `edits`, and how many characters were encoded for them.

    `edits` is an array of (start, length, replacement), applied one after the other; places are characters
    counted from 0, and what lies outside the text is cut off. Rows without edits stay as they are, but a
    null text becomes an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf(f"struct<text: string, tree: {TREE}, encoded: bigint>")
    def edit(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        count = token_counter(shared.value)
        for texts, trees, changes in batches:
            edited, after, encoded = [], [], []
            for old, sums, row_edits in zip(texts, trees, changes):
                now, total, tree = old.as_py() or "", 0, SegmentTree(sums["chars"].as_py(), sums["tokens"].as_py())
                for change in row_edits.as_py() or []:
                    now, chars = tree.edit(now, change["start"], change["length"], change["replacement"] or "", count)
                    total += chars
                edited.append(now)
                after.append(tree)
                encoded.append(total)
            yield pa.StructArray.from_arrays([pa.array(edited, pa.string()), _trees(after), pa.array(encoded, pa.int64())], ["text", "tree", "encoded"])

    changed = docs.withColumn("_edited", edit(F.col(text), F.col(tree), F.col(edits)))
    return changed.withColumns({text: F.col("_edited.text"), tree: F.col("_edited.tree"), encoded: F.col("_edited.encoded")}).drop("_edited")


def _trees(trees: list[SegmentTree]) -> pa.Array:
    offsets = pa.array(np.concatenate(([0], np.cumsum([len(tree.chars) for tree in trees]))).astype(np.int32))
    flat = lambda lists: pa.array(np.fromiter((x for values in lists for x in values), np.int32))
    chars = pa.ListArray.from_arrays(offsets, flat(tree.chars for tree in trees))
    tokens = pa.ListArray.from_arrays(offsets, flat(tree.tokens for tree in trees))
    return pa.StructArray.from_arrays([chars, tokens], ["chars", "tokens"])
