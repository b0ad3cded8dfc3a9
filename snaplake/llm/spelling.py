"""Grouping spelling variants: each word with the far more frequent word that it differs from by one character.

Neighbours are found by walking a trie of all words. The trie is a distributed table of edges, and the frontier
of the walk a table of states (word, position in the word, node, edits so far). Each round joins the states with
the edges of the next level: a word either follows its own letters or spends its one edit where another branch
begins. Whatever reaches the end of another word by one edit is a neighbour. No two words are ever compared
unless they share a path, and no group of words is gathered anywhere.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.session import cut_lineage, work_dir

LETTERS = "A-Za-zÀ-ÿ"
# Words counted inside a task before they are passed on, about 20 MB.
HELD_WORDS = 200_000
# The trie has one letter an edge for this many levels; then each edge is as long as all before it together,
# so that a word of a million letters takes 17 more levels and not a million.
LETTER_LEVELS = 12
# Largest number of edges of one level that is sent to every task, about 10 MB.
BROADCAST_EDGES = 100_000


def count_words(docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): how often each word occurs in all texts.

    Words are maximal runs of Latin letters with A-Z in lower case; those of fewer than `min_length` characters
    or `min_count` occurrences are left out. Null counts as empty. Counts are added up inside each task first,
    so a word that is everywhere costs one row a task.
    """
    found = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0).cast(pa.large_binary()):
                if value.is_valid:
                    # Lower-casing bytes changes A-Z alone.
                    counts.update(found.findall(value.as_py().lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): all pairs of distinct `words` that differ by one inserted, deleted or replaced character.

    Each pair is found from one side, the longer word or the one that comes first, and returned from both.
    """
    words = cut_lineage(words.select("word").distinct())
    shortest, longest = words.agg(F.min(F.length("word")), F.max(F.length("word"))).first()
    edited, found = None, words.select("word", F.col("word").alias("near")).where("false")
    start = 0
    while start < (longest or 0):
        end = start + 1 if start < LETTER_LEVELS else 2 * start
        open_words = words.where(F.length("word") > start)
        edges = _stored(_edges(open_words, start, end))
        edges = F.broadcast(edges) if edges.count() <= BROADCAST_EDGES else edges
        unedited = open_words.select("word", F.lit(start).alias("position"), F.substring("word", 1, start).alias("node"))
        reached = _spend_edit(unedited, edges, end - start)
        edited = reached if edited is None else reached.unionByName(_follow(edited, edges, end - start))
        if end >= shortest:
            # Words can end from here on, so this level is read twice: by the next one and for its neighbours.
            edited = _stored(edited)
            found = found.unionByName(edited.where(F.col("is_word") & (F.col("position") == F.length("word"))).select("word", F.col("node").alias("near")))
        start = end
    found = _stored(found)
    return found.unionByName(found.select(F.col("near").alias("word"), F.col("word").alias("near")))


def _stored(states: DataFrame) -> DataFrame:
    """A table of the walk, written to the shared folder: it is read in few parts, however many tasks wrote it."""
    path = work_dir(states.sparkSession, "spelling")
    states.write.parquet(path)
    return states.sparkSession.read.parquet(path)


def _edges(words: DataFrame, start: int, end: int) -> DataFrame:
    """(node, label, is_word): the edges from beginnings of `start` letters to those of `end`, or to the end of shorter words."""
    return words.groupBy(F.substring("word", 1, start).alias("node"), F.substring("word", start + 1, end - start).alias("label")).agg(
        F.max(F.length("word") <= end).alias("is_word")
    )


def _spend_edit(unedited: DataFrame, edges: DataFrame, longest_label: int) -> DataFrame:
    """States that leave their own path: a letter of the word is replaced by another one, or left out."""
    size = F.length("label")
    ahead = lambda letters: F.substring(F.col("word"), F.col("position") + 1, letters)

    def one_apart(letters: Column) -> Column:
        if longest_label == 1:
            # A single letter is one edit away from any other letter, and from two letters of which it is one.
            return (letters == 1) | F.contains(ahead(letters), F.col("label"))
        return (F.length(ahead(letters)) == letters) & (F.levenshtein(ahead(letters), F.col("label"), 1) == 1)

    # On the word's own path a letter is left out further on, unless the other word ends here.
    ends = F.col("position") + size + 1 == F.length("word")
    replaced = F.when((ahead(size) < F.col("label")) & one_apart(size), F.col("position") + size)
    left_out = F.when(((ahead(size) != F.col("label")) | ends) & one_apart(size + 1), F.col("position") + size + 1)
    moved = unedited.join(edges, "node").select(
        "word", F.explode(F.array_compact(F.array(replaced, left_out))).alias("position"), _child(), "is_word"
    )
    return moved


def _follow(edited: DataFrame, edges: DataFrame, size: int) -> DataFrame:
    """States without an edit left follow the one edge that continues their word."""
    ahead = F.substring(F.col("word"), F.col("position") + 1, F.lit(size))
    return (
        edited.select("word", "position", "node", ahead.alias("label"))
        .join(edges, ["node", "label"])
        .select("word", (F.col("position") + F.length("label")).alias("position"), _child(), "is_word")
    )


def _child() -> Column:
    return F.concat("node", "label").alias("node")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row (word, n) of `words`, which are distinct.

    form is the most frequent neighbour (of equally frequent ones the first in order), if it occurs at least
    `times` as often as the word; else null, like form_n, its count. root is where following forms ends, the
    word itself without a form. n_near counts the neighbours.
    """
    words = cut_lineage(words.select("word", "n"))
    ranked = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    best = (
        near_words(words)
        .join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
        .groupBy("word")
        .agg(ranked, F.count(F.lit(1)).alias("n_near"))
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n"))
    )
    has_form = F.col("near_n") >= times * F.col("n")
    known = cut_lineage(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(has_form, F.col("near")).alias("form"), F.when(has_form, F.col("near_n")).alias("form_n"),
        )
    )
    roots = _last_forms(known.where("form is not null").select("word", F.col("form").alias("root")))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(steps: DataFrame) -> DataFrame:
    """(word, root): where following the steps (word, root) ends. Counts grow with each step, so there is no ring.

    Each round doubles the distance.
    """
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = cut_lineage(
            steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        )
        if steps.where("moved").isEmpty():
            return steps.drop("moved")
        steps = steps.drop("moved")
