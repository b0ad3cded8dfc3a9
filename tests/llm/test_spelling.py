"""Spelling variants against comparing all pairs, on small made-up words."""

import random
import re
from collections import Counter

from snaplake.llm import spelling


def within_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts, times=5):
    near = {w: [v for v in counts if within_one(w, v)] for w in counts}
    form = {}
    for word in counts:
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None
    rows = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return sorted(rows)


def test_variants_equal_comparing_all_pairs(spark):
    rng, counts = random.Random(3), {}
    for length in [1, 2, 3, 4, 5, 11, 12, 13, 14, 23, 24, 25, 26, 47, 49, 120]:
        for _ in range(6):
            word = "".join(rng.choices("abÿ", k=length))
            for _ in range(rng.randint(1, 8)):
                counts[word] = 5 ** rng.randint(0, 5)
                at, letter = rng.randint(0, len(word)), rng.choice(["", "a", "b", "é"])
                word = word[:at] + letter + word[at + rng.randint(0, 1) :] or "a"
    counts |= {"a" * length: length for length in range(1, 60)}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == expected(counts)


def test_levels_too_wide_to_send_to_every_task(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BROADCAST_EDGES", 5)
    counts = {w: i + 1 for i, w in enumerate({"".join(random.Random(i).choices("abc", k=6)) for i in range(250)})}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == expected(counts)


def test_words_of_odd_texts(spark, monkeypatch):
    texts = [None, "", "Hello hello HELLO, hellö÷x don't ÀÉ Àé àé", "ŁódźŁ 日本語word_word9word", "x" * 100_000 + " " + "x" * 100_000, "hi " * 50_000, "straße\x00straße"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    runs = Counter(r for t in texts if t for r in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    for min_length, min_count in ((1, 1), (4, 2)):
        got = {r.word: r.n for r in spelling.count_words(docs, min_length=min_length, min_count=min_count).collect()}
        assert got == {w: n for w, n in runs.items() if len(w) >= min_length and n >= min_count}
    assert spelling.spelling_variants(spelling.count_words(docs.where("false"))).count() == 0
