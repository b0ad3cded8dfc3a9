"""Field changes, disclosure gaps, persons, summary counts and control chains on small made-up registers."""

import datetime as dt
import itertools
import json
import random
import unicodedata
from collections import defaultdict

from snaplake.plans import controllers

EPOCH = dt.date(1970, 1, 1)
DAY = dt.date(2026, 1, 20)


def test_gaps_are_the_days_no_record_covers(spark):
    rng = random.Random(1)
    rows = []
    for company in range(60):
        for _ in range(rng.randint(1, 6)):
            start = rng.choice([EPOCH, *[DAY - dt.timedelta(rng.randint(-3, 25))] * 12])
            end = rng.choice([EPOCH, *[DAY - dt.timedelta(rng.randint(-3, 25))] * 3])
            rows.append((DAY, f" c{company}", start, rng.random() < 0.7, end))
    got = defaultdict(list)
    frame = spark.createDataFrame(rows + rows[:20], "snapshot_date date, company_number string, notified_on date, ceased boolean, ceased_on date")
    for r in controllers.disclosure_gaps(frame).collect():
        assert r.days == (r.gap_to - r.gap_from).days + 1
        got[r.company_number].append((r.gap_from, r.gap_to, r.still_open, r.certain))

    expected = defaultdict(list)
    for company, group in itertools.groupby(rows, lambda r: r[1]):
        group = list(group)
        known = [r for r in group if r[2] != EPOCH and not (r[3] and r[4] == EPOCH)]
        day, open_gap = min((r[2] for r in known), default=dt.date(9999, 1, 1)), None
        while day <= DAY:
            free = not any(r[2] <= day and (r[4] == EPOCH or day < r[4]) for r in known)
            if free and open_gap is None:
                open_gap = day
            if open_gap and (not free or day == DAY):
                last = day if free else day - dt.timedelta(1)
                expected[company.strip().upper()].append((open_gap, last, last == DAY, len(known) == len(group)))
                open_gap = None
            day += dt.timedelta(1)
    assert {k: sorted(v) for k, v in got.items()} == expected


def within_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_field_changes_between_neighbouring_snapshots(spark):
    days = [dt.date(2026, 1, d) for d in (5, 12, 19)]
    rows = []
    for link, by_day in {
        "same": [("X", "e", ["b", "a"]), ("X", "e", ["a", "b", "a"]), None],
        "changed": [("X", "e", []), ("x", "e", None), ("x", "f", ["a"])],
        "skipped": [("X", "e", None), None, ("Y", "f", None)],
    }.items():
        rows += [(day, link, *values) for day, values in zip(days, by_day) if values]
    from pyspark.sql import functions as F

    from snaplake.registry import FLAT_LAYOUT

    frame = spark.createDataFrame(rows, "snapshot_date date, link string, name string, etag string, natures_of_control array<string>")
    defaults = {"string": F.lit("No data provided"), "date": F.lit(EPOCH), "boolean": F.lit(False), "int": F.lit(0)}
    frame = frame.withColumns({name: defaults[kind] for name, _, kind in FLAT_LAYOUT if name not in frame.columns})
    got = sorted(tuple(r)[:1] + tuple(r)[2:] for r in controllers.record_field_changes(frame, days).collect())
    assert got == [
        (days[1], "changed", "name", "X", "x", False),
        (days[2], "changed", "natures_of_control", "No data provided", "a", True),
    ]
