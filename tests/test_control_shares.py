"""Shares through chains, companies found by name and controllers in force, on small made-up registers."""

import datetime as dt
import random
import re
import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from snaplake.plans import controllers

EPOCH = dt.date(1970, 1, 1)
DAY = dt.date(2026, 1, 20)
RECORDS = (
    "snapshot_date date, link string, company_number string, kind string, ceased boolean, ceased_on date, notified_on date, name string, "
    "registration_number string, natures_of_control array<string>, forename string, surname string, birth_month int, birth_year int"
)
NONE = "No data provided"


def record(link, company, kind="corporate-entity", ceased_on=EPOCH, notified_on=EPOCH, ceased=False, name=NONE, number=NONE, natures=None, person=(NONE, NONE, 0, 0)):
    return (DAY, link, company, kind, ceased, ceased_on, notified_on, name, number, natures, *person)


def all_totals(holdings, share):
    """Totals of every top holder by repeated summing in memory."""
    held = {company for company, *_ in holdings}
    tops = {holder for _, holder, *_ in holdings} - held
    totals = defaultdict(float)
    for _ in range(2000):
        new = defaultdict(float)
        for row in holdings:
            company, holder = row[:2]
            for top in tops:
                if holder == top or (holder, top) in totals:
                    new[company, top] += row[share] * (1 if holder == top else totals[holder, top])
        totals = {pair: min(1.0, total) for pair, total in new.items()}
    return totals


def words_of(name):
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)).lower()
    return set(re.findall(r"[^\W_]+", plain)) if name != NONE else set()


def test_controllers_of_each_quarter_equal_checking_every_day(spark):
    rng, rows = random.Random(6), []
    for i in range(150):
        start = rng.choice([EPOCH, dt.date(2024, 4, 1), dt.date(2025, 1, 1), DAY + dt.timedelta(9), *[DAY - dt.timedelta(rng.randint(0, 900)) for _ in range(9)]])
        end = rng.choice([EPOCH, EPOCH, dt.date(2025, 1, 1), DAY + dt.timedelta(500), start, DAY - dt.timedelta(rng.randint(0, 900))])
        kind = rng.choice(["statement", "individual-person", "corporate-entity"])
        rows.append(record(f"l{i}", f" c{i % 7} ", kind, end, start, rng.random() < 0.3))
    quarters = [dt.date(year, month, 1) for year in range(2023, 2027) for month in (1, 4, 7, 10) if dt.date(year, month, 1) <= DAY]
    expected, counts = set(), defaultdict(int)
    for _, link, company, kind, ceased, end, start, *_ in rows:
        for day in quarters:
            if kind != "statement" and start != EPOCH and not (ceased and end == EPOCH) and start <= day and (end == EPOCH or day < end):
                expected.add((day, company.strip().upper(), link, kind))
                counts[day, company.strip().upper()] += 1
    got = controllers.controllers_in_force(spark.createDataFrame(rows, RECORDS)).collect()
    assert {tuple(r)[:4] for r in got} == expected and len(got) == len(expected) > 100
    assert all(r.controllers == counts[r.on_date, r.company_number] for r in got)
