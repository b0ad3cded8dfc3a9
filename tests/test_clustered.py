"""Tables laid out for two kinds of lookup, and sketches of snapshots, on small made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from snaplake.plans import approx
from snaplake.sinks import clustered


def test_both_lookups_pass_over_most_files(spark, tmp_path):
    rng, day = random.Random(1), dt.date(2016, 4, 6)
    companies = ["HOT"] * 300 + [f"{i:08}" for i in range(2000)] + ["", " padded", "\u00e9", None]
    rows = [(rng.choice(companies), rng.choice([None, *[day + dt.timedelta(rng.randint(0, 3000))] * 50]), i % 900) for i in range(12_000)]
    df = spark.createDataFrame(rows, "company_number string, notified_on date, n int")
    stored = clustered.write_clustered(df, str(tmp_path / "t"), ("company_number", "notified_on"), rows_per_file=200)
    assert Counter(map(tuple, stored.collect())) == Counter(rows)
    costs = clustered.lookup_costs(stored, ("company_number", "notified_on")).collect()
    assert [c.column for c in costs] == ["company_number", "notified_on"]
    in_files = stored.select("*", F.col("_metadata.file_path").alias("file")).collect()
    for cost in costs:
        values = defaultdict(list)
        for row in in_files:
            values[row.file] += [str(row[cost.column])] if row[cost.column] is not None else []
        assert cost.files_read == sum(min(held) <= cost.value <= max(held) for held in values.values() if held)
        assert cost.files_read + cost.files_skipped == len(values) > 40
        assert cost.files_skipped > 3 * cost.files_read
    empty = clustered.write_clustered(df.where("false"), str(tmp_path / "e"), ("company_number", "notified_on"))
    assert empty.count() == 0 and empty.columns == df.columns


def test_sketches_estimate_differences_within_one_percent(spark):
    days = [dt.date(2026, 1, d) for d in (5, 12, 19)]
    ranges = dict(zip(days, [(0, 400_000), (100_000, 600_000), (0, 50)]))
    seen = [spark.range(a, b).select(F.lit(day).alias("snapshot_date"), F.concat(F.lit("/c/"), F.col("id").cast("string")).alias("link")) for day, (a, b) in ranges.items()]
    sketches = approx.link_sketches(seen[0].unionAll(seen[1]).unionAll(seen[2]).unionAll(seen[0])).cache()
    assert max(len(r.sketch) for r in sketches.collect()) < 3_000_000
    got = {(r.listed_on, r.missing_on): r.links for r in approx.links_missing_elsewhere(sketches).collect()}
    assert set(got) == {(a, b) for a in days for b in days if a != b}
    for (listed, missing), links in got.items():
        a, b = set(range(*ranges[listed])), set(range(*ranges[missing]))
        assert abs(links - len(a - b)) <= 0.01 * len(a | b)
