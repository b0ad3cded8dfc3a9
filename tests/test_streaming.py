"""Streaming jobs over landed line files: restart from a checkpoint without loss or repeats."""

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import functions as F

from conftest import lines_frame
from fixtures_data import REJECTED, VALID
from snaplake.plans.ingest import wide_tables
from snaplake.streaming import lines as streams


def _land(spark, folder, name, texts, day, landed, source):
    """Write one line file into the landing folder (the way an extraction step would land it)."""
    df = lines_frame(spark, texts, snapshot_date=day, source_file=source, landed_at=landed)
    staged = f"{folder}_staging/{name}"
    df.coalesce(1).write.mode("overwrite").parquet(staged)
    os.makedirs(folder, exist_ok=True)
    shutil.copy(glob.glob(f"{staged}/part-*.parquet")[0], f"{folder}/{name}.parquet")


def _files(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")


def test_ingest_wide_stream_resumes_without_loss_or_repeats(spark, tmp_path):
    landing, out, ckpt = _files(tmp_path)
    bad = [t for t, _ in REJECTED]
    _land(spark, landing, "f1", VALID[:3] + bad[:2] + [" "], "2026-01-05", "2026-01-05 06:00:00", "a_1of2.zip")
    streams.ingest_wide_stream(streams.line_stream(spark, landing, files_per_batch=1), out, ckpt)
    first = spark.read.parquet(f"{out}/flat").count()
    _land(spark, landing, "f2", VALID[3:] + bad[2:], "2026-01-05", "2026-01-05 07:00:00", "a_2of2.zip")
    # The second run starts from the checkpoint and sees only the new file.
    streams.ingest_wide_stream(streams.line_stream(spark, landing, files_per_batch=1), out, ckpt)
    flat = spark.read.parquet(f"{out}/flat").drop("batch_id")
    rejects = spark.read.parquet(f"{out}/rejects").drop("batch_id")
    assert first == 3
    everything = spark.read.parquet(f"{landing}/f1.parquet", f"{landing}/f2.parquet")
    _, want_flat, want_rejects = wide_tables(everything, ["snapshot_date", "source_file", "line_no"],
                                             ["source_file", "line_no", "snapshot_date", "value"])
    assert sorted(flat.select(*want_flat.columns).collect()) == sorted(want_flat.collect())
    assert sorted(rejects.select(*want_rejects.columns).collect()) == sorted(want_rejects.collect())


def test_latest_state_keeps_newest_snapshot_even_when_it_arrives_first(spark, tmp_path):
    landing, out, ckpt = _files(tmp_path)
    rec = '{"company_number":"00000001","data":{"etag":"%s","links":{"self":"/company/00000001/p/1"}}}'
    _land(spark, landing, "f1", [rec % "new"], "2026-01-12", "2026-01-12 06:00:00", "b_1of1.zip")
    streams.latest_state_stream(streams.line_stream(spark, landing), out, ckpt)
    _land(spark, landing, "f2", [rec % "late-old"], "2026-01-05", "2026-01-13 06:00:00", "a_1of1.zip")
    streams.latest_state_stream(streams.line_stream(spark, landing), out, ckpt)
    state = streams.read_latest_state(spark, out).collect()
    assert [(r.link, r.etag, r.snapshot_date) for r in state] == [("/company/00000001/p/1", "new", dt.date(2026, 1, 12))]


def test_latest_state_merges_changes_into_versions(spark, tmp_path):
    landing, out, ckpt = _files(tmp_path)
    rec = '{"company_number":"00000001","data":{"etag":"%s","links":{"self":"/company/00000001/p/%d"}}}'
    for i in range(5):
        _land(spark, landing, f"f{i}", [rec % (f"e{i}", i % 3)], f"2026-01-0{i + 1}", f"2026-01-0{i + 1} 06:00:00", f"f{i}.zip")
        streams.latest_state_stream(streams.line_stream(spark, landing), out, ckpt, merge_every=2)
    state = {r.link[-1]: r.etag for r in streams.read_latest_state(spark, out).collect()}
    assert state == {"0": "e3", "1": "e4", "2": "e2"}
    versions = spark.read.parquet(f"{out}/state").groupBy("batch_id").count().collect()
    assert {r.batch_id: r["count"] for r in versions} == {2: 2, 4: 3}


def test_dedup_keeps_first_delivery(spark, tmp_path):
    landing, out, ckpt = _files(tmp_path)
    _land(spark, landing, "f1", ["x", "y", "y"], "2026-01-05", "2026-01-05 06:00:00", "a.zip")
    streams.dedup_lines_stream(streams.line_stream(spark, landing), out, ckpt)
    _land(spark, landing, "f2", ["x2", "y", "z"], "2026-01-05", "2026-01-14 06:00:00", "a.zip")
    streams.dedup_lines_stream(streams.line_stream(spark, landing), out, ckpt)
    got = sorted((r.line_no, r.value, r.landed_at.day) for r in streams.read_dedup_lines(spark, out).collect())
    assert got == [(1, "x", 5), (2, "y", 5), (3, "y", 5)]


def test_reject_counts_and_completeness(spark, tmp_path):
    landing, out, ckpt = _files(tmp_path)
    bad = [t for t, _ in REJECTED]
    _land(spark, landing, "f1", bad[:3], "2026-01-05", "2026-01-05 06:10:00", "psc_1of2.zip")
    _land(spark, landing, "f2", bad[3:5], "2026-01-05", "2026-01-05 06:50:00", "psc_2of2.zip")
    streams.reject_counts_stream(streams.line_stream(spark, landing, files_per_batch=1), out, str(tmp_path / "c1"))
    got = {(r.window_start, r.reason): r.rejects for r in streams.read_newest_result(spark, out).collect()}
    hour = dt.datetime(2026, 1, 5, 6)
    assert got == {(hour, "malformed_json"): 1, (hour, "missing_required"): 2, (hour, "type_mismatch"): 1, (hour, "bad_date"): 1}

    out2 = str(tmp_path / "out2")
    lines = streams.line_stream(spark, landing, files_per_batch=1).withColumn("part", F.expr("cast(line_no as int)"))
    streams.snapshot_completeness_stream(lines, out2, str(tmp_path / "c2"))
    r = streams.read_newest_result(spark, out2).first()
    assert (r.files, r.total_parts, r.complete) == (3, 1, False)
