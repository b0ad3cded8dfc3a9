"""Reports that walk the JSON of each line, against Python's own JSON parser."""

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import pytest

from snaplake import jobs
from snaplake.operators.typed import known_paths
from snaplake.plans.records import classified_lines
from snaplake.registry import RECORD_DATE_PATHS, RECORD_OBJECTS, UNICODE_WHITESPACE
from snaplake.sources.tables import read_table


class Duplicate(ValueError):
    pass


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate()
    return dict(pairs)


def _obj(text):
    """The line's single JSON object, or None when it is not exactly one object."""
    t = text.strip(UNICODE_WHITESPACE)
    if not t.startswith("{"):
        return None
    try:
        v = json.loads(t, object_pairs_hook=_no_dupes, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, Duplicate):
        return None
    return v if isinstance(v, dict) else None


def _type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    return "number"


def _walk(v, path, out):
    if path:
        out.add((path, _type(v)))
    if isinstance(v, dict):
        for k, x in v.items():
            _walk(x, f"{path}.{k}" if path else k, out)
    elif isinstance(v, list):
        for x in v:
            _walk(x, path + "[]", out)


@pytest.fixture(scope="module")
def folder(tables_root):
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="module")
def lines(spark, folder):
    return read_table(spark, folder, "psc_lines").select("snapshot_date", "source_file", "line_no", "landed_at", "value").collect()


def test_schema_drift(spark, folder, lines):
    want = Counter()
    for r in lines:
        o = _obj(r.value)
        if o is None:
            continue
        seen = set()
        _walk(o, "", seen)
        for path, t in seen:
            want[(r.snapshot_date, path, t)] += 1
    got = {(r.snapshot_date, r.path, r.json_type): r.lines for r in jobs.schema_drift(spark, folder).collect()}
    assert got == dict(want)


def test_long_fanout(spark, folder, lines):
    want = defaultdict(lambda: [0, 0, 0])
    for r in lines:
        o = _obj(r.value)
        if o is None:
            continue
        d = o.get("data") if isinstance(o.get("data"), dict) else {}
        n1 = d.get("natures_of_control")
        vd = d.get("verification_details") if isinstance(d.get("verification_details"), dict) else {}
        n2 = vd.get("anti_money_laundering_supervisory_bodies")
        rows = max(1, len(n1) if isinstance(n1, list) else 0) * max(1, len(n2) if isinstance(n2, list) else 0)
        w = want[r.snapshot_date]
        w[0] += 1
        w[1] += rows
        w[2] = max(w[2], rows)
    got = {r.snapshot_date: [r.records, r.long_rows, r.max_rows] for r in jobs.long_fanout(spark, folder).collect()}
    assert got == dict(want)


def _real_date(text):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text)
    if not m:
        return False
    try:
        dt.date(*map(int, m.groups()))
        return True
    except ValueError:
        return False


def test_date_format_audit(spark, folder, lines):
    want = Counter()
    for r in lines:
        o = _obj(r.value)
        if o is None:
            continue
        for path in RECORD_DATE_PATHS:
            v, ok = o, True
            for part in path.split("."):
                if not isinstance(v, dict) or part not in v:
                    ok = False
                    break
                v = v[part]
            if not ok or v is None:
                continue
            field = path.split(".")[-1]
            if not isinstance(v, str):
                c = "not_text"
            elif v == "":
                c = "empty"
            elif re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v) and _real_date(v):
                c = "iso"
            elif _real_date(v):
                c = "unpadded"
            elif re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", v):
                c = "impossible"
            else:
                c = "other"
            want[(field, c)] += 1
    got = {(r.field, r["class"]): r["values"] for r in jobs.date_format_audit(spark, folder).collect()}
    assert got == dict(want)


def test_unknown_fields(spark, folder):
    accepted = classified_lines(read_table(spark, folder, "psc_lines")).where("reason is null").select("value").collect()
    known = known_paths()
    parents = {""} | set(RECORD_OBJECTS)
    want = Counter()
    for r in accepted:
        o = _obj(r.value)
        found = set()

        def visit(v, path):
            if not isinstance(v, dict):
                return
            for k, x in v.items():
                p = f"{path}.{k}" if path else k
                if p in known:
                    visit(x, p)
                elif path in parents:
                    found.add(p)

        visit(o, "")
        for p in found:
            want[p] += 1
    got = {r.path: r.lines for r in jobs.unknown_fields(spark, folder).collect()}
    assert got == dict(want)


def test_nested_to_json_lines_round_trip(spark, odd_dir):
    from pyspark.sql import functions as F

    nested = read_table(spark, odd_dir, "psc_nested")
    lines = jobs.nested_to_json_lines(spark, odd_dir)
    schema = nested.select("company_number", "data").schema
    back = lines.select(F.from_json("value", schema).alias("r")).select("r.company_number", "r.data")
    assert back.exceptAll(nested.select("company_number", "data")).isEmpty()
    assert nested.select("company_number", "data").exceptAll(back).isEmpty()


def test_sanctioned_controllers(spark):
    from conftest import lines_frame
    from snaplake.plans.controllers import sanctioned_controllers

    # Invented records: only a JSON true counts, and only on a link's latest copy.
    rec = '{"company_number":"%s","data":{"kind":"individual-person","links":{"self":"/c/%s"}%s}}'
    texts = [
        rec % ("00000001", "a", ',"is_sanctioned":true'),
        rec % ("00000002", "b", ',"is_sanctioned":"true"'),
        rec % ("00000003", "c", ',"is_sanctioned":false'),
        rec % ("00000004", "d", ""),
        rec % ("00000005", "e", ',"is_sanctioned":true'),
        rec % ("00000005", "e", ',"is_sanctioned":false'),
    ]
    got = {(r.link, r.company_number) for r in sanctioned_controllers(lines_frame(spark, texts)).collect()}
    assert got == {("/c/a", "00000001")}


def test_flatten_event_props(spark, odd_dir):
    from collections import Counter as C

    events = read_table(spark, odd_dir, "events").select("event_id", "props").collect()
    want = C()
    for r in events:
        try:
            o = json.loads(r.props) if r.props is not None else None
        except ValueError:
            o = None
        k = o.get("k") if isinstance(o, dict) else None
        want[(r.event_id, k if isinstance(k, int) and not isinstance(k, bool) else None)] += 1
    out = jobs.flatten_event_props(spark, odd_dir)
    assert out.columns[0] == "event_id" and "k" in out.columns
    got = C((r.event_id, r.k) for r in out.collect())
    assert got == want
