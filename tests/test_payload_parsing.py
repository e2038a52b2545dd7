"""Broker payload decoding and landing-file parsing against a plain-Python parser."""

import csv
import json
import math
import os

import pytest

from skytrace.plans import ingest
from skytrace.plans.layout import BROKER, LANDING, load
from skytrace.schema import SAMPLE_FIELDS
from skytrace.sources.landing import csv_rows, file_audit, json_rows
from skytrace.sources.payloads import decode_text, parse_sample


def _json_value(field, v):
    """Typed value of one JSON field as the sample schema reads it."""
    if v is None:
        return None
    if field in ("timestamp", "seq"):
        return v if isinstance(v, int) and not isinstance(v, bool) else None
    if field == "flight_id":
        return v if isinstance(v, str) else None
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and v in ("NaN",):
        return float("nan")
    return None


def py_parse(text):
    if text is None:
        return {f: None for f in SAMPLE_FIELDS}
    try:
        obj = json.loads(text)
    except ValueError:
        return {f: None for f in SAMPLE_FIELDS}
    if not isinstance(obj, dict):
        return {f: None for f in SAMPLE_FIELDS}
    return {f: _json_value(f, obj.get(f)) for f in SAMPLE_FIELDS}


def _eq(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_broker_payloads_parse_like_python_json(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    msgs = load(spark, folder, BROKER)
    rows = msgs.select(decode_text("value").alias("raw"), parse_sample(decode_text("value")).alias("js")).collect()
    assert rows
    mismatches = []
    for r in rows:
        expect = py_parse(r.raw)
        got = r.js.asDict() if r.js is not None else {f: None for f in SAMPLE_FIELDS}
        for f in SAMPLE_FIELDS:
            if not _eq(got[f], expect[f]):
                mismatches.append((r.raw, f, got[f], expect[f]))
    assert not mismatches, mismatches[:5]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_failure_classes(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    msgs = load(spark, folder, BROKER).select("topic", "partition", "value").collect()
    expect = {}
    for m in msgs:
        k = (m.topic, m.partition)
        e = expect.setdefault(k, [0, 0, 0, 0])
        e[0] += 1
        if m.value is None or len(m.value) == 0:
            e[1] += 1
            continue
        p = py_parse(bytes(m.value).decode("utf-8", errors="replace"))
        if all(v is None for v in p.values()):
            e[2] += 1
        elif p["timestamp"] is None or p["seq"] is None or p["flight_id"] is None:
            e[3] += 1
    got = {
        (r.topic, r.partition): [r.messages, r.empty_payloads, r.unparseable, r.missing_key_fields]
        for r in ingest.payload_parse_failures(spark, folder).collect()
    }
    assert got == expect


def py_landing(path, content):
    """Rows of one landing file as (raw-parsed fields) dicts, following the landing rules."""
    text = content.decode("utf-8", errors="replace")
    if text.startswith("\ufeff"):
        text = text[1:]
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]
    lines = [ln for ln in lines if ln.strip() != ""]
    if path.endswith(".json"):
        return None, [py_parse(ln) for ln in lines]
    header = next(csv.reader([lines[0]]))
    out = []
    for ln in lines[1:]:
        cells = next(csv.reader([ln]), [])
        row = {}
        for f in SAMPLE_FIELDS:
            cell = cells[header.index(f)] if f in header and header.index(f) < len(cells) else None
            if cell is None or cell == "":
                row[f] = None
            elif f in ("timestamp", "seq"):
                try:
                    row[f] = int(cell.strip())
                except ValueError:
                    row[f] = None
            elif f == "flight_id":
                row[f] = cell
            else:
                try:
                    row[f] = float(cell)
                except ValueError:
                    row[f] = None
        out.append(row)
    return header, out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landing_files_parse_and_audit(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    files = load(spark, folder, LANDING)
    expected_rows, expected_audit = [], {}
    for f in files.select("path", "content").collect():
        header, rows = py_landing(f.path, bytes(f.content))
        expected_rows += [tuple(r[k] for k in SAMPLE_FIELDS) for r in rows]
        fmt = "json" if f.path.endswith(".json") else "csv"
        missing = sum(1 for r in rows if r["timestamp"] is None or r["seq"] is None or r["flight_id"] is None)
        ok = None if fmt == "json" else all(n in header for n in SAMPLE_FIELDS)
        expected_audit[f.path] = (fmt, len(rows), missing, ok)

    parsed = csv_rows(files).select("raw").unionByName(json_rows(files).select("raw"))
    js = parsed.select(parse_sample("raw").alias("js")).select("js.*").collect()
    got_rows = [tuple(r[k] for k in SAMPLE_FIELDS) for r in js]
    key = lambda t: tuple((v is None, str(v)) for v in t)
    assert len(got_rows) == len(expected_rows)
    for a, b in zip(sorted(got_rows, key=key), sorted(expected_rows, key=key)):
        assert all(_eq(x, y) for x, y in zip(a, b)), (a, b)

    got_audit = {
        r.path: (r.format, r.data_rows, r.missing_key_rows, r.header_ok) for r in file_audit(files).collect()
    }
    assert got_audit == expected_audit
