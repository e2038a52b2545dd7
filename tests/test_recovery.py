"""Field usage and recovered samples against a plain-Python reading of the same messages and files."""

import csv
import json
import os
import re
from collections import Counter, defaultdict

import pytest

from skytrace.plans import recovery
from skytrace.plans.layout import BROKER, HUB, LANDING, load
from skytrace.schema import SAMPLE_FIELDS
from skytrace.sources.fields import field_usage, read_again, received_fields
from tests.test_payload_parsing import py_parse

KEYS = SAMPLE_FIELDS[:3]


def rows_of(spark, folder):
    """(source, arrival, names and values or None, bronze fields, is CSV) of every message and file line."""
    for table, payload, at, source in ((BROKER, "value", "timestamp", "kafka"), (HUB, "body", "enqueued_time", "eventhubs")):
        for r in load(spark, folder, table).collect():
            text = None if r[payload] is None else bytes(r[payload]).decode("utf-8", "replace")
            yield source, r[at], as_object(text), py_parse(text), False
    for r in load(spark, folder, LANDING).collect():
        lines = [l for l in re.split("\r?\n", bytes(r.content).decode("utf-8", "replace").removeprefix("﻿")) if l.strip()]
        if r.path.endswith(".json"):
            for line in lines:
                yield "autoloader", r.modification_time, as_object(line), py_parse(line), False
            continue
        header, *data = csv.reader(lines)
        for cells in data:
            values = dict(zip(header, [*cells, *[""] * len(header)]))
            yield "autoloader", r.modification_time, {k: v or None for k, v in values.items()}, {
                f: cell(f, values.get(f)) for f in SAMPLE_FIELDS}, True


def as_object(text):
    try:
        read = json.loads(text or "")
    except ValueError:
        return None
    return read if isinstance(read, dict) else None


def cell(field, text):
    try:
        return None if not text else text if field == "flight_id" else int(text) if field in KEYS else float(text)
    except ValueError:
        return None


def lenient(field, value, is_csv):
    if isinstance(value, str):
        return cell(field, value)
    return py_parse(json.dumps({field: value}))[field]


def now_called(name):
    return {"drone_id": "flight_id"}.get(name.lower(), name.lower())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_field_usage_and_recovery_equal_plain_reading(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    usage = defaultdict(lambda: [0, 0, 0, None, None])
    recovered, unusable = Counter(), 0
    for source, at, carried, bronze, is_csv in rows_of(spark, folder):
        for name, value in (carried or {}).items():
            u = usage[source, name]
            u[0] += 1
            u[1] += value is None
            u[2] += value is not None and bronze.get(name) is None
            u[3], u[4] = min(u[3] or at, at), max(u[4] or at, at)
        if all(bronze[k] is not None for k in KEYS):
            continue
        again = dict(bronze)
        for exact in (True, False):
            for name, value in (carried or {}).items():
                f = now_called(name)
                if f in again and again[f] is None and (name == f) == exact:
                    again[f] = lenient(f, value, is_csv)
        if all(again[k] is not None for k in KEYS):
            recovered[source, *(str(again[f]).lower() for f in SAMPLE_FIELDS)] += 1
        else:
            unusable += 1

    report = recovery.schema_drift_report(spark, folder).collect()
    assert {(r.source, r.field): [r.carried, r.empty, r.misfits, r.first_seen, r.last_seen] for r in report} == {
        k: [u[0], u[1], u[2] if k[1] in SAMPLE_FIELDS else None, *u[3:]] for k, u in usage.items()}
    assert all(r.known == (r.field in SAMPLE_FIELDS) for r in report)

    for _ in range(2):  # a second run adds nothing
        got = recovery.recover_rejected_samples(spark, folder)
        assert got.columns == ["source", *SAMPLE_FIELDS, "ts"]
        assert Counter((r.source, *(str(r[f]).lower() for f in SAMPLE_FIELDS)) for r in got.collect()) == recovered
        assert spark.table("flight.unusable").count() == unusable
        assert spark.table("flight.bronze").count() == sum(recovered.values())
    assert recovered and spark.table("flight.unusable").where("reason is null").count() == 0


def test_odd_names_and_values(spark):
    # made-up messages
    texts = {
        '{"Timestamp": 5, "SEQ": "7", "Drone_ID": "F", "ax": "1.5e1", "AY": "x"}': (5, 7, "F", 15.0, None),
        '{"timestamp": "5.0", "seq": 7, "flight_id": null, "FLIGHT_ID": 3, "drone_id": "G"}': (5, 7, "G", None, None),
        '{"timestamp": "5.5", "seq": 7, "flight_id": "F"}': "missing_timestamp",
        '{"timestamp": 5, "seq": true, "flight_id": "F"}': "missing_seq",
        '{"timestamp": 5, "seq": 1, "flight_id": 12}': "missing_flight_id",
        '{"timestamp": 5, "seq": "1", "flight_id": "F"} more': "malformed",
        '{"timestamp": 5, "seq": 1, "flight_id": "F"}': None,  # nothing to recover
        "": "malformed",
    }
    none = lambda table: spark.createDataFrame([], load_schema(table))
    broker = spark.createDataFrame([(t.encode(),) for t in texts], "value binary").selectExpr("value", "timestamp_millis(0) as timestamp")
    received = received_fields(broker, none(HUB), none(LANDING))
    got = Counter(r.reason or (r.timestamp, r.seq, r.flight_id, r.ax, r.ay) for r in read_again(received).collect())
    assert got == Counter(v for v in texts.values() if v)
    empty = received.limit(0)
    assert field_usage(empty).count() == read_again(empty).count() == 0


def load_schema(table):
    from skytrace.plans.layout import SCHEMAS

    return SCHEMAS[table]
