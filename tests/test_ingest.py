"""Wire decoding: the Spark decoders against a plain-Python model of the
rules over every stored message, the hand-written wire cases, and the
properties of the batch ingest (accepted plus rejected equals input, a rerun
adds no rows)."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest

from aerolith.plans import ingest
from aerolith.sources import tables
import wire_model

WIRE_SCHEMA = "msg_id long, topic string, kafka_partition int, kafka_offset long, broker_time timestamp, value string"
TS = '"timestamp":"2024-01-01T00:00:00Z"'

# Hand-written message bodies, made up for the test: (topic, body, outcome).
CASES = [
    ("v1_gps", '{"drone_id":"a",%s,"latitude":1.5}' % TS, "ok"),
    ("v1_gps", '{"drone_id":"a",%s,"lat":1.5}' % TS, "ok"),
    ("v1_gps", '{%s,"latitude":null}' % TS, "ok"),
    ("v1_gps", '{"DRONE_ID":"a",%s}' % TS, "ok"),
    ("v1_gps", '{%s,"latitude":1,"latitude":999}' % TS, "ok"),
    ("v1_gps", '{"drone_id":"a",%s} junk' % TS, "ok"),
    ("v1_gps", '{"timestamp":"2024-01-01T02:00:00+02:00"}', "ok"),
    ("v1_gps", '{"timestamp":"2024-01-01T00:00:00.123456789Z"}', "ok"),
    ("v1_gps", '{"drone_id":5,%s}' % TS, "bad_type"),
    ("v1_gps", '{%s,"latitude":"1.5"}' % TS, "bad_type"),
    ("v1_gps", '{%s,"latitude":1e999}' % TS, "bad_type"),
    ("v1_gps", '{%s,"latitude":NaN}' % TS, "bad_json"),
    ("v1_gps", "{'drone_id':'a'}", "bad_json"),
    ("v1_gps", '[{%s}]' % TS, "bad_json"),
    ("v1_gps", '{%s' % TS, "bad_json"),
    ("v1_gps", "null", "bad_json"),
    ("v1_gps", "", "bad_json"),
    ("v1_gps", "﻿{%s}" % TS, "bad_json"),
    ("v1_gps", '{"drone_id":"a"}', "bad_timestamp"),
    ("v1_gps", '{"timestamp":"2024-01-01T00:00:00"}', "bad_timestamp"),
    ("v1_gps", '{"timestamp":"2024-02-30T00:00:00Z"}', "bad_timestamp"),
    ("v1_gps", '{"timestamp":"2024-01-01 00:00:00Z"}', "bad_timestamp"),
    ("v1_gps", '{"timestamp":"2024-01-01T00:00:00+25:00"}', "bad_timestamp"),
    ("v1_state", '{%s,"status":"unheard_of"}' % TS, "ok"),
    ("v1_state", '{%s,"connected":"true"}' % TS, "bad_type"),
    ("v1_events", '{%s}' % TS, "ok"),
    ("v1_events", '{%s,"payload":{"z": 1, "a":{"k":[1,"x"]}}}' % TS, "ok"),
    ("v1_events", '{%s,"payload":{"k":1,"k":2}}' % TS, "ok"),
    ("v1_events", '{%s,"payload":[1]}' % TS, "bad_type"),
]


def _wire(spark, cases):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, t, 0, i, t0, v) for i, (t, v, _) in enumerate(cases)]
    return spark.createDataFrame(rows, WIRE_SCHEMA)


def test_wire_cases(spark):
    got = {r.msg_id: r for r in ingest.decode(_wire(spark, CASES)).collect()}
    for i, (topic, body, outcome) in enumerate(CASES):
        assert got[i].outcome == outcome, (body, got[i].outcome)
        assert wire_model.decode(topic, body)[0] == outcome, body
    assert got[0].latitude == 1.5 and got[1].latitude == 0.0 and got[2].drone_id == ""
    assert got[3].drone_id == "a" and got[4].latitude == 999.0
    assert got[6].time == dt.datetime(2024, 1, 1, 0, 0)
    assert got[7].time == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    assert got[23].connected is False
    assert got[25].payload == "null"
    assert got[26].payload == '{"a":{"k":[1,"x"]},"z":1}'
    assert got[27].payload == '{"k":2}'


def _model_rows(folder, topic):
    import pyarrow.parquet as pq

    t = pq.read_table(os.path.join(folder, "wire_messages.parquet")).to_pylist()
    return [(r["msg_id"], r["topic"], r["value"]) for r in t if topic is None or r["topic"] == topic]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_decoders_match_model(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    wire = tables.read_wire(spark, folder)
    decoded = {r.msg_id: r for r in ingest.decode(wire).collect()}
    msgs = _model_rows(folder, None)
    assert len(decoded) == len(msgs)
    checked = 0
    for msg_id, topic, value in msgs:
        outcome, fields = wire_model.decode(topic, value)
        row = decoded[msg_id]
        assert row.outcome == outcome, (msg_id, value, row.outcome, outcome)
        if outcome != "ok":
            continue
        assert row.time == fields["time"], (value, row.time)
        for name, v in fields.items():
            if name == "time":
                continue
            got = getattr(row, name)
            if name == "payload":
                assert (json.loads(got) if got != "null" else None) == v, value
            else:
                assert got == v, (name, value, got, v)
        checked += 1
    assert checked > 0


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_rejects_and_decoders_partition_input(spark, data_root, folder_name):
    wire = tables.read_wire(spark, f"{data_root}/{folder_name}")
    ids = [r.msg_id for r in ingest.decode_gps(wire).select("msg_id").collect()]
    ids += [r.msg_id for r in ingest.decode_state(wire).select("msg_id").collect()]
    ids += [r.msg_id for r in ingest.decode_events(wire).select("msg_id").collect()]
    ids += [r.msg_id for r in ingest.ingest_rejects(wire).select("msg_id").collect()]
    assert sorted(ids) == sorted(r.msg_id for r in wire.select("msg_id").collect())


def test_batch_ingest_is_idempotent(spark, sf001, tmp_path):
    wire = tables.read_wire(spark, sf001)
    root = str(tmp_path / "store")
    first = ingest.ingest_batch(wire, root).collect()
    again = ingest.ingest_batch(wire, root).collect()
    assert sorted(first) == sorted(again)
    assert len(first) == wire.count()
    gps = spark.read.parquet(os.path.join(root, "gps"))
    assert gps.count() == ingest.decode_gps(wire).count()
    q = spark.read.parquet(os.path.join(root, "rejects"))
    assert q.count() == ingest.ingest_rejects(wire).count()


def test_normalize_keeps_typed_bodies(spark):
    out = {r.msg_id: json.loads(r.value) for r in ingest.wire_normalize(_wire(spark, CASES)).collect()}
    assert 8 not in out and 11 not in out and 16 not in out        # bad_type, bad_json dropped
    assert 18 in out                                                # bad timestamp passes
    assert out[0]["latitude"] == 1.5 and out[0]["longitude"] == 0.0
    assert set(out[23]) == {"drone_id", "timestamp", "status", "battery_pct", "voltage", "connected",
                            "flight_mode"}
    assert out[25]["payload"] is None and out[27]["payload"] == {"k": 2}


def test_payload_fields(spark):
    rows = [("a", dt.datetime(2024, 1, 1), "waypoint_reached", '{"waypoint_index":3,"lat":1.5,"lon":"x"}'),
            ("a", dt.datetime(2024, 1, 1), "waypoint_reached", '{"waypoint_index":3.0}'),
            ("a", dt.datetime(2024, 1, 1), "mission_started", '{"mission_id":"m1","MISSION_ID":"m2"}'),
            ("a", dt.datetime(2024, 1, 1), "low_battery", "null")]
    df = spark.createDataFrame(rows, "drone_id string, time timestamp, event_type string, payload string")
    got = ingest.payload_field_extract(df).collect()
    assert got[0].waypoint_index == 3 and got[0].lat == 1.5 and got[0].lon is None
    assert got[1].waypoint_index is None
    assert got[2].mission_id == "m1"
    assert got[3].battery_pct is None


def _keys_sorted(pairs_value) -> bool:
    if isinstance(pairs_value, tuple) and pairs_value[0] == "obj":
        keys = [k for k, _ in pairs_value[1]]
        return keys == sorted(set(keys)) and all(_keys_sorted(v) for _, v in pairs_value[1])
    if isinstance(pairs_value, list):
        return all(_keys_sorted(v) for v in pairs_value)
    return True


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_canonical_payload_is_stable(spark, data_root, folder_name):
    ev = tables.read_events(spark, f"{data_root}/{folder_name}")
    pairs = ev.select("payload").collect()
    once = ingest.payload_canonicalize(ev)
    twice = ingest.payload_canonicalize(once)
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    rows = once.select("payload").collect()
    assert len(rows) == len(pairs)
    strings = re.compile(r'"(?:[^"\\]|\\.)*"')
    for original, row in zip(pairs, rows):
        text = row.payload
        if original.payload == "null":
            assert text == "null"
            continue
        parsed = wire_model.parse_object(text)
        assert parsed is not None and _keys_sorted(("obj", parsed)), text
        assert wire_model.canonical(("obj", parsed)) == wire_model.canonical(
            ("obj", wire_model.parse_object(original.payload)))
        assert not re.search(r"\s", strings.sub("", text)), text


def test_current_state_merge_is_repeatable(spark, sf001, tmp_path):
    from aerolith.operators.latest import newest_per_key
    from aerolith.schemas import STATE_COLUMNS
    from aerolith.sources import versioned

    path = str(tmp_path / "current")
    versioned.write_next(newest_per_key(tables.read_state(spark, sf001), "drone_id", STATE_COLUMNS[1:]), path)
    incoming = ingest.decode_state(tables.read_wire(spark, sf001)).drop("msg_id")
    once = sorted(tuple(r) for r in ingest.merge_into_table(spark, path, incoming).collect())
    twice = sorted(tuple(r) for r in ingest.merge_into_table(spark, path, incoming).collect())
    assert once == twice
    assert len({r[0] for r in once}) == len(once)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_payload_fields_match_sql(spark, data_root, folder_name):
    from conftest import assert_same, duck

    folder = f"{data_root}/{folder_name}"
    assert_same(ingest.run_payload_field_extract(spark, folder), duck(folder), ingest.PAYLOAD_FIELD_EXTRACT_SQL)


def _accepted(folder):
    import pyarrow.parquet as pq

    out = []
    for r in pq.read_table(os.path.join(folder, "wire_messages.parquet")).to_pylist():
        outcome, fields = wire_model.decode(r["topic"], r["value"])
        bt = r["broker_time"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append((r["msg_id"], r["topic"], outcome, fields["time"] if fields else None, bt))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_ingest_reports_match_model(spark, data_root, folder_name):
    import math

    folder = f"{data_root}/{folder_name}"
    msgs = _accepted(folder)
    counts, totals = {}, {}
    for _, topic, outcome, _, bt in msgs:
        k = (bt.date(), topic)
        counts[k + (outcome,)] = counts.get(k + (outcome,), 0) + 1
        totals[k] = totals.get(k, 0) + 1
    got = {(r.day, r.topic, r.outcome): (r.messages, r.share)
           for r in ingest.run_ingest_reject_summary(spark, folder).collect()}
    assert got.keys() == counts.keys()
    for k, n in counts.items():
        assert got[k][0] == n and math.isclose(got[k][1], n / totals[k[:2]])

    def band(s):
        return "early" if s < 0 else "on_time" if s < 10 else "late" if s < 600 else "very_late" if s < 86400 \
            else "stale"

    late = {}
    lateness = {}
    for _, topic, outcome, t, bt in msgs:
        if outcome != "ok":
            continue
        s = (bt - t) / dt.timedelta(microseconds=1) / 1e6
        k = (t.date(), topic, band(s))
        n, mx = late.get(k, (0, -math.inf))
        late[k] = (n + 1, max(mx, s))
        lateness.setdefault(topic, []).append(s)
    got = {(r.day, r.topic, r.band): (r.messages, r.max_lateness_s)
           for r in ingest.run_late_arrival_report(spark, folder).collect()}
    assert got.keys() == late.keys()
    for k, (n, mx) in late.items():
        assert got[k][0] == n and math.isclose(got[k][1], mx, rel_tol=1e-12, abs_tol=1e-6)
    for r in ingest.run_approx_lateness_quantiles(spark, folder).collect():
        vals = sorted(lateness[r.topic])
        assert r.messages == len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99), (0.999, r.p999)]:
            want_rank = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if math.isclose(x, v, abs_tol=1e-9)]
            assert ranks and min(abs(rk - want_rank) for rk in ranks) <= 0.001 * len(vals) + 1e-9, (r.topic, q)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_timestamp_normalize_matches_model(spark, data_root, folder_name):
    import pyarrow.parquet as pq

    folder = f"{data_root}/{folder_name}"
    want = {}
    for r in pq.read_table(os.path.join(folder, "wire_messages.parquet")).to_pylist():
        pairs = wire_model.parse_object(r["value"])
        if pairs is None:
            continue
        found = [v for k, v in pairs if k.lower() == "timestamp" and v is not None]
        if found and isinstance(found[-1], str):
            want[r["msg_id"]] = (found[-1], wire_model.parse_rfc3339(found[-1]))
    got = {r.msg_id: (r.ts_text, r.time) for r in ingest.run_timestamp_normalize(spark, folder).collect()}
    assert got == want


def test_appends_round_trip_exactly(spark, sf001):
    from aerolith.plans import storage

    for job, name in [(storage.run_gps_append, "gps"), (storage.run_state_append, "drone_state"),
                      (storage.run_events_append, "drone_events")]:
        got = sorted(tuple(r) for r in job(spark, sf001).collect())
        want = sorted(tuple(r) for r in tables.read_table(spark, sf001, name).collect())
        assert got == want


def test_topic_publish_and_source_round_trip(spark, sf001):
    wire = tables.read_wire(spark, sf001)
    want = sorted((r.topic, r.value) for r in ingest.wire_normalize(wire).collect())
    assert sorted(tuple(r) for r in ingest.run_topic_publish(spark, sf001).collect()) == want
    assert sorted(tuple(r) for r in ingest.run_topic_source(spark, sf001).collect()) == want
    # The consumed messages decode exactly like the posted bodies that passed the gateway.
    assert len(want) > 0


def test_timestamp_text_edge_cases_match_model(spark):
    from aerolith.functions.timefn import rfc3339_to_utc

    cases = ["2026-04-06T10:00:00Z\n", "2026-04-06T10:00:00+02:00\n", "2026-04-06T10:00:00.123456789-05:30",
             "2026-04-06T10:00:00.5Z", "2026-04-06T10:00:00+18:00", "2026-04-06T10:00:00+18:01",
             "2026-04-06T10:00:00-00:59", "2026-02-30T10:00:00Z", "2024-02-29T23:59:59.999999Z",
             "2026-04-06T10:00:00z", "2026-04-06 10:00:00Z", "2026-04-06T10:00:00", "2026-04-06", "",
             "2026-04-06T10:00:00.Z", "2026-04-06T24:00:00Z", "2026-04-06T10:00:60Z", " 2026-04-06T10:00:00Z"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r.u for r in df.select(rfc3339_to_utc(df.t).alias("u")).collect()]
    for text, u in zip(cases, got):
        want = wire_model.parse_rfc3339(text)
        assert (u.astimezone(dt.timezone.utc).replace(tzinfo=None) if u else None) == want, text
