"""Streams equal their batch answers across several micro-batches and a
restart from the checkpoint; watermarked buckets stay within their bounds."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerolith.plans import fleet, flight, ingest, metrics
from aerolith.schemas import GPS, STATE
from aerolith.sources import tables
from aerolith.streaming import jobs
from aerolith.streaming.sources import folder_stream
from conftest import assert_same, duck


def split_table(src: str, dest: str, parts: int, order: str | None = None) -> list[str]:
    """Write ``src`` as ``parts`` Parquet files (in ``order`` when given) and
    return their paths; the test moves them into a stream folder in turn."""
    t = pq.read_table(src)
    if order:
        t = t.sort_by(order)
    os.makedirs(dest, exist_ok=True)
    size = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), p)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))   # stream sources read oldest first
        paths.append(p)
    return paths


def feed(paths: list[str], folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_ingest_restart_equals_batch(spark, sf001, tmp_path):
    parts = split_table(f"{sf001}/wire_messages.parquet", str(tmp_path / "parts"), 5, "broker_time")
    src, root, ck = str(tmp_path / "src"), str(tmp_path / "store"), str(tmp_path / "ck")
    from aerolith.schemas import WIRE

    feed(parts[:2], src)
    jobs.stream_ingest(folder_stream(spark, src, WIRE, max_files=1), root, ck).awaitTermination()
    feed(parts[2:], src)     # restart from the checkpoints with more input
    jobs.stream_ingest(folder_stream(spark, src, WIRE, max_files=1), root, ck).awaitTermination()
    wire = tables.read_wire(spark, sf001)
    led = spark.read.parquet(os.path.join(root, "ledger")).select("msg_id", "topic", "outcome", "time")
    assert rows(led) == rows(ingest.ledger(ingest.decode(wire)))
    gps = spark.read.parquet(os.path.join(root, "gps")).drop("day", "batch")
    assert rows(gps) == rows(ingest.decode_gps(wire).drop("msg_id"))
    rej = spark.read.parquet(os.path.join(root, "rejects")).select("msg_id", "topic", "value", "reason")
    assert rows(rej) == rows(ingest.ingest_rejects(wire))


def test_stream_snapshot_and_latest_state_restart(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    gps_parts = split_table(f"{folder}/gps.parquet", str(tmp_path / "g"), 4)
    st_parts = split_table(f"{folder}/drone_state.parquet", str(tmp_path / "s"), 4)
    gsrc, ssrc = str(tmp_path / "gsrc"), str(tmp_path / "ssrc")
    path, ck = str(tmp_path / "snap"), str(tmp_path / "ck")
    lpath, lck = str(tmp_path / "latest"), str(tmp_path / "lck")
    for k in (2, 4):
        feed(gps_parts[k - 2:k], gsrc)
        feed(st_parts[k - 2:k], ssrc)
        upd = jobs.fleet_snapshot_updates(folder_stream(spark, gsrc, GPS, 1), folder_stream(spark, ssrc, STATE, 1))
        jobs.run_upsert_stream(upd, path, ck, ["drone_id"]).awaitTermination()
        lat = jobs.latest_state_updates(folder_stream(spark, ssrc, STATE, 1))
        jobs.run_upsert_stream(lat, lpath, lck, ["drone_id"]).awaitTermination()
    snap = jobs.snapshot_view(jobs.read_latest(spark, path, upd.schema))
    assert rows(snap) == rows(fleet.run_fleet_snapshot(spark, folder))
    latest = jobs.read_latest(spark, lpath, lat.schema)
    assert rows(latest) == rows(fleet.run_latest_state_all(spark, folder))
    assert rows(metrics.drone_count_by_status(latest)) == rows(metrics.run_drone_count_by_status(spark, folder))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_stream_views_equal_batch(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert rows(jobs.run_stream_state_alerts(spark, folder)) == rows(flight.run_state_alerts(spark, folder))
    assert rows(jobs.run_stream_flight_sessions(spark, folder)) == rows(flight.run_flight_sessions(spark, folder))
    st = tables.read_state(spark, folder)
    assert rows(jobs.run_stream_battery_stats(spark, folder)) == rows(jobs.battery_stats_updates(st))
    ev = tables.read_events(spark, folder)
    assert rows(jobs.run_stream_event_counts_by_type(spark, folder)) == rows(jobs.event_counts_updates(ev))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_running_aggregates_end_at_whole_table_statements(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    con = duck(folder)
    assert_same(jobs.run_stream_battery_stats(spark, folder), con, jobs.STREAM_BATTERY_STATS_SQL)
    assert_same(jobs.run_stream_event_counts_by_type(spark, folder), con, jobs.STREAM_EVENT_COUNTS_BY_TYPE_SQL)


def test_flight_sessions_stream_merges_late_fixes(spark, sf001, tmp_path):
    parts = split_table(f"{sf001}/gps.parquet", str(tmp_path / "parts"), 6)
    src, path, ck = str(tmp_path / "src"), str(tmp_path / "fl"), str(tmp_path / "ck")
    feed(parts[::2], src)      # every other file first, the rest later
    jobs.run_flight_sessions_stream(folder_stream(spark, src, GPS, 1), path, ck).awaitTermination()
    feed(parts[1::2], src)
    jobs.run_flight_sessions_stream(folder_stream(spark, src, GPS, 1), path, ck).awaitTermination()
    got = jobs.read_latest(spark, path, "drone_id string, flight_start timestamp, flight_end timestamp, fixes bigint")
    assert rows(got) == rows(flight.run_flight_sessions(spark, sf001))


def test_a_small_batch_rewrites_one_bucket_and_old_files_go(spark, tmp_path):
    """Made-up counters of 200 keys, then many batches of one key each."""
    path, schema = str(tmp_path / "t"), "k string, n int"
    want, written = {f"k{i}": 0 for i in range(200)}, set()
    jobs.upsert_batch(spark.createDataFrame(list(want.items()), schema), 0, path, ["k"], written)
    kept = []
    for epoch in range(1, 13):
        change = (f"k{epoch % 3}", epoch)
        want |= [change]
        jobs.upsert_batch(spark.createDataFrame([change], schema), epoch, path, ["k"], written)
        assert len([d for d in os.listdir(f"{path}/v={epoch + 1:08d}") if "=" in d]) == 1
        kept.append(sum(len(files) for _, _, files in os.walk(path)))
    assert len(set(kept[-6:])) <= 2 and max(kept[-6:]) <= kept[3] + 8
    assert dict(map(tuple, jobs.read_latest(spark, path, schema).collect())) == want
    # The last micro-batch again, by a run that knows nothing of the first: the same table.
    jobs.upsert_batch(spark.createDataFrame([change], schema), epoch, path, ["k"], set())
    assert dict(map(tuple, jobs.read_latest(spark, path, schema).collect())) == want
    jobs.upsert_batch(spark.createDataFrame([], schema), epoch + 1, path, ["k"], set())
    assert dict(map(tuple, jobs.read_latest(spark, path, schema).collect())) == want


def test_topics_are_consumed_once_across_a_restart(spark, sf001, tmp_path):
    """Half of the messages, a stop, the other half: each is consumed once."""
    from aerolith.schemas import TOPICS
    from aerolith.streaming.sources import topic_stream

    messages = ingest.wire_normalize(tables.read_wire(spark, sf001)).persist()
    topics, out, ck = (str(tmp_path / x) for x in ("topics", "out", "ck"))
    even = F.pmod(F.xxhash64("value"), F.lit(2)) == 0
    for part in (even, ~even):
        ingest.publish_to_topics(messages.filter(part), topics)
        stream = topic_stream(spark, topics, list(TOPICS.values()), max_files=3)
        jobs.run_append_stream(stream, out, ck).awaitTermination()
    assert rows(spark.read.parquet(out).select("topic", "value")) == rows(messages.select("topic", "value"))
    messages.unpersist()


def _bucket_bounds(folder, width_s=420, lateness_s=600):
    """Per bucket: rows surely kept (no earlier in-window row is later than
    the bucket end plus the lateness) and all rows in the window."""
    start = dt.datetime(2026, 4, 6)
    end = dt.datetime(2026, 5, 4)
    origin = dt.datetime(2000, 1, 3)
    t = pq.read_table(f"{folder}/gps.parquet", columns=["drone_id", "time"]).to_pylist()
    surely, every, sd, ad = {}, {}, {}, {}
    high = None
    for r in t:
        tm = r["time"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        if not (start <= tm < end):
            continue
        k = (tm - origin) // dt.timedelta(seconds=width_s)
        b = origin + k * dt.timedelta(seconds=width_s)
        kept = high is None or high <= b + dt.timedelta(seconds=width_s + lateness_s)
        every[b] = every.get(b, 0) + 1
        ad.setdefault(b, set()).add(r["drone_id"])
        if kept:
            surely[b] = surely.get(b, 0) + 1
            sd.setdefault(b, set()).add(r["drone_id"])
        high = tm if high is None else max(high, tm)
    return surely, every, sd, ad


def test_bucket_streams_within_bounds(spark, sf001, tmp_path):
    from pyspark.sql import types as T

    ticks_path = str(tmp_path / "ticks")
    os.makedirs(ticks_path)
    tick_schema = T.StructType([T.StructField("time", T.TimestampType())])
    src = str(tmp_path / "src")
    feed(split_table(f"{sf001}/gps.parquet", str(tmp_path / "parts"), 3), src)
    builders = [("activity", jobs.activity_by_bucket_stream), ("active", jobs.active_drones_stream)]
    for round_ in range(2):
        if round_ == 1:
            # After the data, two ticks past the window, read in two micro-batches:
            # the first moves the watermark, the second emits the closed buckets.
            for i, day in enumerate((5, 6)):
                p = os.path.join(ticks_path, f"tick-{i}.parquet")
                pq.write_table(pa.table({"time": pa.array([dt.datetime(2026, 5, day)], pa.timestamp("us", "UTC"))}), p)
                os.utime(p, (1_800_000_000 + i, 1_800_000_000 + i))
        for name, build in builders:
            df = build(folder_stream(spark, src, GPS, 1), folder_stream(spark, ticks_path, tick_schema, 1))
            jobs.run_append_stream(df, str(tmp_path / name), str(tmp_path / f"ck-{name}")).awaitTermination()
    out = {name: {r[0]: r[1] for r in spark.read.parquet(str(tmp_path / name)).collect()} for name, _ in builders}
    surely, every, sd, ad = _bucket_bounds(sf001)
    for b, n in surely.items():
        assert b in out["activity"] and b in out["active"], b
    for b, n in out["activity"].items():
        assert surely.get(b, 0) <= n <= every[b]
        assert len(sd.get(b, ())) <= out["active"][b] <= len(ad[b])
        assert out["active"][b] <= n


def test_dedup_stream_keeps_every_reading_across_a_restart(spark, data_root, tmp_path):
    parts = split_table(f"{data_root}/odd/gps.parquet", str(tmp_path / "parts"), 4)
    src, path, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    for more in (parts[:2], parts[2:]):
        feed(more, src)
        jobs.run_dedup_stream(folder_stream(spark, src, GPS, max_files=1), path, ck).awaitTermination()
    got = tables.read_parquet_or_empty(spark, path, GPS)
    assert rows(got) == rows(tables.read_gps(spark, f"{data_root}/odd").distinct())
