"""A tiny hand-made fleet that pins ties, closed ranges, drones present in
one table only, duplicates, bucket edges and the flight-model arithmetic.
All rows are made up for the test; times are on 2024-01-01 UTC."""

from __future__ import annotations

import datetime as dt

import pytest

from aerolith.plans import fleet, flight, metrics
from aerolith.schemas import EVENTS, GPS, STATE


def t(h, m, s=0, us=0):
    return dt.datetime(2024, 1, 1, h, m, s, us, tzinfo=dt.timezone.utc)


def naive(x):
    return x.astimezone(dt.timezone.utc).replace(tzinfo=None)


START, END = t(0, 0), t(0, 10)


@pytest.fixture(scope="module")
def golden(spark):
    gps_rows = [("a", t(0, 0), 1.0), ("a", t(0, 10), 3.0), ("a", t(0, 4, 59, 999999), 2.0),
                ("b", t(0, 5), 4.0), ("b", t(0, 5), 5.0), ("c", t(0, 10, 0, 1), 6.0)]
    gps = spark.createDataFrame([(d, tm, lat) + (0.0,) * 8 for d, tm, lat in gps_rows], GPS)
    st_rows = [("a", t(0, 0), "flying", 90.0, True), ("a", t(0, 0), "flying", 90.0, True),
               ("a", t(0, 9), "landing", 30.0, False), ("b", t(0, 6), "flying", 19.0, True),
               ("d", t(0, 7), "flying", 4.0, True)]
    state = spark.createDataFrame([(d, tm, s, b, 0.0, c, "auto") for d, tm, s, b, c in st_rows], STATE)
    ev_rows = [("a", t(0, 0), "mission_started"), ("b", t(0, 6), "low_battery"),
               ("b", t(0, 10), "low_battery"), ("a", t(0, 11), "mission_ended")]
    events = spark.createDataFrame([(d, tm, e, "{}") for d, tm, e in ev_rows], EVENTS)
    return gps, state, events


def test_newest_rows_and_snapshot(golden):
    gps, state, _ = golden
    assert [(r.drone_id, r.latitude) for r in fleet.latest_gps_all(gps).collect()] == [("a", 3.0), ("b", 5.0),
                                                                                        ("c", 6.0)]
    assert [(r.drone_id, r.status) for r in fleet.latest_state_all(state).collect()] == [
        ("a", "landing"), ("b", "flying"), ("d", "flying")]
    snap = sorted((r.drone_id, r.latitude, r.status) for r in fleet.fleet_snapshot(gps, state).collect())
    assert snap == [("a", 3.0, "landing"), ("b", 5.0, "flying")]


def test_ranges_and_lookups(golden):
    gps, state, events = golden
    assert [r.latitude for r in fleet.gps_range(gps, "a", START, END).collect()] == [1.0, 2.0, 3.0]
    assert [r.battery_pct for r in fleet.state_range(state, "a", START, END).collect()] == [90.0, 90.0, 30.0]
    assert [r.time for r in fleet.drone_events_range(events, "b", START, END).collect()] == [
        naive(t(0, 10)), naive(t(0, 6))]
    assert [r.time for r in fleet.fleet_events_range(events, START, END).collect()] == [
        naive(t(0, 10)), naive(t(0, 6)), naive(t(0, 0))]
    assert fleet.latest_gps_for_drone(gps, "a").first().latitude == 3.0
    assert fleet.latest_state_for_drone(state, "a").first().status == "landing"
    assert fleet.latest_event_for_drone(events, "a").first().event_type == "mission_ended"
    assert fleet.latest_gps_for_drone(gps, "zz").count() == 0
    assert [r.time for r in fleet.recent_events(events, 2).collect()] == [naive(t(0, 11)), naive(t(0, 10))]


def test_metrics(golden):
    gps, state, events = golden
    assert metrics.drone_count(gps).first()["count"] == 3
    assert sorted(tuple(r) for r in metrics.drone_count_by_status(state).collect()) == [("flying", 2), ("landing", 1)]
    assert metrics.connected_drone_count(state).first()["count"] == 2
    assert [tuple(r) for r in metrics.event_count_by_type(events, START, END).collect()] == [
        ("low_battery", 2), ("mission_started", 1)]
    stats = {r.drone_id: (r.min_pct, r.avg_pct, r.max_pct) for r in metrics.battery_stats(state, START, END).collect()}
    assert stats == {"a": (30.0, 70.0, 90.0), "b": (19.0, 19.0, 19.0), "d": (4.0, 4.0, 4.0)}
    act = [(r.bucket, r["count"]) for r in metrics.activity_by_bucket(gps, "5m", START, END).collect()]
    assert act == [(naive(t(0, 0)), 2), (naive(t(0, 5)), 2), (naive(t(0, 10)), 1)]
    drones = [r.drone_count for r in metrics.active_drones_by_bucket(gps, "5m", START, END).collect()]
    assert drones == [1, 1, 1]


def test_empty_inputs(spark, golden):
    gps, state, events = golden
    none = gps.filter("false")
    assert metrics.drone_count(none).first()["count"] == 0
    assert metrics.connected_drone_count(state.filter("false")).first()["count"] == 0
    assert metrics.event_count_by_type(events, END, START).count() == 0
    with pytest.raises(ValueError):
        metrics.activity_by_bucket(gps, "0m", START, END)
    with pytest.raises(ValueError):
        metrics.time_bucket_assign(gps, "2x")


def test_flight_model_scenarios(spark):
    # Made-up fixes: one step north at 11.132 m/s, and one across the antimeridian.
    rows = [("n", t(0, 0, 0), 0.0, 0.0, 0.0, 0.0, 11.132), ("n", t(0, 0, 1), 0.0001, 0.0, 0.0, 0.0, 0.0),
            ("e", t(0, 0, 0), 0.0, 179.99995, 0.0, 90.0, 11.132), ("e", t(0, 0, 1), 0.0, -179.99995, 0.0, 90.0, 0.0)]
    gps = spark.createDataFrame([(d, tm, la, lo, al, hd, 0.0, 0.0, sp, 0.0, 0.0)
                                 for d, tm, la, lo, al, hd, sp in rows], GPS)
    got = {r.drone_id: r for r in flight.dead_reckoning_residual(gps).collect()}
    assert got["n"].pred_latitude == pytest.approx(0.0001, abs=1e-12)
    assert got["e"].pred_longitude == pytest.approx(-179.99995, abs=1e-9)
    assert got["e"].error_m == pytest.approx(0.0, abs=1e-3)


def test_state_scenarios(golden):
    _, state, _ = golden
    drain = sorted((r.time, r.drain_pct_per_min) for r in flight.battery_drain(state).filter("drone_id = 'a'").collect())
    assert [d for _, d in drain][:2] == [None, None]
    assert drain[2][1] == pytest.approx(60 / 9)
    alerts = {(r.drone_id, r.event_type) for r in flight.state_alerts(state).collect()}
    assert alerts == {("a", "connection_lost"), ("b", "low_battery"), ("d", "critical_battery")}
    changes = sorted((r.drone_id, r.time, r.field) for r in flight.state_transitions(state).collect())
    assert changes == [("a", naive(t(0, 9)), "connected"), ("a", naive(t(0, 9)), "status")]


def test_asof_scenario(golden):
    gps, state, _ = golden
    rows = sorted((r.drone_id, r.gps_time, r.status) for r in flight.gps_state_asof(gps, state).collect())
    assert [s for d, _, s in rows if d == "a"] == ["flying", "flying", "landing"]
    assert all(s is None for d, _, s in rows if d in ("b", "c"))
