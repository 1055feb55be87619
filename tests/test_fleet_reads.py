"""Fleet reads and dashboard metrics against DuckDB statements of the same
queries, on the sf0.01 tables and on the table copy with odd rows."""

from __future__ import annotations

import pytest

from aerolith.plans import fleet, metrics
from conftest import assert_same, duck

CASES = [
    (fleet.run_latest_gps_all, fleet.LATEST_GPS_ALL_SQL, True),
    (fleet.run_latest_state_all, fleet.LATEST_STATE_ALL_SQL, True),
    (fleet.run_fleet_snapshot, fleet.FLEET_SNAPSHOT_SQL, False),
    (fleet.run_result_json_export, fleet.FLEET_SNAPSHOT_SQL, False),
    (fleet.run_snapshot_as_of, fleet.SNAPSHOT_AS_OF_SQL, False),
    (fleet.run_stale_drones, fleet.STALE_DRONES_SQL, False),
    (fleet.run_gps_range, fleet.GPS_RANGE_SQL, True),
    (fleet.run_state_range, fleet.STATE_RANGE_SQL, True),
    (fleet.run_drone_events_range, fleet.DRONE_EVENTS_RANGE_SQL, True),
    (fleet.run_fleet_events_range, fleet.FLEET_EVENTS_RANGE_SQL, True),
    (fleet.run_latest_gps_for_drone, fleet.LATEST_GPS_FOR_DRONE_SQL, True),
    (fleet.run_latest_state_for_drone, fleet.LATEST_STATE_FOR_DRONE_SQL, True),
    (fleet.run_latest_event_for_drone, fleet.LATEST_EVENT_FOR_DRONE_SQL, True),
    (fleet.run_recent_events, fleet.RECENT_EVENTS_SQL, True),
    (metrics.run_drone_count, metrics.DRONE_COUNT_SQL, False),
    (metrics.run_drone_count_by_status, metrics.DRONE_COUNT_BY_STATUS_SQL, False),
    (metrics.run_connected_drone_count, metrics.CONNECTED_DRONE_COUNT_SQL, False),
    (metrics.run_event_count_by_type, metrics.EVENT_COUNT_BY_TYPE_SQL, True),
    (metrics.run_battery_stats, metrics.BATTERY_STATS_SQL, False),
    (metrics.run_time_bucket_assign, metrics.TIME_BUCKET_ASSIGN_SQL, False),
    (metrics.run_activity_by_bucket, metrics.ACTIVITY_BY_BUCKET_SQL, True),
    (metrics.run_active_drones_by_bucket, metrics.ACTIVE_DRONES_BY_BUCKET_SQL, True),
    (metrics.run_event_type_pivot_by_day, metrics.EVENT_TYPE_PIVOT_BY_DAY_SQL, False),
    (metrics.run_hourly_activity_profile, metrics.HOURLY_ACTIVITY_PROFILE_SQL, False),
    (metrics.run_position_heatmap, metrics.POSITION_HEATMAP_SQL, False),
    (metrics.run_top_busiest_drones, metrics.TOP_BUSIEST_DRONES_SQL, True),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_statement(spark, data_root, folder_name, job, sql, ordered):
    folder = f"{data_root}/{folder_name}"
    n = assert_same(job(spark, folder), duck(folder), sql, ordered=ordered)
    assert n >= 0


def test_time_clustered_layout_prunes_days(spark, sf001, tmp_path):
    from aerolith.plans import storage
    from aerolith.schemas import GPS
    from aerolith.sources import tables

    path = str(tmp_path / "gps")
    got = storage.time_clustered_layout(tables.read_gps(spark, sf001), path)
    assert_same(got, duck(sf001), storage.TIME_CLUSTERED_LAYOUT_SQL)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "day#" in plan
    everything = spark.read.parquet(path)
    assert everything.count() == tables.read_gps(spark, sf001).count()
    days = {r.day for r in everything.select("day").distinct().collect()}
    assert any(d.year == 1970 for d in days) and any(d.year == 2036 for d in days)
    # Within each day file the rows are sorted by drone, then time.
    import glob

    import pyarrow.parquet as pq

    for f in glob.glob(f"{path}/day=*/*.parquet"):
        t = pq.read_table(f, columns=["drone_id", "time"]).to_pylist()
        keys = [(r["drone_id"], r["time"]) for r in t]
        assert keys == sorted(keys)
    assert tables.read_time_range(spark, path, GPS, "2026-04-20T00:00:00Z", "2026-04-13T00:00:00Z").count() == 0


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_speed_percentiles_are_observed_values_near_exact_rank(spark, data_root, folder_name):
    import math

    import pyarrow.parquet as pq

    folder = f"{data_root}/{folder_name}"
    speeds = {}
    for r in pq.read_table(f"{folder}/gps.parquet", columns=["drone_id", "speed"]).to_pylist():
        speeds.setdefault(r["drone_id"], []).append(r["speed"])
    rows = metrics.run_approx_speed_percentiles(spark, folder).collect()
    assert {r.drone_id for r in rows} == set(speeds)
    for r in rows:
        vals = sorted(speeds[r.drone_id])
        n = len(vals)
        assert r.fixes == n
        for q, v in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (r.drone_id, q)
            assert min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_active_drones_within_bounds(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    exact = {r.bucket: r.drone_count for r in metrics.run_active_drones_by_bucket(spark, folder).collect()}
    approx = {r.bucket: r.drone_count for r in metrics.run_approx_active_drones_by_bucket(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for b, n in exact.items():
        if n <= 50:
            assert approx[b] == n
        assert abs(approx[b] - n) <= 0.15 * n


def test_approx_active_drones_large_made_up_buckets(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 4, 14, tzinfo=dt.timezone.utc)
    # Made-up fixes: 3000 drones in one bucket, 40 in another.
    rows = [(f"u{i}", t0, 1.0, 1.0) + (0.0,) * 7 for i in range(3000)]
    rows += [(f"v{i}", t0 + dt.timedelta(hours=2), 1.0, 1.0) + (0.0,) * 7 for i in range(40)]
    from aerolith.schemas import GPS

    gps = spark.createDataFrame(rows, GPS)
    got = {r.bucket: r.drone_count for r in metrics.approx_active_drones_by_bucket(
        gps, "7m", "2026-04-13T00:00:00Z", "2026-04-20T00:00:00Z").collect()}
    counts = sorted(got.values())
    assert counts[0] == 40 and abs(counts[1] - 3000) <= 0.05 * 3000
