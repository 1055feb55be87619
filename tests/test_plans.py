"""Physical plans: partial top-1 before the shuffle, filters and column
pruning in the Parquet scan, and no Python evaluation in the core queries."""

from __future__ import annotations

import pytest

from aerolith.plans import fleet, flight, ingest, metrics
from aerolith.sources import tables

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def full_plan(df) -> str:
    # With adaptive execution the final plan is known after a run.
    df.write.mode("overwrite").format("noop").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_row_is_limited_before_the_shuffle(spark, sf001):
    gps, state = tables.read_gps(spark, sf001), tables.read_state(spark, sf001)
    text = full_plan(fleet.fleet_snapshot(gps, state))
    assert text.count("WindowGroupLimit") >= 2
    assert "BroadcastExchange" not in text or "BroadcastHashJoin" in text


def test_filters_and_columns_reach_the_scan(spark, sf001):
    gps = tables.read_gps(spark, sf001)
    text = plan_of(fleet.gps_range(gps, "x", "2026-04-13T00:00:00Z", "2026-04-20T00:00:00Z"))
    assert "PushedFilters: [IsNotNull(drone_id), IsNotNull(time), EqualTo(drone_id,x)" in text
    text = plan_of(metrics.drone_count(gps))
    assert "ReadSchema: struct<drone_id:string>" in text
    text = plan_of(metrics.battery_stats(tables.read_state(spark, sf001), "2026-04-13T00:00:00Z",
                                         "2026-04-20T00:00:00Z"))
    assert "ReadSchema: struct<drone_id:string,time:timestamp,battery_pct:double>" in text
    assert "GreaterThanOrEqual(time" in text


@pytest.mark.parametrize("build", [
    lambda g, s, e, w: fleet.fleet_snapshot(g, s),
    lambda g, s, e, w: metrics.active_drones_by_bucket(g, "7m", "2026-04-13T00:00:00Z", "2026-04-20T00:00:00Z"),
    lambda g, s, e, w: flight.gps_state_asof(g, s),
    lambda g, s, e, w: flight.dead_reckoning_residual(g),
    lambda g, s, e, w: flight.flight_sessions(g),
    lambda g, s, e, w: ingest.decode(w),
    lambda g, s, e, w: ingest.wire_normalize(w),
    lambda g, s, e, w: ingest.payload_field_extract(e),
])
def test_core_queries_stay_in_the_jvm(spark, sf001, build):
    args = (tables.read_gps(spark, sf001), tables.read_state(spark, sf001), tables.read_events(spark, sf001),
            tables.read_wire(spark, sf001))
    text = plan_of(build(*args))
    assert not any(node in text for node in PYTHON_NODES)


def test_wire_body_is_parsed_once(spark, sf001):
    text = ingest.decode_gps(tables.read_wire(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("from_json(MapType") == 1


def test_sequence_steps_partition_by_time_slices(spark, sf001):
    text = plan_of(flight.dead_reckoning_residual(tables.read_gps(spark, sf001)))
    assert "hashpartitioning(drone_id" in text and "_chunk" in text


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from aerolith.plans import fleet, flight, ingest, metrics

    jobs = [fleet.run_fleet_snapshot, ingest.run_timestamp_normalize, metrics.run_event_type_pivot_by_day,
            metrics.run_hourly_activity_profile, flight.run_connection_uptime]

    def norm(df):
        cols = []
        for f in df.schema.fields:
            if isinstance(f.dataType, T.TimestampType):
                cols.append(F.unix_micros(F.col(f.name)))
            elif isinstance(f.dataType, T.DateType):
                cols.append(F.unix_date(F.col(f.name)))
            else:
                cols.append(F.col(f.name))
        return sorted(tuple(r) for r in df.select(*cols).collect())

    before = [norm(j(spark, sf001)) for j in jobs]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = [norm(j(spark, sf001)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
