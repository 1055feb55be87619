"""Messages are stored once however they arrive, the daily summary follows them, and newest rows are read from newest days."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from aerolith.plans import fleet, ingest, refresh
from aerolith.sources import tables
from conftest import assert_same, duck, spark_rows


def files(path: str) -> dict[str, set[str]]:
    """Data files by day folder."""
    return {day: set(os.listdir(os.path.join(path, day))) for day in os.listdir(path) if day.startswith("day=")}


def test_old_messages_are_not_stored_again(spark, sf001, tmp_path):
    wire, root = tables.read_wire(spark, sf001), str(tmp_path / "store")
    half = wire.where("msg_id % 2 = 0")
    assert ingest.ingest_batch(half, root).count() == half.count()
    got = ingest.ingest_batch(wire, root)
    assert sorted(map(tuple, got.select("msg_id", "outcome").collect())) == sorted(map(tuple, ingest.decode(wire).select("msg_id", "outcome").collect()))
    assert spark.read.parquet(f"{root}/gps").count() == ingest.decode_gps(wire).count()
    assert ingest.read_ledger(spark, root).count() == wire.count()


def test_an_interrupted_batch_is_replaced(spark, sf001, tmp_path):
    wire, root = tables.read_wire(spark, sf001), str(tmp_path / "store")
    ingest.store_messages(wire, root, ingest.batch_name(wire))
    os.remove(f"{root}/stored/{ingest.batch_name(wire)}")  # as if it had ended before the mark
    assert ingest.ingest_batch(wire, root).count() == wire.count()
    assert spark.read.parquet(f"{root}/gps").count() == ingest.decode_gps(wire).count()


def same(got, want) -> None:
    got, want = (sorted(spark_rows(df.orderBy("drone_id", "day")), key=repr) for df in (got, want))
    assert [[x if not (isinstance(x, tuple) and x[0] == "f") else pytest.approx(x[1], rel=1e-9, abs=1e-6) for x in row] for row in want] \
        == [[x[1] if isinstance(x, tuple) and x[0] == "f" else x for x in row] for row in got]


def test_newest_rows_are_read_from_the_newest_days(spark, sf001, tmp_path):
    root = str(tmp_path / "store")
    refresh.begin_store(root, tables.read_gps(spark, sf001), tables.read_state(spark, sf001), tables.read_events(spark, sf001))
    con = duck(sf001)
    for run, sql in [(fleet.run_recent_events, fleet.RECENT_EVENTS_SQL), (fleet.run_latest_gps_for_drone, fleet.LATEST_GPS_FOR_DRONE_SQL),
                     (fleet.run_latest_state_for_drone, fleet.LATEST_STATE_FOR_DRONE_SQL), (fleet.run_latest_event_for_drone, fleet.LATEST_EVENT_FOR_DRONE_SQL)]:
        assert_same(run(spark, root), con, sql, ordered=True)
    newest = tables.read_newest(spark, root, "gps")
    days = newest.select(F.to_date("time").alias("day")).distinct().count()
    assert days == 1
    assert "PartitionFilters: [isnotnull(day" in newest._jdf.queryExecution().executedPlan().toString()
    assert tables.read_newest(spark, root, "gps", drone_id="no such drone").count() == tables.read_gps(spark, sf001).count()
