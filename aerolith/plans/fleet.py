"""Fleet reads: newest rows per drone, the fleet snapshot, per-drone and
fleet histories over a time range, single-drone lookups and recent events."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.timefn import in_range, seconds_between, ts_lit
from aerolith.operators.latest import newest_order, newest_per_key, oldest_order
from aerolith.schemas import DEFAULT_DRONE, GPS_COLUMNS, GPS_MEASURES, STATE_COLUMNS, STATE_FIELDS
from aerolith.session import job_dir
from aerolith.sources import tables

DEFAULT_START = "2026-04-13T00:00:00Z"
DEFAULT_END = "2026-04-20T00:00:00Z"
DEFAULT_AS_OF = "2026-04-20T12:00:00Z"

SNAPSHOT_COLUMNS = [
    "drone_id", "gps_time", *GPS_MEASURES, "state_time", *STATE_FIELDS,
]


# ---------------------------------------------------------------- newest rows

def latest_gps_all(gps: DataFrame) -> DataFrame:
    """Newest whole GPS row of every drone, ordered by drone id."""
    return newest_per_key(gps, "drone_id", GPS_COLUMNS[1:]).orderBy("drone_id")


def latest_state_all(state: DataFrame) -> DataFrame:
    """Newest whole state report of every drone, ordered by drone id."""
    return newest_per_key(state, "drone_id", STATE_COLUMNS[1:]).orderBy("drone_id")


def fleet_snapshot(gps: DataFrame, state: DataFrame) -> DataFrame:
    """Each drone's newest GPS fix joined with its newest state report.

    Both sides shrink to one row per drone before the join (partial top-1 per
    map task, then a shuffle on ``drone_id``), and the join reuses that
    partitioning.  Drones present in only one table are left out; the two
    times are independent.
    """
    g = newest_per_key(gps, "drone_id", GPS_COLUMNS[1:]).withColumnRenamed("time", "gps_time")
    s = newest_per_key(state, "drone_id", STATE_COLUMNS[1:]).withColumnRenamed("time", "state_time")
    return g.join(s, on="drone_id", how="inner").select(*SNAPSHOT_COLUMNS)


def snapshot_as_of(gps: DataFrame, state: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The fleet snapshot as it stood at ``as_of``: only rows timed at or before
    it are visible (the filter is pushed into both scans)."""
    t = ts_lit(as_of)
    return fleet_snapshot(gps.filter(F.col("time") <= t), state.filter(F.col("time") <= t))


def stale_drones(gps: DataFrame, as_of=DEFAULT_AS_OF, limit_seconds: float = 3600.0) -> DataFrame:
    """Drones whose newest fix at ``as_of`` is older than ``limit_seconds``."""
    t = ts_lit(as_of)
    last = gps.filter(F.col("time") <= t).groupBy("drone_id").agg(F.max("time").alias("last_fix"))
    silent = seconds_between(t, F.col("last_fix"))
    return (last.withColumn("silent_seconds", silent)
                .filter(F.col("silent_seconds") > F.lit(float(limit_seconds)))
                .select("drone_id", "last_fix", "silent_seconds"))


# ---------------------------------------------------------------- histories

def gps_range(gps: DataFrame, drone: str, start, end) -> DataFrame:
    """One drone's track in a closed range, oldest first."""
    return (gps.filter((F.col("drone_id") == F.lit(drone)) & in_range(F.col("time"), start, end))
               .orderBy(*oldest_order(GPS_COLUMNS[1:])))


def state_range(state: DataFrame, drone: str, start, end) -> DataFrame:
    """One drone's state history in a closed range, oldest first."""
    return (state.filter((F.col("drone_id") == F.lit(drone)) & in_range(F.col("time"), start, end))
                 .orderBy(*oldest_order(STATE_COLUMNS[1:])))


def drone_events_range(events: DataFrame, drone: str, start, end) -> DataFrame:
    """One drone's events in a closed range, newest first."""
    return (events.filter((F.col("drone_id") == F.lit(drone)) & in_range(F.col("time"), start, end))
                  .orderBy(*newest_order(["time", "event_type", "payload"])))


def fleet_events_range(events: DataFrame, start, end) -> DataFrame:
    """All events in a closed range, newest first."""
    return (events.filter(in_range(F.col("time"), start, end))
                  .orderBy(*newest_order(["time", "drone_id", "event_type", "payload"])))


# ---------------------------------------------------------------- lookups

def latest_gps_for_drone(gps: DataFrame, drone: str) -> DataFrame:
    """The newest GPS row of one drone, or no row."""
    return (gps.filter(F.col("drone_id") == F.lit(drone))
               .orderBy(*newest_order(GPS_COLUMNS[1:])).limit(1))


def latest_state_for_drone(state: DataFrame, drone: str) -> DataFrame:
    """The newest state report of one drone, or no row."""
    return (state.filter(F.col("drone_id") == F.lit(drone))
                 .orderBy(*newest_order(STATE_COLUMNS[1:])).limit(1))


def latest_event_for_drone(events: DataFrame, drone: str) -> DataFrame:
    """The single newest event of one drone, or no row."""
    return (events.filter(F.col("drone_id") == F.lit(drone))
                  .orderBy(*newest_order(["time", "event_type", "payload"])).limit(1))


def recent_events(events: DataFrame, n: int = 50) -> DataFrame:
    """The newest ``n`` events of the fleet (a top-k: each task keeps its own
    best ``n`` and the driver merges at most ``n`` per task)."""
    if int(n) <= 0:
        raise ValueError("n must be a positive integer")
    return events.orderBy(*newest_order(["time", "drone_id", "event_type", "payload"])).limit(int(n))


# ---------------------------------------------------------------- jobs

def run_latest_gps_all(spark: SparkSession, folder: str) -> DataFrame:
    return latest_gps_all(tables.read_gps(spark, folder))


def run_latest_state_all(spark: SparkSession, folder: str) -> DataFrame:
    return latest_state_all(tables.read_state(spark, folder))


def export_snapshot(snapshot: DataFrame, path: str) -> DataFrame:
    """Write the snapshot as JSON records and return them read back."""
    tables.write_json_records(snapshot, path)
    return tables.read_json_records(snapshot.sparkSession, path, snapshot.schema)


def run_fleet_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet snapshot, exported as JSON Lines for the dashboard; returns the
    exported records read back."""
    snap = fleet_snapshot(tables.read_gps(spark, folder), tables.read_state(spark, folder))
    return export_snapshot(snap, os.path.join(job_dir(spark, "fleet_snapshot"), "json"))


def run_result_json_export(spark: SparkSession, folder: str) -> DataFrame:
    snap = fleet_snapshot(tables.read_gps(spark, folder), tables.read_state(spark, folder))
    return export_snapshot(snap, os.path.join(job_dir(spark, "result_json_export"), "json"))


def run_snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_as_of(tables.read_gps(spark, folder, end=DEFAULT_AS_OF), tables.read_state(spark, folder, end=DEFAULT_AS_OF))


def run_stale_drones(spark: SparkSession, folder: str) -> DataFrame:
    return stale_drones(tables.read_gps(spark, folder))


def run_gps_range(spark: SparkSession, folder: str) -> DataFrame:
    return gps_range(tables.read_gps(spark, folder, DEFAULT_START, DEFAULT_END), DEFAULT_DRONE, DEFAULT_START, DEFAULT_END)


def run_state_range(spark: SparkSession, folder: str) -> DataFrame:
    return state_range(tables.read_state(spark, folder, DEFAULT_START, DEFAULT_END), DEFAULT_DRONE, DEFAULT_START, DEFAULT_END)


def run_drone_events_range(spark: SparkSession, folder: str) -> DataFrame:
    return drone_events_range(tables.read_events(spark, folder, DEFAULT_START, DEFAULT_END), DEFAULT_DRONE, DEFAULT_START, DEFAULT_END)


def run_fleet_events_range(spark: SparkSession, folder: str) -> DataFrame:
    return fleet_events_range(tables.read_events(spark, folder, DEFAULT_START, DEFAULT_END), DEFAULT_START, DEFAULT_END)


def run_latest_gps_for_drone(spark: SparkSession, folder: str) -> DataFrame:
    return latest_gps_for_drone(tables.read_newest(spark, folder, "gps", drone_id=DEFAULT_DRONE), DEFAULT_DRONE)


def run_latest_state_for_drone(spark: SparkSession, folder: str) -> DataFrame:
    return latest_state_for_drone(tables.read_newest(spark, folder, "drone_state", drone_id=DEFAULT_DRONE), DEFAULT_DRONE)


def run_latest_event_for_drone(spark: SparkSession, folder: str) -> DataFrame:
    return latest_event_for_drone(tables.read_newest(spark, folder, "drone_events", drone_id=DEFAULT_DRONE), DEFAULT_DRONE)


def run_recent_events(spark: SparkSession, folder: str) -> DataFrame:
    return recent_events(tables.read_newest(spark, folder, "drone_events", 50), 50)


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over views gps, drone_state, drone_events stating what the
# queries above return with their default parameters.

_GPS_DESC = "time DESC, latitude DESC, longitude DESC, altitude DESC, heading DESC, pitch DESC, roll DESC, speed DESC, climb_rate DESC, angular_rate DESC"
_STATE_DESC = "time DESC, status DESC, battery_pct DESC, voltage DESC, connected DESC, flight_mode DESC"

LATEST_GPS_ALL_SQL = f"""
SELECT * FROM gps
QUALIFY row_number() OVER (PARTITION BY drone_id ORDER BY {_GPS_DESC}) = 1
ORDER BY drone_id
"""

LATEST_STATE_ALL_SQL = f"""
SELECT * FROM drone_state
QUALIFY row_number() OVER (PARTITION BY drone_id ORDER BY {_STATE_DESC}) = 1
ORDER BY drone_id
"""

FLEET_SNAPSHOT_SQL = f"""
WITH g AS (
  SELECT * FROM gps
  QUALIFY row_number() OVER (PARTITION BY drone_id ORDER BY {_GPS_DESC}) = 1
), s AS (
  SELECT * FROM drone_state
  QUALIFY row_number() OVER (PARTITION BY drone_id ORDER BY {_STATE_DESC}) = 1
)
SELECT g.drone_id, g.time AS gps_time, g.latitude, g.longitude, g.altitude, g.heading,
       g.pitch, g.roll, g.speed, g.climb_rate, g.angular_rate,
       s.time AS state_time, s.status, s.battery_pct, s.voltage, s.connected, s.flight_mode
FROM g JOIN s ON g.drone_id = s.drone_id
"""

SNAPSHOT_AS_OF_SQL = f"""
WITH g AS (
  SELECT * FROM gps WHERE time <= TIMESTAMPTZ '2026-04-20 12:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY drone_id ORDER BY {_GPS_DESC}) = 1
), s AS (
  SELECT * FROM drone_state WHERE time <= TIMESTAMPTZ '2026-04-20 12:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY drone_id ORDER BY {_STATE_DESC}) = 1
)
SELECT g.drone_id, g.time AS gps_time, g.latitude, g.longitude, g.altitude, g.heading,
       g.pitch, g.roll, g.speed, g.climb_rate, g.angular_rate,
       s.time AS state_time, s.status, s.battery_pct, s.voltage, s.connected, s.flight_mode
FROM g JOIN s ON g.drone_id = s.drone_id
"""

STALE_DRONES_SQL = """
SELECT drone_id, max(time) AS last_fix,
       (epoch_us(TIMESTAMPTZ '2026-04-20 12:00:00+00') - epoch_us(max(time))) / 1e6 AS silent_seconds
FROM gps WHERE time <= TIMESTAMPTZ '2026-04-20 12:00:00+00'
GROUP BY drone_id
HAVING max(time) < TIMESTAMPTZ '2026-04-20 11:00:00+00'
"""

_RANGE = "time BETWEEN TIMESTAMPTZ '2026-04-13 00:00:00+00' AND TIMESTAMPTZ '2026-04-20 00:00:00+00'"
_DRONE = "drone_id = '00000000-0000-0000-0000-000000000000'"

GPS_RANGE_SQL = f"""
SELECT * FROM gps WHERE {_DRONE} AND {_RANGE}
ORDER BY time, latitude, longitude, altitude, heading, pitch, roll, speed, climb_rate, angular_rate
"""

STATE_RANGE_SQL = f"""
SELECT * FROM drone_state WHERE {_DRONE} AND {_RANGE}
ORDER BY time, status, battery_pct, voltage, connected, flight_mode
"""

DRONE_EVENTS_RANGE_SQL = f"""
SELECT * FROM drone_events WHERE {_DRONE} AND {_RANGE}
ORDER BY time DESC, event_type DESC, payload DESC
"""

FLEET_EVENTS_RANGE_SQL = f"""
SELECT * FROM drone_events WHERE {_RANGE}
ORDER BY time DESC, drone_id DESC, event_type DESC, payload DESC
"""

LATEST_GPS_FOR_DRONE_SQL = f"""
SELECT * FROM gps WHERE {_DRONE} ORDER BY {_GPS_DESC} LIMIT 1
"""

LATEST_STATE_FOR_DRONE_SQL = f"""
SELECT * FROM drone_state WHERE {_DRONE} ORDER BY {_STATE_DESC} LIMIT 1
"""

LATEST_EVENT_FOR_DRONE_SQL = f"""
SELECT * FROM drone_events WHERE {_DRONE} ORDER BY time DESC, event_type DESC, payload DESC LIMIT 1
"""

RECENT_EVENTS_SQL = """
SELECT * FROM drone_events ORDER BY time DESC, drone_id DESC, event_type DESC, payload DESC LIMIT 50
"""
