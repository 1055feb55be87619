"""Dashboard metrics: drone counts, status mix, event counts, battery
statistics, activity per fixed-width bucket and fleet activity profiles.

All of them are aggregations with map-side partial aggregation, so a drone id
holding a large share of the rows adds no skew after the shuffle.  Exact
distinct counts are planned by Spark as a two-level aggregate on
``(group, drone_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.functions.timefn import (
    MICROS_PER_DAY, MICROS_PER_SECOND, bucket_start, in_range, parse_width, ts_lit, utc_day,
)
from aerolith.operators.latest import newest_per_key
from aerolith.schemas import EVENT_TYPES, STATE_COLUMNS
from aerolith.sources import tables

DEFAULT_START = "2026-04-13T00:00:00Z"
DEFAULT_END = "2026-04-20T00:00:00Z"
DEFAULT_WIDTH = "7m"
FULL_START = "2026-04-06T00:00:00Z"
FULL_END = "2026-05-04T00:00:00Z"


def drone_count(gps: DataFrame) -> DataFrame:
    """Exact number of distinct drone ids in GPS data (one row, 0 when empty)."""
    return gps.agg(F.count_distinct("drone_id").alias("count"))


def drone_count_by_status(state: DataFrame) -> DataFrame:
    """Drones per current status, current meaning the newest report."""
    latest = newest_per_key(state, "drone_id", STATE_COLUMNS[1:])
    return latest.groupBy("status").agg(F.count(F.lit(1)).alias("count"))


def connected_drone_count(state: DataFrame) -> DataFrame:
    """Drones whose newest report says connected; the newest row is chosen
    before the filter (one row, 0 when empty)."""
    latest = newest_per_key(state, "drone_id", STATE_COLUMNS[1:])
    return latest.agg(F.count_if(F.col("connected")).alias("count"))


def event_count_by_type(events: DataFrame, start, end) -> DataFrame:
    """Events per exact type text in a closed range, most frequent first."""
    return (events.filter(in_range(F.col("time"), start, end))
                  .groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))
                  .orderBy(F.col("count").desc(), F.col("event_type").asc()))


def battery_stats(state: DataFrame, start, end) -> DataFrame:
    """Per-report minimum, mean and maximum battery per drone in a closed range."""
    return (state.filter(in_range(F.col("time"), start, end))
                 .groupBy("drone_id")
                 .agg(F.min("battery_pct").alias("min_pct"),
                      F.avg("battery_pct").alias("avg_pct"),
                      F.max("battery_pct").alias("max_pct")))


def time_bucket_assign(gps: DataFrame, width=DEFAULT_WIDTH) -> DataFrame:
    """Label every GPS row with the start of its fixed-width bucket."""
    w = parse_width(width)
    return gps.select("drone_id", "time", bucket_start(F.col("time"), w).alias("bucket"))


def activity_by_bucket(gps: DataFrame, width, start, end) -> DataFrame:
    """GPS rows per non-empty bucket in a closed range, ascending."""
    w = parse_width(width)
    return (gps.filter(in_range(F.col("time"), start, end))
               .groupBy(bucket_start(F.col("time"), w).alias("bucket"))
               .agg(F.count(F.lit(1)).alias("count"))
               .orderBy("bucket"))


def active_drones_by_bucket(gps: DataFrame, width, start, end) -> DataFrame:
    """Exact distinct drones per non-empty bucket in a closed range, ascending."""
    w = parse_width(width)
    return (gps.filter(in_range(F.col("time"), start, end))
               .groupBy(bucket_start(F.col("time"), w).alias("bucket"))
               .agg(F.count_distinct("drone_id").alias("drone_count"))
               .orderBy("bucket"))


def approx_active_drones_by_bucket(gps: DataFrame, width, start, end, lg_entries: int = 12) -> DataFrame:
    """Distinct drones per bucket from theta sketches.

    Sketches merge map-side, so the shuffle carries one sketch per bucket and
    task instead of every ``(bucket, drone)`` pair.  A sketch keeps up to
    ``2**lg_entries`` hashes: fewer drones are counted exactly, more with a
    standard error of about ``2**(-lg_entries / 2)``.
    """
    w = parse_width(width)
    drone = F.concat(F.lit("."), "drone_id")  # sketches skip empty text, which is an id here
    return (gps.filter(in_range(F.col("time"), start, end))
               .groupBy(bucket_start(F.col("time"), w).alias("bucket"))
               .agg(F.theta_sketch_estimate(F.theta_sketch_agg(drone, lg_entries)).alias("drone_count"))
               .orderBy("bucket"))


def event_type_pivot_by_day(events: DataFrame) -> DataFrame:
    """Daily event counts, one column per known type and one for all others."""
    known = F.col("event_type").isin(*EVENT_TYPES)
    aggs = [F.count_if(F.col("event_type") == F.lit(t)).alias(t) for t in EVENT_TYPES]
    aggs.append(F.count_if(~known).alias("other"))
    return events.groupBy(utc_day(F.col("time")).alias("day")).agg(*aggs)


def hourly_activity_profile(gps: DataFrame, start=FULL_START, end=FULL_END) -> DataFrame:
    """GPS rows and distinct drones by UTC weekday (1 = Monday) and hour,
    over ``start <= time < end``."""
    u = F.unix_micros(F.col("time"))
    days = F.floor(u / F.lit(MICROS_PER_DAY))
    weekday = (F.pmod(days + F.lit(3), F.lit(7)) + 1).cast("int")   # 1970-01-01 was a Thursday
    hour = F.floor(F.pmod(u, F.lit(MICROS_PER_DAY)) / F.lit(3600 * MICROS_PER_SECOND)).cast("int")
    return (gps.filter((F.col("time") >= ts_lit(start)) & (F.col("time") < ts_lit(end)))
               .groupBy(weekday.alias("weekday"), hour.alias("hour"))
               .agg(F.count(F.lit(1)).alias("fixes"), F.count_distinct("drone_id").alias("drones")))


def position_heatmap(gps: DataFrame, cell: float = 0.01) -> DataFrame:
    """GPS fixes and distinct drones per lat/lon grid cell and UTC day; rows
    at (0, 0) are absent positions and skipped."""
    if cell <= 0:
        raise ValueError("cell must be positive")
    return (gps.filter(~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
               .groupBy(utc_day(F.col("time")).alias("day"),
                        F.floor(F.col("latitude") / F.lit(float(cell))).cast("long").alias("cell_lat"),
                        F.floor(F.col("longitude") / F.lit(float(cell))).cast("long").alias("cell_lon"))
               .agg(F.count(F.lit(1)).alias("fixes"), F.count_distinct("drone_id").alias("drones")))


def top_busiest_drones(gps: DataFrame, k: int = 20, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The ``k`` drones with most fixes in a closed range, ranked 1..k."""
    if int(k) <= 0:
        raise ValueError("k must be positive")
    counts = (gps.filter(in_range(F.col("time"), start, end))
                 .groupBy("drone_id").agg(F.count(F.lit(1)).alias("fixes")))
    top = counts.orderBy(F.col("fixes").desc(), F.col("drone_id").asc()).limit(int(k))
    w = Window.orderBy(F.col("fixes").desc(), F.col("drone_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "drone_id", "fixes")


def approx_speed_percentiles(gps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 95th and 99th percentile speed per drone from mergeable
    quantile sketches; each value is an observed speed within 1/accuracy of
    the exact rank."""
    pct = F.percentile_approx("speed", [0.5, 0.95, 0.99], accuracy)
    return (gps.groupBy("drone_id")
               .agg(F.count(F.lit(1)).alias("fixes"), pct.alias("_p"))
               .select("drone_id", "fixes", F.col("_p")[0].alias("p50"),
                       F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99")))


# ---------------------------------------------------------------- jobs

def run_drone_count(spark: SparkSession, folder: str) -> DataFrame:
    return drone_count(tables.read_gps(spark, folder))


def run_drone_count_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return drone_count_by_status(tables.read_state(spark, folder))


def run_connected_drone_count(spark: SparkSession, folder: str) -> DataFrame:
    return connected_drone_count(tables.read_state(spark, folder))


def run_event_count_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return event_count_by_type(tables.read_events(spark, folder, DEFAULT_START, DEFAULT_END), DEFAULT_START, DEFAULT_END)


def run_battery_stats(spark: SparkSession, folder: str) -> DataFrame:
    return battery_stats(tables.read_state(spark, folder, DEFAULT_START, DEFAULT_END), DEFAULT_START, DEFAULT_END)


def run_time_bucket_assign(spark: SparkSession, folder: str) -> DataFrame:
    return time_bucket_assign(tables.read_gps(spark, folder), DEFAULT_WIDTH)


def run_activity_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return activity_by_bucket(tables.read_gps(spark, folder, DEFAULT_START, DEFAULT_END), DEFAULT_WIDTH, DEFAULT_START, DEFAULT_END)


def run_active_drones_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return active_drones_by_bucket(tables.read_gps(spark, folder, DEFAULT_START, DEFAULT_END), DEFAULT_WIDTH, DEFAULT_START, DEFAULT_END)


def run_approx_active_drones_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return approx_active_drones_by_bucket(tables.read_gps(spark, folder, DEFAULT_START, DEFAULT_END), DEFAULT_WIDTH,
                                          DEFAULT_START, DEFAULT_END)


def run_event_type_pivot_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return event_type_pivot_by_day(tables.read_events(spark, folder))


def run_hourly_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_activity_profile(tables.read_gps(spark, folder))


def run_position_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return position_heatmap(tables.read_gps(spark, folder))


def run_top_busiest_drones(spark: SparkSession, folder: str) -> DataFrame:
    return top_busiest_drones(tables.read_gps(spark, folder))


def run_approx_speed_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_speed_percentiles(tables.read_gps(spark, folder))


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the stored tables, with the default parameters.

_RANGE = "time BETWEEN TIMESTAMPTZ '2026-04-13 00:00:00+00' AND TIMESTAMPTZ '2026-04-20 00:00:00+00'"
_STATE_DESC = "time DESC, status DESC, battery_pct DESC, voltage DESC, connected DESC, flight_mode DESC"
# Bucket start for 7-minute buckets counted from 2000-01-03 00:00:00 UTC.
_BUCKET7 = ("make_timestamp(epoch_us(time) - (((epoch_us(time) - 946857600000000) % 420000000)"
            " + 420000000) % 420000000)")

DRONE_COUNT_SQL = "SELECT count(DISTINCT drone_id) AS count FROM gps"

DRONE_COUNT_BY_STATUS_SQL = f"""
SELECT status, count(*) AS count FROM (
  SELECT * FROM drone_state
  QUALIFY row_number() OVER (PARTITION BY drone_id ORDER BY {_STATE_DESC}) = 1
) GROUP BY status
"""

CONNECTED_DRONE_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE connected) AS count FROM (
  SELECT * FROM drone_state
  QUALIFY row_number() OVER (PARTITION BY drone_id ORDER BY {_STATE_DESC}) = 1
)
"""

EVENT_COUNT_BY_TYPE_SQL = f"""
SELECT event_type, count(*) AS count FROM drone_events WHERE {_RANGE}
GROUP BY event_type ORDER BY count DESC, event_type
"""

BATTERY_STATS_SQL = f"""
SELECT drone_id, min(battery_pct) AS min_pct, avg(battery_pct) AS avg_pct, max(battery_pct) AS max_pct
FROM drone_state WHERE {_RANGE} GROUP BY drone_id
"""

TIME_BUCKET_ASSIGN_SQL = f"SELECT drone_id, time, {_BUCKET7} AS bucket FROM gps"

ACTIVITY_BY_BUCKET_SQL = f"""
SELECT {_BUCKET7} AS bucket, count(*) AS count FROM gps WHERE {_RANGE}
GROUP BY 1 ORDER BY 1
"""

ACTIVE_DRONES_BY_BUCKET_SQL = f"""
SELECT {_BUCKET7} AS bucket, count(DISTINCT drone_id) AS drone_count FROM gps WHERE {_RANGE}
GROUP BY 1 ORDER BY 1
"""

EVENT_TYPE_PIVOT_BY_DAY_SQL = """
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day,
  count(*) FILTER (WHERE event_type = 'low_battery') AS low_battery,
  count(*) FILTER (WHERE event_type = 'critical_battery') AS critical_battery,
  count(*) FILTER (WHERE event_type = 'mission_started') AS mission_started,
  count(*) FILTER (WHERE event_type = 'waypoint_reached') AS waypoint_reached,
  count(*) FILTER (WHERE event_type = 'mission_ended') AS mission_ended,
  count(*) FILTER (WHERE event_type = 'connection_lost') AS connection_lost,
  count(*) FILTER (WHERE event_type NOT IN ('low_battery', 'critical_battery', 'mission_started',
                                            'waypoint_reached', 'mission_ended', 'connection_lost')) AS other
FROM drone_events GROUP BY 1
"""

HOURLY_ACTIVITY_PROFILE_SQL = """
SELECT CAST(isodow(time AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour(time AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) AS fixes, count(DISTINCT drone_id) AS drones
FROM gps
WHERE time >= TIMESTAMPTZ '2026-04-06 00:00:00+00' AND time < TIMESTAMPTZ '2026-05-04 00:00:00+00'
GROUP BY 1, 2
"""

POSITION_HEATMAP_SQL = """
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(floor(latitude / 0.01) AS BIGINT) AS cell_lat,
       CAST(floor(longitude / 0.01) AS BIGINT) AS cell_lon,
       count(*) AS fixes, count(DISTINCT drone_id) AS drones
FROM gps WHERE NOT (latitude = 0 AND longitude = 0)
GROUP BY 1, 2, 3
"""

TOP_BUSIEST_DRONES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY fixes DESC, drone_id) AS INTEGER) AS rank, drone_id, fixes
FROM (SELECT drone_id, count(*) AS fixes FROM gps WHERE {_RANGE} GROUP BY drone_id)
ORDER BY fixes DESC, drone_id LIMIT 20
"""
