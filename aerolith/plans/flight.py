"""Flight analysis over recorded telemetry: the flight model's predictions,
envelope checks, battery drain, derived alerts, as-of joins between the
streams, state changes, flights, gaps and time-held statistics.

Per-drone sequence steps use the chunked operators of
:mod:`aerolith.operators.sequence`, so a drone id that holds a large share of
the rows is processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.geo import METERS_PER_DEGREE, haversine_m, wrap_longitude
from aerolith.functions.timefn import (
    MICROS_PER_DAY, MICROS_PER_SECOND, duration_micros, in_range, seconds_between, utc_day,
)
from aerolith.operators.sequence import asof_attach, carry_forward, neighbor_rows
from aerolith.schemas import GPS_COLUMNS, GPS_MEASURES, STATE_COLUMNS, STATE_FIELDS
from aerolith.sources import tables

DEFAULT_START = "2026-04-13T00:00:00Z"
DEFAULT_END = "2026-04-20T00:00:00Z"

GPS_ORDER = GPS_COLUMNS[1:]
STATE_ORDER = STATE_COLUMNS[1:]

# Flight envelope: field -> (low, low inclusive, high, high inclusive); None is unbounded.
DEFAULT_LIMITS = {
    "latitude": (-90.0, True, 90.0, True),
    "longitude": (-180.0, True, 180.0, False),
    "altitude": (0.0, True, None, True),
    "heading": (0.0, True, 360.0, False),
    "speed": (0.0, True, 25.0, True),
    "pitch": (-15.0, True, 15.0, True),
    "roll": (-15.0, True, 15.0, True),
    "climb_rate": (-3.0, True, 3.0, True),
    "angular_rate": (-5.0, True, 5.0, True),
}


def _seconds(p_time: Column, time: Column) -> Column:
    return seconds_between(time, p_time)


# ---------------------------------------------------------------- flight model

def dead_reckoning_frame(gps: DataFrame, keep_first: bool = False) -> DataFrame:
    """Every fix after a drone's first with the flight model's prediction from
    the previous fix (``pred_*``) and the miss ``error_m``; with
    ``keep_first`` each drone's first fix is kept with null predictions."""
    carry = ["time", "latitude", "longitude", "altitude", "heading", "speed", "climb_rate", "angular_rate"]
    steps = neighbor_rows(gps, "drone_id", GPS_ORDER, carry, alias="p")
    if not keep_first:
        steps = steps.filter(F.col("p").isNotNull())

    def p(c):
        return F.col("p")[c]

    dt = _seconds(p("time"), F.col("time"))
    heading = F.radians(p("heading"))
    plat = p("latitude") + p("speed") * F.cos(heading) * dt / F.lit(METERS_PER_DEGREE)
    plon = p("longitude") + p("speed") * F.sin(heading) * dt / (
        F.lit(METERS_PER_DEGREE) * F.greatest(F.lit(0.01), F.cos(F.radians(plat))))
    pred_lat = F.least(F.lit(90.0), F.greatest(F.lit(-90.0), plat))
    staged = steps.select(
        *gps.columns,
        pred_lat.alias("pred_latitude"),
        wrap_longitude(plon).alias("pred_longitude"),
        F.greatest(F.lit(0.0), p("altitude") + p("climb_rate") * dt).alias("pred_altitude"),
        F.pmod(p("heading") + p("angular_rate") * dt, F.lit(360.0)).alias("pred_heading"),
    )
    dlat = F.col("latitude") - F.col("pred_latitude")
    dlon = wrap_longitude(F.col("longitude") - F.col("pred_longitude"))
    err = F.lit(METERS_PER_DEGREE) * F.sqrt(
        dlat * dlat + F.pow(dlon * F.greatest(F.lit(0.01), F.cos(F.radians(F.col("pred_latitude")))), 2))
    return staged.withColumn("error_m", err)


def dead_reckoning_residual(gps: DataFrame) -> DataFrame:
    """Predict each fix from the drone's previous fix with the flight model
    and report the miss in metres (the first fix of a drone has none)."""
    return dead_reckoning_frame(gps).select("drone_id", "time", "pred_latitude", "pred_longitude",
                                            "pred_altitude", "pred_heading", "error_m")


def _outside(c: Column, lo, lo_inc, hi, hi_inc) -> Column:
    cond = F.lit(False)
    if lo is not None:
        cond = cond | ((c < F.lit(lo)) if lo_inc else (c <= F.lit(lo)))
    if hi is not None:
        cond = cond | ((c > F.lit(hi)) if hi_inc else (c >= F.lit(hi)))
    return cond


def measures_outside(limits: dict | None = None) -> Column:
    """The GPS measures of a row outside their flight-envelope limits, as (field, value) structs."""
    lim = dict(DEFAULT_LIMITS)
    lim.update(limits or {})
    bad = [
        F.when(_outside(F.col(f), *lim[f]), F.struct(F.lit(f).alias("field"), F.col(f).alias("value")))
        for f in GPS_MEASURES if f in lim
    ]
    return F.filter(F.array(*bad), lambda x: x.isNotNull())


def envelope_violations(gps: DataFrame, limits: dict | None = None) -> DataFrame:
    """One row per GPS measure outside its flight-envelope limits."""
    return (gps.select("drone_id", "time", measures_outside(limits).alias("_bad"))
               .filter(F.size("_bad") > 0)
               .select("drone_id", "time", F.inline("_bad")))


def battery_drain(state: DataFrame) -> DataFrame:
    """Battery drop per minute since the previous report (null for a drone's
    first report and for a zero gap) and the voltage's offset from nominal."""
    steps = neighbor_rows(state, "drone_id", STATE_ORDER, ["time", "battery_pct"], alias="p")
    dt = _seconds(F.col("p")["time"], F.col("time"))
    drain = F.when(dt > 0, (F.col("p")["battery_pct"] - F.col("battery_pct")) / (dt / F.lit(60.0)))
    return steps.select(
        "drone_id", "time", drain.alias("drain_pct_per_min"),
        (F.col("voltage") - F.lit(15.0) * F.col("battery_pct") / F.lit(100.0)).alias("voltage_residual"),
    )


def battery_drain_by_mode(state: DataFrame, max_gap_seconds: float = 600.0) -> DataFrame:
    """Mean drain per minute by the later report's flight mode and status,
    over consecutive pairs at most ``max_gap_seconds`` apart with non-zero
    batteries on both sides."""
    steps = neighbor_rows(state, "drone_id", STATE_ORDER, ["time", "battery_pct"], alias="p")
    dt = _seconds(F.col("p")["time"], F.col("time"))
    drain = (F.col("p")["battery_pct"] - F.col("battery_pct")) / (dt / F.lit(60.0))
    keep = (F.col("p").isNotNull() & (dt > 0) & (dt <= F.lit(float(max_gap_seconds)))
            & (F.col("battery_pct") != 0) & (F.col("p")["battery_pct"] != 0))
    return (steps.filter(keep)
                 .groupBy("flight_mode", "status")
                 .agg(F.count(F.lit(1)).alias("pairs"), F.avg(drain).alias("mean_drain")))


def state_alerts(state: DataFrame, low: float = 20.0, critical: float = 5.0) -> DataFrame:
    """At most one alert per report, in event-table form: critical battery,
    else low battery, else lost link.  Works on batch and streaming input."""
    b = F.col("battery_pct")
    kind = (F.when(b < F.lit(float(critical)), F.lit("critical_battery"))
             .when(b < F.lit(float(low)), F.lit("low_battery"))
             .when(~F.col("connected"), F.lit("connection_lost")))
    payload = F.when(kind == "connection_lost", F.lit("{}")).otherwise(
        F.to_json(F.struct(b.alias("battery_pct"))))
    return (state.select("drone_id", "time", kind.alias("event_type"), payload.alias("payload"))
                 .filter(F.col("event_type").isNotNull()))


def state_transitions(state: DataFrame) -> DataFrame:
    """One row per change of status, link or flight mode between consecutive
    reports of a drone."""
    steps = neighbor_rows(state, "drone_id", STATE_ORDER, ["status", "connected", "flight_mode"], alias="p")
    changes = [
        F.when(F.col("p")[f] != F.col(f),
               F.struct(F.lit(f).alias("field"), F.col("p")[f].cast("string").alias("old_value"),
                        F.col(f).cast("string").alias("new_value")))
        for f in ["status", "connected", "flight_mode"]
    ]
    arr = F.filter(F.array(*changes), lambda x: x.isNotNull())
    return (steps.filter(F.col("p").isNotNull())
                 .select("drone_id", "time", arr.alias("_c"))
                 .filter(F.size("_c") > 0)
                 .select("drone_id", "time", F.inline("_c")))


# ---------------------------------------------------------------- as-of joins

def gps_state_asof(gps: DataFrame, state: DataFrame) -> DataFrame:
    """Each fix with the drone's newest state report at or before it."""
    j = asof_attach(gps, state, "drone_id", STATE_ORDER, alias="s")
    return j.select(
        "drone_id", F.col("time").alias("gps_time"), *GPS_MEASURES,
        F.col("s")["time"].alias("state_time"), *[F.col("s")[f].alias(f) for f in STATE_FIELDS],
    )


def events_with_position(events: DataFrame, gps: DataFrame) -> DataFrame:
    """Each event with the drone's newest GPS fix at or before it."""
    j = asof_attach(events, gps, "drone_id", GPS_ORDER, alias="g")
    return j.select("drone_id", "time", "event_type", "payload",
                    F.col("g")["time"].alias("fix_time"), F.col("g")["latitude"].alias("latitude"),
                    F.col("g")["longitude"].alias("longitude"), F.col("g")["altitude"].alias("altitude"))


# ---------------------------------------------------------------- flights and gaps

def tag_flights(gps: DataFrame, gap_seconds: float = 300.0) -> DataFrame:
    """Each fix with ``flight_start``: the time of the first fix of its flight,
    a flight ending where a drone falls silent for longer than the gap."""
    gap_us = duration_micros(gap_seconds)
    # Fixes at one instant are never split, so ordering by time alone suffices.
    steps = neighbor_rows(gps, "drone_id", ["time"], ["time"], alias="p")
    is_start = F.col("p").isNull() | (
        (F.unix_micros("time") - F.unix_micros(F.col("p")["time"])) > F.lit(gap_us))
    # A start sorts before other fixes at its instant, so they join its flight.
    starts = steps.select(*gps.columns, F.when(is_start, F.col("time")).alias("_start"),
                          (~is_start).alias("_later"))
    tagged = carry_forward(starts, "drone_id", ["time", "_later"], "_start", "flight_start")
    return tagged.drop("_start", "_later")


def flight_sessions(gps: DataFrame, gap_seconds: float = 300.0) -> DataFrame:
    """Flights: runs of a drone's fixes with no silence longer than the gap."""
    tagged = tag_flights(gps.select("drone_id", "time"), gap_seconds)
    return (tagged.groupBy("drone_id", "flight_start")
                  .agg(F.max("time").alias("flight_end"), F.count(F.lit(1)).alias("fixes")))


def fleet_utilization_daily(gps: DataFrame, gap_seconds: float = 300.0) -> DataFrame:
    """Drones flown, flights and flight hours per UTC day of flight start."""
    fl = flight_sessions(gps, gap_seconds)
    hours = (F.unix_micros("flight_end") - F.unix_micros("flight_start")) / F.lit(3600.0 * MICROS_PER_SECOND)
    return (fl.groupBy(utc_day(F.col("flight_start")).alias("day"))
              .agg(F.count_distinct("drone_id").alias("drones"), F.count(F.lit(1)).alias("flights"),
                   F.sum(hours).alias("flight_hours")))


def implied_speed_outliers(gps: DataFrame, max_speed: float = 25.0) -> DataFrame:
    """Consecutive fixes whose great-circle distance implies a ground speed
    above ``max_speed`` (or any move at all in zero time)."""
    steps = neighbor_rows(gps, "drone_id", GPS_ORDER, ["time", "latitude", "longitude"], alias="p")
    dist = haversine_m(F.col("p")["latitude"], F.col("p")["longitude"], F.col("latitude"), F.col("longitude"))
    dt = _seconds(F.col("p")["time"], F.col("time"))
    staged = steps.filter(F.col("p").isNotNull()).select(
        "drone_id", F.col("p")["time"].alias("prev_time"), "time", dist.alias("distance_m"), dt.alias("_dt"))
    speed = F.when(F.col("_dt") > 0, F.col("distance_m") / F.col("_dt"))
    keep = ((F.col("_dt") > 0) & (F.col("distance_m") / F.col("_dt") > F.lit(float(max_speed)))) | (
        (F.col("_dt") == 0) & (F.col("distance_m") > 0))
    return staged.filter(keep).select("drone_id", "prev_time", "time", "distance_m",
                                      speed.alias("implied_speed"))


def gps_gap_report(gps: DataFrame, threshold_seconds: float = 30.0) -> DataFrame:
    """Silences longer than the threshold between a drone's distinct fix times."""
    times = gps.select("drone_id", "time").distinct()
    steps = neighbor_rows(times, "drone_id", ["time"], ["time"], alias="p")
    gap = _seconds(F.col("p")["time"], F.col("time"))
    return (steps.filter(F.col("p").isNotNull() & (gap > F.lit(float(threshold_seconds))))
                 .select("drone_id", F.col("p")["time"].alias("gap_start"), F.col("time").alias("gap_end"),
                         gap.alias("gap_seconds")))


# ---------------------------------------------------------------- held time

def _holds(state: DataFrame, max_hold_seconds: float) -> DataFrame:
    """Each report with ``hold_us``: time until the drone's next report,
    capped; the last report holds nothing."""
    cap = duration_micros(max_hold_seconds)
    steps = neighbor_rows(state, "drone_id", STATE_ORDER, ["time"], alias="n", direction="next")
    gap = F.unix_micros(F.col("n")["time"]) - F.unix_micros("time")
    return steps.withColumn("hold_us", F.coalesce(F.least(gap, F.lit(cap)), F.lit(0)).cast("long")).drop("n")


def time_in_status(state: DataFrame, max_hold_seconds: float = 600.0) -> DataFrame:
    """Seconds each drone spent in each reported status."""
    return (_holds(state, max_hold_seconds)
            .groupBy("drone_id", "status")
            .agg((F.sum("hold_us") / F.lit(float(MICROS_PER_SECOND))).alias("seconds")))


def battery_time_weighted(state: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                          max_hold_seconds: float = 600.0) -> DataFrame:
    """Time-weighted mean battery per drone over the reports in a closed range."""
    h = _holds(state.filter(in_range(F.col("time"), start, end)), max_hold_seconds)
    held = F.sum("hold_us")
    return (h.groupBy("drone_id")
             .agg((F.sum(F.col("battery_pct") * F.col("hold_us")) / held).alias("_w"),
                  (held / F.lit(float(MICROS_PER_SECOND))).alias("held_seconds"))
             .select("drone_id", F.when(F.col("held_seconds") > 0, F.col("_w")).alias("weighted_pct"),
                     "held_seconds"))


def connection_uptime(state: DataFrame, max_hold_seconds: float = 600.0) -> DataFrame:
    """Held and connected seconds per drone and UTC day, holds split at midnight."""
    h = _holds(state, max_hold_seconds).filter(F.col("hold_us") > 0)
    s = F.unix_micros("time")
    e = s + F.col("hold_us")
    d0 = F.floor(s / F.lit(MICROS_PER_DAY))
    d1 = F.floor((e - 1) / F.lit(MICROS_PER_DAY))
    days = h.select("drone_id", "connected", s.alias("_s"), e.alias("_e"),
                    F.explode(F.sequence(d0, d1)).alias("_d"))
    lo = F.greatest(F.col("_s"), F.col("_d") * F.lit(MICROS_PER_DAY))
    hi = F.least(F.col("_e"), (F.col("_d") + 1) * F.lit(MICROS_PER_DAY))
    # Whole microseconds are summed exactly, so the totals do not depend on
    # the order in which partial sums meet; seconds are taken once at the end.
    part = hi - lo
    secs = F.lit(float(MICROS_PER_SECOND))
    agg = (days.groupBy("drone_id", F.date_from_unix_date(F.col("_d").cast("int")).alias("day"))
               .agg((F.sum(part) / secs).alias("held_seconds"),
                    (F.sum(F.when(F.col("connected"), part).otherwise(F.lit(0))) / secs)
                    .alias("connected_seconds")))
    return agg.withColumn("uptime", F.col("connected_seconds") / F.col("held_seconds")).filter(
        F.col("held_seconds") > 0)


def charge_cycles(state: DataFrame, min_rise: float = 10.0) -> DataFrame:
    """Recharges per drone: consecutive non-zero readings rising by at least
    ``min_rise``, with the mean gain."""
    nz = state.filter(F.col("battery_pct") != 0)
    steps = neighbor_rows(nz, "drone_id", STATE_ORDER, ["battery_pct"], alias="p")
    rise = F.col("battery_pct") - F.col("p")["battery_pct"]
    is_charge = F.col("p").isNotNull() & (rise >= F.lit(float(min_rise)))
    per = (steps.groupBy("drone_id")
                .agg(F.count_if(is_charge).alias("recharges"),
                     F.avg(F.when(is_charge, rise)).alias("mean_charge_gain")))
    drones = state.select("drone_id").distinct()
    return (drones.join(per, "drone_id", "left")
                  .select("drone_id", F.coalesce("recharges", F.lit(0)).cast("long").alias("recharges"),
                          "mean_charge_gain"))


def battery_empty_forecast(state: DataFrame, low: float = 20.0, n: int = 30,
                           gap_seconds: float = 600.0) -> DataFrame:
    """Minutes until each drone's battery reaches ``low``, from a least-squares
    line over the last ``n`` reports of its current run (reports with no gap
    above ``gap_seconds``).  Zero readings are absent values and skipped; a
    drone with no other reading keeps a row of nulls."""
    from pyspark.sql import Window

    nz = state.filter(F.col("battery_pct") != 0)
    steps = neighbor_rows(nz, "drone_id", STATE_ORDER, ["time"], alias="p")
    brk = F.when(F.col("p").isNull() | ((F.unix_micros("time") - F.unix_micros(F.col("p")["time"]))
                                        > F.lit(duration_micros(gap_seconds))), F.col("time"))
    run_start = steps.groupBy("drone_id").agg(F.max(brk).alias("_run"))
    run = steps.join(run_start, "drone_id").filter(F.col("time") >= F.col("_run"))
    w = Window.partitionBy("drone_id").orderBy(*[F.col(c).desc() for c in STATE_ORDER])
    tail = run.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= int(n))
    last = F.max(F.struct(*[F.col(c) for c in STATE_ORDER]))
    t0 = F.min(F.unix_micros("time"))
    fit = tail.groupBy("drone_id").agg(last.alias("_last"), t0.alias("_t0"))
    pts = tail.join(fit.select("drone_id", "_t0"), "drone_id").select(
        "drone_id", ((F.unix_micros("time") - F.col("_t0")) / F.lit(60.0 * MICROS_PER_SECOND)).alias("x"),
        F.col("battery_pct").alias("y"))
    sums = pts.groupBy("drone_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.count_distinct("x").alias("nx"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    # A flat series has slope exactly 0; the one-pass sums would leave
    # rounding noise whose sign decides whether a forecast appears.
    fitted = F.when(F.col("y0") == F.col("y1"), F.lit(0.0)).otherwise(
        (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den)
    slope = F.when((F.col("nx") >= 2) & (den != 0), fitted)
    out = fit.join(sums, "drone_id").select(
        "drone_id", F.col("_last")["time"].alias("last_time"),
        F.col("_last")["battery_pct"].alias("last_pct"), slope.alias("slope"))
    lp = F.col("last_pct")
    mins = (F.when(lp <= F.lit(float(low)), F.lit(0.0))
             .when(F.col("slope") < 0, (lp - F.lit(float(low))) / (-F.col("slope"))))
    every = state.select("drone_id").distinct()
    return every.join(out.withColumn("minutes_to_low", mins), "drone_id", "left")


# ---------------------------------------------------------------- jobs

def run_dead_reckoning_residual(spark: SparkSession, folder: str) -> DataFrame:
    return dead_reckoning_residual(tables.read_gps(spark, folder))


def run_envelope_violations(spark: SparkSession, folder: str) -> DataFrame:
    return envelope_violations(tables.read_gps(spark, folder))


def run_battery_drain(spark: SparkSession, folder: str) -> DataFrame:
    return battery_drain(tables.read_state(spark, folder))


def run_battery_drain_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return battery_drain_by_mode(tables.read_state(spark, folder))


def run_state_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return state_alerts(tables.read_state(spark, folder))


def run_state_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return state_transitions(tables.read_state(spark, folder))


def run_gps_state_asof(spark: SparkSession, folder: str) -> DataFrame:
    return gps_state_asof(tables.read_gps(spark, folder), tables.read_state(spark, folder))


def run_events_with_position(spark: SparkSession, folder: str) -> DataFrame:
    return events_with_position(tables.read_events(spark, folder), tables.read_gps(spark, folder))


def run_flight_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return flight_sessions(tables.read_gps(spark, folder))


def run_fleet_utilization_daily(spark: SparkSession, folder: str) -> DataFrame:
    return fleet_utilization_daily(tables.read_gps(spark, folder))


def run_implied_speed_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return implied_speed_outliers(tables.read_gps(spark, folder))


def run_gps_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return gps_gap_report(tables.read_gps(spark, folder))


def run_time_in_status(spark: SparkSession, folder: str) -> DataFrame:
    return time_in_status(tables.read_state(spark, folder))


def run_battery_time_weighted(spark: SparkSession, folder: str) -> DataFrame:
    return battery_time_weighted(tables.read_state(spark, folder))


def run_connection_uptime(spark: SparkSession, folder: str) -> DataFrame:
    return connection_uptime(tables.read_state(spark, folder))


def run_charge_cycles(spark: SparkSession, folder: str) -> DataFrame:
    return charge_cycles(tables.read_state(spark, folder))


def run_battery_empty_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return battery_empty_forecast(tables.read_state(spark, folder))


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over views gps and drone_state stating what the queries
# above return with their default parameters.

_GPS_ASC = "time, latitude, longitude, altitude, heading, pitch, roll, speed, climb_rate, angular_rate"
_STATE_ASC = "time, status, battery_pct, voltage, connected, flight_mode"

DEAD_RECKONING_RESIDUAL_SQL = f"""
WITH s AS (
  SELECT drone_id, time, latitude, longitude,
    lag(time) OVER w AS pt, lag(latitude) OVER w AS plat0, lag(longitude) OVER w AS plon0,
    lag(altitude) OVER w AS palt, lag(heading) OVER w AS phd, lag(speed) OVER w AS psp,
    lag(climb_rate) OVER w AS pcr, lag(angular_rate) OVER w AS par
  FROM gps WINDOW w AS (PARTITION BY drone_id ORDER BY {_GPS_ASC})
), d AS (
  SELECT *, (epoch_us(time) - epoch_us(pt)) / 1e6 AS dt FROM s WHERE pt IS NOT NULL
), p AS (
  SELECT *, plat0 + psp * cos(radians(phd)) * dt / 111320.0 AS plat FROM d
), q AS (
  SELECT drone_id, time, latitude, longitude,
    greatest(-90.0, least(90.0, plat)) AS pred_latitude,
    (((plon0 + psp * sin(radians(phd)) * dt / (111320.0 * greatest(0.01, cos(radians(plat)))) + 180.0) % 360.0
      + 360.0) % 360.0) - 180.0 AS pred_longitude,
    greatest(0.0, palt + pcr * dt) AS pred_altitude,
    (((phd + par * dt) % 360.0) + 360.0) % 360.0 AS pred_heading
  FROM p
)
SELECT drone_id, time, pred_latitude, pred_longitude, pred_altitude, pred_heading,
  111320.0 * sqrt(pow(latitude - pred_latitude, 2) +
    pow(((((longitude - pred_longitude + 180.0) % 360.0) + 360.0) % 360.0 - 180.0)
        * greatest(0.01, cos(radians(pred_latitude))), 2)) AS error_m
FROM q
"""

BATTERY_EMPTY_FORECAST_SQL = f"""
WITH nz AS (
  SELECT *, lag(time) OVER w AS pt, row_number() OVER w AS rn
  FROM drone_state WHERE battery_pct <> 0
  WINDOW w AS (PARTITION BY drone_id ORDER BY {_STATE_ASC})
), runs AS (
  SELECT drone_id, max(CASE WHEN pt IS NULL OR epoch_us(time) - epoch_us(pt) > 600000000 THEN time END) AS run_start
  FROM nz GROUP BY drone_id
), tail AS (
  SELECT * FROM (
    SELECT nz.*, row_number() OVER (PARTITION BY nz.drone_id ORDER BY rn DESC) AS k
    FROM nz JOIN runs ON nz.drone_id IS NOT DISTINCT FROM runs.drone_id WHERE nz.time >= runs.run_start)
  WHERE k <= 30
), fit AS (
  SELECT drone_id, arg_max(time, rn) AS last_time, arg_max(battery_pct, rn) AS last_pct,
    CASE WHEN count(DISTINCT time) >= 2 THEN
      regr_slope(battery_pct, (epoch_us(time) - epoch_us(t0)) / 60000000.0) END AS slope
  FROM (SELECT *, min(time) OVER (PARTITION BY drone_id) AS t0 FROM tail) GROUP BY drone_id
)
SELECT drone_id, last_time, last_pct, slope,
  CASE WHEN last_pct <= 20 THEN 0.0 WHEN slope < 0 THEN (last_pct - 20) / (-slope) END AS minutes_to_low
FROM (SELECT DISTINCT drone_id FROM drone_state) LEFT JOIN fit USING (drone_id)
"""

ENVELOPE_VIOLATIONS_SQL = """
SELECT drone_id, time, field, value FROM (
  SELECT drone_id, time, 'latitude' AS field, latitude AS value FROM gps WHERE latitude < -90 OR latitude > 90
  UNION ALL SELECT drone_id, time, 'longitude', longitude FROM gps WHERE longitude < -180 OR longitude >= 180
  UNION ALL SELECT drone_id, time, 'altitude', altitude FROM gps WHERE altitude < 0
  UNION ALL SELECT drone_id, time, 'heading', heading FROM gps WHERE heading < 0 OR heading >= 360
  UNION ALL SELECT drone_id, time, 'pitch', pitch FROM gps WHERE pitch < -15 OR pitch > 15
  UNION ALL SELECT drone_id, time, 'roll', roll FROM gps WHERE roll < -15 OR roll > 15
  UNION ALL SELECT drone_id, time, 'speed', speed FROM gps WHERE speed < 0 OR speed > 25
  UNION ALL SELECT drone_id, time, 'climb_rate', climb_rate FROM gps WHERE climb_rate < -3 OR climb_rate > 3
  UNION ALL SELECT drone_id, time, 'angular_rate', angular_rate FROM gps WHERE angular_rate < -5 OR angular_rate > 5
)
"""

BATTERY_DRAIN_SQL = f"""
SELECT drone_id, time,
  CASE WHEN epoch_us(time) - epoch_us(pt) > 0
       THEN (pb - battery_pct) / ((epoch_us(time) - epoch_us(pt)) / 6e7) END AS drain_pct_per_min,
  voltage - 15.0 * battery_pct / 100.0 AS voltage_residual
FROM (SELECT *, lag(time) OVER w AS pt, lag(battery_pct) OVER w AS pb
      FROM drone_state WINDOW w AS (PARTITION BY drone_id ORDER BY {_STATE_ASC}))
"""

STATE_ALERTS_SQL = """
SELECT drone_id, time, event_type,
  CASE WHEN event_type = 'connection_lost' THEN '{}'
       ELSE '{"battery_pct":' || CAST(battery_pct AS VARCHAR) || '}' END AS payload
FROM (SELECT drone_id, time, battery_pct,
        CASE WHEN battery_pct < 5 THEN 'critical_battery' WHEN battery_pct < 20 THEN 'low_battery'
             WHEN NOT connected THEN 'connection_lost' END AS event_type
      FROM drone_state)
WHERE event_type IS NOT NULL
"""

STATE_TRANSITIONS_SQL = f"""
WITH s AS (
  SELECT drone_id, time, status, connected, flight_mode,
    lag(status) OVER w AS ps, lag(connected) OVER w AS pc, lag(flight_mode) OVER w AS pf,
    row_number() OVER w AS rn
  FROM drone_state WINDOW w AS (PARTITION BY drone_id ORDER BY {_STATE_ASC})
)
SELECT drone_id, time, 'status' AS field, ps AS old_value, status AS new_value FROM s WHERE rn > 1 AND ps <> status
UNION ALL SELECT drone_id, time, 'connected', CAST(pc AS VARCHAR), CAST(connected AS VARCHAR) FROM s
  WHERE rn > 1 AND pc <> connected
UNION ALL SELECT drone_id, time, 'flight_mode', pf, flight_mode FROM s WHERE rn > 1 AND pf <> flight_mode
"""

GPS_STATE_ASOF_SQL = f"""
WITH u AS (
  SELECT drone_id, time, 0 AS side, status, battery_pct, voltage, connected, flight_mode,
         NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude, NULL::DOUBLE AS altitude, NULL::DOUBLE AS heading,
         NULL::DOUBLE AS pitch, NULL::DOUBLE AS roll, NULL::DOUBLE AS speed, NULL::DOUBLE AS climb_rate,
         NULL::DOUBLE AS angular_rate, time AS st
  FROM drone_state
  UNION ALL
  SELECT drone_id, time, 1, NULL, NULL, NULL, NULL, NULL, latitude, longitude, altitude, heading, pitch, roll,
         speed, climb_rate, angular_rate, NULL FROM gps
), c AS (
  SELECT *,
    last_value(st IGNORE NULLS) OVER w AS s_time,
    last_value(CASE WHEN side = 0 THEN struct_pack(status, battery_pct, voltage, connected, flight_mode) END
               IGNORE NULLS) OVER w AS s
  FROM u WINDOW w AS (PARTITION BY drone_id ORDER BY time, side, status, battery_pct, voltage, connected,
                      flight_mode ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT drone_id, time AS gps_time, latitude, longitude, altitude, heading, pitch, roll, speed, climb_rate,
       angular_rate, s_time AS state_time, s.status, s.battery_pct, s.voltage, s.connected, s.flight_mode
FROM c WHERE side = 1
"""

FLIGHT_SESSIONS_SQL = """
WITH s AS (
  SELECT drone_id, time, lag(time) OVER (PARTITION BY drone_id ORDER BY time) AS pt FROM gps
), f AS (
  SELECT drone_id, time,
    sum(CASE WHEN pt IS NULL OR epoch_us(time) - epoch_us(pt) > 300000000 THEN 1 ELSE 0 END)
      OVER (PARTITION BY drone_id ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
  FROM s
)
SELECT drone_id, min(time) AS flight_start, max(time) AS flight_end, count(*) AS fixes
FROM f GROUP BY drone_id, k
"""

FLEET_UTILIZATION_DAILY_SQL = f"""
WITH fl AS ({FLIGHT_SESSIONS_SQL})
SELECT CAST(flight_start AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT drone_id) AS drones,
       count(*) AS flights, sum((epoch_us(flight_end) - epoch_us(flight_start)) / 3.6e9) AS flight_hours
FROM fl GROUP BY 1
"""

IMPLIED_SPEED_OUTLIERS_SQL = f"""
WITH s AS (
  SELECT drone_id, time, latitude, longitude,
    lag(time) OVER w AS pt, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
  FROM gps WINDOW w AS (PARTITION BY drone_id ORDER BY {_GPS_ASC})
), d AS (
  SELECT drone_id, pt AS prev_time, time,
    2 * 6371008.8 * asin(sqrt(least(1.0, greatest(0.0,
      pow(sin(radians(latitude - plat) / 2), 2)
      + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2))))) AS distance_m,
    (epoch_us(time) - epoch_us(pt)) / 1e6 AS dt
  FROM s WHERE pt IS NOT NULL
)
SELECT drone_id, prev_time, time, distance_m, CASE WHEN dt > 0 THEN distance_m / dt END AS implied_speed
FROM d WHERE (dt > 0 AND distance_m / dt > 25) OR (dt = 0 AND distance_m > 0)
"""

GPS_GAP_REPORT_SQL = """
SELECT drone_id, pt AS gap_start, time AS gap_end, (epoch_us(time) - epoch_us(pt)) / 1e6 AS gap_seconds
FROM (SELECT drone_id, time, lag(time) OVER (PARTITION BY drone_id ORDER BY time) AS pt
      FROM (SELECT DISTINCT drone_id, time FROM gps))
WHERE pt IS NOT NULL AND epoch_us(time) - epoch_us(pt) > 30000000
"""

TIME_IN_STATUS_SQL = f"""
SELECT drone_id, status,
  sum(coalesce(least(epoch_us(nt) - epoch_us(time), 600000000), 0)) / 1e6 AS seconds
FROM (SELECT *, lead(time) OVER (PARTITION BY drone_id ORDER BY {_STATE_ASC}) AS nt FROM drone_state)
GROUP BY drone_id, status
"""

BATTERY_TIME_WEIGHTED_SQL = f"""
WITH h AS (
  SELECT drone_id, battery_pct,
    coalesce(least(epoch_us(lead(time) OVER (PARTITION BY drone_id ORDER BY {_STATE_ASC})) - epoch_us(time),
                   600000000), 0) AS hold
  FROM drone_state
  WHERE time BETWEEN TIMESTAMPTZ '2026-04-13 00:00:00+00' AND TIMESTAMPTZ '2026-04-20 00:00:00+00'
)
SELECT drone_id, CASE WHEN sum(hold) > 0 THEN sum(battery_pct * hold) / sum(hold) END AS weighted_pct,
       sum(hold) / 1e6 AS held_seconds
FROM h GROUP BY drone_id
"""

CHARGE_CYCLES_SQL = f"""
WITH s AS (
  SELECT drone_id, battery_pct - lag(battery_pct) OVER (PARTITION BY drone_id ORDER BY {_STATE_ASC}) AS rise
  FROM drone_state WHERE battery_pct <> 0
), r AS (
  SELECT drone_id, count(*) FILTER (WHERE rise >= 10) AS recharges, avg(rise) FILTER (WHERE rise >= 10) AS g
  FROM s GROUP BY drone_id
)
SELECT d.drone_id, coalesce(r.recharges, 0) AS recharges, r.g AS mean_charge_gain
FROM (SELECT DISTINCT drone_id FROM drone_state) d LEFT JOIN r ON d.drone_id = r.drone_id
"""

BATTERY_DRAIN_BY_MODE_SQL = f"""
WITH s AS (
  SELECT flight_mode, status, battery_pct, lag(battery_pct) OVER w AS pb,
         (epoch_us(time) - epoch_us(lag(time) OVER w)) / 1e6 AS dt
  FROM drone_state WINDOW w AS (PARTITION BY drone_id ORDER BY {_STATE_ASC})
)
SELECT flight_mode, status, count(*) AS pairs, avg((pb - battery_pct) / (dt / 60.0)) AS mean_drain
FROM s WHERE pb IS NOT NULL AND dt > 0 AND dt <= 600 AND battery_pct <> 0 AND pb <> 0
GROUP BY flight_mode, status
"""

CONNECTION_UPTIME_SQL = f"""
WITH h AS (
  SELECT drone_id, connected, epoch_us(time) AS s,
    coalesce(least(epoch_us(lead(time) OVER (PARTITION BY drone_id ORDER BY {_STATE_ASC})) - epoch_us(time),
                   600000000), 0) AS hold
  FROM drone_state
), d AS (
  SELECT drone_id, connected, s, s + hold AS e,
    unnest(generate_series(CAST(floor(s / 86400000000) AS BIGINT),
                           CAST(floor((s + hold - 1) / 86400000000) AS BIGINT))) AS dn
  FROM h WHERE hold > 0
), p AS (
  SELECT drone_id, connected, dn,
    (least(e, (dn + 1) * 86400000000) - greatest(s, dn * 86400000000)) / 1e6 AS part FROM d
)
SELECT drone_id, DATE '1970-01-01' + CAST(dn AS INTEGER) AS day, sum(part) AS held_seconds,
  sum(CASE WHEN connected THEN part ELSE 0 END) AS connected_seconds,
  sum(CASE WHEN connected THEN part ELSE 0 END) / sum(part) AS uptime
FROM p GROUP BY drone_id, dn HAVING sum(part) > 0
"""


def fleet_battery_outlook(gps: DataFrame, state: DataFrame, low: float = 20.0) -> DataFrame:
    """Dashboard battery outlook: each drone's newest GPS position beside its
    latest battery reading and the forecast minutes until it reaches ``low``
    (from :func:`battery_empty_forecast`).  Drones with a forecast but no fix
    keep null positions.  Both sides are one row per drone before the join."""
    from aerolith.operators.latest import newest_per_key

    pos = newest_per_key(gps, "drone_id", GPS_ORDER).select(
        "drone_id", F.col("time").alias("fix_time"), "latitude", "longitude", "altitude")
    fc = battery_empty_forecast(state, low)
    return fc.join(pos, "drone_id", "left").select(
        "drone_id", "last_time", "last_pct", "slope", "minutes_to_low", "fix_time", "latitude", "longitude",
        "altitude")


def run_fleet_battery_outlook(spark: SparkSession, folder: str) -> DataFrame:
    return fleet_battery_outlook(tables.read_gps(spark, folder), tables.read_state(spark, folder))
