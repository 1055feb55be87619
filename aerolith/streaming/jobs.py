"""Streaming jobs over telemetry streams."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerolith.functions.timefn import (
    BUCKET_ORIGIN_MICROS, MICROS_PER_SECOND, duration_micros, parse_width, ts_lit, utc_day, utc_hour_start,
)
from aerolith.plans import ingest
from aerolith.plans.fleet import SNAPSHOT_COLUMNS
from aerolith.plans.flight import state_alerts
from aerolith.schemas import EVENT_COLUMNS, GPS, GPS_COLUMNS, STATE_COLUMNS
from aerolith.sources import tables, versioned

FULL_START = "2026-04-06T00:00:00Z"
FULL_END = "2026-05-04T00:00:00Z"


# ---------------------------------------------------------------- versioned upserts

def read_latest(spark: SparkSession, path: str, schema) -> DataFrame | None:
    return versioned.read_current(spark, path, schema)


def fold_batch(rows: DataFrame, epoch_id: int, path: str, keys: Sequence[str],
               merge: Callable[[DataFrame, DataFrame], DataFrame], written: set[int] | None = None) -> None:
    """Write version ``epoch_id + 1`` of the table at ``path``: the last one merged with a micro-batch's ``rows``.

    Only the key buckets that the rows fall in are read and written.  A replayed
    epoch reads the same previous version and rewrites the same files, so
    replays are idempotent.  ``written`` remembers the versions of this run,
    whose replaced files are removed.
    """
    spark = rows.sparkSession
    if not epoch_id:
        versioned.write_version(rows, path, 1, keys)
    else:
        with tables.scratch_folder(spark, os.path.join(path, "_updates")) as stage:
            versioned.by_bucket(rows, keys).write.partitionBy(versioned.BUCKET).parquet(stage)
            buckets = [name for name in tables.names_in(spark, stage) if name.startswith(versioned.BUCKET)]
            fresh = spark.read.schema(rows.schema).parquet(*[os.path.join(stage, b) for b in buckets]) if buckets else rows.limit(0)
            stored = versioned.read_version(spark, path, epoch_id, rows.schema, buckets)
            versioned.write_version(merge(stored, fresh), path, epoch_id + 1, keys)
    if written is not None:
        written.add(epoch_id + 1)
        versioned.remove_replaced(spark, path, written)


def upsert_batch(batch: DataFrame, epoch_id: int, path: str, keys: Sequence[str], written: set[int] | None = None) -> None:
    """Apply a micro-batch of changed rows to the versioned table at ``path``: they replace those of the same key."""

    def replace(stored: DataFrame, changed: DataFrame) -> DataFrame:
        new = changed.select(*[F.col(k).alias(f"new_{k}") for k in keys])
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in keys])
        return stored.join(new, same, "left_anti").unionByName(changed)

    fold_batch(batch, epoch_id, path, keys, replace, written)


# ---------------------------------------------------------------- ingest

def stream_ingest(wire: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Continuously decode a message stream into day-partitioned gps, state
    and events tables, a reject sink and a per-message ledger.

    One query reads and decodes each micro-batch once for all sinks.  Outputs
    are keyed by the micro-batch, so a restart from the checkpoint neither
    loses nor repeats rows.  There is no watermark: late messages are stored.
    """
    return (wire.writeStream
            .foreachBatch(lambda df, epoch: ingest.store_messages(df, root, f"stream-{epoch:010d}"))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


# ---------------------------------------------------------------- live views

def _tagged_latest(df: DataFrame, columns: Sequence[str], alias: str, side: str) -> DataFrame:
    return df.select("drone_id", F.lit(side).alias("_side"),
                     F.struct(*[F.col(c) for c in columns]).alias(alias))


def fleet_snapshot_updates(gps: DataFrame, state: DataFrame) -> DataFrame:
    """Streaming aggregate: per drone, the greatest GPS row and the greatest
    state row seen so far (time first, then the other columns), so a late,
    older row never wins.  Runs in update mode with one state row per drone."""
    g = gps.select("drone_id", F.struct(*[F.col(c) for c in GPS_COLUMNS[1:]]).alias("g"))
    s = state.select("drone_id", F.struct(*[F.col(c) for c in STATE_COLUMNS[1:]]).alias("s"))
    both = g.unionByName(s, allowMissingColumns=True)
    return both.groupBy("drone_id").agg(F.max("g").alias("g"), F.max("s").alias("s"))


def snapshot_view(table: DataFrame) -> DataFrame:
    """Fleet snapshot columns from the per-drone latest table: drones seen in
    both streams."""
    t = table.filter(F.col("g").isNotNull() & F.col("s").isNotNull())
    return t.select("drone_id", F.col("g")["time"].alias("gps_time"),
                    *[F.col("g")[c].alias(c) for c in GPS_COLUMNS[2:]],
                    F.col("s")["time"].alias("state_time"),
                    *[F.col("s")[c].alias(c) for c in STATE_COLUMNS[2:]]).select(*SNAPSHOT_COLUMNS)


def run_upsert_stream(updates: DataFrame, path: str, checkpoint: str, keys: Sequence[str],
                      trigger: dict | None = None) -> StreamingQuery:
    """Apply an update-mode aggregate to a versioned table after every
    micro-batch."""
    written: set[int] = set()
    return (updates.writeStream.outputMode("update")
            .foreachBatch(lambda df, epoch: upsert_batch(df, epoch, path, keys, written))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def latest_state_updates(state: DataFrame) -> DataFrame:
    """Streaming aggregate: each drone's greatest state row so far."""
    return (state.groupBy("drone_id")
                 .agg(F.max(F.struct(*[F.col(c) for c in STATE_COLUMNS[1:]])).alias("s"))
                 .select("drone_id", *[F.col("s")[c].alias(c) for c in STATE_COLUMNS[1:]]))


def battery_stats_updates(state: DataFrame) -> DataFrame:
    """Streaming aggregate: running report count, min, mean and max battery
    per drone over all reports."""
    return state.groupBy("drone_id").agg(
        F.count(F.lit(1)).alias("reports"), F.min("battery_pct").alias("min_pct"),
        F.avg("battery_pct").alias("avg_pct"), F.max("battery_pct").alias("max_pct"))


def event_counts_updates(events: DataFrame) -> DataFrame:
    """Streaming aggregate: events per UTC hour and exact type, no lateness
    cutoff."""
    return (events.groupBy(utc_hour_start(F.col("time")).alias("hour"), "event_type")
                  .agg(F.count(F.lit(1)).alias("count")))


def _windowed(gps: DataFrame, ticks: DataFrame | None, width, lateness, start, end) -> DataFrame:
    """GPS rows in ``[start, end)`` with an event-time watermark of
    ``lateness``; tick rows (time only) advance the watermark and are then
    dropped, which closes the last buckets when the input ends."""
    rows = gps.filter((F.col("time") >= ts_lit(start)) & (F.col("time") < ts_lit(end))).select(
        "drone_id", "time", F.lit(False).alias("_tick"))
    if ticks is not None:
        rows = rows.unionByName(ticks.select(F.lit(None).cast("string").alias("drone_id"), "time",
                                             F.lit(True).alias("_tick")))
    lat_s = duration_micros(lateness) // MICROS_PER_SECOND
    # The predicate names the event-time column, so the optimizer keeps it
    # above the watermark node and tick rows still move the watermark.
    keep = F.when(F.col("time").isNotNull(), ~F.col("_tick"))
    return rows.withWatermark("time", f"{lat_s} seconds").filter(keep)


def _bucket_window(width_us: int):
    w_s = width_us // MICROS_PER_SECOND
    offset_s = (BUCKET_ORIGIN_MICROS // MICROS_PER_SECOND) % w_s
    return F.window("time", f"{w_s} seconds", f"{w_s} seconds", f"{offset_s} seconds")


def activity_by_bucket_stream(gps: DataFrame, ticks: DataFrame | None = None, width="7m", lateness="10m",
                              start=FULL_START, end=FULL_END) -> DataFrame:
    """Live GPS rows per bucket (origin 2000-01-03 UTC); in append mode each
    bucket is emitted once, after its end plus the lateness has passed."""
    w = parse_width(width)
    rows = _windowed(gps, ticks, width, lateness, start, end)
    return (rows.groupBy(_bucket_window(w).alias("window")).agg(F.count(F.lit(1)).alias("count"))
                .select(F.col("window")["start"].alias("bucket"), "count"))


def active_drones_stream(gps: DataFrame, ticks: DataFrame | None = None, width="7m", lateness="10m",
                         start=FULL_START, end=FULL_END) -> DataFrame:
    """Live exact distinct drones per bucket: one state row per (bucket,
    drone), then a count per bucket, both closed by the watermark."""
    w = parse_width(width)
    rows = _windowed(gps, ticks, width, lateness, start, end)
    per_drone = rows.groupBy(_bucket_window(w).alias("window"), "drone_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_drone.groupBy("window").agg(F.count(F.lit(1)).alias("drone_count"))
                     .select(F.col("window")["start"].alias("bucket"), "drone_count"))


def run_append_stream(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a checkpointed Parquet sink."""
    return (df.writeStream.format("parquet").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def state_alerts_stream(state: DataFrame, low: float = 20.0, critical: float = 5.0) -> DataFrame:
    """Alerts raised from streamed state reports: the batch rule, applied per
    report, so micro-batch boundaries cannot change the result."""
    return state_alerts(state, low, critical)


# ---------------------------------------------------------------- flights

def merge_sessions(sessions: DataFrame, gap_us: int) -> DataFrame:
    """Merge per-drone flight intervals that overlap or lie within the gap;
    the result equals sessionising the union of their fixes."""
    from pyspark.sql import Window

    w = Window.partitionBy("drone_id").orderBy("flight_start", "flight_end").rowsBetween(
        Window.unboundedPreceding, -1)
    prior_end = F.max(F.unix_micros("flight_end")).over(w)
    starts = sessions.withColumn(
        "_new", F.when(prior_end.isNull() | (F.unix_micros("flight_start") - prior_end > F.lit(gap_us)), 1)
        .otherwise(0))
    grp = starts.withColumn("_g", F.sum("_new").over(
        Window.partitionBy("drone_id").orderBy("flight_start", "flight_end").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)))
    return grp.groupBy("drone_id", "_g").agg(
        F.min("flight_start").alias("flight_start"), F.max("flight_end").alias("flight_end"),
        F.sum("fixes").alias("fixes")).drop("_g")


def sessions_batch(batch: DataFrame, epoch_id: int, path: str, gap_us: int, written: set[int] | None = None) -> None:
    """Fold one micro-batch of fixes into the versioned flights table."""
    from aerolith.plans.flight import flight_sessions

    def join_flights(stored: DataFrame, fresh: DataFrame) -> DataFrame:
        return merge_sessions(stored.unionByName(fresh), gap_us).select(*fresh.columns)

    flights = flight_sessions(batch, gap_us / MICROS_PER_SECOND).select("drone_id", "flight_start", "flight_end", "fixes")
    fold_batch(flights, epoch_id, path, ["drone_id"], join_flights, written)


def run_flight_sessions_stream(gps: DataFrame, path: str, checkpoint: str, gap_seconds: float = 300.0,
                               trigger: dict | None = None) -> StreamingQuery:
    """Continuously split streamed fixes into flights; late fixes may join or
    merge flights, and nothing is dropped as late."""
    gap_us = duration_micros(gap_seconds)
    written: set[int] = set()
    return (gps.select("drone_id", "time").writeStream
            .foreachBatch(lambda df, epoch: sessions_batch(df, epoch, path, gap_us, written))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def dedup_stream(df: DataFrame, lateness="10m", time_col: str = "time") -> DataFrame:
    """Drop exact copies of streamed rows arriving within the lateness of the
    first copy (state is kept per distinct row until the watermark passes)."""
    lat_s = duration_micros(lateness) // MICROS_PER_SECOND
    return df.withWatermark(time_col, f"{lat_s} seconds").dropDuplicatesWithinWatermark()


def store_new_rows(batch: DataFrame, epoch_id: int, path: str) -> None:
    """Append the rows of a micro-batch that the day-partitioned table at ``path`` doesn't hold yet.

    The table itself remembers what was seen, so copies are found however late
    they come.  Only the batch's days are read, and a replayed batch replaces
    its own rows.
    """
    spark, columns = batch.sparkSession, batch.columns
    fresh, batch_id = batch.distinct(), f"{epoch_id:010d}"
    if tables.path_exists(spark, path):
        days = [r.day for r in batch.select(utc_day(F.col("time")).alias("day")).distinct().collect()]
        schema = T.StructType([*batch.schema.fields, T.StructField("day", T.DateType()), T.StructField("batch", T.StringType())])
        stored = spark.read.schema(schema).parquet(path).filter(F.col("day").isin(days) & (F.col("batch") < batch_id))
        stored = stored.select(*[F.col(c).alias(f"stored_{c}") for c in columns])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in columns])
        fresh = fresh.join(stored, same, "left_anti")
    tables.append_by_day(fresh, path, batch_id)


def run_dedup_stream(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Continuously append the first copy of every streamed row to the table at ``path``."""
    return (rows.writeStream.foreachBatch(lambda df, epoch: store_new_rows(df, epoch, path))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


# ---------------------------------------------------------------- jobs

def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    from aerolith.session import job_dir

    base = job_dir(spark, name)
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def run_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic messages through the decoders into the stored tables;
    returns the per-message ledger."""
    from aerolith.streaming.sources import table_stream

    root, ck = _paths(spark, "stream_ingest")
    _await(stream_ingest(table_stream(spark, folder, "wire_messages"), root, ck))
    return ingest.read_ledger(spark, root).drop("batch")


def run_stream_dedup_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored fixes into a table without the identical copies that retried posts leave."""
    from aerolith.streaming.sources import table_stream

    path, ck = _paths(spark, "stream_dedup_retries")
    _await(run_dedup_stream(table_stream(spark, folder, "gps"), path, ck))
    return tables.read_parquet_or_empty(spark, path, GPS)


def run_stream_fleet_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    from aerolith.streaming.sources import table_stream

    path, ck = _paths(spark, "stream_fleet_snapshot")
    upd = fleet_snapshot_updates(table_stream(spark, folder, "gps"), table_stream(spark, folder, "drone_state"))
    _await(run_upsert_stream(upd, path, ck, ["drone_id"]))
    return snapshot_view(read_latest(spark, path, upd.schema))


def run_stream_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    from aerolith.streaming.sources import table_stream

    path, ck = _paths(spark, "stream_latest_state")
    upd = latest_state_updates(table_stream(spark, folder, "drone_state"))
    _await(run_upsert_stream(upd, path, ck, ["drone_id"]))
    return read_latest(spark, path, upd.schema)


def run_stream_battery_stats(spark: SparkSession, folder: str) -> DataFrame:
    from aerolith.streaming.sources import table_stream

    path, ck = _paths(spark, "stream_battery_stats")
    upd = battery_stats_updates(table_stream(spark, folder, "drone_state"))
    _await(run_upsert_stream(upd, path, ck, ["drone_id"]))
    return read_latest(spark, path, upd.schema)


def run_stream_event_counts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    from aerolith.streaming.sources import table_stream

    path, ck = _paths(spark, "stream_event_counts_by_type")
    upd = event_counts_updates(table_stream(spark, folder, "drone_events"))
    _await(run_upsert_stream(upd, path, ck, ["hour", "event_type"]))
    return read_latest(spark, path, upd.schema)


def run_stream_state_alerts(spark: SparkSession, folder: str) -> DataFrame:
    from aerolith.streaming.sources import table_stream

    path, ck = _paths(spark, "stream_state_alerts")
    _await(run_append_stream(state_alerts_stream(table_stream(spark, folder, "drone_state")), path, ck))
    return spark.read.parquet(path).select(*EVENT_COLUMNS)


def run_stream_flight_sessions(spark: SparkSession, folder: str) -> DataFrame:
    from aerolith.streaming.sources import table_stream

    path, ck = _paths(spark, "stream_flight_sessions")
    _await(run_flight_sessions_stream(table_stream(spark, folder, "gps"), path, ck))
    return read_latest(spark, path, "drone_id string, flight_start timestamp, flight_end timestamp, fixes bigint")


# ---------------------------------------------------------------- DuckDB statements
# Final results of the running views above, stated over the whole stored
# table (views drone_state and drone_events): the stream must end equal to them.

STREAM_DEDUP_RETRIES_SQL = "SELECT DISTINCT * FROM gps"

STREAM_BATTERY_STATS_SQL = """
SELECT drone_id, count(*) AS reports, min(battery_pct) AS min_pct, avg(battery_pct) AS avg_pct,
  max(battery_pct) AS max_pct
FROM drone_state GROUP BY drone_id
"""

STREAM_EVENT_COUNTS_BY_TYPE_SQL = """
SELECT date_trunc('hour', time) AS hour, event_type, count(*) AS count
FROM drone_events GROUP BY 1, 2
"""
