"""Storage layout: rewrite a table by UTC day, clustered by drone and time,
and read time ranges back with day pruning."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aerolith.schemas import EVENTS, GPS, STATE
from aerolith.session import job_dir
from aerolith.sources import tables

DEFAULT_START = "2026-04-13T00:00:00Z"
DEFAULT_END = "2026-04-20T00:00:00Z"


def time_clustered_layout(gps: DataFrame, path: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Rewrite ``gps`` under ``path`` by day, sorted by drone then time, and
    return the rows with ``start <= time <= end`` read back with the day
    partitions outside the range pruned."""
    tables.write_time_clustered(gps, path)
    return tables.read_time_range(gps.sparkSession, path, GPS, start, end)


def run_time_clustered_layout(spark: SparkSession, folder: str) -> DataFrame:
    path = os.path.join(job_dir(spark, "time_clustered_layout"), "gps")
    return time_clustered_layout(tables.read_gps(spark, folder), path)


TIME_CLUSTERED_LAYOUT_SQL = """
SELECT *, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day FROM gps
WHERE time BETWEEN TIMESTAMPTZ '2026-04-13 00:00:00+00' AND TIMESTAMPTZ '2026-04-20 00:00:00+00'
"""


def append_table(df: DataFrame, path: str, schema, batch_id: str | None = None) -> DataFrame:
    """Append rows to a day-partitioned table (duplicates kept) and return the
    whole table read back with its data columns."""
    tables.append_by_day(df, path, batch_id)
    return tables.read_by_day(df.sparkSession, path, schema).select(*schema.fieldNames())


def run_gps_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the GPS rows to a new day-partitioned table and read it back."""
    path = os.path.join(job_dir(spark, "gps_append"), "gps")
    return append_table(tables.read_gps(spark, folder), path, GPS)


def run_state_append(spark: SparkSession, folder: str) -> DataFrame:
    path = os.path.join(job_dir(spark, "state_append"), "state")
    return append_table(tables.read_state(spark, folder), path, STATE)


def run_events_append(spark: SparkSession, folder: str) -> DataFrame:
    path = os.path.join(job_dir(spark, "events_append"), "events")
    return append_table(tables.read_events(spark, folder), path, EVENTS)
