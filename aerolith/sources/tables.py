"""Readers and writers for the stored telemetry tables."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.functions.timefn import parse_instant, ts_lit, utc_day
from aerolith.schemas import TABLES


# Folder of each table in a store written by ingest, partitioned by UTC day.
DAY_FOLDERS = {"gps": "gps", "drone_state": "state", "drone_events": "events"}


def read_table(spark: SparkSession, folder: str, name: str, start=None, end=None) -> DataFrame:
    """One stored table with its declared schema.

    ``folder`` holds ``<name>.parquet``, or is a store that ingest wrote, with
    one folder of day partitions for each table.  With ``start`` or ``end`` a
    store lists and reads only the days between them; rows are not filtered.
    The schema is never inferred; filters and projections on the result are
    pushed into the Parquet scan.
    """
    from aerolith.functions.jsonfn import prepare

    prepare(spark)
    flat, stored = (os.path.join(folder, x) for x in (f"{name}.parquet", DAY_FOLDERS.get(name, name)))
    if name not in DAY_FOLDERS or not path_exists(spark, stored) or path_exists(spark, flat):
        return spark.read.schema(TABLES[name]).parquet(flat)
    df = read_by_day(spark, stored, TABLES[name])
    if start is not None:
        df = df.filter(F.col("day") >= F.lit(day_literal(start)))
    if end is not None:
        df = df.filter(F.col("day") <= F.lit(day_literal(end)))
    return df.select(*TABLES[name].fieldNames())


def read_newest(spark: SparkSession, folder: str, name: str, n: int = 1, **keys) -> DataFrame:
    """The newest days of a stored table that together hold its newest ``n`` rows with the values ``keys``.

    A store's days are tried from the newest on, four times as many each time, until
    they have ``n`` such rows or none are left; any row left out is older than those.
    A table without day partitions is returned whole.
    """
    days = [d.removeprefix("day=") for d in names_in(spark, os.path.join(folder, DAY_FOLDERS[name])) if d.startswith("day=")]
    if path_exists(spark, os.path.join(folder, f"{name}.parquet")):
        days = []
    tried = 1
    while tried < len(days):
        rows = read_table(spark, folder, name, start=f"{sorted(days)[-tried]}T00:00:00Z")
        wanted = rows
        for column, value in keys.items():
            wanted = wanted.filter(F.col(column) == F.lit(value))
        if wanted.limit(n).count() == n:
            return rows
        tried *= 4
    return read_table(spark, folder, name)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has
    cores (a few small files) before CPU-heavy row-local work such as
    decoding.  Scans of many files already have enough splits and pass
    through unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_gps(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return read_table(spark, folder, "gps", start, end)


def read_state(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return read_table(spark, folder, "drone_state", start, end)


def read_events(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return read_table(spark, folder, "drone_events", start, end)


def read_wire(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wire_messages")


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_requests")


def append_by_day(df: DataFrame, path: str, batch_id: str | None = None,
                  time_col: str = "time") -> None:
    """Append rows to a table partitioned by the UTC day of ``time_col``.

    With ``batch_id`` the rows also go under ``batch=<id>`` inside each day and
    the write replaces only that batch's partitions, so writing the same batch
    again adds no rows.  Timestamps are stored as INT64 microseconds, which
    Parquet row-group statistics can filter on.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    # Rebalance on the day before writing: without it every task writes one
    # small file per day it touches (tasks x days files).  Adaptive execution
    # splits a day larger than the advisory partition size over several tasks
    # and merges small days, so a hot day never lands on one task.
    out = df.withColumn("day", utc_day(F.col(time_col))).hint("rebalance", F.col("day"))
    if batch_id is None:
        out.write.mode("append").partitionBy("day").parquet(path)
        return
    # Dynamic overwrite as a write option (not a session setting), so
    # concurrent writers never fall back to replacing the whole table.
    (out.withColumn("batch", F.lit(str(batch_id)))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "batch").parquet(path))


def read_by_day(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a day-partitioned table back with its data schema plus ``day``."""
    full = T.StructType(list(schema.fields) + [T.StructField("day", T.DateType())])
    return spark.read.schema(full).option("basePath", path).parquet(path)


TARGET_SLICE_BYTES = 256 * 1024 * 1024


def layout_partitions(df: DataFrame, target_bytes: int = TARGET_SLICE_BYTES) -> int:
    """Number of sorted slices for a rewrite: enough that each holds about
    ``target_bytes`` of input by the optimizer's size estimate, and never
    fewer than the session's shuffle partitions."""
    base = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return base
    return max(base, -(-size // int(target_bytes)))


def write_time_clustered(df: DataFrame, path: str, key: str = "drone_id",
                         time_col: str = "time", partitions: int | None = None) -> None:
    """Rewrite a table by UTC day, each day's files sorted by key then time.

    ``repartitionByRange`` on ``(day, key, time)`` cuts the sorted order into
    balanced slices from a sample, so a busy day or a hot key spreads over
    several tasks instead of one; each task then sorts its slice and writes
    it into the day folders it covers.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    n = partitions or layout_partitions(df)
    out = (
        df.withColumn("day", utc_day(F.col(time_col)))
        .repartitionByRange(n, "day", key, time_col)
        .sortWithinPartitions("day", key, time_col)
    )
    out.write.mode("overwrite").partitionBy("day").parquet(path)


def read_time_range(spark: SparkSession, path: str, schema: T.StructType, start, end,
                    time_col: str = "time") -> DataFrame:
    """Rows of a day-partitioned table with ``start <= time <= end``.

    The ``day`` bounds implied by the time bounds are added as a partition
    filter, so days outside the range are never listed or read; the time
    filter is pushed into the Parquet scan for row-group skipping.
    """
    s, e = parse_instant(start), parse_instant(end)
    df = read_by_day(spark, path, schema)
    day_lo, day_hi = s.date(), e.date()
    return df.filter(
        F.col("day").between(F.lit(day_lo), F.lit(day_hi))
        & F.col(time_col).between(ts_lit(s), ts_lit(e))
    )


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system (any Hadoop scheme)."""
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, sorted; none when it doesn't exist."""
    fs, p = _file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def days_of(spark: SparkSession, path: str, batches: Iterable[str]) -> set[str]:
    """UTC days of which a table written by :func:`append_by_day` has rows of these batches, from the names of its folders.

    Rows without a time have no day.
    """
    wanted = {f"batch={name}" for name in batches}
    fs, pattern = _file_system(spark, os.path.join(path, "day=*-*", "batch=*"))
    found = (status.getPath() for status in fs.globStatus(pattern) or [])
    return {p.getParent().getName().removeprefix("day=") for p in found if p.getName() in wanted}


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, which says that what it is named after is complete."""
    fs, p = _file_system(spark, path)
    fs.create(p, True).close()


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """A new folder name under ``parent``; what was written there is removed in the end."""
    folder = os.path.join(parent, uuid.uuid4().hex)
    try:
        yield folder
    finally:
        fs, p = _file_system(spark, folder)
        fs.delete(p, True)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table read with ``schema``, or an empty DataFrame of that
    schema when nothing has been written to ``path`` yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.fieldNames())
    return spark.createDataFrame([], schema)


JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_records(df: DataFrame, path: str) -> None:
    """Write a result as JSON Lines: one object per row, keys equal to column
    names, nulls kept, timestamps as UTC ISO 8601 text with six fraction
    digits and ``Z``.  Doubles are written in their shortest exact form."""
    (df.write.mode("overwrite")
       .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
       .option("timeZone", "UTC")
       .option("ignoreNullFields", "false")
       .json(path))


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines written by :func:`write_json_records` with a fixed schema."""
    return (spark.read.schema(schema)
            .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
            .option("timeZone", "UTC")
            .option("mode", "FAILFAST")
            .json(path))


def day_literal(value) -> dt.date:
    """UTC date of a parameter instant."""
    return parse_instant(value).date()
