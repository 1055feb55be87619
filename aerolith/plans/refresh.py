"""The daily summary per drone as a stored table, brought up to date as messages arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.plans.ingest import ingest_batch
from aerolith.plans.quality import drone_daily_summary
from aerolith.schemas import TABLES
from aerolith.session import job_dir
from aerolith.sources import tables

HISTORY = "history"
SUMMARY = ("drone_id string, day date, fixes long, distance_m double, max_altitude double, max_speed double, "
           "min_battery double, events long")


def begin_store(root: str, gps: DataFrame, state: DataFrame, events: DataFrame) -> None:
    """Fill a new store with history whose messages are no longer known."""
    for name, rows in (("gps", gps), ("state", state), ("events", events)):
        tables.append_by_day(rows, os.path.join(root, name), HISTORY)
    tables.mark(gps.sparkSession, os.path.join(root, "stored", HISTORY))


def _rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the store with its ``day`` and ``batch``."""
    schema = T.StructType([*TABLES[name], T.StructField("day", T.DateType()), T.StructField("batch", T.StringType())])
    return tables.read_parquet_or_empty(spark, os.path.join(root, tables.DAY_FOLDERS[name]), schema)


def refresh_daily_summary(wire: DataFrame, root: str) -> DataFrame:
    """Store the messages that are new, sum up the days they touch, and return the whole summary.

    Messages are known by ``msg_id``, so a repeated refresh changes nothing, and any
    split of the messages in any order gives the same summary.  A late fix changes the
    distance between its neighbours; its day is therefore read anew from the store.
    Other days are neither read nor written.  Batches are marked once they are in
    the summary: a refresh that was interrupted is made up for by the next one.
    """
    spark = wire.sparkSession
    ingest_batch(wire, root)
    stored, summed = (tables.names_in(spark, os.path.join(root, x)) for x in ("stored", "summed"))
    pending = sorted(set(stored) - set(summed))
    summary = os.path.join(root, "daily_summary")
    if pending:
        days = sorted(set().union(*(tables.days_of(spark, os.path.join(root, x), pending) for x in tables.DAY_FOLDERS.values())))
        # Day and batch are folders: these filters choose files, and no row is read or moved to be left out.
        wanted = F.col("day").isin(days) & F.col("batch").isin(stored)
        parts = [_rows(spark, root, name).filter(wanted).drop("day", "batch") for name in tables.DAY_FOLDERS]
        (drone_daily_summary(*parts).hint("rebalance", F.col("day"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(summary))
        for name in pending:
            tables.mark(spark, os.path.join(root, "summed", name))
    return tables.read_parquet_or_empty(spark, summary, T.DataType.fromDDL(SUMMARY))


def run_daily_summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Begin a store with the stored tables, then take in all topic messages."""
    root = os.path.join(job_dir(spark, "daily_summary"), "store")
    begin_store(root, tables.read_gps(spark, folder), tables.read_state(spark, folder), tables.read_events(spark, folder))
    return refresh_daily_summary(tables.spread(tables.read_wire(spark, folder)), root)
