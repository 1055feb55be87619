"""Session settings and the shared work folder jobs write to."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution, and
# repeated JSON keys resolved to the last value (in variants and in maps).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def bound_arrow_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of about 4 MB at most, or one row.

    A task holds several copies of a batch, in Python and outside the JVM's heap, and
    the usual batch of 10,000 rows has no bound that fits an executor when texts are long.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "aerolith") -> SparkSession:
    """A local session for development and tests (Spark UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage (HDFS, S3, ...), since
    executors write there and lineage is cut there.  Where it is unset, as in
    a local test session, a fresh local folder is made and set; on a cluster
    that is an error, since each executor would write to its own disk.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="aerolith-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    base = shared_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
