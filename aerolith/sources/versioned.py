"""Versioned tables: a version holds the key buckets that changed, and is read
with the newest older copy of every other bucket.  A merge thus reads the
current version and writes the next one without touching the files it reads."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 16
BUCKET = "key_bucket"
_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _marker(path: str, version: int) -> str:
    return f"{path}/_commits/v={version:08d}"


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers that can be read.

    Each has a marker under ``_commits``, which does not depend on the session's
    setting for success files.
    """
    fs, root = _fs(spark, f"{path}/_commits")
    if not fs.exists(root):
        return []
    names = (_VERSION.match(status.getPath().getName()) for status in fs.listStatus(root))
    return sorted(int(m.group(1)) for m in names if m)


def bucket_folders(spark: SparkSession, path: str, version: int) -> dict[str, int]:
    """The buckets of a version, each with the version that last wrote it."""
    fs, pattern = _fs(spark, f"{path}/v=*/{BUCKET}=*")
    newest: dict[str, int] = {}
    for status in fs.globStatus(pattern) or []:
        folder = status.getPath()
        written = int(_VERSION.match(folder.getParent().getName()).group(1))
        if written <= version:
            newest[folder.getName()] = max(written, newest.get(folder.getName(), 0))
    return newest


def read_version(spark: SparkSession, path: str, version: int, schema: T.StructType | str,
                 buckets: Iterable[str] | None = None) -> DataFrame:
    """One version, or only its ``buckets``; an error when it is missing, since what follows it would lose its rows."""
    if version not in committed_versions(spark, path):
        raise ValueError(f"version {version} of {path} is missing")
    wanted = None if buckets is None else set(buckets)
    folders = [f"{path}/v={v:08d}/{name}" for name, v in sorted(bucket_folders(spark, path, version).items())
               if wanted is None or name in wanted]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_current(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The newest version, or None when the table has none."""
    versions = committed_versions(spark, path)
    return read_version(spark, path, versions[-1], schema) if versions else None


def by_bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with the bucket of its ``keys``, the rows of a bucket together; without keys all are in one."""
    if not keys:
        return df.withColumn(BUCKET, F.lit(0))
    return df.withColumn(BUCKET, F.pmod(F.hash(*keys), F.lit(BUCKETS))).hint("rebalance", F.col(BUCKET))


def write_version(df: DataFrame, path: str, version: int, keys: Sequence[str] = ()) -> None:
    """Write the changed buckets of a version whole and mark it committed; a repeated write replaces it.

    A table is written with the same ``keys`` every time.
    """
    by_bucket(df, keys).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{path}/v={version:08d}")
    fs, marker = _fs(df.sparkSession, _marker(path, version))
    fs.create(marker, True).close()


def write_next(df: DataFrame, path: str) -> int:
    """Write ``df`` as the next version and return its number."""
    versions = committed_versions(df.sparkSession, path)
    version = versions[-1] + 1 if versions else 1
    write_version(df, path, version)
    return version


def remove_replaced(spark: SparkSession, path: str, written: set[int]) -> None:
    """Remove what neither of the two newest versions reads, among the versions ``written`` by the caller.

    The last but one stays for readers that began with it and for a repeated
    micro-batch.  Versions that are gone are taken out of ``written``.
    """
    versions = committed_versions(spark, path)
    needed = {(name, v) for kept in versions[-2:] for name, v in bucket_folders(spark, path, kept).items()}
    for version in sorted(written - set(versions[-2:])):
        fs, marker = _fs(spark, _marker(path, version))
        fs.delete(marker, False)
        folder = f"{path}/v={version:08d}"
        held = [s.getPath() for s in fs.globStatus(_fs(spark, f"{folder}/{BUCKET}=*")[1]) or []]
        old = [p for p in held if (p.getName(), version) not in needed]
        for p in old:
            fs.delete(p, True)
        if len(old) == len(held):
            fs.delete(_fs(spark, folder)[1], True)
            written.discard(version)
