"""Streaming sources: stored tables and topic folders read as streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerolith.schemas import TABLES


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = 1000) -> DataFrame:
    """A stored table read as a stream of its Parquet files, oldest first, up to ``max_files`` in a micro-batch.

    ``folder`` may hold one ``<name>.parquet`` file or a ``<name>.parquet``
    folder that producers keep adding files to.
    """
    reader = spark.readStream.schema(TABLES[name]).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = os.path.join(folder, f"{name}.parquet")
    if not os.path.isdir(path):
        path = os.path.join(folder, "{" + f"{name}.parquet" + "}")
    return reader.parquet(path)


def folder_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files appearing in ``path``, read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def topic_stream(spark: SparkSession, topics_path: str, topics: list[str], max_files: int | None = None) -> DataFrame:
    """``(topic, value)`` messages from per-topic text folders, the offline
    form of a broker subscription; with a broker, read
    ``format("kafka").option("subscribe", ",".join(topics))`` instead and
    cast ``value`` to string."""
    from pyspark.sql import functions as F

    reader = spark.readStream.format("text")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    df = reader.load(topics_path)
    return df.filter(F.col("topic").isin(*topics)).select("topic", "value")
