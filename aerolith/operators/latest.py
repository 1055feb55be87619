"""Newest row per key, with a total order that makes the winner deterministic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_order(columns: Sequence[str]) -> list[Column]:
    """Descending sort on the given columns: newest first, ties broken by the
    greatest remaining values (strings by code point, false before true)."""
    return [F.col(c).desc() for c in columns]


def oldest_order(columns: Sequence[str]) -> list[Column]:
    """Ascending sort on the given columns."""
    return [F.col(c).asc() for c in columns]


def newest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the first in descending ``order``.

    Planned as ``row_number() == 1`` so Catalyst inserts a partial
    ``WindowGroupLimit`` before the shuffle: each map task keeps one row per
    key, and a key holding a large share of the rows costs no more than any
    other after the exchange.  Exact duplicate rows collapse into one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*newest_order(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def newest_struct(columns: Sequence[str], alias: str) -> Column:
    """Aggregate giving the greatest ``struct(columns)``: the newest row when the
    struct leads with time.  Works in streaming aggregations, where window
    functions are not allowed."""
    return F.max(F.struct(*[F.col(c) for c in columns])).alias(alias)
