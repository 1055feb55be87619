"""Skew-safe per-series sequence steps.

Per-drone analyses need the previous or next row of a series, or the last value
seen so far.  A window partitioned by drone alone sends a whole series to one
task, and one drone id (the factory default shared by many units) can hold a
large share of all rows.  These operators partition by ``(key, chunk)``, where
``chunk`` is a fixed slice of event time, and repair the chunk edges from a
per-chunk summary that is one row per ``(key, chunk)``.  The summary is an
aggregate with map-side combining; the repair is a join on the same keys the
window already partitioned by, so the big side is not shuffled again.

Every task therefore holds at most one chunk of one series, whatever the
skew of the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.functions.timefn import MICROS_PER_SECOND

# Default time slice for series partitioning.  Small enough that a hot series
# splits into many tasks, large enough that most neighbours fall in one slice.
DEFAULT_CHUNK_SECONDS = 60

_CHUNK = "_chunk"


def _with_chunk(df: DataFrame, time_col: str, chunk_seconds: int) -> DataFrame:
    """Slice id of each row: ``chunk_seconds`` of event time, or for a numeric
    order column (such as a sequence number) blocks of that many values."""
    if isinstance(df.schema[time_col].dataType, (T.TimestampType, T.TimestampNTZType)):
        width = int(chunk_seconds) * MICROS_PER_SECOND
        pos = F.unix_micros(F.col(time_col).cast("timestamp"))
    else:
        width = int(chunk_seconds)
        pos = F.col(time_col).cast("long")
    return df.withColumn(_CHUNK, F.floor(pos / F.lit(width)))


def sequence_numbers(df: DataFrame, key: str, order: Sequence[str], alias: str = "seq",
                     time_col: str = "time", chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Number each row of a series 0, 1, 2, ... in ``order`` (which starts with
    ``time_col``): a row number within each time slice plus the count of the
    series' rows in earlier slices, so no task holds a whole series."""
    if order[0] != time_col:
        raise ValueError("order must start with the time column")
    chunked = _with_chunk(df, time_col, chunk_seconds)
    w = Window.partitionBy(key, _CHUNK).orderBy(*[F.col(c).asc() for c in order])
    inner = chunked.withColumn("_rn", F.row_number().over(w) - 1)
    counts = chunked.groupBy(key, _CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    ew = Window.partitionBy(key).orderBy(F.col(_CHUNK)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, _CHUNK, F.coalesce(F.sum("_n").over(ew), F.lit(0)).alias("_off"))
    joined = inner.join(offsets, on=[key, _CHUNK], how="inner")
    return joined.withColumn(alias, (F.col("_off") + F.col("_rn")).cast("long")).drop("_rn", "_off", _CHUNK)


def neighbor_rows(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    alias: str = "prev",
    direction: str = "prev",
    time_col: str = "time",
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Attach the previous (or next) row's ``carry`` columns as struct ``alias``.

    Rows are ordered per ``key`` by ``order`` ascending; ``order`` must start
    with ``time_col``.  The struct is null for the first (or last) row of a
    series.  Rows that tie on every ``order`` column are still distinct
    neighbours of each other.
    """
    if order[0] != time_col:
        raise ValueError("order must start with the time column")
    prev = direction == "prev"
    chunked = _with_chunk(df, time_col, chunk_seconds)
    value = F.struct(*[F.col(c) for c in carry])
    w = Window.partitionBy(key, _CHUNK).orderBy(*[F.col(c).asc() for c in order])
    step = F.lag(value).over(w) if prev else F.lead(value).over(w)
    inner = chunked.withColumn("_inner", step)

    # Edge summary: the last (for prev) or first (for next) row of each chunk,
    # then the neighbouring chunk's edge for every chunk of the series.
    ranked = F.struct(F.struct(*[F.col(c) for c in order]).alias("o"), value.alias("v"))
    edge = F.max(ranked) if prev else F.min(ranked)
    edges = chunked.groupBy(key, _CHUNK).agg(edge.alias("_edge"))
    ew = Window.partitionBy(key).orderBy(F.col(_CHUNK))
    across = F.lag("_edge").over(ew) if prev else F.lead("_edge").over(ew)
    edges = edges.select(key, _CHUNK, across["v"].alias("_outer"))

    joined = inner.join(edges, on=[key, _CHUNK], how="inner")
    return joined.withColumn(alias, F.coalesce(F.col("_inner"), F.col("_outer"))).drop(
        "_inner", "_outer", _CHUNK
    )


def carry_forward(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value_col: str,
    alias: str,
    time_col: str = "time",
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """For every row, the last non-null ``value_col`` at or before it in
    ``order`` within its ``key`` (an as-of lookup), as column ``alias``.

    ``order`` must start with ``time_col``.
    """
    if order[0] != time_col:
        raise ValueError("order must start with the time column")
    chunked = _with_chunk(df, time_col, chunk_seconds)
    w = (
        Window.partitionBy(key, _CHUNK)
        .orderBy(*[F.col(c).asc() for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inner = chunked.withColumn("_inner", F.last(F.col(value_col), ignorenulls=True).over(w))

    ranked = F.when(
        F.col(value_col).isNotNull(),
        F.struct(F.struct(*[F.col(c) for c in order]).alias("o"), F.col(value_col).alias("v")),
    )
    edges = chunked.groupBy(key, _CHUNK).agg(F.max(ranked).alias("_edge"))
    ew = Window.partitionBy(key).orderBy(F.col(_CHUNK)).rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.select(
        key, _CHUNK, F.last(F.col("_edge")["v"], ignorenulls=True).over(ew).alias("_outer")
    )
    joined = inner.join(edges, on=[key, _CHUNK], how="inner")
    return joined.withColumn(alias, F.coalesce(F.col("_inner"), F.col("_outer"))).drop(
        "_inner", "_outer", _CHUNK
    )


def asof_attach(
    left: DataFrame,
    right: DataFrame,
    key: str,
    right_columns: Sequence[str],
    alias: str,
    time_col: str = "time",
    right_first_on_ties: bool = True,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Give each ``left`` row the newest ``right`` row of the same key whose time
    is at or before it, as struct ``alias`` (null when none precedes it).

    ``right_columns`` lists the right row's fields in tie-break order after
    its time: among right rows at the same instant the greatest wins.  With
    ``right_first_on_ties`` a right row at the very instant of a left row
    counts as before it.  Implemented as one ordered union and a chunked
    carry-forward, so there is no range join and no per-key blow-up.
    """
    left_cols = left.columns
    side_right, side_left = (0, 1) if right_first_on_ties else (1, 0)
    r = right.select(
        F.col(key),
        F.col(time_col).alias("_t"),
        F.lit(side_right).alias("_side"),
        F.struct(*[F.col(c) for c in right_columns]).alias("_r"),
        F.lit(None).cast(left.select(F.struct(*left_cols)).schema[0].dataType).alias("_l"),
    )
    l = left.select(
        F.col(key),
        F.col(time_col).alias("_t"),
        F.lit(side_left).alias("_side"),
        F.lit(None).cast(right.select(F.struct(*right_columns)).schema[0].dataType).alias("_r"),
        F.struct(*[F.col(c) for c in left_cols]).alias("_l"),
    )
    both = r.unionByName(l)
    carried = carry_forward(both, key, ["_t", "_side", "_r"], "_r", alias, time_col="_t",
                            chunk_seconds=chunk_seconds)
    return carried.filter(F.col("_l").isNotNull()).select("_l.*", alias)
