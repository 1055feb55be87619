"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should be taken the same, mostly fractional, number
of times.  Pairs of documents of like size trade their fractions at random until
one of the two is whole.  What is left of each group of documents is traded on
in a tree of larger groups, so each source's total stays near its target.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.session import shared_dir

SENT_WHOLE = 100_000  # up to so many sources, their rates go to every task
GROUP_ROWS = 5_000
EXACT = 1e-9


def with_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sources`` with ``weight``: ``weights``, repeating, by code point of the source, null last."""
    ordered = sources.repartitionByRange(F.col("source").isNull(), "source").sortWithinPartitions(F.col("source").isNull(), "source")
    placed = ordered.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("place", 33)
    before, offsets = 0, []
    for r in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        offsets.append((r.part, before % len(weights)))
        before += r["count"]
    starts = placed.sparkSession.createDataFrame(offsets, "part long, start long")
    nth = F.pmod(F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1), F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth + 1).cast("int"))
    return placed.join(F.broadcast(starts), part == F.col("part")).withColumn("weight", weight).drop("part", "start", "place")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``sources`` (source, size) with ``target``, the units to take from each, by weight.

    The targets share ``share`` times all units.  None exceeds ``most`` times its
    source; the excess is shared again among the others.  Each round is one
    aggregate over the sources, which gives the units for one unit of weight.
    """
    weighed = with_weights(sources, weights).checkpoint()
    limit = most * F.col("size")
    total = share * (weighed.agg(F.sum("size")).first()[0] or 0)
    level, last = 0.0, None
    while level != last:
        full = F.col("weight") * level > limit
        taken, open_ = weighed.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        last, level = level, max(level, (total - (taken or 0)) / open_) if open_ else float("inf")
    return weighed.withColumn("target", F.least(F.col("weight") * level, limit)).drop("weight")


def trade(rows: DataFrame, group: list[str], level: int) -> DataFrame:
    """Round ``part`` (0 to 1) of all rows but one in each ``group``, keeping the group's sum.

    Rows meet in order of size.  Groups lie whole in a partition, and a task holds
    one unfinished row at a time.
    """
    chance = (F.pmod(F.xxhash64("id", F.lit(level)), F.lit(1 << 40)) + 0.5) / (1 << 40)
    ordered = rows.withColumns({"chance": chance, "group": F.struct(*group).cast("string")})
    ordered = ordered.repartition(*group).sortWithinPartitions(*group, "size", "id")

    def pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # one row with the fraction not yet given away
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if held and held["group"] != row["group"]:
                    out.append(held)
                    held = None
                if not EXACT < row["part"] < 1 - EXACT:
                    out.append(row | {"part": float(round(row["part"]))})
                elif not held:
                    held = row
                else:
                    both = held["part"] + row["part"]
                    if both < 1:
                        keeps = row["chance"] * both < held["part"]
                        done, rest = 0.0, both
                    else:
                        keeps = row["chance"] * (2 - both) < 1 - held["part"]
                        done, rest = 1.0, both - 1
                    first, second = (held, row) if keeps else (row, held)
                    out.append(second | {"part": done})
                    held = first | {"part": rest, "group": row["group"]}
                    if not EXACT < rest < 1 - EXACT:
                        out.append(held | {"part": float(round(rest))})
                        held = None
            yield pa.RecordBatch.from_pylist(out, batch.schema)
        if held:
            yield pa.RecordBatch.from_pylist([held], batch.schema)

    return ordered.mapInArrow(pivot, ordered.schema).select(rows.columns)


def copies_to_take(rows: DataFrame, weights: tuple[float, ...], share: float, most: float = 2.0) -> DataFrame:
    """How often to take each of ``rows`` (id, source, size) so that sources come near their targets.

    Adds ``source_size``, ``target`` and ``copies``, which is the source's target
    over its size, rounded down or up; never more than ``most`` rounded up.
    Equal input gives equal output.  Null is a source of its own; rows of size 0
    count for nothing.  There may be any number of sources.
    """
    shared_dir(rows.sparkSession)
    rows = rows.select("id", "source", "size").checkpoint()
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    rates = source_targets(totals, weights, share, most).select(
        F.col("source").alias("source_"), F.col("size").alias("source_size"), "target",
        F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0).alias("rate"),
        (1 + F.floor(F.col("n") / GROUP_ROWS)).alias("salts"),
    ).checkpoint()
    if rates.count() <= SENT_WHOLE:
        rates = F.broadcast(rates)
    every = rows.join(rates, F.col("source").eqNullSafe(F.col("source_"))).select(
        "id", "source", "size", "source_size", "target",
        F.floor(F.col("rate") + EXACT).alias("whole"),
        F.greatest(F.col("rate") - F.floor(F.col("rate") + EXACT), F.lit(0.0)).alias("part"),
        F.floor(8 * F.log2(F.col("size") + 1)).alias("like"),
        F.pmod(F.xxhash64("id"), "salts").alias("salt"),
    )
    done = []
    for level, group in enumerate((["source", "like", "salt"], ["source", "like"], ["source"])):
        every = trade(every, group, level).checkpoint()
        open_ = (F.col("part") > 0) & (F.col("part") < 1)
        done.append(every.where(~open_))
        every = every.where(open_)
    # One row of a source may stay open: it goes to the nearer whole number.
    done.append(every.withColumn("part", F.round("part")))
    result = done[0].union(done[1]).union(done[2]).union(done[3])
    return result.select("id", "source", "size", "source_size", "target", (F.col("whole") + F.col("part")).cast("long").alias("copies"))


def word_count(text):
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the documents' sources with weights 3, 1, 2 to half as many words again as there are."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    taken = copies_to_take(docs.select(F.col("doc_id").alias("id"), "source", word_count("text").alias("size")), (3, 1, 2), 1.5)
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
