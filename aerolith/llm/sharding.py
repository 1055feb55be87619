"""Shards of near equal bytes from a k-d tree over document metadata.

The tree splits its nodes at weighted medians along their widest dimension.
All nodes of a level are split together, from histograms that Spark sums.  The
finished tree is one column expression, so no row is shuffled to get its shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.session import shared_dir

PLACE_BITS, TIE_BITS, ROUND_BITS = 20, 28, 12
SLOT_ROWS = 1000


@dataclass
class Node:
    """A box of the tree that holds ``shards`` leaves, the first of them number ``first``."""

    first: int
    shards: int
    dimension: str = ""
    bound: int = 0
    low: Node | None = None
    high: Node | None = None

    def leaves(self) -> list[Node]:
        return self.low.leaves() + self.high.leaves() if self.low and self.high else [self]

    def sql(self) -> str:
        """The number of the leaf in which a row lies."""
        return f"IF({self.dimension} > {self.bound}L, {self.high.sql()}, {self.low.sql()})" if self.low and self.high else str(self.first)


def document_size(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) and 8 for its id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def coordinates(docs: DataFrame, id_column: str, text_column: str, categories: list[str]) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with its ``size`` and one whole number for each dimension.

    The upper bits hold the place along the dimension, the lower ones a hash
    of the document that orders rows of equal place, so that a split can cut
    through any number of them.
    """
    size = document_size(F.col(text_column))
    tie = F.pmod(F.xxhash64(F.col(id_column), F.col(text_column)), F.lit(1 << TIE_BITS))
    places = {"d_size": F.least(F.log2(size) / 32, F.lit(0.999999)) * (1 << PLACE_BITS)}
    for i, c in enumerate(categories):
        places[f"d_{i}"] = F.coalesce(F.crc32(F.col(c).cast("string")), F.lit(0)) / (1 << 32 - PLACE_BITS)
    along = [(F.floor(place).cast("long") * (1 << TIE_BITS) + tie).alias(name) for name, place in places.items()]
    return docs.select(F.struct("*").alias("row"), size.alias("size"), *along)


def grow_tree(rows: DataFrame, shards: int) -> Node:
    """Split ``rows`` (see ``coordinates``) until each leaf holds one shard's share of the bytes.

    A bound is searched digit by digit: each round sums the bytes of every
    node's rows by the next bits of their coordinate.  The driver gets at most
    ``2**ROUND_BITS`` sums for each node.
    """
    dimensions = [c for c in rows.columns if c.startswith("d_")]
    root = Node(0, shards)
    while wide := {n.first: n for n in root.leaves() if n.shards > 1}:
        placed = rows.withColumn("node", F.expr(root.sql())).where(F.col("node").isin(*wide))
        spread = [(F.max(d) - F.min(d)).alias(d) for d in dimensions]
        found = {r.node: r for r in placed.groupBy("node").agg(F.sum("size").alias("bytes"), *spread).collect()}
        for first, node in wide.items():
            node.dimension = max(dimensions, key=lambda d: found[first][d]) if first in found else dimensions[0]
        along = F.expr("CASE node " + " ".join(f"WHEN {n} THEN {node.dimension}" for n, node in wide.items()) + " END")
        placed = placed.select("node", "size", along.alias("at"))
        # Bytes that still belong below the bound, and the bound's known leading digits.
        missing = {n: found[n].bytes * (node.shards // 2) / node.shards if n in found else 0.0 for n, node in wide.items()}
        prefix = dict.fromkeys(wide, 0)
        for shift in range(PLACE_BITS + TIE_BITS - ROUND_BITS, -1, -ROUND_BITS):
            known = F.expr("CASE node " + " ".join(f"WHEN {n} THEN {p}L" for n, p in prefix.items()) + " END")
            inside = placed.where(F.shiftright("at", shift + ROUND_BITS) == known)
            sums = inside.groupBy("node", F.shiftright("at", shift).alias("digit")).agg(F.sum("size").alias("bytes")).collect()
            for n in wide:
                digit = prefix[n] << ROUND_BITS
                for row in sorted((r for r in sums if r.node == n), key=lambda r: r.digit):
                    digit = row.digit
                    if row.bytes >= missing[n]:
                        break
                    missing[n] -= row.bytes
                prefix[n] = digit
        for n, node in wide.items():
            half = node.shards // 2
            node.bound = prefix[n]
            node.low, node.high = Node(n, half), Node(n + half, node.shards - half)
    return root


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text", categories: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """``docs`` with ``shard``, from 0 to ``shards`` - 1, such that all shards hold about equal bytes.

    Documents of one source, language and length tend to share shards.  Nulls
    count as one more value, and equal rows may go to different shards only if
    their ids or texts differ.  A column already named ``shard`` is replaced.
    """
    shared_dir(docs.sparkSession)
    held = coordinates(docs.drop("shard"), id_column, text_column, list(categories))
    narrow = held.select("size", *(c for c in held.columns if c.startswith("d_"))).checkpoint()
    tree = grow_tree(narrow, shards)
    return held.withColumn("shard", F.expr(tree.sql())).select("row.*", "shard")


def number_slots(rows: DataFrame, order: str) -> DataFrame:
    """``rows`` with ``slot``, their place in their ``shard`` from 0 on without gaps.

    A shard is numbered in parts of about ``SLOT_ROWS`` rows, which follow one another.
    """
    largest = rows.groupBy("shard").count().agg(F.max("count").alias("n")).first().n or 0
    parts = rows.withColumn("part", F.pmod(F.xxhash64(order), F.lit(1 + largest // SLOT_ROWS)))
    counts = parts.groupBy("shard", "part").count()
    earlier = F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")
    begins = counts.select("shard", "part", earlier.alias("begin"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy(order)) - 1
    return parts.withColumn("place", place).join(begins, ["shard", "part"]).withColumn("slot", F.col("begin") + F.col("place")).drop("part", "place", "begin")


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 24 shards of near equal bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source", "lang")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = assign_shards(docs, 24).select("doc_id", document_size(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), "shard")
    return number_slots(rows.checkpoint(), "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
