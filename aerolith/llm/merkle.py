"""A Merkle manifest of a dataset: one root hash, and for every row a proof that it belongs to it.

Rows are leaves of one tree for each group, and the groups' roots are leaves of
the tree above them.  A parent hashes the texts of its ``FAN`` children in order
and retains a copy of its hash state before each child.  To fold another leaf
into the root, the state before its slot is resumed with the replacement and the
siblings to its right; what stands left of it is never hashed again.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.session import shared_dir

FAN = 3
BLOCK_LEVELS = 6
BLOCK = FAN**BLOCK_LEVELS

# The siblings of a node and of its ancestors, lowest level first, as hex texts.
PATH = "array<struct<left: string, right: string>>"


def digest_of(*columns: Column) -> Column:
    """SHA-256 in hex of the values end to end: ``-`` for null, else UTF-8 byte count, ``:`` and value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def number(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place`` (gapless from 0) and ``n``, the number of rows, within each ``tree``.

    Places are summed up from the row counts of sorted partitions, so no task sees a whole tree.
    """
    key = ["tree", *order, "arrival"]
    ranged = rows.withColumn("arrival", F.monotonically_increasing_id()).repartitionByRange(*key).sortWithinPartitions(*key)
    ranged = ranged.select(*rows.columns, F.monotonically_increasing_id().alias("at")).checkpoint()
    ranged = ranged.withColumn("part", F.shiftright("at", 33))
    runs = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    runs = runs.select(
        F.col("tree").alias("tree_"), F.col("part").alias("part_"), "first",
        (F.sum("rows").over(tree.orderBy("part")) - F.col("rows")).alias("before"), F.sum("rows").over(tree).alias("n"),
    )
    placed = ranged.join(runs, (F.col("part") == F.col("part_")) & F.col("tree").eqNullSafe(F.col("tree_")))
    return placed.select(*rows.columns, (F.col("at") - F.col("first") + F.col("before")).alias("place"), "n")


def levels_of(n: int) -> int:
    """Levels to climb within a block of a tree of ``n`` nodes."""
    levels = 0
    while levels < BLOCK_LEVELS and FAN**levels < n:
        levels += 1
    return levels


def climb(nodes: list[str], levels: int) -> list[list[str]]:
    """The hashes of every level, from ``nodes`` up to their one ancestor."""
    tower = [nodes]
    for _ in range(levels):
        below = tower[-1]
        tower.append([hashlib.sha256("".join(below[i : i + FAN]).encode()).hexdigest() for i in range(0, len(below), FAN)])
    return tower


def siblings(tower: list[list[str]], place: int) -> list[dict[str, str]]:
    """The path of one node up its block's ``tower``."""
    path = []
    for level in tower[:-1]:
        slot = place % FAN
        run = level[place - slot : place - slot + FAN]
        path.append({"left": "".join(run[:slot]), "right": "".join(run[slot + 1 :])})
        place //= FAN
    return path


def in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def parents(nodes: DataFrame) -> DataFrame:
    """One node for each block of up to ``BLOCK`` neighbours: their ancestor ``BLOCK_LEVELS`` up, or their tree's root."""

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        root = climb(block["hash"].to_pylist(), levels_of(block["n"][0].as_py()))[-1]
        return pa.table({"tree": block["tree"][:1], "place": block["block"][:1], "n": pa.array([-(-block["n"][0].as_py() // BLOCK)]), "hash": root})

    kind = nodes.schema["tree"].dataType.simpleString()
    nodes = in_blocks(nodes.select("tree", "place", "n", "hash"))
    return nodes.groupBy("tree", "block").applyInArrow(top, f"tree {kind}, place long, n long, hash string")


def tiers(leaves: DataFrame) -> list[DataFrame]:
    """``leaves`` and the nodes above them, block by block, up to one root for each tree."""
    found = [leaves]
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        found.append(parents(found[-1]).checkpoint())
        most = -(-most // BLOCK)
    return found


def with_block_path(nodes: DataFrame, above: DataFrame, work, schema: str) -> DataFrame:
    """Apply ``work`` to each block of ``nodes`` (sorted) and the path of the block's ancestor."""

    def both(block: pa.Table, ancestor: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tower = climb(block["hash"].to_pylist(), levels_of(block["n"][0].as_py()))
        return work(block, tower, ancestor["path"][0].as_py())

    above = above.select("tree", F.col("place").alias("block"), "path")
    return in_blocks(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(both, schema)


def descend(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The ``path`` to the root of each of ``nodes`` (tree, place), from the paths of the blocks' ancestors."""

    def paths(block: pa.Table, tower: list[list[str]], rest: list[dict]) -> pa.Table:
        every = [siblings(tower, i) + rest for i in range(len(block))]
        kind = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))
        return pa.table({"tree": block["tree"], "place": block["place"], "path": pa.array(every, kind)})

    kind = nodes.schema["tree"].dataType.simpleString()
    return with_block_path(nodes.select("tree", "place", "n", "hash"), above, paths, f"tree {kind}, place long, path {PATH}")


class Slots:
    """A parent's copied hash states, one from before each child, and the siblings to the right of each."""

    def __init__(self, run: list[str]):
        state = hashlib.sha256()
        self.kept = []
        for i, child in enumerate(run):
            self.kept.append((state.copy(), "".join(run[i + 1 :]).encode()))
            state.update(child.encode())

    def fold(self, slot: int, replacement: str) -> str:
        """The parent's hash with ``replacement`` as the child in ``slot``."""
        state, right = self.kept[slot]
        state = state.copy()
        state.update(replacement.encode() + right)
        return state.hexdigest()


def fold_block(block: pa.Table, tower: list[list[str]], rest: list[dict]) -> pa.Table:
    """Each leaf's proof digest, and the root that its ``claim`` leads to."""
    slots = [[Slots(level[i : i + FAN]) for i in range(0, len(level), FAN)] for level in tower[:-1]]
    above = [(hashlib.sha256(p["left"].encode()), p["right"].encode()) for p in rest]
    end = "".join(p["left"] + p["right"] for p in rest)
    proofs, roots = [], []
    for place, node in enumerate(block["claim"].to_pylist()):
        proofs.append(hashlib.sha256(("".join(p["left"] + p["right"] for p in siblings(tower, place)) + end).encode()).hexdigest())
        for parents_ in slots:
            node = parents_[place // FAN].fold(place % FAN, node)
            place //= FAN
        for before, right in above:
            state = before.copy()
            state.update(node.encode() + right)
            node = state.hexdigest()
        roots.append(node)
    return pa.table({"row": block["row"], "leaf": block["hash"], "tree": block["tree"], "proof_sha256": proofs, "folded_root": roots})


def manifest(leaves: DataFrame) -> DataFrame:
    """Build the tree over ``leaves`` and check each leaf's claim against its root.

    ``leaves`` has ``tree`` (the group's name), ``row`` (the id, by which leaves
    ascend), ``leaf`` (a hash in hex) and ``claim`` (the hash of the copy to be
    checked, null where that is the leaf itself).  Groups ascend too, null first.

    Returns for each leaf ``row, leaf, subroot, root, proof_sha256`` (of the
    siblings on the way to the root), ``folded_root`` (which the claim leads to) and
    ``verified`` (whether that is the root).  Null ids come first; rows that repeat an
    id stand in order of their hashes.  No rows give no rows.
    """
    shared_dir(leaves.sparkSession)
    # Stored, since sorting by range reads its input twice and the texts should be hashed once.
    rows = leaves.select("tree", "row", F.col("leaf").alias("hash"), F.coalesce("claim", "leaf").alias("claim")).checkpoint()
    groups = tiers(number(rows, ["row", "hash"]))
    subroots = groups[-1].select("tree", F.col("hash").alias("subroot"))
    named = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("hash"))
    sources = number(named, ["name"]).checkpoint()
    top = tiers(sources)
    root = top[-1].select("hash").first()
    above = top[-1].select("tree", F.lit(0).cast("long").alias("place"), F.expr(f"cast(array() as {PATH})").alias("path"))
    for nodes in reversed(top[:-1]):
        above = descend(nodes, above)
    names = sources.select(F.col("place").alias("at"), "name", F.col("hash").alias("subroot"))
    above = above.join(names, F.col("place") == F.col("at")).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "path", "subroot")
    known = above.select(F.col("tree").alias("name"), "subroot")
    for nodes in reversed(groups[1:-1]):
        above = descend(nodes, above)
    row, tree = (rows.schema[c].dataType.simpleString() for c in ("row", "tree"))
    done = with_block_path(groups[0], above, fold_block, f"row {row}, leaf string, tree {tree}, proof_sha256 string, folded_root string")
    return done.join(known, F.col("tree").eqNullSafe(F.col("name"))).select(
        "row", "leaf", "subroot", F.lit(root.hash if root else None).alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == F.lit(root.hash if root else None)).alias("verified"),
    )


def run_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the documents by source, checked against a copy that lost the line breaks of about half its texts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    leaves = docs.select(
        F.col("source").alias("tree"), F.col("doc_id").alias("row"), digest_of(*fields, F.col("text")).alias("leaf"),
        F.when(damaged & F.col("text").contains("\n"), digest_of(*fields, F.translate("text", "\n", ""))).alias("claim"),
    )
    return manifest(leaves).withColumnRenamed("row", "doc_id")
