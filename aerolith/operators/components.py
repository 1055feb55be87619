"""Connected components of a graph of any size, with edges that stay on the cluster."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.session import shared_dir

LINKS = 1 << 18  # edges that a task joins at a time


def stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect the neighbours of every node (the larger or the others) to the least one it knows."""
    both = edges.union(edges.select("b", "a")) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    joined = both.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        return moved.distinct()
    moved = joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (``a``, ``b``: numbers or texts) its ``component``, the least node that it is connected to.

    Alternating large and small stars halve the depth of each component, so rounds
    grow with the logarithm of its diameter.  The driver sees one count and one
    checksum a round.  Loops and repeated edges do no harm.
    """
    shared_dir(edges.sparkSession)
    nodes = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        new = nodes.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if new == state:
            return nodes.select(F.col("a").alias("node"), F.col("b").alias("component")).union(nodes.select("b", "b").distinct())
        state = new
        nodes = stars(stars(nodes, larger=True), larger=False).checkpoint()


def joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the edges ``a``, ``b``, and the least node that these edges connect each to."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places.reshape(2, -1)
    root, last = np.arange(len(nodes)), None
    while last is None or (root != last).any():
        last = root.copy()
        low = np.minimum(last[a], last[b])
        np.minimum.at(root, last[a], low)
        np.minimum.at(root, last[b], low)
        root = root[root]
    return nodes, nodes[root]


def chained_components(edges: DataFrame) -> DataFrame:
    """The same as :func:`components` for numbered nodes whose edges come mostly beside those they touch, as along tracks.

    Tasks first join what ``LINKS`` edges at a time connect.  Only the least nodes of
    groups that share a node then take part in the rounds, not every node and edge.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in chain(batches, [None]):  # none is left
            if batch is not None:
                held.append([batch[c].to_numpy() for c in ("a", "b")])
                size += batch.num_rows
            if size >= LINKS or (batch is None and size):
                yield pa.RecordBatch.from_arrays([*map(pa.array, joined(*map(np.concatenate, zip(*held, strict=True))))], names=["node", "root"])
                held, size = [], 0

    shared_dir(edges.sparkSession)
    found = edges.select("a", "b").mapInArrow(join, "node long, root long").checkpoint()
    groups = found.groupBy("node").agg(F.min("root").alias("root"), F.collect_set("root").alias("roots")).checkpoint()
    shared = components(groups.where(F.size("roots") > 1).select(F.explode("roots").alias("a"), F.col("root").alias("b")))
    return groups.join(shared.withColumnRenamed("node", "root"), "root", "left").select("node", F.coalesce("component", "root").alias("component"))
