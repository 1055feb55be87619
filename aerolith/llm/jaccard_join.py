"""Near-duplicate texts by the Jaccard similarity of their word n-grams, with Bayesian pruning.

1. Equal texts become one.  Each different text gets a MinHash signature.
2. Texts with an equal band of the signature meet in a bucket.  A leader is
   compared with the others a few MinHash values at a time; a pair is dropped as
   soon as the posterior probability of reaching the threshold falls below
   ``TOLERANCE``.  Texts close to the leader leave the bucket with it.  What they are
   similar to is not far from the leader either (Jaccard distance is a metric),
   so the leader's group holds them too, and a bucket emits one edge a text, not its pairs.
3. The texts of each connected group meet once, in blocks, where the pairs that
   survive the same pruning are verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.arrow_text import small_batches, text_bytes, word_codes, words
from aerolith.llm.components import components
from aerolith.llm.minimizers import BASE, U64, mix, rolling_hash
from aerolith.session import shared_dir

BANDS, BAND_VALUES = 20, 4
VALUES = BANDS * BAND_VALUES
STEP = 16
TOLERANCE = 1e-5
BUCKET_ROWS = 5_000
BLOCK_TEXTS = 1_000


@cache
def least_matches(threshold: float, n: int) -> int:
    """Fewest of ``n`` equal MinHash values with which a similarity of ``threshold`` is still likely enough.

    With a uniform prior the similarity has a beta posterior, whose tail is a binomial sum.
    """
    tail = 0.0
    for k in range(n + 1):
        tail += comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k)
        if tail >= TOLERANCE:
            return k
    return n


def survivors(one: np.ndarray, others: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``others`` that may reach ``threshold`` with ``one``, and their equal MinHash values."""
    rows, equal = np.arange(len(others)), np.zeros(len(others), np.int64)
    for at in range(0, VALUES, STEP):
        equal = equal + (others[rows, at : at + STEP] == one[at : at + STEP]).sum(1)
        open_ = equal >= least_matches(threshold, at + STEP)
        rows, equal = rows[open_], equal[open_]
    return rows, equal


def shingles(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n`` consecutive words, text by text, and the first one of each text (len + 1)."""
    data, offsets = text_bytes(column)
    starts, ends, firsts = words(data, offsets)
    hashes = mix(rolling_hash(word_codes(data, starts, ends), n))
    whole = np.ones(len(hashes), bool)
    for back in range(1, n):
        at = firsts[1:] - back
        whole[at[(at >= 0) & (at < len(hashes))]] = False
    return hashes[whole], np.append(0, np.cumsum(np.maximum(np.diff(firsts) - n + 1, 0)))


def text_digest(text: str) -> Column:
    """Names a text by its bytes; null counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def signatures(texts: DataFrame, n: int) -> DataFrame:
    """The MinHash signature (16 bits a value) of each text; null for texts of under ``n`` words."""
    odd = mix(np.arange(1, VALUES + 1, dtype=U64)) | U64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            hashes, firsts = shingles(batch["text"], n)
            full = np.flatnonzero(np.diff(firsts))
            values = np.empty((len(full), VALUES), np.uint16)
            if len(full):
                for i, factor in enumerate(odd):
                    values[:, i] = (np.minimum.reduceat(hashes * factor, firsts[full]) * BASE) >> U64(48)
            out: list[bytes | None] = [None] * batch.num_rows
            for row, value in zip(full.tolist(), values, strict=True):
                out[row] = value.tobytes()
            yield pa.RecordBatch.from_arrays([batch["id"], batch["digest"], pa.array(out, pa.binary())], names=["id", "digest", "signature"])

    return texts.mapInArrow(sign, "id long, digest string, signature binary")


def groups_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of the rows of one group each, from rows sorted by ``keys``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[k].to_numpy() for k in keys]
        changed = np.zeros(batch.num_rows, bool)
        for c in columns:
            changed[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(changed).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def leader_edges(rows: DataFrame, keys: list[str], threshold: float, reach: float) -> DataFrame:
    """Edges (a, b) that connect what may be linked in each group, one for each text at most.

    Every leader also has an edge to itself, by which a later round finds it.
    ``reach`` is the least similarity between leaders whose texts may be linked.
    """

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, keys):
            ids = group["id"].to_numpy()
            values = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint16).reshape(-1, VALUES)
            order = np.argsort(ids)
            ids, values = ids[order], values[order]
            least = np.arange(len(ids))  # least member of each text's part of the group, as known so far
            leads = np.zeros(len(ids), bool)
            rest = least.copy()
            while len(rest):
                leads[rest[0]] = True
                near, equal = survivors(values[rest[0]], values[rest], reach)
                close = equal >= (1 + threshold) / 2 * VALUES
                linked = near if close.sum() > 1 or reach < 2 * threshold - 1 else near[equal >= least_matches(threshold, VALUES)]
                parts = np.unique(least[rest[linked]])
                least[np.isin(least, parts)] = parts[0]
                rest = np.delete(rest, near[close])
            member = least != np.arange(len(ids))
            a, b = (np.concatenate(x) for x in ((ids[leads], ids[least[member]]), (ids[leads], ids[member])))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return rows.repartition(*keys).sortWithinPartitions(*keys).select(*keys, "id", "signature").mapInArrow(lead, "a long, b long")


def candidate_edges(signed: DataFrame, threshold: float) -> DataFrame:
    """Edges that connect all texts which may be linked, from the buckets of equal signature bands."""
    width = 2 * BAND_VALUES
    bands = F.expr(f"transform(sequence(0, {BANDS - 1}), i -> xxhash64(i, substring(signature, i * {width} + 1, {width})))")
    rows = signed.select("id", "signature", F.explode(bands).alias("bucket"))
    counts = rows.groupBy("bucket").count().where("count > 1").select("bucket", F.floor(F.col("count") / BUCKET_ROWS).alias("more"))
    rows = rows.join(counts, "bucket").withColumn("salt", F.pmod(F.xxhash64("id"), F.col("more") + 1))
    # A link lies within twice the distance from a leader, and leaders of linked texts within three times.
    edges = leader_edges(rows, ["bucket", "salt"], threshold, 2 * threshold - 1)
    crowded = rows.where("more > 0")
    leaders = leader_edges(crowded, ["bucket", "salt"], threshold, 2 * threshold - 1).where("a = b").select(F.col("a").alias("id")).distinct()
    across = leader_edges(crowded.join(leaders, "id", "left_semi").withColumn("salt", F.lit(0)), ["bucket", "salt"], threshold, 3 * threshold - 2)
    return edges.union(across)


def verified_links(texts: DataFrame, groups: DataFrame, n: int, threshold: float) -> DataFrame:
    """All links within candidate groups: for each text (id, root, links), where root is the least text linked here.

    A group of over ``BLOCK_TEXTS`` texts is cut into blocks; every pair of blocks is one unit
    of work, so a task holds two blocks however large the group is.
    """
    sizes = groups.groupBy("component").count().select("component", F.ceil(F.col("count") / BLOCK_TEXTS).alias("blocks"))
    placed = groups.join(sizes, "component").select(F.col("node").alias("id"), "component", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("mine"))
    units = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: F.struct(F.least(i, "mine").alias("low"), F.greatest(i, "mine").alias("high")))
    rows = texts.join(placed, "id").select("id", "text", "component", "mine", F.inline(units))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd = mix(np.arange(1, VALUES + 1, dtype=U64)) | U64(1)
        for group in groups_of(small_batches(batches, "text"), ["component", "low", "high"]):
            ids, mine = group["id"].to_numpy(), group["mine"].to_numpy()
            within = group["low"][0].as_py() == group["high"][0].as_py()
            hashes, firsts = shingles(group["text"].combine_chunks(), n)
            sets = [np.unique(hashes[a:b]) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
            sizes = np.array([len(s) for s in sets])
            offsets = np.append(0, np.cumsum(sizes))
            known, codes = np.unique(np.concatenate(sets), return_inverse=True)
            values = np.stack([np.minimum.reduceat(np.concatenate(sets) * f, offsets[:-1]) for f in odd], 1)
            links, root, has = np.zeros(len(ids), np.int64), ids.copy(), np.zeros(len(known), bool)
            for i in range(len(ids) - 1):
                rest = np.arange(i + 1, len(ids))
                rest = rest if within else rest[mine[rest] != mine[i]]
                rest = rest[survivors(values[i], values[rest], threshold)[0]]
                if not len(rest):
                    continue
                has[codes[offsets[i] : offsets[i + 1]]] = True
                shared = np.add.reduceat(has[np.concatenate([codes[offsets[j] : offsets[j + 1]] for j in rest])].astype(np.int64), np.append(0, np.cumsum(sizes[rest])[:-1]))
                has[codes[offsets[i] : offsets[i + 1]]] = False
                linked = rest[shared >= threshold * (sizes[i] + sizes[rest] - shared) - 1e-9]
                links[i] += len(linked)
                links[linked] += 1
                if len(linked):
                    group_roots = np.unique(root[np.append(linked, i)])
                    root[np.isin(root, group_roots)] = group_roots[0]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(root), pa.array(links)], names=["id", "root", "links"])

    keys = ["component", "low", "high"]
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(verify, "id long, root long, links long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 5, threshold: float = 0.8) -> DataFrame:
    """Classes of documents whose sets of ``n`` consecutive words are linked by a Jaccard similarity of ``threshold`` or more.

    Returns one row for each document: the id column, ``class_id`` (the least id that it is
    linked to directly or through others, its own if none), ``links`` (how many
    different texts reach the threshold with its text), ``copies`` (documents with
    exactly its text) and ``class_text``, the digest of the text that has the class's least id.  Words
    stand between ASCII white space and are compared unchanged.

    Null counts as empty.  Texts of under ``n`` words are linked to exact copies alone.
    Ids may repeat or be null: texts are told apart by their digests.  ``class_id`` is null if no
    document of the class has an id; ``class_text`` names every class.  ``threshold``
    must be over 2/3.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), text_digest(text_column).alias("digest"))
    signed = signatures(texts, n).checkpoint()
    different = signed.groupBy("digest").agg(F.first("signature").alias("signature"), F.min("id").alias("first"), F.count("*").alias("copies"))
    different = different.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    groups = components(candidate_edges(different.where("signature is not null").select(F.col("node").alias("id"), "signature"), threshold))
    # One copy of each text is kept before the shuffle, so a text with many copies costs no more than any other.
    grouped = different.join(groups.select("node"), "node", "left_semi").select("digest", F.col("node").alias("id"))
    once = texts.select("digest", "text").dropDuplicates(["digest"]).join(grouped, "digest").select("id", "text")
    verified = verified_links(once, groups, n, threshold).checkpoint()
    classes = components(verified.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links"))
    found = different.join(links, "node", "left").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = F.struct(F.col("first").isNull(), "first", "digest")
    named = found.groupBy("component").agg(F.min("first").alias("class_id"), F.min(least)["digest"].alias("class_text"))
    found = found.join(named, "component").select("digest", "class_id", F.coalesce("links", F.lit(0)).alias("links"), "copies", "class_text")
    return signed.select("id", "digest").join(found, "digest").select(F.col("id").alias(id_column), "class_id", "links", "copies", "class_text")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-duplicate documents: 5-word sets with a Jaccard similarity of 0.8 or more."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
