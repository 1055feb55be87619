"""Find documents that hold benchmark passages, by latent semantic retrieval.

Benchmark passages are weighted by TF-IDF with document frequencies of the whole
corpus, and a randomised singular value decomposition gives the directions
they span.  Windows of every document are projected there; those close to a
passage are compared with its benchmark item by longest common subsequence and
by the item's answer, so paraphrases with changed words are found too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.arrow_text import small_batches, text_bytes, word_codes, words
from aerolith.session import job_dir

SLOT_BITS = 17  # words are hashed to so many bits, which bounds every table of words
SLOTS = 1 << SLOT_BITS
WINDOW, STRIDE = 16, 4
DIRECTIONS = 128
BLOCK_PASSAGES = 200_000
COSINES = 1 << 24  # so many are held at once


def word_slots(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Slot of every word, first word of each text (len + 1), and the words' places in the bytes."""
    data, offsets = text_bytes(column)
    starts, ends, firsts = words(data, offsets)
    slots = (word_codes(data, starts, ends) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    return slots, firsts, data, starts, ends


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of every slot, from all texts.

    Each task sends one table of counts, and a second layer of tasks adds them up before the driver does.
    """

    def add(tables: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS + 1, np.int64)
        for table in tables:
            total += table
        yield pa.RecordBatch.from_arrays([pa.array([total.astype("<u4" if total.max() < 2**32 else "<u8").tobytes()])], names=["counts"])

    def read(table: bytes) -> np.ndarray:
        return np.frombuffer(table, f"<u{len(table) // (SLOTS + 1)}").astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tables() -> Iterator[np.ndarray]:
            for batch in small_batches(batches, "text"):
                slots, firsts, *_ = word_slots(batch["text"])
                owner = np.repeat(np.arange(batch.num_rows), np.diff(firsts))
                yield np.append(np.bincount(np.unique(owner * SLOTS + slots) % SLOTS, minlength=SLOTS), batch.num_rows)

        return add(tables())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(read(table) for batch in batches for table in batch["counts"].to_pylist())

    partial = texts.select("text").mapInArrow(count, "counts binary").repartition(8).mapInArrow(merge, "counts binary")
    total = sum((read(r.counts) for r in partial.toLocalIterator()), np.zeros(SLOTS + 1, np.int64))
    return np.log((1 + total[-1]) / (1 + total[:-1]))


@dataclass
class PassageIndex:
    """What every task needs: word weights, latent directions of the passages' words, passages and items."""

    weights: np.ndarray
    place: np.ndarray  # row of ``directions`` for each slot; the last row is zero
    directions: np.ndarray
    passages: np.ndarray
    item_of: np.ndarray
    items: dict[int, list[bytes]]
    item_slots: dict[int, list[int]]


def passages_of(slots: np.ndarray) -> list[np.ndarray]:
    """Windows of an item's slots every ``STRIDE`` words, the last one included."""
    last = max(0, len(slots) - WINDOW)
    return [slots[a : a + WINDOW] for a in sorted({*range(0, last, STRIDE), last})] if len(slots) else []


def cut_passages(benchmark: DataFrame) -> DataFrame:
    """All passages (item, slots) of ``benchmark`` (item, text)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            slots, firsts, *_ = word_slots(batch["text"])
            rows = [(i, p.tolist()) for i, a, b in zip(batch["item"].to_pylist(), firsts[:-1], firsts[1:], strict=True) for p in passages_of(slots[a:b])]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(pa.int64()))], names=["item", "slots"])

    return benchmark.where("item is not null").mapInArrow(cut, "item long, slots array<long>").checkpoint()


def index_passages(benchmark: DataFrame, passages: DataFrame, weights: np.ndarray) -> PassageIndex:
    """Index ``benchmark`` (item, text) by randomised singular value decomposition of its ``passages``.

    The passages stay on the cluster while directions are sought: each of three rounds sends the
    current ones out and adds up the tasks' products.
    """
    known = np.array([r.slot for r in passages.select(F.explode("slots").alias("slot")).distinct().orderBy("slot").collect()], np.int64)
    place = np.full(SLOTS, len(known))
    place[known] = np.arange(len(known))

    def product(basis: np.ndarray) -> np.ndarray:
        """The passages' Gram matrix times ``basis``."""

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for row in batch["slots"].to_pylist():
                    at, w = place[row], weights[row][:, None]
                    np.add.at(total, at, w * (w * basis[at]).sum(0))
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["part"])

        parts = passages.select("slots").mapInArrow(multiply, "part binary").toLocalIterator()
        return sum((np.frombuffer(r.part).reshape(basis.shape) for r in parts), np.zeros_like(basis))

    basis = np.random.default_rng(0).normal(size=(len(known), min(DIRECTIONS, len(known))))
    for _ in range(3):
        basis = np.linalg.qr(product(basis))[0]
    directions = np.vstack([basis, np.zeros((1, basis.shape[1]))]).astype(np.float32)
    rows = passages.orderBy("item", "slots").collect()
    vectors = [(weights[r.slots][:, None] * directions[place[r.slots]]).sum(0) for r in rows]
    vectors = np.array(vectors, np.float32).reshape(len(rows), directions.shape[1])
    texts = {r.item: (r.text or "").encode().split() for r in benchmark.where("item is not null").collect()}
    slots_of: dict[int, list[int]] = {}
    for item, text in texts.items():
        slots_of[item] = word_slots(pa.array([b" ".join(text)]))[0].tolist()
    return PassageIndex(weights, place, directions, unit(vectors), np.array([r.item for r in rows], np.int64), texts, slots_of)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def common_subsequence(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, by one addition on long integers for each word of ``b``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        match = row & places.get(word, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def answer_words(item: list[bytes]) -> set[bytes]:
    """Words of an item's last sentence, where its answer stands (the last third if it is one sentence)."""
    ends = [i + 1 for i, w in enumerate(item[:-1]) if w[-1:] in (b".", b"?", b"!", b":")]
    return set(item[ends[-1] if ends else 2 * len(item) // 3 :])


def leaks_of_block(texts: DataFrame, index: Broadcast, least_common: float, cosine: float) -> DataFrame:
    """Pairs (id, item, common) of ``texts`` (id, text) and the indexed items."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        inside = known.place < len(known.directions) - 1
        for batch in small_batches(batches, "text"):
            slots, firsts, data, starts, ends = word_slots(batch["text"])
            mass = known.weights[slots] ** 2
            total, shared = (np.append(0, np.cumsum(x)) for x in (mass, mass * inside[slots]))
            counts = np.diff(firsts)
            n_windows = np.where(counts > 0, 1 + -(-np.maximum(counts - WINDOW, 0) // STRIDE), 0)
            owner = np.repeat(np.arange(batch.num_rows), n_windows)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
            begin = firsts[owner] + nth * STRIDE
            end = np.minimum(begin + WINDOW, firsts[owner + 1])
            # A window's cosine with any passage is bounded by the weight of the words it shares with the benchmark.
            near = np.flatnonzero(shared[end] - shared[begin] >= cosine**2 * (total[end] - total[begin]))
            found: dict[tuple[int, int], float] = {}
            step = max(1, min(4096, COSINES // max(1, len(known.passages))))
            for at in range(0, len(near), step):
                part = near[at : at + step]
                word = begin[part, None] + np.arange(WINDOW)
                real = word < end[part, None]
                slot = slots[np.where(real, word, 0)]
                vectors = np.einsum("ij,ijk->ik", (known.weights[slot] * real).astype(np.float32), known.directions[known.place[slot]])
                close, passage = np.nonzero(unit(vectors) @ known.passages.T >= cosine)
                pairs = np.unique(np.stack([part[close], known.item_of[passage]]), axis=1)
                for window, item in pairs.T.tolist():
                    text, target = int(owner[window]), known.items[item]
                    if found.get((text, item), 0) == 1:
                        continue
                    a, b = max(firsts[text], begin[window] - len(target)), min(firsts[text + 1], end[window] + len(target))
                    there = set(slots[a:b].tolist())
                    if sum(slot in there for slot in known.item_slots[item]) < least_common * len(target):
                        continue  # too few of the item's words in any order
                    stretch = [data[x:y].tobytes() for x, y in zip(starts[a:b], ends[a:b], strict=True)]
                    common = common_subsequence(target, stretch) / len(target)
                    answer = answer_words(target)
                    if common >= least_common and 2 * len(answer & set(stretch)) >= len(answer):
                        found[text, item] = max(common, found.get((text, item), 0))
            ids = batch["id"].take(pa.array([text for text, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array([i for _, i in found], pa.int64()), pa.array(list(found.values()), pa.float64())], names=["id", "item", "common"])

    return texts.mapInArrow(search, f"id {texts.schema['id'].dataType.simpleString()}, item long, common double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", least_common: float = 0.6, cosine: float = 0.6) -> DataFrame:
    """Documents that hold a benchmark item or a paraphrase of it: one row for each pair (id column, item column, ``common``).

    ``common`` is the share of the item's words that stand in the document in the
    item's order, within a stretch not much longer than the item; it reaches ``least_common``, and
    half of the words of the item's answer stand there too.

    Items are searched for in blocks of about ``BLOCK_PASSAGES`` passages, with one pass over the
    documents for each block, so a benchmark may have any size.

    Null and empty texts and items match nothing; repeated rows give repeated pairs; pairs
    of rows without an id have a null id.  Items that repeat an id must have one text.
    """
    spark, stored = docs.sparkSession, job_dir(docs.sparkSession, "leaks")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text"))
    weights, passages = inverse_frequencies(texts), cut_passages(items)
    blocks = 1 + passages.count() // BLOCK_PASSAGES
    for block in range(blocks):
        mine = F.pmod(F.xxhash64("item"), F.lit(blocks)) == block
        index = spark.sparkContext.broadcast(index_passages(items.where(mine), passages.where(mine), weights))
        leaks_of_block(texts, index, least_common, cosine).write.mode("append").parquet(stored)
        index.destroy()
    return spark.read.parquet(stored).withColumnsRenamed({"id": id_column, "item": item_column})


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of documents and the benchmark items that they leak."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_leaks(docs, benchmark)
