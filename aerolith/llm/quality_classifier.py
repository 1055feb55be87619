"""Document quality scores from histogram gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm import boosted_trees
from aerolith.llm.arrow_text import small_batches, text_bytes, word_codes, words
from aerolith.llm.boosted_trees import BoostedTrees

# Byte classes whose share of a text's bytes is a feature.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",;:", b"!?", b"#*$%&<>", b"|", b"\n", b"\"'()[]{}=/\\_@"]
N_FEATURES = len(CLASSES) + 8


def document_statistics(column: pa.Array) -> np.ndarray:
    """One row of features for each text, from the whole text; null and empty texts give zeros."""
    data, offsets = text_bytes(column)
    n = len(column)
    table = np.full(256, len(CLASSES))
    for i, members in enumerate(CLASSES):
        table[np.frombuffer(members, np.uint8)] = i
    owner = np.repeat(np.arange(n), np.diff(offsets))
    width = len(CLASSES) + 1
    by_class = np.bincount(owner * width + table[data], minlength=n * width).reshape(n, width)[:, :-1]
    starts, ends, firsts = words(data, offsets)
    codes, counts = word_codes(data, starts, ends), np.diff(firsts)
    text_of = np.repeat(np.arange(n), counts)
    order = np.lexsort((codes, text_of))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (codes[order][1:] != codes[order][:-1]) | (text_of[order][1:] != text_of[order][:-1])
    edges = np.flatnonzero(fresh)
    most = np.zeros(n)
    np.maximum.at(most, text_of[order][edges], np.diff(np.append(edges, len(order))))
    twice = np.zeros(len(codes), bool)
    twice[1:] = (codes[1:] == codes[:-1]) & (text_of[1:] == text_of[:-1])
    n_bytes, n_words = np.maximum(np.diff(offsets), 1), np.maximum(counts, 1)
    columns = [
        *(by_class / n_bytes[:, None]).T,
        np.log1p(counts),
        np.bincount(text_of, ends - starts, n) / n_words,
        np.bincount(text_of, (ends - starts) ** 2, n) / n_words,
        np.bincount(text_of[order][edges], minlength=n) / n_words,
        most / n_words,
        np.bincount(text_of, twice, n) / n_words,
        by_class[:, 2] / n_words,
        by_class[:, 7] / n_words,
    ]
    return np.stack(columns, 1)


def fit_quality(labelled: DataFrame) -> BoostedTrees:
    """Train on ``labelled`` (text, label 0 or 1), a bounded sample such as ``training_rows`` gives.

    The driver gets the rows' features, not their texts.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            rows = pa.array(list(document_statistics(batch["text"])), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["label"], rows], names=["label", "features"])

    rows = labelled.mapInArrow(features, "label int, features array<double>").collect()
    x = np.array([r.features for r in rows]).reshape(-1, N_FEATURES)
    y = np.array([r.label for r in rows], float)
    order = np.lexsort((*x.T, y))  # the order of arrival must not change the model
    return boosted_trees.fit(x[order], y[order])


def training_rows(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, max_rows: int) -> DataFrame:
    """Up to ``max_rows`` labelled texts, chosen by a hash of the id, outside the held-out fifth."""
    chosen = labels.where(F.col(label_column).isin(0, 1) & ~held_out(id_column))
    chosen = chosen.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("text", "label")


def held_out(id_column: str):
    """Whether a row is kept from training: crc32 of the id's text, modulo 5, is 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, model: BoostedTrees, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 (higher: better text), computed from the whole text alone.

    Null and empty texts are scored too.  A column already named ``score_column`` is replaced.
    """
    columns = [c for c in docs.columns if c != score_column]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_column):
            scores = pa.array(model.score(document_statistics(batch[text_column])), pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), scores], names=[*columns, score_column])

    docs = docs.select(columns)
    return docs.mapInArrow(score, docs.withColumn(score_column, F.lit(0.0)).schema)


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with trees trained on labelled documents outside the held-out fifth."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(training_rows(docs, labels, "doc_id", "text", "quality", 20_000))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
