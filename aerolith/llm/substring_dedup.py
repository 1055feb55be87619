"""Remove passages that already stand in an earlier document, by super-k-mer partitioning.

Consecutive windows of ``window`` words that share a minimiser travel as one
packed string to the minimiser's bucket.  There, sorting counts every window
exactly and gives the smallest document id that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.arrow_text import small_batches, text_bytes, words
from aerolith.llm.repeats import covered, keyed_texts, repeated_spans, with_spans, word_tokens

PART_WORDS = 8


def window_ranks(codes: np.ndarray, window: int) -> np.ndarray:
    """Number every ``window`` consecutive codes so that equal windows get equal numbers (exact, by sorting)."""
    ranks, length = codes, 1
    while length < window:
        step = min(length, window - length)
        pairs = ranks[:-step] * (len(codes) + 1) + ranks[step:]
        ranks = np.unique(pairs, return_inverse=True)[1]
        length += step
    return ranks


def windows_of_earlier(window: int):
    """Finder of the windows that also start in a piece whose smallest id is smaller."""

    def find(buckets: list[int], pieces: list[bytes], owners: list[int]) -> list[np.ndarray]:
        known: dict[bytes, int] = {}
        codes = [[known.setdefault(w, len(known)) for w in piece.split()] for piece in pieces]
        counts = np.array([len(x) - window + 1 for x in codes])
        ranks = window_ranks(np.concatenate([np.array(x, np.int64) for x in codes]), window)
        owner = np.repeat(np.arange(len(codes)), counts)
        at = np.arange(len(owner)) + owner * (window - 1)
        ids = np.array(owners, np.int64)[owner]
        least = np.full(int(ranks.max()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, ranks[at], ids)
        return np.split(least[ranks[at]] < ids, np.cumsum(counts)[:-1])

    return find


def remove_repeated_windows(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 50) -> DataFrame:
    """Remove each word covered by a ``window``-word sequence that also starts in a document with a smaller id.

    Words stand between ASCII white space and are compared unchanged.  Windows
    are judged on the input, not on what is left.  Returns one row for each
    document: the id column, ``n_words``, ``n_removed`` and ``kept_text`` (the
    kept words joined by one space).

    Null and empty texts give no words and an empty ``kept_text``.  A text shorter
    than a window loses nothing.  Ids should be unique: rows that repeat an id
    don't remove each other's words.  A row without an id is returned whole and
    removes nothing elsewhere.  Other columns of ``docs`` play no part.
    """
    texts = keyed_texts(docs, id_column, text_column)
    spans = repeated_spans(texts, word_tokens, window, min(PART_WORDS, window), windows_of_earlier(window), earlier_only=True)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            data, offsets = text_bytes(batch["text"])
            starts, ends, firsts = words(data, offsets)
            gone = [covered(s, b - a) for s, a, b in zip(batch["spans"].to_pylist(), firsts[:-1], firsts[1:], strict=True)]
            kept = []
            for text, (a, b) in enumerate(zip(firsts[:-1], firsts[1:], strict=True)):
                kept.append(b" ".join(data[x:y].tobytes() for x, y in zip(starts[a:b][~gone[text]], ends[a:b][~gone[text]], strict=True)).decode())
            columns = batch["id"], np.diff(firsts), np.array([x.sum() for x in gone], np.int64), pa.array(kept, pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["id", "n_words", "n_removed", "kept_text"])

    return with_spans(texts, spans).mapInArrow(keep, "id long, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_column)


def run_substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 50-word passages of earlier documents, as counts and a digest of what is kept."""
    kept = remove_repeated_windows(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
