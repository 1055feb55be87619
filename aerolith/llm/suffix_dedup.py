"""Remove every byte sequence that stands more than once in a corpus, by Burrows-Wheeler interval expansion.

Strings that could repeat meet in blocks of whole minimiser buckets; in each
block, breadth-first backward extension on the Burrows-Wheeler transform
(``bwt``) derives common prefixes by increasing value and stops at ``length``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.arrow_text import small_batches, text_bytes
from aerolith.llm.bwt import repeats_in_strings
from aerolith.llm.repeats import byte_tokens, covered, keyed_texts, repeated_spans, with_spans

PART_BYTES = 64


def repeated_bytes(length: int):
    """Finder of the starts of ``length`` bytes that also start elsewhere in the block."""

    def find(buckets: list[int], pieces: list[bytes], counts: list[int]) -> list[np.ndarray]:
        sizes = Counter(buckets)
        # A piece alone in its bucket that stands there several times repeats whole: nothing to compare.
        compared = [i for i, b in enumerate(buckets) if sizes[b] > 1 or counts[i] == 1]
        marks = [np.ones(len(x) - length + 1, bool) for x in pieces]
        if compared:
            for i, found in zip(compared, repeats_in_strings([pieces[i] for i in compared], length), strict=True):
                marks[i] = found
        return marks

    return find


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts anywhere else, same document included.

    Texts are taken as UTF-8; matches never cross documents, and strings are
    judged on the input, not on what is left.  Every copy goes, the first too.
    Returns one row for each document: the id column, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (the bytes left, as binary,
    since a cut may fall inside a character).

    Null and empty texts have no bytes.  Rows that repeat an id are copies like any
    others.  A row without an id is returned whole and removes nothing
    elsewhere.  Other columns of ``docs`` play no part.
    """
    texts = keyed_texts(docs, id_column, text_column)
    spans = repeated_spans(texts, byte_tokens, length, min(PART_BYTES, length), repeated_bytes(length), earlier_only=False)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            data, offsets = text_bytes(batch["text"])
            rows = []
            for spans, a, b in zip(batch["spans"].to_pylist(), offsets[:-1], offsets[1:], strict=True):
                gone = covered(spans, b - a)
                rows.append((b - a, gone.sum(), (gone & ~np.append(False, gone[:-1])[: b - a]).sum(), data[a:b][~gone].tobytes()))
            n_bytes, n_removed, n_spans, kept = zip(*rows, strict=True)
            columns = batch["id"], *(pa.array(np.array(x, np.int64)) for x in (n_bytes, n_removed, n_spans)), pa.array(kept, pa.binary())
            yield pa.RecordBatch.from_arrays(list(columns), names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_spans(texts, spans).mapInArrow(keep, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_column)


def run_suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without any 200 bytes that stand twice in the corpus, as counts and a digest of what is kept."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
