"""Windows that repeat across a corpus, found in buckets of their minimiser.

The plan, for texts of any number and length:

1. Every text is cut into runs of consecutive windows that share a minimiser;
   only the minimiser, the id and the position travel.
2. Minimisers are counted with a map-side partial sum.  A window can repeat only
   if its minimiser does, so the text of most runs never leaves its document.
3. Runs with a repeated minimiser travel as one packed string to its bucket,
   where a finder marks the repeated windows of a block of whole buckets.
4. A minimiser on more than ``bucket_strings`` strings would make one task's
   bucket too large.  Its windows are hashed (128 bits) and grouped one by one
   instead, which combines on the map side and spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.arrow_text import small_batches, text_bytes, word_codes, words
from aerolith.llm.minimizers import U64, minimizer_runs, mix, rolling_hash

RUNS = "minimizer long, id long, first long, at long, size long, several long"
SPANS = "id long, begin long, end long"
BLOCK_BYTES = 1 << 20

# (minimisers, different pieces, smallest id or number of rows of each piece) -> for each piece the marked window starts
Finder = Callable[[list[int], list[bytes], list[int]], list[np.ndarray]]


def byte_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every byte is a token: codes, first token of each text, token starts and ends in the text's bytes."""
    data, offsets = text_bytes(column)
    place = np.arange(len(data) + 1)
    return data.astype(U64), offsets, place[:-1], place[1:]


def word_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word is a token (see ``byte_tokens``)."""
    data, offsets = text_bytes(column)
    starts, ends, firsts = words(data, offsets)
    return word_codes(data, starts, ends), firsts, starts, ends


def keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``docs`` as (id, key, text), where key is the id and never null.

    Two joins need the texts by id.  With a key that can't be null both have the
    same plan below them (the same columns too), so Spark shuffles the texts once and reads them twice.
    """
    key = F.col(id_column).cast("long")
    return docs.select(key.alias("id"), F.coalesce(key, F.lit(-(2**63))).alias("key"), F.col(text_column).alias("text"))


def window_runs(texts: DataFrame, tokens: Callable, window: int, k: int) -> DataFrame:
    """One row for each run of windows: minimiser, id, first token, first byte and bytes of the run's string."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            codes, firsts, starts, ends = tokens(batch["text"])
            run = minimizer_runs(codes, firsts[1:], window, k)
            first = run["start"]
            owner = np.searchsorted(firsts, first, side="right") - 1
            _, offsets = text_bytes(batch["text"])
            at = starts[first] if len(first) else first
            until = ends[first + run["windows"] + window - 2] if len(first) else first
            ids = batch["id"].to_numpy()[owner]
            columns = run["minimizer"].view(np.int64), ids, first - firsts[owner], at - offsets[owner], until - at, run["several"]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["minimizer", "id", "first", "at", "size", "several"])

    return texts.mapInArrow(runs, RUNS)


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]]:
    """Blocks of about ``BLOCK_BYTES`` from rows sorted by minimiser, each minimiser whole."""
    held: list[pa.RecordBatch] = []
    size = 0

    def block(rows: list[pa.RecordBatch]):
        table = pa.Table.from_batches(rows)
        return (*(table[x].to_numpy() for x in ("minimizer", "id", "first")), table["piece"].to_pylist())

    for batch in small_batches(batches, "piece", BLOCK_BYTES):
        keys = batch["minimizer"].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if size >= BLOCK_BYTES and (cut or keys[0] != held[-1]["minimizer"][-1].as_py()):
            ready = held + [batch.slice(0, cut)]
            held, size = [], 0
            yield block(ready)
            batch = batch.slice(cut)
        held.append(batch)
        size += batch["piece"].nbytes
    if held:
        yield block(held)


def marked_spans(starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Token spans covered by the marked window starts, joined where they touch."""
    at = np.flatnonzero(starts)
    if not len(at):
        return at, at
    gaps = np.flatnonzero(np.diff(at) > window)
    return at[np.append(0, gaps + 1)], at[np.append(gaps, len(at) - 1)] + window


def repeated_spans(texts: DataFrame, tokens: Callable, window: int, k: int, finder: Finder, earlier_only: bool, bucket_strings: int = 10_000) -> DataFrame:
    """Token spans of ``texts`` (see ``keyed_texts``) covered by repeated windows: one row (id, begin, end) for each.

    With ``earlier_only`` a window counts if it also starts in a text with a
    smaller id, else if it starts anywhere else at all.  Spans may overlap.
    Texts without an id take no part.
    """
    runs = window_runs(texts.where("id is not null").select("id", "text"), tokens, window, k)
    totals = runs.groupBy("minimizer").agg(
        F.sum(F.col("several") + 1).alias("strings"), F.min("id").alias("low"), F.max("id").alias("high")
    )
    totals = totals.where("low < high" if earlier_only else "strings > 1").select("minimizer", (F.col("strings") > bucket_strings).alias("crowded"))
    marks = runs.join(totals, "minimizer").groupBy(F.col("id").alias("key")).agg(F.collect_list(F.struct("minimizer", "crowded", "first", "at", "size")).alias("marks"))
    pieces = texts.join(marks, "key").select(
        "id",
        F.inline(F.expr("transform(marks, m -> struct(m.minimizer, m.crowded, m.first, substring(cast(text as binary), cast(m.at as int) + 1, cast(m.size as int)) as piece))")),
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, firsts, strings in whole_buckets(batches):
            groups: dict[tuple[int, bytes], list[int]] = {}
            for row, key in enumerate(zip(keys.tolist(), strings, strict=True)):
                groups.setdefault(key, []).append(row)
            buckets, different, rows = [x[0] for x in groups], [x[1] for x in groups], list(groups.values())
            owners = [int(ids[x].min()) for x in rows] if earlier_only else [len(x) for x in rows]
            out = []
            for mine, owner, marked in zip(rows, owners, finder(buckets, different, owners), strict=True):
                begin, end = marked_spans(marked, window)
                for row in mine:
                    if ids[row] > owner if earlier_only else owner > 1:
                        out.append((ids[row], firsts[row], firsts[row] + len(marked) + window - 1))
                    else:
                        out += [(ids[row], firsts[row] + a, firsts[row] + b) for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
            yield spans_batch(out)

    usual = pieces.where("not crowded").select("minimizer", "id", "first", "piece")
    found = usual.repartition("minimizer").sortWithinPartitions("minimizer").mapInArrow(find, SPANS)
    return found.unionByName(crowded_spans(pieces.where("crowded"), tokens, window, earlier_only))


def spans_batch(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["id", "begin", "end"])


def crowded_spans(pieces: DataFrame, tokens: Callable, window: int, earlier_only: bool) -> DataFrame:
    """The same answer for minimisers with too many strings for a bucket: windows grouped by a 128-bit hash."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "piece", BLOCK_BYTES):
            codes, firsts, _, _ = tokens(batch["piece"])
            one, two = rolling_hash(mix(codes), window), rolling_hash(mix(codes + U64(7)), window, 0xC2B2AE3D27D4EB4F)
            counts = np.maximum(np.diff(firsts) - window + 1, 0)
            owner = np.repeat(np.arange(len(counts)), counts)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            at = firsts[owner] + place
            columns = one[at].view(np.int64), two[at].view(np.int64), batch["id"].to_numpy()[owner], batch["first"].to_numpy()[owner] + place
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["one", "two", "id", "begin"])

    each = pieces.select("id", "first", "piece").mapInArrow(windows, "one long, two long, id long, begin long")
    groups = each.groupBy("one", "two").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
    groups = groups.where("low < high" if earlier_only else "n > 1").select("one", "two", "low")
    found = each.join(groups, ["one", "two"])
    if earlier_only:
        found = found.where("low < id")
    return found.select("id", "begin", (F.col("begin") + window).alias("end"))


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Each text with ``spans``, the list of its [begin, end] pairs (null: none)."""
    lists = spans.groupBy(F.col("id").alias("key")).agg(F.collect_list(F.array("begin", "end")).alias("spans"))
    return texts.join(lists, "key", "left").select("id", "text", "spans")


def covered(spans: list[list[int]] | None, n: int) -> np.ndarray:
    """Mark the tokens of a text of ``n`` tokens that lie in any span."""
    depth = np.zeros(n + 1, np.int64)
    if spans:
        pairs = np.asarray(spans, np.int64)
        np.add.at(depth, pairs[:, 0], 1)
        np.add.at(depth, pairs[:, 1], -1)
    return np.cumsum(depth)[:n] > 0
