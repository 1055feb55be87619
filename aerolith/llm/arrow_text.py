"""Texts of Arrow batches as byte arrays, for vectorised work on whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerolith.llm.minimizers import BASE, U64, mix

SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string or binary column end to end, and the len + 1 offsets; null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about ``size`` bytes at most (or one text)."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = text_bytes(batch[column])
            cuts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
            for a, b in zip(cuts, np.append(cuts[1:], batch.num_rows), strict=True):
                yield batch.slice(a, b - a)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (between ASCII white space) and the first word of each text (len + 1)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~SPACES[data]
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[edges] = inside[edges]
    starts = np.flatnonzero(opens)
    closes = inside[:-1] & ~inside[1:]
    closes[edges[1:] - 1] = inside[edges[1:] - 1]
    if len(data):
        closes[-1] = inside[len(data) - 1]
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    if not len(starts):
        return np.empty(0, U64)
    lengths = ends - starts
    powers = np.cumprod(np.full(int(lengths.max()), BASE, U64))
    begins = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    letters = data[np.repeat(starts, lengths) + place].astype(U64) + U64(1)
    return mix(np.add.reduceat(letters * powers[place], begins))
