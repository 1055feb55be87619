"""A byte-level language model: online logistic mixing of hashed-context bit predictors.

A byte is a few binary decisions on the way down a fixed prefix code, in which
common bytes have short codes.  For each decision, tables of counts give one
prediction for each of several contexts (the last bytes, the word so far, the word
before).  Weights chosen by the decision mix them in the logistic domain, and an
adaptive map corrects what the mix gets wrong.  All of it is learned online: each
stretch of text is predicted first and then added to the counts.

Much of a text repeats what came before: the same byte after the same contexts has the
same prediction.  So all places of a block are sorted by that, and each kind of place is
predicted once and weighs as often as it comes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from aerolith.llm.arrow_text import text_bytes
from aerolith.llm.minimizers import BASE, U64

END = 0xFF  # stands before and after every text; UTF-8 never has it
PAD = 6
SIZES = (-3, -1, 0, 0)  # of the tables of the last two, four and six bytes and of the word, in bits above or below the usual
CONTEXTS = len(SIZES)
WORD = 32  # most bytes of a word that its context remembers
PLACE_BITS = 22
BLOCK = 1 << PLACE_BITS  # bytes whose places are sorted together
SPAN = 1 << 15  # bytes whose contexts are computed at a time
STRETCH = 1 << 13  # kinds of places predicted at a time, which keeps the arrays in the processor's cache
SCALE = 12.0  # table units of one logit
BUCKETS = 33
RATE = 0.02

# Bytes by how common they are assumed to be (C3 begins most accented letters); the others are rarer and alike.
COMMON = b" etaoinsrhldcu\xc3mfpgwyb\n.,vkETAOINSRHLDCUMFPGWYBVKxjqz0123456789-'"


@lru_cache(maxsize=1)
def prefix_code() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Huffman code of the bytes: each one's first decision (len + 1), and the node and the bit of every decision."""
    weights = {b: 0.05 / 256 for b in range(256)}
    for rank, b in enumerate(COMMON):
        weights[b] += 0.12 * 0.88**rank
    heap = [(w, b, ((b, ()),)) for b, w in weights.items()]
    heapq.heapify(heap)
    for node in range(255):
        (w0, _, low), (w1, _, high) = heapq.heappop(heap), heapq.heappop(heap)
        joined = [(b, ((node, bit), *path)) for bit, side in enumerate((low, high)) for b, path in side]
        heapq.heappush(heap, (w0 + w1, 256 + node, tuple(joined)))
    paths = [path for _, path in sorted(heap[0][2])]
    nodes, bits = np.array([d for path in paths for d in path], np.int64).T
    return np.append(0, np.cumsum([len(p) for p in paths])), nodes, bits.astype(np.float32)


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, modulo 2**64."""
    inverse = U64(pow(int(BASE), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[U64(1)], np.full(SPAN + 2 * WORD, b, U64)])) for b in (BASE, inverse))


@lru_cache(maxsize=1)
def word_bytes() -> np.ndarray:
    """Which bytes may stand in a word: letters, digits and all beyond ASCII."""
    return np.array([b != END and (b >= 0x80 or chr(b).isalnum()) for b in range(256)])


def contexts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte, itself and the ``PAD`` before it as one number (the last one lowest), and a hash of the word before it."""
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    recent = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(U64) & U64((1 << 8 * (PAD + 1)) - 1)
    places = np.arange(len(data))
    opens = np.append(0, np.flatnonzero(~word_bytes()[data]) + 1)
    start = np.maximum(np.repeat(opens, np.diff(opens, append=len(data))), places - WORD)
    start = np.append(0, start[:-1]) if len(data) else start
    up, down = powers()
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum((data.astype(U64) + U64(1)) * up[: len(data)], out=sums[1:])
    return recent, (sums[places] - sums[start]) * down[start]


@dataclass
class Mixer:
    """Tables of scaled logits by context, weights (contexts + 1, nodes) and the adaptive map (nodes x buckets)."""

    tables: list[np.ndarray]
    weights: np.ndarray
    refined: np.ndarray

    def predict(self, nodes: np.ndarray, slots: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """Logits by context, the mixed probability of a 1, the cell of the map, and the refined probability."""
        logits = [table.take(s).astype(np.float32) for table, s in zip(self.tables, slots, strict=True)]
        mixed = self.weights[-1].take(nodes)
        for logit, weights in zip(logits, self.weights, strict=False):
            mixed += logit * weights.take(nodes)
        np.clip(mixed, -12, 12, out=mixed)
        cell = nodes * BUCKETS + (mixed * np.float32(1.25) + np.float32(16.5)).astype(np.int64)
        p = 1 / (1 + np.exp(-mixed))
        return logits, p, cell, (p + self.refined.take(cell)) / 2


@dataclass
class Block:
    """The places of up to ``BLOCK`` bytes, sorted so that those with equal contexts and bytes lie side by side."""

    low: int  # the first byte's place in all texts with their marks
    size: int
    opens: np.ndarray  # of each text in all texts with their marks
    places: np.ndarray
    recent: np.ndarray  # of each kind of place, as are the next two
    words: np.ndarray
    times: np.ndarray

    def decisions(self, bits: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]]:
        """All decisions of each kind of place, by stretches: first decision of each kind, nodes, slots by context, bits, times."""
        starts, nodes, ones = prefix_code()
        lengths = np.diff(starts)
        for i in range(0, len(self.times), STRETCH):
            recent, words, times = (x[i : i + STRETCH] for x in (self.recent, self.words, self.times))
            data = (recent & U64(255)).astype(np.int64)
            counts = lengths[data]
            begins = np.cumsum(counts) - counts
            decision = np.repeat(starts[data] - begins, counts) + np.arange(counts.sum())
            node = nodes[decision]
            # A context's slots for all decisions of one byte lie in one stretch of 256.
            values = [*((recent >> U64(8)) & U64((1 << 8 * n) - 1) for n in range(2, PAD + 1, 2)), words]
            hashes = [(c * U64(0xD6E8FEB86659FD93) >> U64(64 - b)).astype(np.int64) for c, b in zip(values, bits, strict=True)]
            yield begins, node, [np.repeat(h, counts) ^ node for h in hashes], ones[decision], np.repeat(times.astype(np.float32), counts)


def blocks(column: pa.Array) -> Iterator[Block]:
    """All bytes of the texts and the end of each."""
    data, offsets = text_bytes(column)
    opens = offsets[:-1] + np.arange(len(offsets) - 1) * (PAD + 1)  # of the marks before each text
    marks = bytes([END])
    padded = np.frombuffer(b"".join(x for a, b in zip(offsets[:-1], offsets[1:], strict=True) for x in (marks * PAD, data[a:b], marks)), np.uint8)
    for low in range(0, len(padded), BLOCK):
        size = min(BLOCK, len(padded) - low)
        values, keys = np.empty((size, 2), U64), np.empty(size, U64)
        for i in range(0, size, SPAN):
            early = max(low + i - WORD - 1, 0)
            found = slice(i, min(i + SPAN, size))
            recent, words = (x[low + i - early :] for x in contexts(padded[early : low + found.stop]))
            values[found, 0], values[found, 1] = recent, words
            mixed = (recent + words * BASE) * U64(0x9E3779B97F4A7C15)
            # Kinds with equal last bytes come together, and so do their slots; the place fills the lowest bits.
            near = (recent >> U64(8)) * U64(0xD6E8FEB86659FD93) >> U64(52)
            keys[found] = near << U64(52) | mixed >> U64(12 + PLACE_BITS) << U64(PLACE_BITS) | np.arange(found.start, found.stop).astype(U64)
        scored = np.ones(size, bool)
        first, last = np.searchsorted(opens, [low - PAD, low + size])
        for i in range(PAD):
            marked = opens[first:last] + i - low
            scored[marked[(marked >= 0) & (marked < size)]] = False
        keys = keys[scored]
        if len(keys):
            keys.sort()
            places = (keys & U64(BLOCK - 1)).astype(np.int64)
            values = values.take(places, axis=0)
            changed = values[1:] != values[:-1]
            new = np.flatnonzero(np.append(True, changed[:, 0] | changed[:, 1]))
            recent, words = values.take(new, axis=0).T
            del values, keys, changed
            yield Block(low, size, opens, places, recent, words, np.diff(new, append=len(places)))


def table_bits(bits: int) -> list[int]:
    """Bits of each context's table; each has the 256 slots that the decisions of one byte need."""
    return [max(bits + more, 8) for more in SIZES]


def as_logits(counts: np.ndarray) -> np.ndarray:
    """Scaled logits of slots from their counts of 0 and 1, in turn; unseen slots give 0."""
    logits = np.empty(len(counts) // 2, np.int8)
    for i in range(0, len(logits), 1 << 14):  # few at a time, which stay in the processor's cache
        zeros, ones = (counts[2 * i + bit : 2 * i + (2 << 14) : 2].astype(np.float32) + np.float32(0.4) for bit in range(2))
        logits[i : i + (1 << 14)] = np.clip(np.rint(np.log(ones / zeros) * SCALE), -127, 127)
    return logits


class Learner:
    """Learns a share of the corpus online."""

    def __init__(self, bits: int):
        self.bits = table_bits(bits)
        self.counts = [np.zeros(2 << b, np.int32) for b in self.bits]
        self.map = np.zeros((2, 256 * BUCKETS))
        centres = (np.arange(BUCKETS) - 16) / 1.25
        self.prior = np.tile(1 / (1 + np.exp(-centres)), 256)
        weights = np.full((CONTEXTS + 1, 256), 0.35 / SCALE, np.float32)
        weights[-1] = 0
        self.mixer = Mixer([], weights, self.prior.astype(np.float32))
        self.steep = np.zeros(weights.shape)
        self.decisions = self.fresh = 0  # all, and those that the logits were last taken from

    def state(self) -> np.ndarray:
        """What tasks add up besides their counts: weights by number of decisions, that number, and the map's cells."""
        return np.concatenate([self.mixer.weights.ravel() * self.decisions, [self.decisions], self.map.ravel()])

    def mixer_of(self, state: np.ndarray | None, logits: np.ndarray) -> Mixer:
        """The model from the sum of all tasks' states (none: nothing was learned) and the logits of all counts, end to end."""
        tables = np.split(logits, np.cumsum([1 << b for b in self.bits])[:-1])
        if state is None:
            return Mixer(tables, self.mixer.weights, self.prior.astype(np.float32))
        weights, (n,), seen = np.split(state, np.cumsum([self.mixer.weights.size, 1]))
        return Mixer(tables, weights.reshape(self.mixer.weights.shape) / n, refined_map(seen.reshape(2, -1), self.prior))

    def block_bytes(self) -> int:
        """How much text to learn from at a time: little while each text still changes the model much."""
        return 1 << 19 if self.decisions < 1 << 25 else 1 << 21

    def learn(self, column: pa.Array) -> None:
        """Predict all texts of ``column`` with what is known, correct the weights and the map, and count them."""
        mixer = self.mixer
        if self.decisions >= self.fresh * 1.25:
            mixer.tables, self.fresh = [as_logits(c) for c in self.counts], self.decisions
        for block in blocks(column):
            for _, node, slots, bit, times in block.decisions(self.bits):
                logits, p, cell, _ = mixer.predict(node, slots)
                error, one = (bit - p) * times, bit.astype(np.int64)
                for k, logit in enumerate([*logits, np.float32(1)]):
                    slope = np.bincount(node, error * logit, 256)
                    self.steep[k] += slope * slope
                    mixer.weights[k] += RATE * (1 / SCALE if k < CONTEXTS else 1) * slope / np.sqrt(self.steep[k] + 1e-9)
                self.map[0] += np.bincount(cell, times, self.map.shape[1])
                self.map[1] += np.bincount(cell, times * bit, self.map.shape[1])
                self.decisions += int(times.sum(dtype=np.float64))
                times = times.astype(np.int32)
                for counts, slot in zip(self.counts, slots, strict=True):
                    slot *= 2
                    slot += one
                    np.add.at(counts, slot, times)
        mixer.refined = refined_map(self.map, self.prior)


def refined_map(seen: np.ndarray, prior: np.ndarray) -> np.ndarray:
    return ((seen[1] + 20 * prior) / (seen[0] + 20)).astype(np.float32)


def log10_probabilities(column: pa.Array, mixer: Mixer) -> np.ndarray:
    """log10 of each text's probability, its end included."""
    total = np.zeros(len(column))
    bits = [len(t).bit_length() - 1 for t in mixer.tables]
    for block in blocks(column):
        logs = []
        for begins, node, slots, bit, _ in block.decisions(bits):
            p = mixer.predict(node, slots)[-1]
            logs.append(np.add.reduceat(np.log10(np.abs(1 - bit - p)), begins))
        placed = np.zeros(block.size, np.float32)
        placed[block.places] = np.repeat(np.concatenate(logs), block.times)
        first, last = np.searchsorted(block.opens, [block.low, block.low + block.size - 1], "right")
        total[first - 1 : last] += np.add.reduceat(placed, np.append(0, block.opens[first:last] - block.low), dtype=np.float64)
    return total
