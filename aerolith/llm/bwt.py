"""Repeated substrings of one block by interval expansion on its Burrows-Wheeler transform.

Breadth-first backward extension visits the intervals of all substrings by
increasing length and so finds the common prefix of neighbouring rotations by
increasing value.  It stops at the minimum length of a repeat: boundaries not
reached by then separate rotations that share at least that many bytes.
"""

from __future__ import annotations

import numpy as np

SEPARATOR = 0xFF  # never part of UTF-8


def packed_keys(text: np.ndarray) -> np.ndarray:
    """The 8 bytes from every position of a cyclic text as one big-endian integer."""
    wide = np.resize(text, len(text) + 7).astype(np.uint64)
    for step in (1, 2, 4):
        wide = (wide[:-step] << np.uint64(8 * step)) | wide[step:]
    return wide


def rotation_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Rotations sorted by at least their first ``depth`` bytes, and their sorted 8-byte keys."""
    n = len(text)
    keys = packed_keys(text)
    order = np.argsort(keys)
    first_keys = keys[order]
    fresh = np.concatenate(([True], first_keys[1:] != first_keys[:-1]))
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    known = 8
    while known < depth:
        tied = ~(fresh & np.append(fresh[1:], True))
        slots = np.flatnonzero(tied)
        if not len(slots):
            break
        members = order[slots]
        pairs = rank[members] * n + rank[(members + known) % n]
        by = np.argsort(pairs)
        members, pairs = members[by], pairs[by]
        order[slots] = members
        new = np.concatenate(([True], pairs[1:] != pairs[:-1]))
        fresh[slots] = new
        rank[members] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        known *= 2
    return order, first_keys


def leading_equal_bytes(keys: np.ndarray) -> np.ndarray:
    """Common leading bytes (0 to 8) of each 8-byte key and the one before it; -1 at the start."""
    diff = keys[1:] ^ keys[:-1]
    equal = np.zeros(len(diff), np.int64)
    for n in range(1, 9):
        equal += (diff >> np.uint64(64 - 8 * n)) == 0
    return np.append(-1, equal)


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Mark each position whose ``length`` bytes (at least 8, cyclic) also start elsewhere in the text."""
    n = len(text)
    order, keys = rotation_order(text, length)
    bwt = text[order - 1]
    step = np.empty(n, np.int64)
    step[np.argsort(bwt, kind="stable")] = np.arange(n)
    run_starts = np.flatnonzero(np.concatenate(([True], bwt[1:] != bwt[:-1])))
    run_ends = np.append(run_starts[1:], n)
    run_of = np.repeat(np.arange(len(run_starts)), run_ends - run_starts)

    shared = leading_equal_bytes(keys)
    reached = np.append(shared < 8, True)  # boundary i stands before rotation i
    groups = np.flatnonzero(shared < 8)
    ends = np.append(groups[1:], n)
    fresh = np.append(shared, -1)[ends] == 7
    low, high = groups[fresh], ends[fresh]
    for _ in range(8, length):
        if not len(low):
            break
        first_run, last_run = run_of[low], run_of[high - 1]
        one = first_run == last_run
        next_low, next_high = [step[low[one]]], [step[high[one] - 1] + 1]
        if not one.all():
            low, high, first_run, last_run = low[~one], high[~one], first_run[~one], last_run[~one]
            counts = last_run - first_run + 1
            owner = np.repeat(np.arange(len(low)), counts)
            run = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts - first_run, counts)
            begin = np.maximum(run_starts[run], low[owner])
            key = owner * 256 + bwt[begin]
            by = np.argsort(key, kind="stable")
            edge = np.flatnonzero(np.concatenate(([True], key[by][1:] != key[by][:-1])))
            last = by[np.append(edge[1:], len(by)) - 1]
            next_low.append(step[begin[by[edge]]])
            next_high.append(step[np.minimum(run_ends[run[last]], high[owner[last]]) - 1] + 1)
        low, high = np.concatenate(next_low), np.concatenate(next_high)
        unset = ~reached[high]
        low, high = low[unset], high[unset]
        reached[high] = True
    alike = ~reached[:-1]
    alike[:-1] |= alike[1:].copy()
    found = np.zeros(n, bool)
    found[order[alike]] = True
    return found


def repeats_in_strings(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, mark the starts of ``length`` bytes that also start elsewhere in any of them."""
    text = np.frombuffer(b"\xff" + b"\xff".join(strings) + b"\xff", np.uint8)
    found = repeated_starts(text, length)
    out, at = [], 1
    for s in strings:
        out.append(found[at : at + max(0, len(s) - length + 1)])
        at += len(s) + 1
    return out
