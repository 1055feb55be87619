"""Minimiser runs: the sampling that brings equal windows of long sequences together.

A window of ``window`` consecutive tokens is represented by its minimiser, the
smallest hash among its ``k``-token parts.  Equal windows have equal minimisers
wherever they stand, and neighbouring windows mostly share theirs, so a run of
windows can travel to its minimiser's bucket as one string.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
BASE = U64(0x9E3779B97F4A7C15)
FACTOR = U64(0xD6E8FEB86659FD93)
LONGEST_RUN = 2048


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> U64(32))
    x *= FACTOR
    x ^= x >> U64(32)
    x *= FACTOR
    x ^= x >> U64(32)
    return x


def rolling_hash(codes: np.ndarray, length: int, base: int = int(BASE)) -> np.ndarray:
    """Polynomial hash (mod 2**64) of every ``length`` consecutive codes."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.empty(0, U64)
    total, done, step, block = None, 0, 1, codes
    while length:
        power = U64(pow(base, step, 2**64))
        if length & 1:
            part = block[done : done + n]
            total = part.copy() if total is None else total * power + part
            done += step
        length >>= 1
        if length:
            block = block[:-step] * power + block[step:]
            step *= 2
    return total


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def minimizer_runs(codes: np.ndarray, ends: np.ndarray, window: int, k: int) -> dict[str, np.ndarray]:
    """Runs of consecutive windows that share a minimiser, over texts laid end to end.

    ``ends`` holds the end of each text in ``codes``; no window crosses one.
    Gives per run its minimiser, the first window's start, the number of
    windows, and whether the minimiser stands at several places of the run.
    """
    if len(codes) < window:
        return {"minimizer": np.empty(0, U64)} | {x: np.empty(0, np.int64) for x in ("start", "windows", "several")}
    parts = mix(rolling_hash(codes, k))
    width = window - k + 1
    least = sliding_min(parts, width)
    whole = np.ones(len(least) + 1, bool)
    whole[-1] = False
    for back in range(1, window):  # the last starts of a text have no whole window
        at = ends - back
        whole[at[(at >= 0) & (at < len(least))]] = False
    changed = np.concatenate(([True], least[1:] != least[:-1]))
    changed[1:] |= ~whole[:-2]
    edges = np.flatnonzero(changed | ~whole[:-1])
    lengths = np.diff(np.append(edges, len(least)))
    kept = whole[edges]
    start, windows = edges[kept], lengths[kept]
    cuts = -(-windows // LONGEST_RUN)
    if len(start) and cuts.max() > 1:
        nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        start = np.repeat(start, cuts) + nth * LONGEST_RUN
        windows = np.minimum(LONGEST_RUN, np.repeat(windows, cuts) - nth * LONGEST_RUN)
    value = least[start]
    views = np.lib.stride_tricks.sliding_window_view(parts, width)
    several = np.empty(len(start), np.int64)
    for at in range(0, len(start), 4096):
        part = slice(at, at + 4096)
        first = (views[start[part]] == value[part, None]).argmax(1) + start[part]
        end = start[part] + windows[part] - 1
        last = end + width - 1 - (views[end] == value[part, None])[:, ::-1].argmax(1)
        several[part] = first != last
    return {"minimizer": value, "start": start, "windows": windows, "several": several}
