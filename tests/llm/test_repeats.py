"""Substring removal by words and by bytes, against brute force over small corpora."""

import hashlib
import re

import numpy as np
import pytest

from aerolith.llm import repeats
from aerolith.llm.bwt import repeats_in_strings
from aerolith.llm.substring_dedup import remove_repeated_windows
from aerolith.llm.suffix_dedup import remove_repeated_bytes

SCHEMA = "doc_id long, text string, id string, spans int"


def corpus(seed: int, n: int = 60) -> list[tuple]:
    """Made-up texts with copies, edited copies, shared passages, periodic stretches and odd white space."""
    rng = np.random.default_rng(seed)
    words = [f"w{i}é"[: int(rng.integers(1, 5))] for i in range(300)]
    texts: list[str | None] = [None, "", " ", "\t\n", "one", "zz " * 90, "zz " * 90, "ab" * 400]
    while len(texts) < n:
        body = list(rng.choice(words, int(rng.integers(1, 160))))
        other = texts[int(rng.integers(0, len(texts)))]
        kind = rng.random()
        if other and kind < 0.3:
            body = other.split(" ")
            if kind < 0.2 and len(body) > 3:
                body[int(rng.integers(0, len(body)))] = "changed"
        elif other and kind < 0.6:
            body += other.split(" ")[5:90] + body[:20]
        texts.append(" ".join(body) + rng.choice(["", " ", "\n\n"]))
    order = rng.permutation(len(texts))
    return [(int(i) * 3, texts[j], "clash", 7) for i, j in enumerate(order)]


def words_by_brute_force(rows, window):
    tokens = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows}
    first = {}
    for i in sorted(tokens):
        for a in range(len(tokens[i]) - window + 1):
            first.setdefault(tuple(tokens[i][a : a + window]), i)
    out = {}
    for i, t in tokens.items():
        gone = set()
        for a in range(len(t) - window + 1):
            if first[tuple(t[a : a + window])] < i:
                gone.update(range(a, a + window))
        out[i] = (len(t), len(gone), " ".join(w for k, w in enumerate(t) if k not in gone))
    return out


def bytes_by_brute_force(rows, length):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    count = {}
    for t in texts.values():
        for a in range(len(t) - length + 1):
            count[t[a : a + length]] = count.get(t[a : a + length], 0) + 1
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for a in range(len(t) - length + 1):
            if count[t[a : a + length]] > 1:
                gone[a : a + length] = b"\1" * length
        out[i] = (len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(t, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("crowded", [False, True])
@pytest.mark.parametrize("seed", [1, 2])
def test_both_match_brute_force(spark, monkeypatch, seed, crowded):
    if crowded:  # every bucket is over its limit and takes the way for crowded minimisers
        monkeypatch.setattr(repeats.repeated_spans, "__defaults__", (0,))
    rows = corpus(seed)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_windows(docs).collect()}
    assert got == words_by_brute_force(rows, 50)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(docs).collect()}
    assert got == bytes_by_brute_force(rows, 200)


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (9, text + " end")], "doc_id long, text string")
    words = sorted((r.doc_id or -1, r.n_removed) for r in remove_repeated_windows(docs).collect())
    assert words == [(-1, 0), (4, 0), (4, 0), (9, 80)]
    kept = sorted((r.doc_id or -1, r.n_bytes - r.n_removed) for r in remove_repeated_bytes(docs).collect())
    assert kept == [(-1, len(text)), (4, 0), (4, 0), (9, 4)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_windows(docs).count() == 0
    assert remove_repeated_bytes(docs).count() == 0


def test_interval_expansion_matches_counting():
    rng = np.random.default_rng(5)
    for _ in range(100):
        length, letters = int(rng.integers(8, 30)), int(rng.integers(1, 5))
        strings = [bytes(rng.integers(97, 97 + letters, int(rng.integers(0, 120))).astype(np.uint8)) for _ in range(5)]
        strings.append(strings[0][5:60] + strings[1][:40])
        starts = [hashlib.sha1(s[a : a + length]).digest() for s in strings for a in range(len(s) - length + 1)]
        expected = [starts.count(x) > 1 for x in starts]
        assert np.concatenate(repeats_in_strings(strings, length)).tolist() == expected
