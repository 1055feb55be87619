"""Near-duplicate classes and link counts against all pairs of a small corpus."""

import numpy as np
import pytest

from aerolith.llm import jaccard_join
from aerolith.llm.components import components
from aerolith.llm.jaccard_join import near_duplicates


def all_pairs(rows, n=5, threshold=0.8):
    sets = {}
    for i, text in rows:
        w = (text or "").split()
        sets[i] = {tuple(w[a : a + n]) for a in range(len(w) - n + 1)}
    texts = {i: t or "" for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    partners = {i: set() for i in sets}
    for i in sets:
        for j in sets:
            same = texts[i] == texts[j]
            if i < j and (same or sets[i] and sets[j] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
                if not same:
                    partners[i].add(texts[j])
                    partners[j].add(texts[i])
    return {i: (root(i), len(partners[i]), sum(t == texts[i] for t in texts.values())) for i in sets}


def corpus(seed):
    """Made-up texts: copies and edited copies of a few originals, short texts, nulls."""
    rng = np.random.default_rng(seed)
    words = [f"w{i}" for i in range(500)]
    originals = [list(rng.choice(words, int(rng.integers(20, 200)))) for _ in range(12)]
    rows = [(1000, None), (1001, ""), (1002, "a b"), (1003, "a b"), (1004, "a b c"), (1005, "x " * 300), (1006, "x " * 400)]
    for i in range(150):
        text = list(originals[int(rng.integers(0, 12) ** 2 // 12)])
        for _ in range(int(rng.integers(0, 4))):
            text[int(rng.integers(0, len(text)))] = "edited"
        rows.append((i * 2, " ".join(text)))
    return rows


@pytest.mark.parametrize("small", [False, True])
def test_classes_and_links_match_all_pairs(spark, monkeypatch, small):
    if small:  # buckets and groups are cut into many parts
        monkeypatch.setattr(jaccard_join, "BUCKET_ROWS", 5)
        monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 7)
    rows = corpus(4)
    got = {r.doc_id: (r.class_id, r.links, r.copies) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == all_pairs(rows)


def test_null_and_repeated_ids(spark):
    """Made-up texts: two without an id that are near-duplicates, and one id on two different texts."""
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(None, long), (None, long + " end"), (5, "a b c d e f"), (5, "g h i j k l"), (5, "g h i j k l"), (None, "m n o p q r")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.links, r.copies) for r in got) == [(0, 0, 0, 1), (0, 0, 1, 1), (0, 0, 1, 1), (5, 5, 0, 1), (5, 5, 0, 2), (5, 5, 0, 2)]
    assert len({r.class_text for r in got}) == 4


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(100)] + [(200, 300), (300, 250), (7, 7), (900, 900)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(101)} | {200: 200, 250: 200, 300: 200}
