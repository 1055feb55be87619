"""Leaked benchmark items are found, whole and paraphrased, and other documents are left alone."""

import numpy as np
import pytest

from aerolith.llm import decontamination
from aerolith.llm.decontamination import common_subsequence, find_leaks


def plain_lcs(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
    return row[-1]


def test_common_subsequence():
    rng = np.random.default_rng(0)
    for _ in range(200):
        a, b = ([bytes([int(x)]) for x in rng.integers(65, 70, int(rng.integers(0, 40)))] for _ in range(2))
        assert common_subsequence(a, b) == plain_lcs(a, b)


@pytest.mark.parametrize("blocks", [1, 5])
def test_planted_leaks_and_paraphrases(spark, monkeypatch, blocks):
    """Made-up items, put whole, with every fifth word changed, or in small parts, into made-up texts."""
    if blocks > 1:  # the items have about 280 passages
        monkeypatch.setattr(decontamination, "BLOCK_PASSAGES", 60)
    rng = np.random.default_rng(1)
    rare, common = [f"r{i}" for i in range(3000)], [f"c{i}" for i in range(40)]

    def text(n):
        return [str(rng.choice(rare if rng.random() < 0.5 else common)) for _ in range(n)]

    items = [text(int(rng.integers(12, 60))) for _ in range(40)]
    docs, expected = [(-1, None), (-2, ""), (-3, "c1")], set()
    for i in range(400):
        body = text(int(rng.integers(30, 400)))
        item = int(rng.integers(0, 40))
        at = int(rng.integers(0, len(body)))
        planted = list(items[item])
        if i % 4 == 1:
            planted[::5] = ["changed"] * len(planted[::5])
        if i % 4 == 2:
            planted = planted[: len(planted) // 4]
        if i % 4 != 3:
            body[at:at] = planted
        if i % 4 in (0, 1):
            expected.add((i, item))
        docs.append((i, " ".join(body)))
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (99, None), (98, "")], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert len(found) == len(pairs)
    assert pairs <= expected
    assert len(pairs) >= 0.97 * len(expected)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert find_leaks(none, items).count() == 0
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_stored_documents(spark, sf001):
    docs, benchmark = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    texts = [(i.item_id, " ".join(i.text.split())) for i in benchmark.collect()]
    expected = {(d.doc_id, i) for d in docs.collect() for i, t in texts if t in " ".join((d.text or "").split())}
    pairs = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert expected and expected <= pairs
    assert len(pairs) <= 1.1 * len(expected)
