"""Shard sizes and slots, and the totals of mixed sources, over stored and made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolith.llm import mixing
from aerolith.llm.mixing import copies_to_take, run_mixing, source_targets, with_weights
from aerolith.llm.sharding import assign_shards, run_sharding


def test_stored_documents_fill_equal_shards(spark, sf001):
    rows = run_sharding(spark, sf001).collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    assert all(r.size == len((docs[r.doc_id] or "").encode()) + 8 for r in rows)
    sizes = np.bincount([r.shard for r in rows], [r.size for r in rows], 24)
    largest = max(r.size for r in rows)
    assert abs(sizes - sizes.mean()).max() <= 2 * largest
    for shard in range(24):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("n", [0, 1, 700])
def test_shards_of_equal_and_null_rows(spark, n):
    """Made-up rows that differ in their id alone are cut through the tie."""
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("x" * 92).alias("text"), F.lit(None).cast("string").alias("source"), F.lit("en").alias("lang"), F.lit(5).alias("shard"))
    rows = assign_shards(docs, 7).groupBy("shard").count().collect()
    assert sum(r["count"] for r in rows) == n
    if n > 7:
        assert {r.shard for r in rows} == set(range(7))
        assert max(r["count"] for r in rows) - min(r["count"] for r in rows) <= 2


def test_targets_share_what_full_sources_leave(spark):
    def targets(sizes, *how):
        return {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long"), *how).collect()}

    assert targets({"b": 100, None: 1000, "a": 10}, (3, 1, 2), 1.5, 2) == {"a": 20, "b": pytest.approx(200), None: pytest.approx(1445)}
    assert targets({}, (1,), 1.5, 2) == {}
    assert targets({"a": 4, "b": 0}, (1,), 3, 2) == {"a": 8, "b": 0}


def test_weights_follow_the_order_of_many_sources(spark):
    """Made-up site names, more than are sent to every task when that bound is low."""
    names = [f"site{i:04d}.example" for i in range(3000)] + [None]
    weighed = with_weights(spark.createDataFrame([(n,) for n in reversed(names)], "source string"), (3, 1, 2)).collect()
    assert {r.source: r.weight for r in weighed} == {n: (3, 1, 2)[i % 3] for i, n in enumerate(names)}


def test_more_sources_than_are_sent_whole(spark, monkeypatch):
    rows = spark.range(400).select("id", F.when(F.col("id") % 50 > 0, F.concat(F.lit("s"), F.col("id") % 50)).alias("source"), (F.col("id") % 7).alias("size"))
    few = sorted(map(tuple, copies_to_take(rows, (3, 1, 2), 1.5).collect()))
    monkeypatch.setattr(mixing, "SENT_WHOLE", 10)
    assert sorted(map(tuple, copies_to_take(rows, (3, 1, 2), 1.5).collect())) == few


def test_mix_comes_near_its_targets(spark, sf001):
    rows = run_mixing(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    total = sum(r.size for r in rows)
    by_target: dict = {}
    for r in rows:
        by_target.setdefault((r.source_size, r.target), []).append(r)
    for (size, target), mine in by_target.items():
        assert sum(r.size for r in mine) == size
        assert abs(sum(r.taken for r in mine) - target) < 0.05 * target + max(r.size for r in mine)
    assert sum(t for _, t in by_target) == pytest.approx(1.5 * total)
    assert sorted(map(tuple, run_mixing(spark, sf001).collect())) == sorted(map(tuple, rows))


def test_mix_of_odd_rows(spark):
    rows = [(1, None, 0), (2, None, 0), (3, "a", 5), (3, "a", 5), (None, "a", 5), (4, "", 7)]
    got = copies_to_take(spark.createDataFrame(rows, "id long, source string, size long"), (1,), 1.5).collect()
    assert len(got) == 6 and all(0 <= r.copies <= 2 for r in got)
    assert copies_to_take(spark.createDataFrame([], "id long, source string, size long"), (1,), 1.5).count() == 0
