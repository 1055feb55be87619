"""The corpus pipeline on stored documents: what each pass keeps."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    kept = [{r.doc_id for r in docs.collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001)
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), after.schema)
        kept.append({r.doc_id for r in docs.collect()})
        assert kept[-1] <= kept[-2]
    bad = sum(labels.get(i) == 0 for i in kept[1])
    good = sum(labels.get(i) == 1 for i in kept[1])
    assert bad <= 5 and good >= 0.98 * sum(labels.values())
    assert len(kept[2]) > 0.7 * len(kept[1])


def test_run(spark, sf001):
    rows = corpus_pipeline.run(spark, sf001).collect()
    assert set(Counter(r.shard for r in rows)) == set(range(24))


def test_null_and_repeated_ids(spark, sf001):
    """Made-up texts: rows without an id and repeated rows are neither lost nor multiplied."""
    texts = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[2]), (7, texts[2]), (7, texts[3])]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in rows], "doc_id long, text string, lang string, source string")
    once = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, sf001)
    assert sorted(r.text for r in once.collect()) == texts[:4]
    leak = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    leaky = docs.union(spark.createDataFrame([(None, leak, "en", "web"), (7, leak, "en", "web")], docs.schema))
    assert sorted(r.text for r in corpus_pipeline.drop_leaks(spark, leaky, sf001).collect()) == sorted(t for _, t in rows)
    mixed = Counter(r.text for r in corpus_pipeline.mix_sources(spark, docs, sf001).collect())
    assert set(mixed) == set(texts[:4]) and sum(mixed.values()) == 9 and mixed[texts[2]] <= 6


def test_columns_named_like_internal_ones_stay_as_they_are(spark, sf001):
    names = ["digest", "nth", "quality_score", "row", "repeats", "Repeat", "class_text", "id", "size"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    docs = docs.select("*", *(F.concat(F.lit(f"{n} of "), F.col("doc_id").cast("string")).alias(n) for n in names))
    for _, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns[: len(columns)] == columns
        assert docs.count() > 0 and docs.where(" or ".join(f"{n} != concat('{n} of ', doc_id)" for n in names)).count() == 0
