"""Quality rules against a plain count, and the classifier's held-out accuracy."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from aerolith.llm import boosted_trees
from aerolith.llm.quality_classifier import fit_quality, held_out, score_quality, training_rows
from aerolith.llm.quality_rules import judge_documents


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_rules_match_plain_counts(spark, odd):
    """Stored documents and made-up odd ones."""
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    extra = [(-1, None), (-2, ""), (-3, " \n\t\n"), (-4, "a b c a b c a"), (-5, "x y \U0001f600 | <\n\na\r\na\r"), (-6, "same " * 30_000), (None, "w")]
    docs = docs.union(spark.createDataFrame(extra, "doc_id long, text string")).withColumn("id", F.lit("clash"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = judge_documents(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(texts[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)


def test_failing_lines_are_removed(spark):
    """Made-up page with a menu between two paragraphs."""
    rows = [(1, "First words.\n\nHome | News | Sport | Video\nLast words.\n"), (2, None), (3, "All | is | lost | here")]
    got = {r.doc_id: (r.text, r.n_lost_words) for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("First words.\n\nLast words.\n", 7), 2: ("", 0), 3: ("", 7)}


def test_menus_furniture_and_repeated_lines_are_removed(spark):
    """Made-up pages: one of menu and consent lines alone, one story among them."""
    menu = ["Home", "News", "Sport", "My account"]
    furniture = ["This site uses cookies.", "Subscribe to our newsletter", "Read more", "\u00a9 2020 All rights reserved."]
    story = ["A heading", "The old ferry left the harbour at nine and reached the island before noon.", "Nobody had asked it to accept the mail."]
    page = [f"{line} {k}" if line in menu else line for k in range(12) for line in menu + furniture]
    rows = [(1, "\n".join(page)), (2, "\n".join(menu + story + furniture + story[1:])), (3, "one\n\none\n\ntwo.")]
    got = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == "" and got[1].n_lost_words == got[1].n_words and not got[1].kept
    assert got[2].text.split("\n") == story[1:]  # a heading right below a menu counts as part of it
    assert got[3].text == "one\n\n\ntwo."


def test_rules_keep_good_documents(spark, sf001):
    judged = judge_documents(spark.read.parquet(f"{sf001}/documents.parquet"))
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = judged.join(labels, "doc_id").where("n_words >= 50").select("quality", F.col("kept").cast("int").alias("kept")).collect()
    right = np.mean([r.quality == r.kept for r in rows])
    assert right > 0.97


def test_classifier_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(training_rows(docs, labels, "doc_id", "text", "quality", 5000))
    rows = score_quality(docs, model).join(labels, "doc_id").where(held_out("doc_id")).collect()
    assert np.mean([(r.score >= 0.3) == r.quality for r in rows]) > 0.95
    odd_texts = spark.createDataFrame([(None, "a"), ("", "b"), ("word " * 50_000, "c")], "text string, score string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd_texts, model).collect())
    assert score_quality(odd_texts.limit(0), model).count() == 0


def test_training_without_rows_or_with_one_class():
    for y in (np.zeros(0), np.ones(8)):
        model = boosted_trees.fit(np.ones((len(y), 3)), y)
        assert 0 < model.score(np.zeros((2, 3)))[0] < 1


def test_trees_and_their_sql_agree(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(2000, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    model = boosted_trees.fit(x, y, trees=20, depth=3)
    assert ((model.score(x) > 0.5) == y).mean() > 0.97
    frame = spark.createDataFrame(x[:200].tolist(), "a double, b double, c double")
    got = [r.p for r in frame.select(F.expr(model.sql(["a", "b", "c"])).alias("p")).collect()]
    assert np.allclose(got, model.score(x[:200]))
