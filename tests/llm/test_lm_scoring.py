"""Language-model scores: word counts against a plain count, the byte model by held-out text and by its invariants."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerolith.llm import context_mixing
from aerolith.llm.context_mixing import Learner, as_logits, log10_probabilities, prefix_code
from aerolith.llm.lm_scoring import run_lm_scoring, score_texts


def tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), ""]


def sentences(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    words = ["river", "stone", "walks", "Over", "the", "quiet", "harbour", "and", "12", "boats.", "ÉCOLE", "straße"]
    return [" ".join(draw.choices(words, k=draw.randrange(1, 60))) for _ in range(n)]


def test_word_counts_equal_a_plain_count(spark, tmp_path):
    texts = [*sentences(80, 1), None, "", "  \n\t ", "\x1cOdd\x85space\xa0here", "once-only words", "same row", "same row", "y" * 70_000]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(5, texts[5], "clash", 2), (None, "no id the", "clash", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, n long")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = run_lm_scoring(spark, str(tmp_path))
    assert got.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    held = [r[0] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 2 for r in rows]
    counts = Counter(w for r, h in zip(rows, held) if not h for w in tokens(r[1]))
    total = sum(counts.values())
    want = []
    for row, out in zip(rows, held):
        words = tokens(row[1])
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        want.append((row[0], out, len(words), sum(counts[w] > 0 for w in words), total, base))
    result = sorted((tuple(r) for r in got.collect()), key=repr)
    for a, b in zip(result, sorted(want, key=repr), strict=True):
        assert a[:5] == b[:5] and a[5] == pytest.approx(b[5], rel=1e-9)
        assert a[6] < 0


def test_rare_words_travel_to_their_counts(spark, monkeypatch):
    from aerolith.llm import lm_scoring

    docs = spark.createDataFrame([(i, t) for i, t in enumerate(sentences(60, 2))], "doc_id long, text string")
    want = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") > 20, bits=12).collect()}
    monkeypatch.setattr(lm_scoring, "COMMON_SHARE", 15)  # only words with a fifteenth of all tokens are common
    for row in score_texts(docs, F.col("doc_id") > 20, bits=12).collect():
        assert row.n_known == want[row.doc_id].n_known and row.base_score == pytest.approx(want[row.doc_id].base_score)


def test_nothing_to_learn_from_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, F.lit(None).cast("boolean"), bits=12).collect()}
    assert (got[1].n_tokens, got[1].n_known, got[1].train_tokens, got[1].base_score) == (3, 0, 0, 0)
    assert got[1].score < got[2].score < 0
    assert score_texts(docs.limit(0), F.lit(True), bits=12).collect() == []


def test_long_texts_come_to_python_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 100, 1, 1).selectExpr("id doc_id", "repeat('long text ', 20000) text")
    score_texts(docs.limit(0), F.lit(True), bits=12)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    got = docs.mapInArrow(sizes, "rows long, size long").collect()
    assert sum(r.rows for r in got) == 100
    assert max(r.size for r in got) < 5_000_000


def learned(texts: list[str], bits: int = 16) -> context_mixing.Mixer:
    learner = Learner(bits)
    for i in range(0, len(texts), 100):
        learner.learn(pa.array(texts[i : i + 100]))
    return learner.mixer_of(learner.state(), as_logits(np.concatenate(learner.counts)))


def test_held_out_text_of_the_same_kind_costs_least():
    model = learned(sentences(2000, 3))
    held, other = sentences(50, 4), ["".join(reversed(t)) for t in sentences(50, 4)]

    def bits_a_byte(texts: list[str]) -> float:
        return -log10_probabilities(pa.array(texts), model).sum() / math.log10(2) / sum(len(t.encode()) for t in texts)

    # Words are drawn from twelve: log2(12) bits for about 6.3 bytes is 0.57 bits a byte.
    assert bits_a_byte(held) < 0.85
    assert bits_a_byte(other) > 2 * bits_a_byte(held)


def test_a_score_depends_on_its_text_alone(monkeypatch):
    model = learned(sentences(300, 5))
    texts = ["", "a", *sentences(20, 6), "w" * 100 + " end", "é🦉 " * 50]
    alone = [log10_probabilities(pa.array([t]), model)[0] for t in texts]
    assert np.allclose(log10_probabilities(pa.array(texts), model), alone)
    monkeypatch.setattr(context_mixing, "SPAN", 37)
    assert np.allclose(log10_probabilities(pa.array(texts), model), alone)


def test_next_bytes_have_probabilities_that_add_up_to_one():
    starts, nodes, bits = prefix_code()
    assert sum(0.5 ** (b - a) for a, b in zip(starts[:-1], starts[1:])) == 1
    assert len({tuple(zip(nodes[a:b], bits[a:b])) for a, b in zip(starts[:-1], starts[1:])}) == 256


def test_places_with_equal_contexts_are_predicted_once_and_counted_each_time(monkeypatch):
    predicted = []
    predict = context_mixing.Mixer.predict
    monkeypatch.setattr(context_mixing.Mixer, "predict", lambda self, nodes, slots: predicted.append(len(nodes)) or predict(self, nodes, slots))
    texts = sentences(400, 7)
    starts = prefix_code()[0]
    decisions = int(np.diff(starts)[np.frombuffer(b"".join(t.encode() + b"\xff" for t in texts), np.uint8)].sum())
    learner = Learner(16)
    learner.learn(pa.array(texts))
    assert learner.decisions == decisions
    assert [c.sum() for c in learner.counts] == [decisions] * context_mixing.CONTEXTS
    assert sum(predicted) < decisions / 4
    predicted.clear()
    log10_probabilities(pa.array(texts), learner.mixer_of(learner.state(), as_logits(np.concatenate(learner.counts))))
    assert 0 < sum(predicted) < decisions / 4


def test_texts_longer_than_a_block(monkeypatch):
    model = learned(sentences(300, 5))
    texts = ["", *sentences(30, 8), " ".join(sentences(20, 9)), ""]
    whole = log10_probabilities(pa.array(texts), model)
    monkeypatch.setattr(context_mixing, "BLOCK", 256)
    assert np.allclose(log10_probabilities(pa.array(texts), model), whole)
