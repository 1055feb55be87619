"""Strict personal-data formats against the plain patterns, and what the trees add."""

import hashlib
import re

from pyspark.sql import functions as F

from aerolith.llm.personal_data import HELD, KINDS, LOOSE, STRICT, candidate_spans, example_sentences, find_personal_data, run_personal_data, span_text

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        total = sum(sum(divmod(2 * int(c), 10)) if k % 2 else int(c) for k, c in enumerate(digits[::-1]))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    found = [(m.start(), i, m.end()) for i, k in enumerate(KINDS) for m in re.finditer(PLAIN[k], text or "") if valid(k, m[0])]
    return ",".join(f"{KINDS[i]}:{a}:{b}" for a, i, b in sorted(found))


# Made-up addresses and numbers.
ODD = [
    None, "", "a@b.c_x@d.e+f@g.h", "\U0001f600 x@y.zz é 1.2.3.4.5.6.7.8 300.1.1.1 000255.0.0.1", "4111 1111-1111 1111  4111111111111112",
    "+1 (642) 555-8592, +12, +1 2345678901234567", "7" * 20_000, "1 " * 20_000, "a" * 50_000 + "@", "x@y.z " * 3000, "+4 " + "(" * 5000, "@@@ . +",
]


def test_strict_spans_match_plain_patterns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-i, t) for i, t in enumerate(ODD, 1)], "doc_id long, text string"))
    got = find_personal_data(docs).select("doc_id", span_text(F.filter("spans", lambda s: s["strict"])).alias("s")).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(got) == len(texts)
    assert {r.doc_id: r.s for r in got} == {i: plain_spans(t) for i, t in texts.items()}


def test_texts_without_what_a_match_holds_are_not_searched(spark):
    """Each search stands behind a quick look, which lets every text with a match through."""
    made_up = ["1111.2222/3333_4444", "a:b:c:d", "::1 1:::", "x [at] y [dot] z", "12 345 678", "(12)--3456.789", "0.0.0.0", "+1-1", "1 1", "é@é a@b.c"]
    texts = spark.createDataFrame([(t,) for t in [*filter(None, ODD), *made_up, *(t for _, t, _ in example_sentences())]], "text string")
    plan = candidate_spans(texts.select(F.lit(0).alias("row"), F.lit(0).alias("id"), "text"))._jdf.queryExecution().optimizedPlan().toString()
    for kind in KINDS:
        for pattern, held in zip((STRICT[kind], LOOSE[kind]), HELD[kind], strict=True):
            found = texts.where(F.size(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))) > 0)
            assert found.count() and not found.where(~F.col("text").rlike(held)).count()
            assert f", {held})" in plan


def test_added_spans(spark):
    """Made-up contacts in loose formats are found, other numbers are left alone."""
    rows = [
        (1, "please call (642) 555-8592 now"), (2, "mail ann (at) mail (dot) com today"), (3, "on the date 12.345.678 of"),
        (4, "please phone +1 (642) 555-8592 now"), (4, "please phone +1 (642) 555-8592 now"),
    ]
    got = sorted((r.doc_id, r.s) for r in find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).select("doc_id", span_text(F.col("spans")).alias("s")).collect())
    assert got == [(1, "phone:12:26"), (2, "email:5:28"), (3, ""), (4, "phone:13:30"), (4, "phone:13:30")]


def test_query_digest(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in run_personal_data(spark, sf001).collect():
        plain = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(plain.encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(plain.count(f"{k}:") for k in KINDS)
        assert set(filter(None, plain.split(","))) <= set(r.spans.split(","))
