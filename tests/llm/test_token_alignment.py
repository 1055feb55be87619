"""Token alignment against whole texts encoded at once and every pair of tokens compared."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers
from sentencepiece import SentencePieceProcessor

from aerolith.llm.token_alignment import align_tokens, byte_alphabet, common_ranks, run_token_alignment

TEXTS = [
    "The quick brown fox isn't here, it's in the   valley.\n\n\tNew line  ends ",
    "  two spaces first", " one space first", " ", "\n", "a", "", None,
    "Ünïcödé straße 東京都は大きい都市です。 Привет, мир! 🦉🦉 ②",
    "<s> is text </s> and <|endoftext|> too <0x41> <unk>",
    "non breaking   em space \u0085 next \x1c line ' s 't  'll",
    "12345 1 23 4.5e-6 $%^ &*( )) ==\t== || word|word",
    "repeated words repeated words repeated words", "repeated words repeated words repeated words",
    "▁ a real lower block ▁▁ x", "end\r\nof \r line",
]


def brute(texts: list[str | None]) -> list[tuple]:
    """Counts and digests from whole texts, by comparing all pairs of tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    alphabet, rows, links = byte_alphabet(), [], []
    for text in texts:
        a, b = [], []
        if text:
            ids = a_model.encode(" " + text, add_special_tokens=False).ids
            a = [(i, bytes(alphabet[c] for c in a_model.id_to_token(i))) for i in ids]
            for i in b_model.encode(text):
                piece = b_model.id_to_piece(i)
                b.append((i, bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()))
            whole = (" " + text).encode()
            if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
                a, b = [], []
        ends_a = [sum(len(t) for _, t in a[: i + 1]) for i in range(len(a))]
        ends_b = [sum(len(t) for _, t in b[: i + 1]) for i in range(len(b))]
        links.append([(a[i][0], b[j][0]) for i, x in enumerate(ends_a) for j, y in enumerate(ends_b) if x == y])
        groups, start = [], 0
        for end in [x for x in ends_a if x in ends_b]:
            groups.append("|".join(",".join(str(t[0]) for t, e in zip(side, ends) if start < e <= end) for side, ends in ((a, ends_a), (b, ends_b))))
            start = end
        rows.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    counts = Counter(x for text in links for x in text)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(na, nb, ng, len(x), sum(counts[p] == highest[p[1]] for p in x), sum(counts[p] for p in x), sha) for (na, nb, ng, sha), x in zip(rows, links)]


def test_equals_all_pairs_of_whole_texts(spark, tmp_path):
    words = ["ab", "The", "can't", "x" * 40, "é", "\n", "  ", "3.14", "tokenizers", "<s>", "日本語", ""]
    draw = random.Random(5)
    texts = TEXTS + [" ".join(draw.choices(words, k=draw.randrange(1, 30))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "clash", -1) for i, t in enumerate(texts)], "doc_id long, text string, links_a string, n_a int")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = run_token_alignment(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(r)[1:] for r in got.orderBy("doc_id").collect()] == brute(texts)


def test_empty_table_and_only_empty_texts(spark, tmp_path):
    docs = spark.createDataFrame([(None, None), (3, "")], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "blank" / "documents.parquet"))
    got = run_token_alignment(spark, str(tmp_path / "blank")).collect()
    assert sorted(map(tuple, got), key=repr) == [(3, 0, 0, 0, 0, 0, 0, ""), (None, 0, 0, 0, 0, 0, 0, "")]
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert run_token_alignment(spark, str(tmp_path / "none")).collect() == []


def test_long_texts_come_to_python_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 100, 1, 1).selectExpr("id doc_id", "repeat('long text ', 20000) text")
    align_tokens(docs, b"", b"")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    got = docs.mapInArrow(sizes, "rows long, size long").collect()
    assert sum(r.rows for r in got) == 100
    assert max(r.size for r in got) < 5_000_000


@pytest.mark.parametrize("seed", range(30))
def test_galloping_finds_the_common_values(seed):
    draw = random.Random(seed)
    a, b = (sorted(draw.sample(range(200), draw.randrange(0, n))) for n in (30, 190))
    for x, y in ((a, b), (b, a)):
        common = sorted(set(x) & set(y))
        assert common_ranks(x, y) == ([x.index(v) for v in common], [y.index(v) for v in common])


def test_byte_alphabet_is_that_of_the_tokenizer():
    alphabet = byte_alphabet()
    assert sorted(alphabet) == sorted(pre_tokenizers.ByteLevel.alphabet())
    shown = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str("é 🦉\n")
    assert bytes(alphabet[c] for word, _ in shown for c in word) == "é 🦉\n".encode()
