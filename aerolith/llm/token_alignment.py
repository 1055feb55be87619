"""Align the tokens that two tokenizers cut from the same texts.

Both tokenizers' tokens are laid over the text's bytes.  A galloping intersection
of their end offsets finds the bytes at which both end: the shorter list drives an
exponential and then a binary search into the longer one.  Common ends cut the
tokens into groups that cover the same bytes, and their ranks in both lists say
which tokens a group holds.  Tokens that end together are linked, and the links
are counted over the whole corpus.
"""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.arrow_text import small_batches, text_bytes
from aerolith.session import bound_arrow_batches, job_dir

# Neither tokenizer joins anything over a single space between two other characters.
WORD_EDGE = re.compile(r"(?<=\S) (?=\S)")
SPACE = "▁"  # stands for a space in the second tokenizer's pieces
ENCODED = 10_000  # words encoded at a time
JOINED = 32  # words that the first tokenizer gets in one string
IDS = 1 << 32

ALIGNED = {"n_a": "long", "n_b": "long", "n_groups": "long", "links_a": "array<int>", "links_b": "array<int>", "groups_sha256": "string"}


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def slices(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """``data`` cut at ``starts`` (len + 1) into binary values."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)])


@dataclass
class Tokens:
    """Tokens of a list of words end to end: their ids and byte sizes, and where each word starts in them (len + 1)."""

    ids: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray

    def of(self, words: np.ndarray) -> Tokens:
        """The same with no tokens for words outside the mask ``words``."""
        counts = np.diff(self.starts)
        kept = np.repeat(words, counts)
        return Tokens(self.ids[kept], self.sizes[kept], np.append(0, np.cumsum(counts * words)))


def end_to_end(found: list[list[int]]) -> tuple[np.ndarray, list[int]]:
    """All ids of the lists, and how many each list has."""
    return np.fromiter(chain.from_iterable(found), np.int64), [len(x) for x in found]


class Encoder:
    """Token ids of words, each with a space before it, and every token's bytes."""

    def __init__(self, encode, token_bytes: list[bytes]):
        self.encode = encode
        self.tokens = pa.array(token_bytes, pa.large_binary())

    def words(self, words: list[str]) -> tuple[Tokens, np.ndarray]:
        """The words' tokens, and whether a word's tokens spell it unchanged."""
        counts, ids = [0], [np.empty(0, np.int64)]
        for i in range(0, len(words), ENCODED):
            found, sizes = self.encode(words[i : i + ENCODED])
            counts.extend(sizes)
            ids.append(found)
        ids, starts = np.concatenate(ids), np.cumsum(counts)
        data, ends = text_bytes(self.tokens.take(pa.array(ids)))
        wanted = pa.array([b" " + w.encode() for w in words], pa.large_binary())
        return Tokens(ids, np.diff(ends), starts), pc.equal(slices(data, ends[starts]), wanted).to_numpy(zero_copy_only=False)


@lru_cache(maxsize=2)
def byte_encoder(model: bytes) -> Encoder:
    """A byte-level BPE tokenizer from its JSON file; special tokens' names in texts are plain text."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.encode_special_tokens = True
    alphabet = byte_alphabet()
    names = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    token_bytes = [bytes(alphabet[c] for c in t) if all(c in alphabet for c in t) else t.encode() for t in names]

    sizes = np.array([len(t) for t in token_bytes])

    def ids_of(texts: list[str]) -> tuple[np.ndarray, list[int]]:
        return end_to_end([e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def encode(words: list[str]) -> tuple[np.ndarray, list[int]]:
        # Joined words cost less; those with white space at an end would change their neighbours' tokens.
        alone = [i for i, w in enumerate(words) if not w or w[0].isspace() or w[-1].isspace()]
        cuts = sorted({*range(0, len(words), JOINED), *alone, *(i + 1 for i in alone), len(words)})
        ids, _ = ids_of([" " + " ".join(words[a:b]) for a, b in pairwise(cuts)])
        token_ends, word_ends = sizes[ids].cumsum(), np.cumsum([len(w.encode()) + 1 for w in words])
        last = np.searchsorted(token_ends, word_ends)
        if len(ids) and token_ends[-1] == word_ends[-1] and (token_ends[last] == word_ends).all():
            return ids, np.diff(last, prepend=-1).tolist()
        return ids_of([" " + w for w in words])  # the tokenizer changes some word

    return Encoder(encode, token_bytes)


@lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> Encoder:
    """A SentencePiece tokenizer with byte fallback, which adds the space before a text itself."""
    from sentencepiece import SentencePieceProcessor

    tokenizer = SentencePieceProcessor(model_proto=model)
    names = [tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size())]
    if any(SPACE in t.lstrip(SPACE) for t in names):
        raise ValueError("pieces that join words need whole texts")
    token_bytes = [bytes([int(t[3:5], 16)]) if tokenizer.is_byte(i) else t.replace(SPACE, " ").encode() for i, t in enumerate(names)]
    return Encoder(lambda words: end_to_end(tokenizer.encode(words, num_threads=1)), token_bytes)


def common_ranks(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Ranks in ``a`` and in ``b`` of the values that both ascending lists hold, by galloping."""
    if len(a) > len(b):
        return common_ranks(b, a)[::-1]
    short, long = [], []
    at, last = 0, len(b)
    for rank, value in enumerate(a):
        if at < last and b[at] < value:
            step = 1
            while at + step < last and b[at + step] < value:
                step *= 2
            at = bisect_left(b, value, at + step // 2 + 1, min(at + step, last))
        if at == last:
            break
        if b[at] == value:
            short.append(rank)
            long.append(at)
            at += 1
    return short, long


def gathered(values: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The slices of ``values`` named by ``chosen``, end to end; slice i starts at ``starts[i]`` and ends where the next one starts."""
    sizes = np.diff(starts)[chosen]
    ends = np.cumsum(sizes)
    return values[np.repeat(starts[chosen] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=2)
def marked_ids(most: int) -> pa.Array:
    """Ids up to ``most`` in decimal behind a comma, then behind a semicolon, then behind a bar."""
    return pa.array([f"{mark}{i}" for mark in ",;|" for i in range(most)], pa.large_string())


def written_groups(a: Tokens, b: Tokens, ends_a: np.ndarray, ends_b: np.ndarray) -> pa.Array:
    """``;a1,a2|b1;a3|b2,b3`` for each word, from the ranks at which the groups end in both lists."""
    most = 1 << int(max(a.ids.max(initial=0), b.ids.max(initial=0))).bit_length()
    first_a, first_b = np.append(0, ends_a + 1)[:-1], np.append(0, ends_b + 1)[:-1]
    marked_a, marked_b = a.ids.copy(), b.ids.copy()
    marked_a[first_a] += most
    marked_b[first_b] += 2 * most
    out = np.empty(len(marked_a) + len(marked_b), np.int64)
    out[np.arange(len(marked_a)) + np.repeat(first_b, ends_a - first_a + 1)] = marked_a
    out[np.arange(len(marked_b)) + np.repeat(ends_a + 1, ends_b - first_b + 1)] = marked_b
    data, ends = text_bytes(marked_ids(most).take(pa.array(out)))
    return slices(data, ends[a.starts + b.starts])


def align_batch(texts: pa.Array, first: Encoder, second: Encoder) -> list[pa.Array]:
    """The columns of ``ALIGNED`` for each text.

    A word's last byte is a common end, so each distinct word is aligned once.
    """
    words = [WORD_EDGE.split(t) if t else [] for t in texts.to_pylist()]
    coded = pa.array(chain.from_iterable(words), pa.string()).dictionary_encode()
    codes, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    (a, good_a), (b, good_b) = first.words(distinct), second.words(distinct)
    good = good_a & good_b
    a, b = a.of(good), b.of(good)
    ends_a, ends_b = (np.array(r, np.int64) for r in common_ranks(a.sizes.cumsum().tolist(), b.sizes.cumsum().tolist()))
    groups, links = written_groups(a, b, ends_a, ends_b), np.searchsorted(ends_a, a.starts)

    counts = np.array([len(x) for x in words], np.int64)
    text = np.repeat(np.arange(len(words)), counts)
    whole = np.bincount(text[~good[codes]], minlength=len(words)) == 0
    codes, text = codes[whole[text]], text[whole[text]]
    n_a, n_b, n_groups = (np.bincount(text, np.diff(x)[codes], len(words)).astype(np.int64) for x in (a.starts, b.starts, links))
    offsets = pa.array(np.append(0, n_groups.cumsum()), pa.int32())
    linked = [pa.ListArray.from_arrays(offsets, pa.array(gathered(ids, links, codes), pa.int32())) for ids in (a.ids[ends_a], b.ids[ends_b])]
    data, ends = text_bytes(groups.take(pa.array(codes)))
    at = ends[np.append(0, np.cumsum(counts * whole))]
    digests = [hashlib.sha256(data[x + 1 : y]).hexdigest() if x < y else "" for x, y in zip(at[:-1], at[1:], strict=True)]
    return [pa.array(n_a), pa.array(n_b), pa.array(n_groups), *linked, pa.array(digests, pa.string())]


def align_tokens(docs: DataFrame, byte_model: bytes, piece_model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text's tokens by both tokenizers (A byte-level BPE, B SentencePiece), grouped by the bytes at which both end.

    Returns for each row the id column, ``n_a`` and ``n_b`` tokens, ``n_groups``, the
    ids that end together as ``links_a`` and ``links_b``, and ``groups_sha256``, the
    digest of all groups in order (``a1,a2|b1;a3|b2,b3``).  Every token has a byte at
    least, so a token is in one link at most and each group ends with one.

    Null and empty texts, and texts that a tokenizer changes (as by Unicode
    normalisation), have no tokens: zeros, empty lists and an empty digest.  Ids may be
    null or repeat.  Texts are encoded and aligned by their distinct words, which gives
    the same tokens and groups as whole texts do and keeps very long ones small.
    """
    bound_arrow_batches(docs.sparkSession)
    models = docs.sparkSession.sparkContext.broadcast((byte_model, piece_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_encoder(models.value[0]), piece_encoder(models.value[1])
        for batch in small_batches(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["id"], *align_batch(batch["text"], first, second)], names=["id", *ALIGNED])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, " + ", ".join(f"{name} {kind}" for name, kind in ALIGNED.items())
    return texts.mapInArrow(align, schema).withColumnRenamed("id", id_column)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each pair of ids (``a``, ``b``, ``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch[c].flatten().to_numpy() for c in ("links_a", "links_b"))
            pairs, n = np.unique(a * np.int64(IDS) + b, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs // IDS), pa.array(pairs % IDS), pa.array(n)], names=["a", "b", "n"])

    return aligned.select("links_a", "links_b").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of the links.

    ``count_sum`` adds up the corpus-wide counts of a text's links, and ``n_best``
    counts the links whose pair is the most frequent one of its second id, ties included.

    The counts go to every task.  Of two tokens that end at the same byte of a text,
    one is the other's suffix, so there are no more pairs than the vocabularies' tokens
    have suffixes, however large the corpus is.
    """
    bound_arrow_batches(aligned.sparkSession)
    found = link_counts(aligned).orderBy("a", "b").toPandas()
    pairs, counts = found["a"].to_numpy() * IDS + found["b"].to_numpy(), found["n"].to_numpy()
    best = (found["n"] == found.groupby("b")["n"].transform("max")).to_numpy()
    known = aligned.sparkSession.sparkContext.broadcast((pairs, counts, best))
    kept = [c for c in aligned.columns if c not in ("links_a", "links_b")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = known.value
        for batch in batches:
            a, b = (batch[c].flatten().to_numpy() for c in ("links_a", "links_b"))
            at = np.searchsorted(pairs, a * np.int64(IDS) + b)
            ends = np.cumsum(batch["n_groups"].to_numpy())
            sums = (np.append(0, x[at].cumsum(dtype=np.int64)) for x in (best, counts)) if len(at) else (np.zeros(1, np.int64),) * 2
            columns = [pa.array(x[ends] - x[np.append(0, ends[:-1])]) for x in sums]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *columns], names=[*kept, "n_best", "count_sum"])

    return aligned.mapInArrow(score, aligned.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema)


def run_token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align a byte-level and a SentencePiece tokenizer over all documents; their files are in ``tokenizers`` or ``TOKENIZER_DIR``."""
    place = tokenizers or os.environ["TOKENIZER_DIR"]
    models = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(place, name), "rb") as file:
            models.append(file.read())
    stored = job_dir(spark, "aligned")
    align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), *models).write.parquet(stored)
    scored = score_links(spark.read.parquet(stored))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
