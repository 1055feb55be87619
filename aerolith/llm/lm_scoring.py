"""Score texts with language models learned from the corpus: a context-mixing model of bytes, and smoothed word counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.arrow_text import small_batches
from aerolith.llm.context_mixing import Learner, Mixer, as_logits, log10_probabilities
from aerolith.session import bound_arrow_batches, job_dir, shared_dir

TABLE_BITS = 21
CELLS = 1 << 18  # counts that travel together
JOINED = 32  # tasks' counts that are added up at a time
SHARE_BYTES = 1 << 26  # input that a task learns from; each returns the counts of a whole model
COMMON_SHARE = 1_000_000  # a word is common with one in so many tokens; there can't be more common words than that


def learn_bytes(texts: DataFrame, bits: int = TABLE_BITS) -> Mixer:
    """Learn the context-mixing model from all ``texts`` (text).

    Each task learns online from its share of about ``SHARE_BYTES``.  The counts of all tasks are added up
    block by block in layers of ``JOINED``, the weights are averaged.  The model has
    about ``2**bits`` slots for each context, whatever the size of the corpus.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner(bits)
        for batch in batches:
            for small in small_batches([batch], "text", learner.block_bytes()):
                learner.learn(small["text"])
        if learner.decisions:
            part = TaskContext.get().partitionId()
            blocks = [c[i : i + CELLS] for c in learner.counts for i in range(0, len(c), CELLS)]
            for i, block in enumerate([learner.state(), *blocks]):
                yield pa.RecordBatch.from_pydict({"part": [part], "block": [i], "data": [block.astype(np.float32).tobytes()]})

    def add(same: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.float32).astype(np.float64) for x in same["data"])
        return pa.table({"part": [same["part"][0].as_py() // JOINED], "block": same["block"][:1], "data": [total.astype(np.float32).tobytes()]})

    schema = "part long, block long, data binary"
    stored = job_dir(texts.sparkSession, "learned")
    texts = texts.select("text")
    size = int(str(texts._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    tasks = max(size // SHARE_BYTES, texts.sparkSession.sparkContext.defaultParallelism)
    texts.coalesce(min(tasks, 1 << 30)).mapInArrow(learn, schema).write.option("compression", "zstd").parquet(stored)
    sums = texts.sparkSession.read.parquet(stored)
    most = sums.agg(F.max("part")).first()[0]
    while most:
        sums = sums.groupBy("block", F.floor(F.col("part") / JOINED).alias("group")).applyInArrow(add, schema)
        most //= JOINED

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch["block"].to_pylist(), batch["data"], strict=True):
                logits = as_logits(np.frombuffer(data.as_py(), np.float32)).tobytes() if block else data.as_py()
                yield pa.RecordBatch.from_pydict({"part": [0], "block": [block], "data": [logits]})

    learner = Learner(bits)
    blocks = {r.block: r.data for r in sums.mapInArrow(finish, schema).collect()}
    if not blocks:
        return learner.mixer_of(None, as_logits(np.concatenate(learner.counts)))
    logits = np.frombuffer(b"".join(blocks[i] for i in range(1, len(blocks))), np.int8)
    return learner.mixer_of(np.frombuffer(blocks[0], np.float32), logits)


def words_of(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, A to Z in lower case, each text's followed by one empty word; and their texts."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(column, "")))
    words, texts = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    kept = pc.not_equal(words, "")
    words, texts = words.filter(kept), texts[kept.to_numpy(zero_copy_only=False)]
    return pa.concat_arrays([words, pa.array([""] * len(column), words.type)]), np.append(texts, np.arange(len(column)))


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word stands in ``texts`` (word, n); the empty word is the end of a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for small in small_batches([batch], "text", 1 << 23):
                counts = words_of(small["text"])[0].value_counts()
                yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, learned: Column, id_column: str = "doc_id", text_column: str = "text", bits: int = TABLE_BITS) -> DataFrame:
    """Score every text of ``docs`` with models learned from the rows where ``learned`` is true.

    Returns for each row the id column, ``learned``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that the learned texts have), ``train_tokens``, ``base_score``
    (log10 probability by word counts plus one) and ``score`` (log10 probability of the
    text's bytes and its end by context mixing).

    Null counts as an empty text, which has an end alone.  Ids may be null or repeat.
    With nothing to learn from, every byte costs about what the prefix code gives it.
    Common words are counted where the text is; only the others travel to their counts.
    """
    shared_dir(docs.sparkSession)
    bound_arrow_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(learned, F.lit(False)).alias("learned"), F.col(text_column).alias("text"))
    training = texts.where("learned")
    mixer = learn_bytes(training, bits)
    counts = count_words(training).checkpoint()
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("n") * COMMON_SHARE >= tokens).toPandas()
    models = docs.sparkSession.sparkContext.broadcast((mixer, pa.array(common["word"], pa.string()), common["n"].to_numpy(np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, common, n = models.value
        logs = np.log10((n + 1) / (tokens + distinct + 1))
        for batch in batches:
            for small in small_batches([batch], "text", 1 << 21):
                words, owner = words_of(small["text"])
                at = pc.index_in(words, common)
                found = at.is_valid().to_numpy(zero_copy_only=False)
                places = at.drop_null().to_numpy()
                rows, size = small["row"].to_numpy(), len(small)
                whole = [
                    np.bincount(owner, minlength=size), np.bincount(owner[found], minlength=size),
                    np.bincount(owner[found], logs[places], size), log10_probabilities(small["text"], mixer),
                ]
                # A text's own row is named by what no word can be, and meets no count.
                own = pa.array([f" {r}" for r in rows], pa.string())
                yield pa.RecordBatch.from_arrays([own, pa.array(rows[:, None].tolist(), pa.list_(pa.int64())), small["id"], small["learned"], *map(pa.array, whole)], schema=kinds)
                rare = words.filter(pa.array(~found)).dictionary_encode()
                order = np.argsort(rare.indices.to_numpy(), kind="stable")
                ends = np.append(0, np.bincount(rare.indices.to_numpy(), minlength=len(rare.dictionary)).cumsum())
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows[owner[~found][order]]))
                nothing = [pa.nulls(len(lists), kinds.field(i).type) for i in range(2, len(kinds))]
                yield pa.RecordBatch.from_arrays([rare.dictionary, lists, *nothing], schema=kinds)

    from pyspark.sql.pandas.types import to_arrow_schema

    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    schema = f"word string, rows array<long>, id {texts.schema['id'].dataType.simpleString()}, learned boolean, n_tokens long, n_known long, common double, score double"
    empty = docs.sparkSession.createDataFrame([], schema)
    kinds = to_arrow_schema(empty.schema)
    found = numbered.mapInArrow(score, schema).join(counts, "word", "left").where("n_tokens is not null or n is not null")
    rare = F.when(F.col("n_tokens").isNull(), F.log10((F.col("n") + 1) / F.lit(float(tokens + distinct + 1))))
    found = found.withColumns({"rare": rare, "row": F.explode("rows")})
    whole = found.groupBy("row").agg(*(F.max(c).alias(c) for c in ("id", "learned", "n_tokens", "n_known", "common", "score")), F.sum("rare").alias("rare"), F.count("rare").alias("n_rare"))
    known = F.col("n_known") + F.col("n_rare")
    unseen = (F.col("n_tokens") - known) * F.lit(float(np.log10(1 / (tokens + distinct + 1))))
    return whole.select(
        F.col("id").alias(id_column), "learned", "n_tokens", known.alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common") + F.coalesce("rare", F.lit(0.0)) + unseen).alias("base_score"), "score",
    )


def run_lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with models learned from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_texts(docs, ~kept_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
