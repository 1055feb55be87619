"""Build a training corpus from raw documents: a few passes, each written before the next one starts.

Bad documents go first, then all but one of near-duplicates, then leaks of benchmark
items.  What is left is mixed by source and dealt to shards of equal bytes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.llm.decontamination import find_leaks
from aerolith.llm.jaccard_join import near_duplicates, text_digest
from aerolith.llm.mixing import copies_to_take, word_count
from aerolith.llm.quality_classifier import fit_quality, score_quality, training_rows
from aerolith.llm.sharding import assign_shards
from aerolith.session import job_dir, shared_dir

LEAST_QUALITY = 0.3
SOURCE_WEIGHTS, MIX_SHARE = (3, 1, 2), 1.5
SHARDS = 24


def unused(docs: DataFrame, *names: str) -> list[str]:
    """``names``, each lengthened until no column of ``docs`` has it, so that no column is replaced."""
    taken = {c.lower() for c in docs.columns}
    out = []
    for name in names:
        while name in taken:
            name += "_"
        out.append(name)
    return out


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is at least ``LEAST_QUALITY``."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_quality(training_rows(docs, labels, "doc_id", "text", "quality", 20_000))
    (score,) = unused(docs, "quality_score")
    return score_quality(docs, model, score_column=score).where(F.col(score) >= LEAST_QUALITY).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each class of near-duplicates: the least id that has the class's first text."""
    digest, nth = unused(docs, "digest", "nth")
    firsts = near_duplicates(docs).select(F.col("class_text").alias(digest)).distinct()
    copies = Window.partitionBy(digest).orderBy(F.col("doc_id").asc_nulls_last(), *(c for c in docs.columns if c not in ("doc_id", "text")))
    one = docs.withColumn(digest, text_digest("text")).withColumn(nth, F.row_number().over(copies)).where(F.col(nth) == 1)
    return one.join(firsts, digest, "left_semi").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item; texts are told apart by their digests, since ids may repeat or be null."""
    (digest,) = unused(docs, "digest")
    named = docs.withColumn(digest, text_digest("text"))
    leaks = find_leaks(named, spark.read.parquet(f"{folder}/benchmark.parquet"), id_column=digest).select(digest).distinct()
    return named.join(leaks, digest, "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as its source's target weight asks for; repeats are repeated rows.

    The rows are stored with a number each, by which they get their copies: ids may repeat or be null.
    """
    stored, (row, repeats, repeat) = job_dir(spark, "numbered"), unused(docs, "row", "repeats", "repeat")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(stored)
    rows = spark.read.parquet(stored)
    taken = copies_to_take(rows.select(F.col(row).alias("id"), "source", word_count("text").alias("size")), SOURCE_WEIGHTS, MIX_SHARE)
    copies = taken.where("copies > 0").select(F.col("id").alias(row), F.expr("sequence(1, copies)").alias(repeats))
    return rows.join(copies, row).withColumn(repeat, F.explode(repeats)).select(docs.columns)


def deal_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their ``shard``."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is kept under ``spark.checkpoint.dir``."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
