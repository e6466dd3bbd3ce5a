"""Prepare a training corpus: keep good documents, one of each group of near copies, without benchmark
text or secrets, and pack them into training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``sf_dir`` holds the tables
``labels`` and ``benchmark``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import (compression_quality, decontamination, secret_scan, sequence_packing,
                           similarity_join)
from churnlens.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = compression_quality.learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = compression_quality.score_quality(docs, model)
    return scored.where(F.col("score") >= compression_quality.GOOD_SCORE).select("document.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similarity_join.keep_first_of_similar(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the evaluation benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials inside the texts."""
    return secret_scan.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document its place in the training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], sequence_packing.VOCABULARY_FILE)
    return sequence_packing.pack_documents(docs.select("doc_id", "text"), vocabulary,
                                           keep=["doc_id"]).select("document.*", "*").drop("document")


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark decontamination", drop_benchmark),
    ("secret scan", mask_secrets),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each one's result is written and read again."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
