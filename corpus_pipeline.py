"""Prepare a document table for language-model training, stage by stage.

Documents pass the quality rules, keep one of each group of near duplicates,
lose their secrets, are mixed to their sources' target weights and are cut into
SentencePiece ids. Every stage works on all that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbridge.llm import mixing, pieces, quality, secrets, simhash
from costbridge.llm.common import saved
from costbridge.session import new_run_dir


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the strict policy of the quality rules."""
    return quality.accepted(docs, quality.STRICT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Each row is judged by its own text, so ids may be null or occur again; a
    document without an id is kept only if none of its group has one.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    found = (simhash.near_duplicates(rows, "_row", shingle=3, distance=3).withColumnRenamed("id", "_row")
             .join(rows.select("_row", "doc_id"), "_row"))
    first = found.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    gone = found.select("_row").join(first.select("first._row"), "_row", "left_anti")
    return rows.join(gone, "_row", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    return secrets.redact(docs, secrets.fit(secrets.training_samples(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of words.

    Id and text together tell documents apart, as ids may be null or occur again.
    """
    return mixing.mix(docs.withColumn("_key", F.xxhash64("doc_id", "text")), "_key").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of each document as SentencePiece ids.

    The model lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.sampled(docs, model).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
