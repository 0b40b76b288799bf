"""The corpus operators applied to a folder's whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbridge.llm import (
    factors, language, middles, mixing, periods, pieces, quality, repeats, secrets, sharding, simhash, urls, vectors,
)

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its group of near duplicates."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=3)
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, with counts by fixed pattern."""
    docs = _table(spark, folder, "documents")
    ratios = secrets.fit(secrets.training_samples(docs))
    found = secrets.find(docs.select("doc_id", "text"), ratios)
    fixed = F.filter("spans", lambda s: s["kind"] < len(secrets.PATTERNS))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(secrets.KINDS)]
    return found.select(F.col("row.doc_id").alias("doc_id"), *counts,
                        F.sha2(secrets.described(fixed), 256).alias("base_sha256"),
                        secrets.described(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    return (sharding.pack(_table(spark, folder, "documents"), shards=40)
            .select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"),
                    "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measurements, failed rules and verdict."""
    rows = quality.ledger(_table(spark, folder, "documents"))
    return rows.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", (~quality.passes(quality.BASE)).alias("base_failed"),
                       quality.passes(quality.STRICT).alias("kept"), "failed")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources to their targets takes."""
    rows = mixing.plan(_table(spark, folder, "documents"))
    return rows.select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target",
                       (F.col("size") * F.size("shards")).cast("long").alias("taken"), "shards")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by what its path template holds.

    The labelled URLs are those whose path names a document with a quality label.
    """
    pages = _table(spark, folder, "pages")
    labels = _table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    number = F.regexp_extract(urls.path(F.col("url")), r"/(\d{1,18})(?:[./]|$)", 1)
    labelled = pages.select("url", number.try_cast("bigint").alias("doc_id"))
    return (urls.judge(pages, labelled.join(labels, "doc_id"), URL_RULES)
            .select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "template", "purity"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each page by its text, markup, address and host."""
    model = language.fit(_table(spark, folder, "documents"))
    return language.identify(_table(spark, folder, "pages"), model).withColumnRenamed("id", "page_id")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's links and group of near duplicates, and whether it stays."""
    found = vectors.near_duplicates(_table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled segmentations of each document into SentencePiece ids.

    ``text_sha256`` is the digest of the text that the ids decode to.
    The model lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = pieces.sampled(_table(spark, folder, "documents"), model, decoded=True).withColumnRenamed("id", "doc_id")
    return rows.select("*", F.sha2("text", 256).alias("text_sha256")).drop("text")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur again."""
    return repeats.removed(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def periodic_documents(docs: DataFrame) -> DataFrame:
    """Each document's longest periodic run of words, with digests of all runs and of the words left."""
    runs = F.col("runs")
    top = F.array_max(F.transform(runs, lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    rows = periods.collapsed(docs).select("*", top.alias("top"), F.array_join(F.transform(runs, lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "").alias("listed"))
    return rows.select(
        F.col("id").alias("doc_id"), F.size(runs).cast("long").alias("n_runs"),
        (-F.col("top.before")).alias("start"), "top.length", (-F.col("top.shorter")).alias("period"),
        F.expr("1000 * top.length div -top.shorter").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as a fill-in-the-middle sample, with digests of the sample and of the text rebuilt from it."""
    rows = middles.middles_last(_table(spark, folder, "documents"))
    return rows.select(F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(middles.restored("output", "form"), 256).alias("restored_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 20-word passages that start earlier in the corpus."""
    rows = factors.without_copies(_table(spark, folder, "documents"))
    return rows.select(F.col("id").alias("doc_id"), "n_words", "n_removed",
                       F.sha2("kept", 256).alias("kept_sha256"), "factors")
