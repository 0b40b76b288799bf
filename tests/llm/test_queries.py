"""The queries over a folder's tables, as far as they add to their operators."""

from __future__ import annotations

import hashlib

from costbridge.llm import queries


def test_sampled_pieces_spell_every_document(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = queries.sampled_pieces(spark, odd_dir).select("doc_id", "text_sha256").collect()
    assert {r.doc_id for r in rows} == set(texts)
    assert all(r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in rows)


def test_shards_and_mix_hold_every_document(spark, odd_dir):
    n = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    shards = queries.document_shards(spark, odd_dir).collect()
    assert len(shards) == n and {r.shard for r in shards} == set(range(40))
    mix = queries.source_mix(spark, odd_dir).collect()
    assert len(mix) == n and all(r.taken <= 2 * r.size for r in mix)
