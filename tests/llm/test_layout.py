"""Sharding, mixing and the stages of the corpus pipeline."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

from costbridge.llm import mixing, sharding


def check_slots(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_even_shards_keep_equal_texts_together(docs, texts, nothing):
    rows = sharding.pack(docs, shards=4).collect()
    text = dict(texts)
    assert len(rows) == len(texts)
    for r in rows:
        raw = (text[r.id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
    home, filled = defaultdict(set), defaultdict(int)
    for r in rows:
        home[text[r.id]].add(r.shard)
        filled[r.shard] += r.size
    assert all(len(x) == 1 for t, x in home.items() if t is None or len(t) < 5000)
    assert sorted(filled) == [0, 1, 2, 3]
    check_slots(rows)
    assert sharding.pack(nothing, shards=4).count() == 0


def test_a_group_larger_than_a_shard_is_cut(spark):
    rows = [(i, "same text " * 5) for i in range(900)] + [(1000 + i, f"other {i} " * 6) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    packed = sharding.pack(frame, shards=8).collect()
    filled = defaultdict(int)
    for r in packed:
        filled[r.shard] += r.size
    assert len(filled) == 8 and max(filled.values()) < 1.05 * sum(filled.values()) / 8
    check_slots(packed)
    capacity = 6000
    filled = defaultdict(int)
    for r in sharding.pack(frame, capacity=capacity).collect():
        filled[r.shard] += r.size
    total = sum(filled.values())
    assert max(filled.values()) <= capacity and len(filled) <= 1.15 * total / capacity + 1


def test_best_fit_takes_the_tightest_shard():
    placed = sharding.pack_histogram([(1, 7.0, 1), (2, 5.0, 1), (3, 5.0, 1), (4, 3.0, 2), (5, 0.0, 3)], 10)
    assert placed == [(1, 0, 1, 0), (2, 0, 1, 1), (3, 0, 1, 1), (4, 0, 1, 0), (4, 1, 2, 2), (5, 0, 3, 0)]
    assert sharding.pack_histogram([(1, 6.0, 3)], 10, most=2) is None


def test_targets_share_what_others_cannot_take():
    assert mixing.cycle_weights(["b", None, "a", "c"]) == [1, 3, 3, 2]
    assert mixing.share([100, 10, 100], [3, 1, 2], 210, 2) == pytest.approx([114, 20, 76])
    assert mixing.share([], [], 0, 2) == [] and mixing.share([0, 5], [1, 1], 7.5, 2) == [0, 7.5]


def test_mix_meets_its_targets(spark, nothing):
    rows = [(i, "w " * (i % 50 + 1), None if i % 5 == 0 else f"s{i % 4 * (i % 3 > 0)}") for i in range(3000)]
    docs = spark.createDataFrame(rows + [(5000, None, "s1"), (5001, " \n", "s2")],
                                 "doc_id long, text string, source string").repartition(6)
    plan = mixing.plan(docs).collect()
    assert len(plan) == 3002
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in plan:
        assert r.size == len((dict((a, b) for a, b, _ in rows).get(r.id) or "").split()) and len(r.shards) <= 2
        size[r.source] += r.size
        taken[r.source] += r.size * len(r.shards)
        target[r.source] = r.target
    assert all(r.source_size == size[r.source] for r in plan)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - t) <= 0.01 * t for s, t in target.items())
    again = mixing.plan(docs.repartition(3)).collect()
    assert sorted((r.id, r.shards) for r in plan) == sorted((r.id, r.shards) for r in again)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.shards) for r in plan)
    assert mixing.plan(nothing).count() == 0 and mixing.mix(nothing).count() == 0


def test_pipeline_stages_keep_clean_documents_and_columns(spark, tmp_path):
    from corpus_pipeline import STAGES

    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(500)]
    rows = [(i, " ".join(rng.choices(words, k=60)), "s") for i in range(1, 30)]
    rows += [(100, rows[0][1], "s"), (101, "too short", None), (102, None, "s")]
    # Made up for the test.
    rows += [(103, " ".join(words[:40]) + " password=notarealone", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    seen = []
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(i)))
        before, docs = docs, spark.read.parquet(str(tmp_path / str(i)))
        if i < len(STAGES) - 1:
            assert docs.columns == before.columns
        seen.append({r.doc_id for r in docs.collect()})
    assert seen[0] == {*range(1, 30), 100, 103} and seen[1] == {*range(1, 30), 103} == seen[2]
    assert not spark.read.parquet(str(tmp_path / "2")).where("text like '%notarealone%'").count()
