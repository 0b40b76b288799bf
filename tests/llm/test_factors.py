"""Copied passages against a search of every window."""

from __future__ import annotations

import hashlib
import random

from costbridge.llm import factors, queries


def left_words(texts: list[tuple], length: int = 20) -> list[tuple]:
    """(id, words, kept words) by looking up every window; ids rank by value, null last."""
    def rank(key):
        return key is None, key or 0

    first: dict[tuple, tuple] = {}
    split = [(i, (t or "").encode().split()) for i, t in texts]
    for i, words in split:
        for k in range(len(words) - length + 1):
            window, place = tuple(words[k:k + length]), (*rank(i), k)
            first[window] = min(first.get(window, place), place)
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - length + 1):
            if first[tuple(words[k:k + length])] < (*rank(i), k):
                gone.update(range(k, k + length))
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out, key=repr)


def result(frame, **options) -> list[tuple]:
    return sorted((tuple(r)[:4] for r in factors.without_copies(frame, **options).collect()), key=repr)


def test_copies_of_texts_and_passages(spark, docs, texts, nothing, monkeypatch):
    assert result(docs) == left_words(texts)
    monkeypatch.setattr(factors, "CHUNK_WORDS", 300)
    assert result(docs, length=7) == left_words(texts, 7)
    assert result(nothing) == []


def test_random_texts_with_null_and_repeated_ids(spark):
    rng = random.Random(6)
    passages = [[str(rng.randrange(50)) for _ in range(rng.randint(15, 40))] for _ in range(6)]
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rng.randint(0, 5)):
            part = rng.choice(passages)
            a = rng.randint(0, 8)
            words += part[a:] if rng.random() < 0.7 else [str(rng.randrange(3)) for _ in range(rng.randint(0, 30))]
        texts.append((rng.choice([None, *range(90)]), " ".join(words)))
    frame = spark.createDataFrame(texts + texts[:5], "doc_id long, text string").repartition(6)
    assert result(frame) == left_words(texts + texts[:5])


def test_factors_name_their_source(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    frame = spark.createDataFrame([(3, f"a b {passage}"), (8, f"x {passage} y"), (9, f"{passage[-150:]} z")],
                                  "doc_id long, text string")
    rows = {r.id: r for r in factors.without_copies(frame).collect()}
    assert [tuple(f) for f in rows[8].factors] == [(1, 61, 3, 2)] and rows[8].kept == "x y" and not rows[3].factors
    (first, end, source, start), = rows[9].factors
    assert (source, start - first) == (3, 62 - end) and rows[9].n_removed == end - first


def test_digests_of_kept_words(spark, odd_dir):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    want = {i: rest for i, *rest in left_words(texts)}
    rows = queries.repeated_passages(spark, odd_dir)
    assert {r.doc_id: [r.n_words, r.n_removed, r.kept_sha256] for r in rows.collect()} == {
        i: [n, gone, hashlib.sha256(kept.encode()).hexdigest()] for i, (n, gone, kept) in want.items()}
