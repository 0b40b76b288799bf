"""Near duplicates, repeated strings and components against brute force."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from costbridge.llm import components, repeats, simhash, vectors


def reach(nodes, links) -> dict:
    """Smallest node reachable from each node."""
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_rows_with_null_or_repeated_ids_are_judged_each(spark):
    """Made-up rows: a repeated id with a copy and a text of its own, exact repeats, and null ids."""
    one, two, three, four = (" ".join(f"{x}{i * i}" for i in range(50)) for x in "abcd")
    docs = spark.createDataFrame([(1, one, "s"), (1, one, "s"), (2, one, "s"), (2, two, "s"), (None, one, "s"),
                                  (None, three, "s"), (None, three, "s"), (None, four, "s")],
                                 "doc_id long, text string, source string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    want = Counter([(1, one), (2, two), (None, three), (None, four)])
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == want
    many = spark.range(400).select(F.when(F.col("id") % 2 == 0, 7).cast("long").alias("doc_id"),
                                   F.concat(F.lit("word "), F.col("id")).alias("text"), F.lit("s").alias("source"))
    mixed = Counter((r.doc_id, r.text) for r in corpus_pipeline.mix_sources(spark, many, "").collect())
    assert {i for i, _ in mixed} == {None, 7} and len(mixed) == 400 and set(mixed.values()) == {1, 2}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(1, 40)] + [(500, i) for i in range(100, 160)] + [(7, 7)]
    links += [(rng.randint(1000, 1100), rng.randint(1000, 1100)) for _ in range(70)]
    rng.shuffle(links)
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    real = [(a, b) for a, b in links if a != b]
    assert dict(map(tuple, got.collect())) == reach({x for p in real for x in p}, real)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, texts, nothing):
    prints = {i: plain_fingerprint(t) for i, t in texts}
    links = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = reach(prints, links)
    got = {r.id: (r.fingerprint % (1 << 64), r.component) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], want[i]) for i in prints}
    assert simhash.near_duplicates(nothing).count() == 0


def test_close_fingerprints_of_a_crowded_block(spark, monkeypatch):
    """More fingerprints than a task compares at a time, all within a few bits of each other."""
    monkeypatch.setattr(simhash, "MEET_ROWS", 20)
    rng = random.Random(8)
    prints = {i: 12345 ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 5))) % (1 << 63)
              for i in range(150)}
    rows = spark.createDataFrame([(p, i) for i, p in prints.items()], "fingerprint long, rep long")
    rows = rows.dropDuplicates(["fingerprint"])
    kept = {r.rep: r.fingerprint for r in rows.collect()}
    links = [(a, b) for a, b in itertools.combinations(kept, 2) if (kept[a] ^ kept[b]).bit_count() <= 3]
    found = [tuple(r) for r in simhash._links(rows, 3, 6).collect()]
    assert reach(kept, found) == reach(kept, links)


def repeated_spans(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), dtype=bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        out.append([tuple(x) for x in repeats.runs(gone).tolist()])
    return out


@pytest.mark.parametrize("crowded", [False, True])
def test_repeated_strings(docs, texts, nothing, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(repeats, "SHARD_CONTEXTS", 2)
        monkeypatch.setattr(repeats, "ARRAY_BYTES", 3000)
    raw = [(t or "").encode() for _, t in texts]
    want = {}
    for (i, _), text, spans in zip(texts, raw, repeated_spans(raw, 200)):
        rest = b"".join(text[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(s for s, _ in spans), len(text)]))
        want[i] = (len(text), len(text) - len(rest), len(spans), hashlib.sha256(rest).hexdigest(), spans)
    got = {r.id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, [tuple(s) for s in r.spans])
           for r in repeats.removed(docs).collect()}
    assert got == want
    assert repeats.removed(nothing).count() == 0


def test_repeated_strings_across_blocks(monkeypatch):
    """Contexts don't depend on where a long text is cut into blocks."""
    rng = random.Random(2)
    text = bytes(rng.choices(b"abc ", k=5000))
    whole = repeats.contexts(text, 200)
    monkeypatch.setattr(repeats, "BLOCK", 700)
    parts = repeats.contexts(text, 200)
    owner = [np.repeat(x[0], x[3]) for x in (whole, parts)]
    assert (owner[0] == owner[1]).all() and len(owner[0]) == 4801


@pytest.mark.parametrize("size, frames", [(1 << 22, 1), (100_000, 4)])
def test_contexts_of_many_texts_share_frames(monkeypatch, size, frames):
    rng = random.Random(3)
    texts = [bytes(rng.choices(b"abc ", k=rng.choice([0, 150, 900]))) for _ in range(900)]
    monkeypatch.setattr(repeats, "FRAME_BYTES", size)
    got = list(repeats.context_frames([pd.DataFrame({"row": range(900), "text": texts})], 200))
    assert len(got) == frames
    want = [(row, *(int(x) for x in found)) for row, text in enumerate(texts)
            for found in zip(*repeats.contexts(text, 200)[2:])]
    assert list(pd.concat(got)[["row", "start", "count"]].itertuples(index=False, name=None)) == want


def test_vector_groups(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).tolist(), i % 3) for i in range(120)]
    rows += [(200 + i, (np.array(rows[i][1]) * 2 + rng.normal(size=8) * 0.12).tolist(), rows[i][2]) for i in range(90)]
    rows += [(300 + i, rows[i][1], rows[i][2]) for i in range(10)] + [(320 + i, rows[0][1], 0) for i in range(5)]
    odd = [None, [0.0] * 8, [1.0, None, *[0.0] * 6], [math.nan] * 8, [math.inf] * 8, []]
    rows += [(400 + i, v, 0) for i, v in enumerate(odd)] + [(410, rows[0][1], None), (411, [1.0, 0.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    good = {i: (np.float32(v).astype(float), g) for i, v, g in rows
            if g is not None and vectors.unit(None if v is None else np.array(v)) is not None}
    links = [(a, b) for (a, (x, g)), (b, (y, h)) in itertools.combinations(good.items(), 2)
             if g == h and len(x) == len(y) and x @ y / math.sqrt((x @ x) * (y @ y)) >= 0.98]
    degree, label = Counter(n for pair in links for n in pair), reach([r[0] for r in rows], links)
    for size in (2048, 7):
        vectors.CELL_ROWS, kept = size, vectors.CELL_ROWS
        got = {r.id: (r.n_links, r.component) for r in vectors.near_duplicates(frame).collect()}
        vectors.CELL_ROWS = kept
        assert got == {r[0]: (degree[r[0]], label[r[0]]) for r in rows}
    assert vectors.near_duplicates(frame.where("false")).count() == 0
