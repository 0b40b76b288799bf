"""Periodic runs of words against a search of every period."""

from __future__ import annotations

import hashlib
import random
import time

from costbridge.llm import periods, queries


def all_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Maximal stretches for every period, the smallest period of each."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            match = at
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            if at - match + period >= max(least, 2 * period):
                found.setdefault((match - period, at - match + period), period)
            at = max(at, match + 1)
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repeating_words(rng: random.Random) -> list[int]:
    """Made-up words with some stretches that repeat, some within each other."""
    words = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(rng.randint(0, 150))]
    for _ in range(rng.randint(0, 3) if words else 0):
        a = rng.randrange(len(words))
        period = rng.randint(1, max(1, (len(words) - a) // 2))
        for i in range(a, rng.randint(a, len(words))):
            words[i] = words[a + (i - a) % period]
    inner = [rng.randrange(2) for _ in range(rng.randint(1, 3))] * rng.randint(1, 15) + [7]
    return words + inner * rng.randint(0, 3)


def test_runs_of_random_words():
    rng = random.Random(11)
    for _ in range(1500):
        words, least = repeating_words(rng), rng.choice([12, 12, 7, 2])
        assert periods.periodic_runs(words, least) == all_runs(words, least)


def test_long_repeating_texts_take_seconds():
    rng = random.Random(12)
    lines = [w for _ in range(20000) for w in [*"abcdefghij", str(rng.randrange(9))][:rng.randint(10, 11)]]
    begun = time.process_time()
    assert periods.periodic_runs(["word"] * 200_000) == [(0, 200_000, 1)]
    assert periods.periodic_runs(lines)
    assert time.process_time() - begun < 30


def test_collapsed_texts(spark, docs, texts, nothing):
    rows = {r.id: r for r in periods.collapsed(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in texts:
        words = (text or "").encode().split()
        runs = all_runs(words, 12) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {k for a, n, p in runs for k in range(a + p, a + n)}
        assert [tuple(r) for r in rows[i].runs] == runs and rows[i].n_words == len(words)
        assert rows[i].collapsed == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
    assert periods.collapsed(nothing).count() == 0


def test_null_and_repeated_ids_keep_their_rows(spark):
    docs = spark.createDataFrame([(None, "a b " * 9), (1, "a b " * 9), (1, "a b " * 9), (1, None)], "doc_id long, text string")
    assert sorted((r.id or 0, len(r.runs)) for r in periods.collapsed(docs).collect()) == [(0, 1), (1, 0), (1, 1), (1, 1)]


def test_longest_run_and_digests(spark):
    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    words = "x " + "a b c d e f " * 3 + "y " + "g " * 12 + "z " + "h i " * 9
    row, = queries.periodic_documents(spark.createDataFrame([(5, words)], "doc_id long, text string")).collect()
    assert row[:6] == (5, 3, 1, 18, 6, 3000)
    assert row.runs_sha256 == sha("1,18,6\n20,12,1\n33,18,2\n")
    assert row.collapsed_sha256 == sha("x a b c d e f y g z h i")
    empty, = queries.periodic_documents(spark.createDataFrame([(6, None)], "doc_id long, text string")).collect()
    assert empty[:6] == (6, 0, None, None, None, None)
    assert empty.runs_sha256 == empty.collapsed_sha256 == sha("")
