"""Fixtures for the corpus operators: small tables that the tests build."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Made-up texts: copies, edited copies, a shared passage, odd and empty rows."""
    rng = random.Random(5)
    word = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(word, k=rng.randint(30, 160))) for _ in range(40)]
    passage = " ".join(rng.choices(word, k=60))
    out: list[str | None] = base + base[:6] + [None, None, "", "", " \n\t ", "x", "Ünï 日本 😀", "a" * 900, "ab" * 700]
    for text in base[:12]:
        parts = text.split(" ")
        parts[len(parts) // 2] = "changed"
        out.append(" ".join(parts))
    for text in base[20:26]:
        out.append(f"{text[:150]} {passage} {text[150:]}\n{passage[:230]}")
    out.append("word " * 5000)
    return list(enumerate(out, 1))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names an operator might use itself."""
    return spark.createDataFrame(
        [(i, t, f"s{i % 3}" if i % 7 else None, 1, None) for i, t in texts],
        "doc_id long, text string, source string, size int, id string").repartition(5)


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.where("false")
