"""Fill-in-the-middle samples against a plain version, and back to the text."""

from __future__ import annotations

import hashlib
import re

from costbridge.llm import middles, queries

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sample(doc_id: int | None, text: str, rate: int = 50, suffix_first: int = 80) -> tuple:
    """(n, form, prefix_chars, middle_chars, output) of one text."""
    found = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= rate:
        return len(found), "plain", None, None, text
    a, b = sorted((h1 % (len(found) + 1), h2 % (len(found) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (found[:a], found[a:b], found[b:]))
    if h4 % 100 < suffix_first:
        return len(found), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(found), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


ODD = ["a <P> b", "<S", "< M>", " ", "\n\n a\t", "é ü   x\u0085y", "a\x00b \x1c c", "\x0b\x0c", "😀 " * 30, "ab " * 50000,
       "x" * 300000, "ends in space  ", "<P <S <M"]


def test_samples_and_their_texts(spark, docs, texts, nothing):
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(ODD * 8)] + [(None, "a b c"), (1000, "b c d")],
                                 "doc_id long, text string")
    for frame, rate, suffix_first in ((docs, 50, 80), (more, 50, 80), (more, 100, 30), (more, 100, 0)):
        rows = middles.middles_last(frame, rate=rate, suffix_first=suffix_first)
        got = rows.withColumn("back", middles.restored("output", "form")).collect()
        given = [(r.doc_id, r.text or "") for r in frame.select("doc_id", "text").collect()]
        assert sorted((str(r.id), r.back) for r in got) == sorted((str(i), t) for i, t in given)
        want = sorted(((str(i), *sample(i, t, rate, suffix_first)) for i, t in given), key=repr)
        assert sorted(((str(r.id), *r[1:6]) for r in got), key=repr) == want
    assert middles.middles_last(nothing).count() == 0


def test_digests_of_samples(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = queries.fill_in_middle(spark, odd_dir).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        *want, output = sample(r.doc_id, texts[r.doc_id])
        assert list(r[1:5]) == want
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
