"""Remove passages that occur earlier in the corpus, by relative Lempel-Ziv parsing.

Each text is parsed into factors, copies of word sequences that start earlier:
in a text with a smaller id, or further up in the same text. The reference is the
corpus itself, cut into phrases that overlap and indexed in blocks by the rarest
hashed words they hold. A sequence can only be copied from the block of its own
rarest words, so each phrase meets the one block that matters, in a shuffle join.

Phrases found whole in the index are joined greedily into factors. Where a factor
ends within a phrase, single windows of words decide how far it reaches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbridge.llm.common import saved

# Words hashed together in a task; longer texts are hashed on their own.
CHUNK_WORDS = 1 << 19

_FACTOR = np.uint64(0xD1342543DE82EF95)


def _stirred(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def sequences(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` words in a row, from the words' own hashes."""
    size = 1
    while size < length:
        step = min(size, length - size)
        words, size = _stirred(words[:-step] * _FACTOR + words[step:]), size + step
    return words


def phrases(words: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(block, phrase, start, count) of texts laid end to end; ``ends`` holds each word's text's end.

    A phrase covers ``count`` windows of ``length`` words from ``start`` on that have
    their least hashed gram in common. ``block`` is that gram's hash and
    ``phrase`` one of all its words.
    """
    if len(words) < length:
        return tuple(np.empty(0, dtype=t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    gram = max(1, 2 * length // 5)
    least, size = sequences(words, gram), 1
    place = np.arange(len(least))
    while size < length - gram + 1:
        step = min(size, length - gram + 1 - size)
        right = least[step:] < least[:-step]
        place = np.where(right, place[step:], place[:-step])
        least, size = np.where(right, least[step:], least[:-step]), size + step
    whole = np.flatnonzero(np.arange(len(least)) + length <= ends[:len(least)])
    new = np.flatnonzero(np.diff(place[whole], prepend=-1))
    start, count = whole[new], np.diff(np.append(new, len(whole)))
    window = sequences(words, length)
    phrase = _stirred(window[start] * _FACTOR + window[start + count - 1])
    return least[start], _stirred(phrase + count.astype(np.uint64)), start, count


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with the hashes of their words and where each text begins in them."""
    sizes = np.asarray(pc.list_value_length(batch["words"])).astype(np.int64)
    part = np.cumsum(sizes) // CHUNK_WORDS
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(edges, edges[1:]):
        some = batch.slice(a, b - a)
        yield some, np.asarray(pc.list_flatten(some["words"])).view(np.uint64), np.cumsum([0, *sizes[a:b]])


def _later(rows: DataFrame, kinds: DataFrame, by: list[str]) -> DataFrame:
    """Rows that do not start where the first of their kind does, with that first place."""
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "start")
    again = kinds.where("n > 1").select(*by, F.struct("first.unnamed", "first.id", "first.start").alias("first"))
    return rows.join(again, by).where(place != F.col("first")).select(
        "id", "text_key", F.struct("start", "count", F.col("first.id").alias("source"),
                                   F.col("first.start").alias("source_start")).alias("copy"))


def _kinds(rows: DataFrame, by: list[str], purpose: str) -> DataFrame:
    """How often each kind of row occurs and where first. Written, so that Spark can split hot joins."""
    return saved(rows.groupBy(*by).agg(F.count("*").alias("n"), F.min(F.struct(
        F.col("id").isNull().alias("unnamed"), "id", "start", "text_key", "count")).alias("first")), purpose)


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20) -> DataFrame:
    """(id, n_words, n_removed, kept, factors) of every row.

    A word goes if ``length`` words in a row that hold it also start earlier, in a
    text with a smaller id or in the same text. Texts are compared as given, whatever is
    removed from them. ``factors`` lists the copies: words ``first`` to ``end`` equal those
    from ``source_start`` on in the text ``source``. ``kept`` joins the other words by a
    space. Words are parted by ASCII white space; a null text has none. Rows with
    equal ids count as one text each of which stands at the same place: equal words
    at equal places are not earlier than each other. Null ids come last, as one id. Other
    columns are not read; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    kind = texts.dtypes[0][1]
    hashed = F.transform(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))

    def indexed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, words, begin in _chunks(batch):
                block, phrase, start, count = phrases(words, np.repeat(begin[1:], np.diff(begin)), length)
                text = np.searchsorted(begin, start, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.view(np.int64)), pa.array(phrase.view(np.int64)), some["id"].take(pa.array(text)),
                     some["text_key"].take(pa.array(text)), pa.array((start - begin[text]).astype(np.int32)),
                     pa.array(count.astype(np.int32))], names=["block", "phrase", "id", "text_key", "start", "count"])

    index = saved(texts.select("id", "text_key", hashed.alias("words")).mapInArrow(
        indexed, f"block long, phrase long, id {kind}, text_key long, start int, count int"), "phrases")
    # Most blocks hold a single phrase. The others are written first, so that Spark can split hot joins.
    met = saved(index.groupBy("block").agg(F.count("*").alias("n")).where("n > 1").select("block"), "met-blocks")
    index = saved(index.join(met, "block"), "met-phrases")
    kinds = _kinds(index, ["block", "phrase"], "phrase-kinds")

    # First phrases of blocks that hold others too may share some of their windows with these.
    shared = saved(kinds.groupBy("block").agg(F.count("*").alias("m")).where("m > 1").select("block"), "shared-blocks")
    edges = (kinds.join(shared, "block")
             .select(F.xxhash64("first.id").alias("id_key"), "first.text_key",
                     F.struct("first.start", "first.count", "block").alias("edge"))
             .groupBy("id_key", "text_key").agg(F.collect_list("edge").alias("edges")))

    def opened(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, words, begin in _chunks(batch):
                edge = pc.list_flatten(some["edges"])
                start, count, block = (np.asarray(pc.struct_field(edge, k)) for k in ("start", "count", "block"))
                text = np.repeat(np.asarray(pc.list_parent_indices(some["edges"])), count)
                at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - start, count)
                window = sequences(words, length)[begin[text] + at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(block, count)), pa.array(window.view(np.int64)),
                     some["id"].take(pa.array(text)), some["text_key"].take(pa.array(text)),
                     pa.array(at.astype(np.int32)), pa.array(np.ones(len(at), np.int32))],
                    names=["block", "window", "id", "text_key", "start", "count"])

    windows = saved(texts.withColumn("id_key", F.xxhash64("id")).join(edges, ["id_key", "text_key"])
                    .select("id", "text_key", hashed.alias("words"), "edges").mapInArrow(
        opened, f"block long, window long, id {kind}, text_key long, start int, count int"), "windows")
    copies = _later(index, kinds, ["block", "phrase"]).unionByName(
        _later(windows, _kinds(windows, ["block", "window"], "window-kinds"), ["block", "window"]))
    copies = copies.groupBy(F.xxhash64("id").alias("id_key"), "text_key").agg(F.collect_list("copy").alias("copies"))

    def parsed(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = [(key, *parse(text.split(), found, length)) for key, text, found in zip(
                frame.id, frame.text, frame.copies)]
            yield pd.DataFrame(out, columns=["id", "n_words", "n_removed", "kept", "factors"])

    return (texts.withColumn("id_key", F.xxhash64("id")).join(copies, ["id_key", "text_key"], "left")
            .select("id", F.col("text").cast("binary").alias("text"), "copies").mapInPandas(
        parsed, f"id {kind}, n_words long, n_removed long, kept string, factors "
                f"array<struct<first: long, end: long, source: {kind}, source_start: long>>"))


def parse(words: list[bytes], copies, length: int) -> tuple[int, int, str, list[dict]]:
    """Number of words, of removed words, the others joined, and the factors.

    A factor takes in every next copy that goes on in its source.
    """
    factors: list[dict] = []
    for copy in sorted(copies, key=lambda c: c["start"]) if copies is not None else []:
        first, end = copy["start"], copy["start"] + copy["count"] + length - 1
        last = factors[-1] if factors else None
        if (last and last["source"] == copy["source"] and first <= last["end"]
                and last["source_start"] - last["first"] == copy["source_start"] - first):
            last["end"] = max(last["end"], end)
        else:
            factors.append({"first": first, "end": end, "source": copy["source"], "source_start": copy["source_start"]})
    kept, at, removed = [], 0, 0
    for factor in factors:
        kept += words[at:factor["first"]]
        removed += max(factor["end"] - max(at, factor["first"]), 0)
        at = max(at, factor["end"])
    return len(words), removed, b" ".join(kept + words[at:]).decode(), factors
