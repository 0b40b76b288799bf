"""Remove long byte strings that occur more than once, by suffix arrays of shards.

Every string of ``length`` bytes belongs to its least hashed gram, so equal
strings belong to equal grams. Consecutive strings of one gram form a context.
Contexts seen twice are repeated as a whole. Where one gram has different
contexts, these meet in a shard, whose suffix array shows which of their
strings are equal; a gram with more contexts than a shard holds is spread over
several, which are merged pair by pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbridge.llm.common import saved, whole_groups

# Strings looked at together; places within such a block fit 20 bits.
BLOCK = 1 << 19
# Contexts of one gram that a shard takes.
SHARD_CONTEXTS = 2000
# Bytes of contexts that share one suffix array.
ARRAY_BYTES = 1 << 21
# Bytes of texts whose contexts leave a task together.
FRAME_BYTES = 1 << 22

_RANDOM = np.random.default_rng(1)
_LETTER = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTOR = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _FACTOR), np.full(n, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


_UP, _DOWN = _powers(BLOCK + (1 << 16))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def contexts(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(gram, context, start, count) of a text's contexts, in order.

    A context covers the ``count`` strings of ``length`` bytes from ``start`` on.
    ``gram`` and ``context`` are hashes: of half a string's bytes, and of all
    bytes of the context with the gram's place in it.
    """
    found = []
    gram = length // 2
    for block in range(0, len(text) - length + 1, BLOCK):
        raw = np.frombuffer(text, dtype=np.uint8, offset=block,
                            count=min(len(text) - block, BLOCK + length - 1))
        n = len(raw) - length + 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTER[raw] * _UP[:len(raw)])])
        hashes = _mixed((sums[gram:] - sums[:-gram]) * _DOWN[:len(raw) - gram + 1])
        # Hash first, then place: among equal grams the leftmost is the least.
        least = (hashes & np.uint64(0xFFFFFFFFFFF00000)) | np.arange(len(hashes), dtype=np.uint64)
        wide, width = length - gram + 1, 1
        while 2 * width <= wide:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < wide:
            least = np.minimum(least[:len(least) - (wide - width)], least[wide - width:])
        place = (least & np.uint64(0xFFFFF)).astype(np.int64)
        start = np.flatnonzero(np.diff(place, prepend=-1))
        stop = np.append(start[1:], n)
        place = place[start]
        whole = (sums[stop + length - 1] - sums[start]) * _DOWN[start]
        shape = ((place - start) * length + stop - start).astype(np.uint64)
        found.append((hashes[place], _mixed(_mixed(whole) + shape), start + block, stop - start))
    if not found:
        return tuple(np.empty(0, dtype=t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    return tuple(np.concatenate(x) for x in zip(*found))


def context_frames(frames: Iterable[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """(gram, context, row, start, count) of the contexts of frames with ``row`` and ``text``.

    Many texts share a frame, as building one costs more than finding a short text's contexts.
    """
    for frame in frames:
        pack = (frame.text.str.len().cumsum() // FRAME_BYTES).to_numpy()
        for _, some in frame.groupby(pack):
            found = [contexts(text, length) for text in some.text]
            gram, context, start, count = (np.concatenate(x) for x in zip(*found))
            yield pd.DataFrame({"gram": gram.view(np.int64), "context": context.view(np.int64),
                                "row": np.repeat(some.row.to_numpy(), [len(x[0]) for x in found]),
                                "start": start, "count": count})


def suffix_ranks(raw: np.ndarray, length: int) -> np.ndarray:
    """Ranks of all suffixes by their first ``length`` bytes; equal strings rank alike.

    Larsson and Sadakane's refinement: suffixes are sorted by eight bytes, then
    by the ranks of twice as many each time, and only those that still tie take
    part. What lies past the end ranks below every byte.
    """
    n = len(raw)
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    key = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:n + i]
    order, width = np.argsort(key), 8
    new = np.diff(key[order], prepend=~key[order[:1]]) != 0
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    while width < length:
        step = min(width, length - width)
        tied = ~new | ~np.append(new[1:], True)
        at = np.flatnonzero(tied)
        if not len(at):
            break
        suffix = order[at]
        beyond = suffix + step
        second = np.where(beyond < n, rank[np.minimum(beyond, n - 1)], -1)
        inner = np.argsort(rank[suffix] * (n + 1) + second)  # one key sorts faster than two
        first, second, suffix = rank[suffix][inner], second[inner], suffix[inner]
        order[at] = suffix
        fresh = (np.diff(first, prepend=-1) != 0) | (np.diff(second, prepend=-2) != 0)
        new[at] = fresh
        rank[suffix] = np.maximum.accumulate(np.where(fresh, at, 0))
        width += step
    return rank


def shared_strings(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, whether each of its strings of ``length`` bytes occurs again in any."""
    sizes = np.array([len(t) for t in texts])
    rank = suffix_ranks(np.frombuffer(b"".join(texts), dtype=np.uint8), length)
    start = np.cumsum(sizes) - sizes
    whole = np.arange(len(rank)) <= np.repeat(start + sizes - length, sizes)
    seen = np.bincount(rank[whole], minlength=len(rank))
    again = whole & (seen[rank] > 1)
    return [again[a:a + size - length + 1] for a, size in zip(start, sizes)]


def runs(flags: np.ndarray) -> np.ndarray:
    """(first, end) of each run of true values."""
    return np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)


def removed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256, spans) of every row.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else, in the same text or another. Strings are compared in the
    texts as given. ``spans`` lists (first, end) of the removed bytes. A null text is an
    empty one; repeated rows repeat each other's strings. Other columns are not
    read; an empty table gives no rows.
    """
    # Equal rows share a key. All their contexts are repeated, so it does no harm that they meet twice.
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    rows = rows.withColumn("row", F.xxhash64("id", "text"))

    every = saved(rows.select("row", "text").mapInPandas(
        lambda frames: context_frames(frames, length),
        "gram long, context long, row long, start long, count int"), "contexts")
    repeated = every.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    every = saved(every.join(repeated, "gram"), "repeated-contexts")
    kinds = saved(every.groupBy("gram", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "start", "count")).alias("at")), "distinct-contexts")
    mixed = kinds.groupBy("gram").agg(F.count("*").alias("m")).where("m > 1")
    wanted = (kinds.join(mixed, "gram").select(
        F.col("at.row").alias("row"), F.struct("at.start", "at.count", "gram", "context", "n", "m").alias("piece"))
        .groupBy("row").agg(F.collect_list("piece").alias("pieces")))
    pieces = (rows.join(wanted, "row")
              .select("text", F.explode("pieces").alias("p"))
              .select("p.*", F.expr(f"substring(text, p.start + 1, p.count + {length - 1})").alias("bytes")))
    partly = saved(_compared(pieces, length), "partly-repeated")
    whole = kinds.where("n > 1").select("gram", "context", F.lit(0).alias("first"), F.col("at.count").alias("end"))
    spans = (every.join(whole.unionByName(partly), ["gram", "context"])
             .groupBy("row", "start", "first", "end").agg(F.lit(1))
             .groupBy("row").agg(F.collect_list(F.struct(
                 (F.col("start") + F.col("first")).alias("a"),
                 (F.col("start") + F.col("end") + length - 1).alias("b"))).alias("found")))

    def emptied(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([(key, *without(text, found)) for key, text, found in zip(
                frame.id, frame.text, frame.found)],
                columns=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    kind = rows.dtypes[0][1]
    return rows.join(spans, "row", "left").select("id", "text", "found").mapInPandas(
        emptied, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                 "spans array<struct<first: long, end: long>>")


def without(text: bytes, found) -> tuple[int, int, int, str, list[dict[str, int]]]:
    """Size, removed bytes, spans, digest of the rest and the spans, for overlapping ``found``."""
    spans: list[list[int]] = []
    for a, b in sorted((x["a"], x["b"]) for x in found) if found is not None else []:
        if spans and a <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], b)
        else:
            spans.append([a, b])
    digest, at = hashlib.sha256(), 0
    for a, b in spans:
        digest.update(text[at:a])
        at = b
    digest.update(text[at:])
    return (len(text), sum(b - a for a, b in spans), len(spans), digest.hexdigest(),
            [{"first": a, "end": b} for a, b in spans])


def _compared(pieces: DataFrame, length: int) -> DataFrame:
    """(gram, context, first, end): runs of strings of a context that other contexts hold too.

    Contexts seen more than once are compared only for the others' sake.
    """
    parts = F.ceil(F.col("m") / SHARD_CONTEXTS).cast("int")
    part = F.pmod(F.col("context"), parts).cast("int")
    meeting = (pieces.withColumn("part", part)
               .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
               .select("gram", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"),
                       "context", "n", "bytes"))
    group = ["gram", "x", "y"]

    def found(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, group):
            size = frame.bytes.str.len().groupby([frame[c] for c in group]).transform("sum")
            first = ~frame.duplicated(group)
            shard = (size.where(first, 0).cumsum() // ARRAY_BYTES).to_numpy()
            for _, some in frame.groupby(shard):
                some = some.drop_duplicates(["gram", "context"])  # a context must not meet itself
                out = [(gram, context, a, b) for gram, context, n, flags in zip(
                    some.gram, some.context, some.n, shared_strings(some.bytes.tolist(), length))
                    if n == 1 for a, b in runs(flags).tolist()]
                yield pd.DataFrame(out, columns=["gram", "context", "first", "end"])

    return (meeting.repartition(*group).sortWithinPartitions(*group)
            .mapInPandas(found, "gram long, context long, first int, end int"))
