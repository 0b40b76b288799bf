"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

Two 64-bit fingerprints that differ in at most ``distance`` bits agree wholly
in at least ``blocks - distance`` of ``blocks`` blocks. Fingerprints therefore
meet in a join on every choice of that many blocks, and each meeting is
verified by the Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from costbridge.llm.common import cut, forest, group_starts, whole_groups
from costbridge.llm.components import connected_components

SEED = 42
# Fingerprints of one block key that a task compares at a time.
MEET_ROWS = 1000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number.

    A-Z count as a-z; words are runs of anything but ASCII white space. A text
    shorter than one shingle counts as a single shingle; null or no word: 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    stops = (np.cumsum([len(w) + 1 for w in words]) - 1).tolist()
    starts = [0, *(x + 1 for x in stops)]
    stops = stops[shingle - 1:] or [len(joined)]
    digest, counts = xxhash.xxh64_digest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(stops), 65536):
        hashes = b"".join([digest(joined[s:e], SEED)
                           for s, e in zip(starts[at:at + 65536], stops[at:at + 65536])])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(stops)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3) -> DataFrame:
    """(id, fingerprint) of every row, the text read whole."""
    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).cast("long").alias("id"), of(text_col).alias("fingerprint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, distance: int = 3, blocks: int = 6) -> DataFrame:
    """(id, fingerprint, component) of every row.

    ``component`` is the smallest id reachable over pairs of fingerprints that
    differ in at most ``distance`` bits. Rows with equal fingerprints are
    represented by their smallest id before anything is compared, so copies
    cost one row. Null and empty texts have fingerprint 0 and link like any
    other; a null id takes the component of its fingerprint's other rows, or
    null. Other columns are not read; an empty table gives no rows.
    """
    prints = cut(fingerprints(docs, id_col, text_col, shingle))
    distinct = cut(prints.groupBy("fingerprint").agg(F.min("id").alias("rep")))
    found = connected_components(_links(distinct.where("rep is not null"), distance, blocks))
    groups = (distinct.join(found, distinct.rep == found.node, "left")
              .select("fingerprint", F.coalesce("component", "rep").alias("component")))
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "component")


def _links(prints: DataFrame, distance: int, blocks: int) -> DataFrame:
    """Links (a, b) between ids that span every group of close fingerprints.

    A block key shared by more than MEET_ROWS fingerprints is dealt into parts,
    and each pair of parts meets in a task of its own; nothing is left out.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
             for chosen in combinations(range(blocks), blocks - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("choice"),
                              F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])
    keyed = prints.select("fingerprint", "rep", F.inline(keys))
    shared = (keyed.groupBy("choice", "bits").agg(F.count("*").alias("n")).where("n > 1")
              .select("choice", "bits", F.ceil(F.col("n") / MEET_ROWS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    meeting = (keyed.join(shared, ["choice", "bits"]).withColumn("part", part)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("choice", "bits", F.least("part", "other").alias("x"),
                       F.greatest("part", "other").alias("y"), "fingerprint", "rep"))
    group = ["choice", "bits", "x", "y"]

    def close(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, group):
            a, b = close_pairs(frame.fingerprint.to_numpy(), group_starts(frame, group), distance)
            rep = frame.rep.to_numpy()
            yield pd.DataFrame({"a": rep[a], "b": rep[b]})

    return (meeting.repartition(*group).sortWithinPartitions(*group)
            .mapInPandas(close, "a long, b long"))


def close_pairs(prints: np.ndarray, starts: np.ndarray,
                distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) whose links connect all prints of a group within ``distance``."""
    n = len(prints)
    prints = prints.view(np.uint64)
    ends = np.append(starts[1:], n)
    left = np.repeat(ends, ends - starts) - np.arange(n)  # rows from here to the group's end
    label, found, held = np.arange(n), [], 0
    at, step = np.flatnonzero(left > 1), 1
    while len(at):
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
        found.append((near, near + step))
        held += len(near)
        step += 1
        at = at[left[at] > step]
        if held > 1_000_000 or not len(at):  # keep the links' effect, not the links
            a, b = (np.concatenate(x) for x in zip(*found))
            label = forest(n, np.concatenate([a, np.arange(n)]), np.concatenate([b, label]))
            found, held = [], 0
    moved = np.flatnonzero(label != np.arange(n))
    return moved, label[moved]
