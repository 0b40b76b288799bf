"""Mix sources to target weights with a multivariate-hypergeometric splitting tree.

Each source's rows fall into hashed blocks. Its target fixes which blocks are
drawn, some of them twice. The tree splits the exact numbers of drawn blocks
of all sources among the output shards, half by half, and each shard takes the
next blocks of a source's permuted order, so no two shards share a draw.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbridge.llm.common import cut

BLOCKS = 1024
SHARDS = 64


def cycle_weights(names: Sequence[str | None], cycle: Sequence[float] = (3, 1, 2)) -> list[float]:
    """A weight for each source: ``cycle`` repeats over the names in code point order, null last."""
    order = sorted(range(len(names)), key=lambda i: (names[i] is None, names[i] or ""))
    weights = [0.0] * len(names)
    for place, i in enumerate(order):
        weights[i] = float(cycle[place % len(cycle)])
    return weights


def share(sizes: Sequence[int], weights: Sequence[float], total: float,
          repeats: float) -> list[float]:
    """Split ``total`` by weight; none gets over ``repeats`` times its size.

    What a source can't take is shared again among the others by weight.
    """
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if total * weights[i] > repeats * sizes[i] * weight}
        for i in full or open_:
            targets[i] = float(repeats * sizes[i]) if full else total * weights[i] / weight
        total -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def draw(sizes: np.ndarray, target: float, rng: np.random.Generator) -> list[int]:
    """Blocks drawn, in permuted order, whose sizes add up to about ``target``.

    Whole passes over all blocks come first; the last pass takes each block that
    still fits, and at last the one block that brings the sum nearest.
    """
    total = int(sizes.sum())
    if not total:
        return []
    passes = int(target // total)
    drawn = [int(b) for _ in range(passes) for b in rng.permutation(len(sizes))]
    gap, rest = target - passes * total, []
    for b in rng.permutation(len(sizes)):
        if 0 < sizes[b] <= gap:
            drawn.append(int(b))
            gap -= sizes[b]
        elif sizes[b]:
            rest.append(int(b))
    nearest = min(rest, key=lambda b: abs(sizes[b] - gap), default=None)
    if gap > 0 and nearest is not None and abs(sizes[nearest] - gap) < gap:
        drawn.append(nearest)
    return drawn


def split(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Exact quotas of each shard: halves drawn from a multivariate hypergeometric law."""
    if shards == 1:
        return [quotas]
    left = rng.multivariate_hypergeometric(
        quotas, int(quotas.sum()) * (shards // 2) // shards, method="marginals")
    return split(left, shards // 2, rng) + split(quotas - left, shards - shards // 2, rng)


def words(text_col: str):
    """Number of words: runs of anything but ASCII white space; null has none."""
    parts = F.array_remove(F.split(F.col(text_col), r"[\x20\x09-\x0D]+"), "")
    return F.when(F.col(text_col).isNull(), 0).otherwise(F.size(parts)).cast("long")


def plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source", growth: float = 1.5, repeats: int = 2,
         weigh: Callable[[Sequence[str | None]], list[float]] = cycle_weights,
         shards: int = SHARDS, seed: int = 7) -> DataFrame:
    """(id, source, size, source_size, target, shards) of every row.

    ``shards`` lists the output shard of each copy that the mix takes: none, one
    or up to ``repeats``. The sources share ``growth`` times all words by weight.
    Rows without words go along with their block. A null source is a
    source of its own; rows with equal ids share their fate. The driver holds
    BLOCKS numbers per source, so the number of sources must be moderate, that of
    rows not. Equal input gives an equal mix; an empty table gives no rows.
    """
    block = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(BLOCKS)).cast("int")
    rows = cut(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                           words(text_col).alias("size"), block.alias("block")))
    found: dict[str | None, np.ndarray] = {}
    for r in rows.groupBy("source", "block").agg(F.sum("size").alias("size")).collect():
        found.setdefault(r.source, np.zeros(BLOCKS, dtype=np.int64))[r.block] = r.size
    names = sorted(found, key=lambda x: (x is None, x or ""))
    sizes = [int(found[x].sum()) for x in names]
    targets = share(sizes, weigh(names), growth * sum(sizes), repeats)
    rng = np.random.default_rng(seed)
    drawn = [draw(found[x], t, rng) for x, t in zip(names, targets)]
    quotas = np.array([len(x) for x in drawn], dtype=np.int64)
    homes: list[list[list[int]]] = [[[] for _ in range(BLOCKS)] for _ in names]
    taken = [0] * len(names)
    for shard, quota in enumerate(split(quotas, shards, rng) if names else []):
        for s, n in enumerate(quota.tolist()):
            for b in drawn[s][taken[s]:taken[s] + n]:
                homes[s][b].append(shard)
            taken[s] += n
    draws = docs.sparkSession.createDataFrame(
        [(x, b, size, target, home[b]) for x, size, target, home in zip(names, sizes, targets, homes)
         for b in range(BLOCKS)],
        "name string, number int, source_size long, target double, shards array<int>")
    here = F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("number"))
    return rows.join(draws, here).select("id", "source", "size", "source_size", "target", "shards")


def mix(docs: DataFrame, id_col: str = "doc_id", seed: int = 7, **options) -> DataFrame:
    """The mixed rows with the columns of ``docs``, a row per copy, shuffled within each shard.

    Takes the options of :func:`plan`. Rows without an id are left out.
    """
    copies = (plan(docs, id_col, seed=seed, **options).where("id is not null")
              .dropDuplicates(["id"]).select(F.col("id").alias("_mixed"), F.explode("shards").alias("_shard")))
    return (docs.join(copies, F.col(id_col) == F.col("_mixed"))
            .repartition("_shard")
            .sortWithinPartitions("_shard", F.xxhash64("_mixed", F.lit(seed + 1)))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
