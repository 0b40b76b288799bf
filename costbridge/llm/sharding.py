"""Best-fit-decreasing packing of indivisible groups into shards.

Groups of equal texts stay together. The driver packs a histogram of group
sizes with at most a few thousand size classes, not the groups themselves;
Spark then numbers the groups of each class and hands each range of numbers
to its shard.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costbridge.llm.common import cut

ROW_BYTES = 16
# Classes split every power of two into this many sizes.
CLASSES_BITS = 6
NUMBERING_BUCKETS = 256


def pack_histogram(sizes: list[tuple[int, float, int]], capacity: float,
                   most: int | None = None) -> list[tuple[int, int, int, int]] | None:
    """Best-fit-decreasing over (class, size, count), the largest size first.

    Returns (class, first, end, shard): members first to end - 1 of the class go
    to that shard. Free capacities are kept in order, so the tightest shard with
    room is found by binary search. None if more than ``most`` shards would open.
    """
    free: list[tuple[float, int]] = []
    placed, opened = [], 0
    for kind, size, count in sorted(sizes, key=lambda x: (-x[1], x[0])):
        at = 0
        while at < count:
            k = bisect_left(free, (size, -1))
            if k < len(free):
                room, shard = free.pop(k)
            elif opened == most:
                return None
            else:
                room, shard, opened = max(capacity, size), opened, opened + 1
            take = min(count - at, max(1, int(room // size))) if size else count - at
            placed.append((kind, at, at + take, shard))
            insort(free, (room - take * size, shard))
            at += take
    return placed


def smallest_capacity(sizes: list[tuple[int, float, int]], shards: int) -> float:
    """The smallest capacity found by bisection at which the sizes fit ``shards`` shards."""
    total = sum(size * count for _, size, count in sizes)
    low, high = total / shards, 2 * total / shards + max((x[1] for x in sizes), default=0) + 1
    while high - low > max(1.0, 1e-5 * low):
        middle = (low + high) / 2
        low, high = (low, middle) if pack_histogram(sizes, middle, shards) else (middle, high)
    return high


def numbered(df: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """Add a gapless number from 0 within each group without gathering a group in one task.

    Rows are numbered within hash buckets of ``order``; the counts of the
    buckets before give each bucket its first number.
    """
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_BUCKETS)))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    first = (df.groupBy(*group, "_bucket").count()
             .withColumn("_first", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    within = Window.partitionBy(*group, "_bucket").orderBy(*order)
    return (df.withColumn("_row", F.row_number().over(within))
            .join(first, [*group, "_bucket"])
            .withColumn(name, (F.col("_first") + F.col("_row") - 1).cast("long"))
            .drop("_bucket", "_row", "_first"))


def pack(docs: DataFrame, shards: int | None = None, capacity: int | None = None,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) of every row.

    Give ``capacity`` to fill as few shards of that many bytes as best fit finds,
    or ``shards`` to fill that many as evenly as it can. A row's size is its
    text's UTF-8 bytes plus ROW_BYTES; null counts as an empty text of its own
    group. A group larger than a shard can't stay whole and is cut into the
    fewest even parts that fit. A single row larger than the capacity gets a
    shard to itself. An empty table gives no rows.
    """
    raw = F.col(text_col).cast("binary")
    rows = cut(docs.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.coalesce(F.crc32(raw), F.lit(0)).cast("long").alias("text_crc32"),
        F.coalesce(F.unhex(F.md5(raw)), F.lit(b"")).alias("text_key")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    limit = capacity or max(1, total // shards)
    # Copies that don't fit one shard together are cut by number into the fewest even parts.
    large = (rows.groupBy("text_key").agg(F.count("*").alias("n"), F.first("size").alias("each"))
             .where(F.col("n") * F.col("each") > limit)
             .select("text_key", "n", F.ceil(F.col("n") / F.greatest(F.lit(1), F.floor(limit / F.col("each"))))
                     .alias("parts")))
    whole = rows.join(large, "text_key", "left_anti").withColumn("part", F.lit(0).cast("long"))
    dealt = numbered(rows.join(large, "text_key"), ["text_key"], [F.col("id")], "number")
    rows = cut(whole.unionByName(dealt.select(*rows.columns, F.expr("number * parts div n").alias("part"))))
    shift = F.greatest(F.lit(0), F.floor(F.log2("bytes")).cast("int") - CLASSES_BITS)
    groups = cut(rows.groupBy("text_key", "part").agg(F.sum("size").alias("bytes"))
                 .withColumn("kind", shift * (1 << (CLASSES_BITS + 2))
                             + F.call_function("shiftright", F.col("bytes"), shift)))
    sizes = [(r.kind, float(r.each), r.n) for r in groups.groupBy("kind").agg(
        (F.max if capacity else F.avg)("bytes").alias("each"), F.count("*").alias("n")).collect()]
    placed = pack_histogram(sizes, capacity or smallest_capacity(sizes, shards))
    ranges = docs.sparkSession.createDataFrame(
        placed, "kind long, first long, end long, shard int")
    homes = (numbered(groups, ["kind"], [F.col("text_key"), F.col("part")], "number")
             .join(ranges, "kind").where("number >= first AND number < end")
             .select("text_key", "part", "shard"))
    return numbered(rows.join(homes, ["text_key", "part"])
                    .select("id", "size", "text_crc32", "shard"),
                    ["shard"], [F.col("id"), F.col("text_crc32")], "slot")
