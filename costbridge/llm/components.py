"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbridge.llm.common import cut


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long).

    ``component`` is the smallest node reachable. Alternating large-star and
    small-star steps turn each component into a star around its smallest node
    in a number of steps that grows with the logarithm of the component's size.
    Only the smallest neighbour of a node is aggregated, never the list of its
    neighbours, and every step is written to the checkpoint folder. Links with
    a null end or two equal ends are ignored; no links give no rows.
    """
    links = cut(_downward(links.where("a <> b")))
    state = _state(links)
    while True:
        # Every larger neighbour of a node moves to the node's smallest neighbour.
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("m"))
        large = (around.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))).distinct()
        # Every smaller neighbour of a node, and the node, move to the smallest one.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("m").alias("b"))
        links = cut(_downward(small))
        before, state = state, _state(links)
        if state == before:
            break
    root = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(root)


def _downward(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    """Count and order-free hash of the links, to see whether a step changed them."""
    half = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.sum(half.bitwiseAND(0xFFFFFFFF)),
                           F.sum(F.shiftrightunsigned(half, 32))).first())
