"""Connected components of a distributed graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component: the smallest node that each node of `edges` (a, b) is connected to.

    Nodes that occur in no edge are not listed. Every round hangs neighbours under the
    smallest node they know, by turns larger and smaller ones, until nothing moves; the
    number of rounds grows with the logarithm of the longest path. Each round groups before
    it shuffles and is written to the checkpoint folder. Two joins bring a node's neighbours,
    a pair of numbers each, together; adaptive execution splits those of a very large node.
    """
    parts = max(2, edges.sparkSession.sparkContext.defaultParallelism)
    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        linked = down.join(least, "a")
        edges = (
            linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(linked.select("a", F.col("m").alias("b")))
            .where("a != b").distinct().coalesce(parts).checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def spanning_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """As few pairs as connect what the pairs (a, b) connect: each node with the smallest one."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = place[: len(a)], place[len(a) :]
    least, before = np.arange(len(nodes)), None
    while before is None or (least != before).any():
        before = least.copy()
        both = np.minimum(least[x], least[y])
        np.minimum.at(least, x, both)
        np.minimum.at(least, y, both)
        np.minimum.at(least, before, least)
        least = least[least]
    moved = least != np.arange(len(nodes))
    return np.stack([nodes[moved], nodes[least[moved]]], axis=1)
