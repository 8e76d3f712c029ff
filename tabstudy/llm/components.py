"""Connected components of a link table, and of small link lists inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.storage import checkpointed


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and links left[i]-right[i]: each node's smallest reachable node."""
    label = np.arange(n)
    while len(left):
        a, b = label[left], label[right]
        low, high = np.minimum(a, b), np.maximum(a, b)
        live = low != high
        if not live.any():
            break
        left, right = left[live], right[live]
        np.minimum.at(label, high[live], low[live])
        while True:
            jumped = label[label]
            if (jumped == label).all():
                break
            label = jumped
    return label


def _star(links: DataFrame, smaller: bool) -> DataFrame:
    """One star step: tie each node's larger (or its smaller) neighbours to its least neighbour.

    The least neighbour is a grouped minimum with partial sums, joined back by node, so a
    node with very many links is never gathered in one place.
    """
    if smaller:
        ends = links
    else:
        ends = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ends.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    tied = ends.join(least, "a")
    if smaller:
        tied = tied.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    else:
        tied = tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return tied.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b; long): the smallest node it reaches.

    Alternates the two star steps until every node points at its component's smallest node.
    The steps need about log(longest chain) rounds; each round is written to the shared
    checkpoint folder. Nodes without links are absent. A link from a node to itself is ignored.
    """
    now = checkpointed(links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(F.col("a") != F.col("b")).distinct())
    seen = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(mark) == seen or mark[0] == 0:
            break
        seen = tuple(mark)
        now = checkpointed(_star(_star(now, smaller=False), smaller=True))
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
