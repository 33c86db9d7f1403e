"""Connected components of a graph that may be larger than any machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ornispark.sources.tables import shared_dir


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replaces links a-b by at most one link per node: (node, smallest node of its component)."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        before = label.copy()
        for end in (label[a], label[b], a, b):
            np.minimum.at(label, end, least)
        label = label[label]
        if (label == before).all():
            break
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[linked], nodes[label[linked]]


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Links the neighbours of each node to the smallest of them: those above the node, or those below it."""
    if large:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = links.join(least, "a")
    if large:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = least.select("a", F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").union(own).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; the root is a component's smallest node.

    `links` holds pairs (a, b) with b < a, written or checkpointed before. Each round links neighbours to the smallest
    of them, first upwards, then downwards, until every node points at its root; the
    number of rounds grows with the logarithm of the longest path. No node's links are
    gathered in one place. Each round is written to the shared checkpoint folder.
    """
    shared_dir(links.sparkSession)
    state = None
    while True:
        links = _star(_star(links, large=True).checkpoint(), large=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
