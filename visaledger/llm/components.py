"""Connected components: of links in memory, and of links in a table of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from visaledger.llm.common import materialised


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position that links (a, b) reach from each of ``n`` positions."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(up := root[root], root):
            root = up
    return root


def label_components(links: DataFrame) -> DataFrame:
    """Columns node and root: the smallest node that links (a, b) reach, for every linked node.

    Alternates two steps until the links no longer change: hang each node's larger neighbours
    on its smallest neighbour, then its smaller ones. Every link then points at a root. The
    number of rounds grows with the logarithm of the longest chain. Each round is written to the
    shared work folder, so a lost executor repeats one round at most.
    """
    now = materialised(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct(), "links")
    state = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        now = materialised(small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                           .unionByName(small.select("a", F.col("m").alias("b"))).distinct(), "links")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    nodes = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
