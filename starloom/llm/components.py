"""Connected components of a large set of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import staged


def local_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``count`` - 1, the smallest node that each can reach over links a-b."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        better = root.copy()
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(better, ends, low)
        better = better[better]
        if np.array_equal(better, root):
            return root
        root = better


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node except the roots, the smallest node of each component.

    ``links`` has columns a and b. Every round ties the larger neighbours of
    each node to its smallest one, then the smaller ones, until all components
    are stars; the number of rounds grows with the logarithm of the longest
    chain. Links are stored after each round, and minima are aggregates, so
    neither lineage nor a node with very many links piles up in one task.
    """
    order = (F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = staged(links.where("a != b").select(*order).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = staged(small.where("a != b").distinct(), "links")
        new_state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new_state == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new_state
