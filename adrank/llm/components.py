"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; ``root`` is the smallest node that it reaches.

    Each pass hangs a node's larger neighbours on its smallest neighbour, then its smaller ones,
    until every component is a star around its root. The number of passes grows with the logarithm
    of the longest chain. Links never leave the executors; a node with very many links is reduced
    to a minimum before the shuffle, and its links stay spread over the tasks that read them.
    """
    checkpoint_root(links.sparkSession)
    high, low = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")
    stars = links.where("a <> b").select(high, low).distinct().checkpoint()
    before = None
    while (now := _state(stars)) != before:
        before = now
        both = stars.union(stars.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        hung = (
            both.join(least, "node")
            .where("to > node")
            .select(F.col("to").alias("node"), F.least("node", "least").alias("to"))
            .distinct()
        )
        least = hung.groupBy("node").agg(F.min("to").alias("least"))
        stars = (
            hung.join(least, "node")
            .select(F.when(F.col("to") > F.col("least"), F.col("to")).otherwise(F.col("node")).alias("node"), "least")
            .union(least)
            .toDF("node", "to")
            .distinct()
            .checkpoint()
        )
    return stars.toDF("node", "root").union(stars.select("to", "to").distinct())


def _state(stars: DataFrame) -> tuple:
    """Count and order-free hash of the links: equal when a pass has changed nothing."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())


def smallest_linked(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` positions the smallest that it is linked with."""
    root = np.arange(size)
    for a, b in pairs:
        while (apart := root[a] != root[b]).any():
            a, b = a[apart], b[apart]
            high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
    return root
