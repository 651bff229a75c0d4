"""Connected components of a similarity graph, in tasks (numpy) and across them (Spark)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import store


def merge_pairs(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the sets of each (left, right) pair in a fully compressed forest ``root``.

    ``root[i]`` is the smallest index of ``i``'s set; the returned array keeps
    that property after all pairs are joined.
    """
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        left, right = left[apart], right[apart]
        low, high = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        np.minimum.at(root, high, low)
        while not np.array_equal(root, step := root[root]):
            root = step


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(src, dst)`` to ``(node, root)``: nodes share a root when a path links them.

    Each round, every node adopts the neighbour (or itself) with the smallest
    hash of that round, and the edges are contracted onto the adopted nodes.
    The random order makes the graph shrink by a constant factor a round on any
    shape, long chains included.  A hub's neighbours are reduced to one minimum
    before the shuffle, and its edges meet that one row in a join that adaptive
    execution can split.  NULL ends and self-loops are ignored; nodes without an
    edge do not appear; an empty input gives an empty result.
    """
    edges = store(edges.where("src <> dst").select(F.least("src", "dst").alias("src"),
                                                   F.greatest("src", "dst").alias("dst")).distinct(), "links")
    labels = None
    number = 0
    while not edges.isEmpty():
        number += 1
        both = edges.unionAll(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        order = lambda c: F.xxhash64(F.lit(number), F.col(c))
        nearest = both.groupBy("src").agg(F.min(order("dst")).alias("best"), F.min_by("dst", order("dst")).alias("to"))
        adopted = store(nearest.select(F.col("src").alias("node"),
                                       F.when(F.col("best") < order("src"), F.col("to")).otherwise(F.col("src")).alias("root")),
                        "adopted")
        a = adopted.select(F.col("node").alias("src"), F.col("root").alias("a"))
        b = adopted.select(F.col("node").alias("dst"), F.col("root").alias("b"))
        edges = store(edges.join(a, "src").join(b, "dst").where("a <> b")
                      .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct(), "links")
        if labels is None:
            labels = adopted
        else:
            step = adopted.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = labels.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    if labels is None:
        return edges.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    return store(labels, "components")
