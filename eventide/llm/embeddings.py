"""Near-duplicate embeddings by 8-bit quantised tile products with exact error bounds.

Vectors of a label are dealt into blocks, and every pair of blocks forms a tile.  In
a tile, all products of the unit vectors are taken on 8-bit components (whose sums a
32-bit float product holds exactly).  With x = s q + e for scale s, integers q and
rest e, two unit vectors' product differs from the quantised one by at most
|e_y| + |e_x| (1 + |e_y|); only pairs whose bound leaves the threshold open are
recomputed in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components, merge_pairs
from eventide.llm.storage import store

THRESHOLD = 0.93
BLOCK_ROWS = 4096      # vectors per block
STRIP_ROWS = 256       # rows of a tile that are multiplied at a time
EXACT_PAIRS = 1 << 16  # pairs recomputed at a time
EXACT_DIMENSIONS = 1024   # 127 * 127 * 1024 is below 2**24


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit components, scale and length of the rest for each unit vector."""
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def tile_links(left: np.ndarray, right: np.ndarray, threshold: float):
    """Yields index arrays (i, j) of all pairs of rows whose cosine reaches the threshold."""
    norms = [np.linalg.norm(x, axis=1) for x in (left, right)]
    (a, a_scale, a_rest), (b, b_scale, b_rest) = (quantise(x / n[:, None]) for x, n in zip((left, right), norms))
    for at in range(0, left.shape[0], STRIP_ROWS):
        strip = slice(at, at + STRIP_ROWS)
        product = np.zeros((a[strip].shape[0], b.shape[0]))
        for d in range(0, a.shape[1], EXACT_DIMENSIONS):
            part = slice(d, d + EXACT_DIMENSIONS)
            product += a[strip, part].astype(np.float32) @ b[:, part].astype(np.float32).T
        product *= a_scale[strip, None]
        product *= b_scale
        error = b_rest + a_rest[strip, None] * (1 + b_rest) + 1e-9
        i, j = np.nonzero(product + error >= threshold)
        sure = product[i, j] - error[i, j] >= threshold
        for k in range(0, i.size, EXACT_PAIRS):
            x, y, known = i[k:k + EXACT_PAIRS] + at, j[k:k + EXACT_PAIRS], sure[k:k + EXACT_PAIRS].copy()
            open_ = np.flatnonzero(~known)
            p, q = x[open_], y[open_]
            known[open_] = np.einsum("ij,ij->i", left[p], right[q]) / (norms[0][p] * norms[1][q]) >= threshold
            yield x[known], y[known]


def solve_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """One tile's links: for each linked node its number of links to the other block, and a node that stands for its set."""
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    vectors = tile["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(tile.num_rows, -1)
    node, copies, block = (tile[c].to_numpy() for c in ("node", "copies", "block"))
    cut = int(np.searchsorted(block, block[0], side="right"))
    alone = cut == tile.num_rows and bool(tile["alone"][0].as_py())
    links, root = np.zeros(node.size), np.arange(node.size)
    first, second = (slice(0, node.size), slice(0, node.size)) if alone else (slice(0, cut), slice(cut, node.size))
    if second.start < node.size:
        for i, j in tile_links(vectors[first], vectors[second], threshold):
            apart = (i != j) if alone else np.ones(i.size, bool)
            i, j = i[apart], j[apart] + second.start
            links += np.bincount(i, copies[j], node.size)
            if not alone:
                links += np.bincount(j, copies[i], node.size)
            root = merge_pairs(root, i, j)
    linked = links > 0
    return pa.table({"node": node[linked], "links": links[linked].astype(np.int64), "root": node[root[linked]]})


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``vectors(vec_id, embedding, label)`` of equal label whose cosine reaches ``threshold``.

    Returns ``(vec_id, n_links, component_id)``, one row per input row: the number of
    other rows linked directly, and the smallest ``vec_id`` reachable by links.
    Equal vectors are compared once and counted as often as they occur.  Rows without
    a label, and vectors that are NULL, empty, zero or hold NULL, NaN or infinite
    components, link with nothing; nor do vectors of different lengths.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = F.coalesce(F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    classes = store(rows.where(valid).groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
                    .withColumn("node", F.monotonically_increasing_id()), "vectors")
    group = ["label", "size"]
    sized = classes.withColumn("size", F.size("embedding"))
    blocks = sized.groupBy(*group).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (sized.join(blocks, group).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(*group, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", (F.col("block") == F.col("other")).alias("alone"), "node", "copies", "embedding"))
    found = store(dealt.groupBy(*group, "low", "high").applyInArrow(lambda tile: solve_tile(tile, threshold), "node long, links long, root long"), "tiles")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    grouped = (classes.join(links, "node", "left").join(roots, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = grouped.join(smallest, "root").select("label", "embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = rows.where(valid).join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return linked.unionAll(rows.where(~valid).select("vec_id", F.lit(0).cast("long"), "vec_id"))
