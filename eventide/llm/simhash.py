"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Every text gets a 64-bit fingerprint; texts that share most word shingles differ
in few bits.  The distinct fingerprints are partitioned by their Hamming distance
to vantage points: at each tree node, points within the radius go left, and points
beyond it go right.  By the triangle inequality, a pair within ``max_bits`` that a
node would tear apart has its inner point within ``max_bits`` of the radius, so
copying just that shell to the right side keeps every pair together in some leaf.
Leaves are solved on their own by the same splitting, down to exact comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components, merge_pairs
from eventide.llm.storage import store

SAMPLE_POINTS = 65_536   # fingerprints that fit the tree's top; all fingerprints are then routed through it
LEAF_POINTS = 16_384     # expected points of a leaf before the copied shells
BLOCK_POINTS = 512       # below this a leaf part is compared exhaustively
HASH_BLOCK = 65_536      # shingles hashed at a time, so a long text needs bounded memory


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text as a signed 64-bit integer.

    Words are runs of non-white-space after lower-casing A-Z; fewer words than a
    shingle make one shingle of them all, and no word at all (NULL, empty or blank
    texts) gives 0.  A bit is 1 if it is set in over half of the shingles' XXH64.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, hashes.size, HASH_BLOCK):
        part = hashes[at:at + HASH_BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > hashes.size, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Column of :func:`fingerprint` values, computed over Arrow batches."""
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return F.pandas_udf(of, "long")(text)


class VantageTree:
    """A perfect binary tree of (vantage point, radius) nodes over 64-bit fingerprints."""

    def __init__(self, points: np.ndarray, depth: int, max_bits: int):
        self.depth, self.max_bits = depth, max_bits
        self.vantage = np.zeros(2 ** depth, np.uint64)
        self.radius = np.zeros(2 ** depth, np.int64)
        self._fit(points, 1)

    def _fit(self, points: np.ndarray, node: int) -> None:
        if node >= 2 ** self.depth or not points.size:
            return
        self.vantage[node], self.radius[node] = choose_vantage(points, self.max_bits)
        near, far = split(points, self.vantage[node], self.radius[node], self.max_bits)
        self._fit(points[near], 2 * node)
        self._fit(points[far], 2 * node + 1)

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The leaves with the points that belong to each or overlap its boundary."""
        open_nodes = [(1, points)]
        while open_nodes:
            node, here = open_nodes.pop()
            if node >= 2 ** self.depth:
                yield node, here
            elif here.size:
                near, far = split(here, self.vantage[node], self.radius[node], self.max_bits)
                open_nodes += [(2 * node, here[near]), (2 * node + 1, here[far])]


def split(points: np.ndarray, vantage: np.uint64, radius: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the points inside the radius, and of those outside it or in the shell that may link outwards."""
    distance = np.bitwise_count(points ^ vantage).astype(np.int64)
    return distance <= radius, distance > radius - max_bits


def choose_vantage(points: np.ndarray, max_bits: int) -> tuple[np.uint64, int]:
    """The candidate point and radius whose larger side, shell included, is smallest."""
    candidates = points[np.linspace(0, points.size - 1, min(8, points.size)).astype(np.int64)]
    best = None
    for vantage in candidates:
        within = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage), minlength=65))
        for radius in range(65):
            outside = points.size - (within[radius - max_bits] if radius >= max_bits else 0)
            size = max(within[radius], outside)
            if best is None or size < best[0]:
                best = size, vantage, radius
    return best[1], best[2]


def link_points(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For distinct points, the index of each point's set under links of at most ``max_bits`` bits."""
    root = np.arange(points.size)
    parts = [root]
    while parts:
        part = parts.pop()
        here = points[part]
        if part.size > BLOCK_POINTS:
            vantage, radius = choose_vantage(here, max_bits)
            near, far = split(here, vantage, radius, max_bits)
            if max(near.sum(), far.sum()) < 0.9 * part.size:
                parts += [part[near], part[far]]
                continue
        for at in range(0, part.size, BLOCK_POINTS):   # a dense part that no vantage point divides is compared in blocks
            for to in range(at, part.size, BLOCK_POINTS):
                i, j = np.nonzero(np.bitwise_count(here[at:at + BLOCK_POINTS, None] ^ here[None, to:to + BLOCK_POINTS]) <= max_bits)
                root = merge_pairs(root, part[at + i], part[to + j])
    return root


def fingerprint_links(points: DataFrame, max_bits: int = 2) -> DataFrame:
    """Distinct ``points(fp)`` to edges ``(src, dst)`` that connect all pairs within ``max_bits`` bits.

    Each leaf returns a spanning forest, so dense groups give as many edges as
    points and no link between two groups is lost.
    """
    spark = points.sparkSession
    total = points.count()
    depth = max(0, int(np.ceil(np.log2(max(total, 1) / LEAF_POINTS))))
    sample = points.orderBy(F.xxhash64("fp")).limit(SAMPLE_POINTS if depth else 0).toPandas()["fp"]
    tree = spark.sparkContext.broadcast(VantageTree(sample.to_numpy("int64").view(np.uint64), depth, max_bits))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for leaf, here in tree.value.route(batch["fp"].to_numpy().view(np.uint64)):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(here.size, leaf)), pa.array(here.view(np.int64))], ["leaf", "fp"])

    def solve(leaf: pa.Table) -> pa.Table:
        here = leaf["fp"].to_numpy()
        root = link_points(here.view(np.uint64), max_bits)
        linked = root != np.arange(root.size)
        return pa.table({"src": here[linked], "dst": here[root[linked]]})

    return (points.mapInArrow(route, "leaf long, fp long")
            .groupBy("leaf").applyInArrow(solve, "src long, dst long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs(doc_id, text, ...)`` to ``(doc_id, text_key, fp, group, component_id)``, one row per input row.

    ``group`` is the fingerprint that stands for a set of linked documents and
    ``component_id`` the smallest ``doc_id`` in it (NULL if none has an id); links
    are pairs of at most ``max_bits`` differing bits.  ``text_key`` is a hash of the
    text that tells rows with equal ids apart.  Documents without words share
    fingerprint 0 and are linked like any others.
    """
    prints = store(docs.select("doc_id", F.xxhash64("text").alias("text_key"), simhash(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    points = store(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "points")
    roots = connected_components(fingerprint_links(points.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = points.join(roots, "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("group"))
    smallest = rooted.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return (prints.join(rooted.join(smallest, "group").select("fp", "group", "component_id"), "fp")
            .select("doc_id", "text_key", "fp", "group", "component_id"))


def keep_one(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without near copies: of each group, one row with the smallest ``doc_id`` stays."""
    kept = (near_duplicates(docs, shingle_words, max_bits).where("doc_id <=> component_id")
            .groupBy("group").agg(F.min("doc_id").alias("id"), F.min("text_key").alias("key")))
    chosen = docs.select(F.struct("*").alias("doc")).join(
        kept, F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("doc.text") == F.col("key")))
    return chosen.dropDuplicates(["group"]).select("doc.*")
