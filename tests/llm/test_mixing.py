import math

import pytest
from pyspark.sql import functions as F

from eventide.llm import mixing
from eventide.llm.words import word_count
from tests.llm.rows import ODD, documents, prose


def plain_targets(sizes, weights, cap):
    """Reshares what capped sources leave until no target is above its stop."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped = set()
    while True:
        free = [s for s in names if s not in capped]
        left = sum(sizes.values()) - sum(cap * sizes[s] for s in capped)
        target = {s: cap * sizes[s] if s in capped else left * weight[s] / sum(weight[f] for f in free) for s in names}
        above = {s for s in free if target[s] > cap * sizes[s]}
        if not above:
            return target
        capped |= above


def test_mix_meets_capped_targets(spark):
    texts = [(100 + i, prose(i, 1 + i * 7 % 400), "abcdef"[i % 6] if i % 3 else "a") for i in range(900)]
    docs = documents(spark, [*ODD, *texts, (5000, "few words here", "tiny")])
    first = mixing.mix(docs, word_count(F.col("text")), (5, 2, 1), 3).select("doc.*", F.col("size").alias("words"), "source_size", "target", "copies").toPandas()
    again = mixing.mix(docs.repartition(5), word_count(F.col("text")), (5, 2, 1), 3).groupBy("doc.doc_id").agg(F.sum("copies").alias("n")).toPandas()
    assert len(first) == docs.count()
    assert first["copies"].between(0, 3).all()
    assert first.groupby("doc_id", dropna=False)["copies"].sum().sort_index().tolist() == again.set_index("doc_id")["n"].sort_index().tolist()
    by_source = {None if isinstance(s, float) or s is None else s: g for s, g in first.groupby("source", dropna=False)}
    sizes = {s: int(g["words"].sum()) for s, g in by_source.items()}
    for source, target in plain_targets(sizes, (5, 2, 1), 3).items():
        group = by_source[source]
        assert abs(group["target"] - target).max() < 1e-6 * max(target, 1)
        assert abs((group["words"] * group["copies"]).sum() - target) <= max(3, 0.01 * target), source


def plain_rate(sizes, target, cap):
    """The tilt of one source by halving: the sizes taken grow with the multiplier."""
    low, high = -50.0, 50.0
    rate = lambda m, n: math.exp(min(m * n, math.log(cap)))
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(n * rate(middle, n) for n in sizes) < target else (low, middle)
    return lambda n: rate(low, n)


def test_rates_equal_a_plain_solver(spark):
    """Rates differ with size; sources get more, less and all that their documents may give."""
    texts = [(i, prose(i, 1 + i * i % 700), "abcde"[min(i % 9, 4)]) for i in range(400)] + [(1000, "one two three", "small")]
    rows = mixing.mix(documents(spark, texts), word_count(F.col("text")), (5, 2, 1), 3).select("doc.source", "size", "target", "rate").toPandas()
    for _, group in rows.groupby("source"):
        rate = plain_rate(group["size"].tolist(), group["target"].iloc[0], 3)
        assert group["rate"].tolist() == pytest.approx([rate(n) for n in group["size"]], rel=1e-5)
    assert rows.groupby("source")["rate"].nunique().max() > 20


def test_repeated_rows_move_with_their_whole_size(spark):
    """Taking each source once is nearest to the targets, 10/7 and 4/7 of its size, however its rows repeat."""
    for doc_id in range(3):
        rows = [(doc_id, "word", "a")] * 100 + [(doc_id, "word", "b")] * 100
        copies = mixing.mix(documents(spark, rows), word_count(F.col("text")), (5, 2), 3).select("doc.source", "copies").collect()
        assert sorted(map(tuple, copies)) == [("a", 1)] * 100 + [("b", 1)] * 100


def test_mixed_documents_repeat_whole_rows(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "c " * 50, "y"), (3, None, "z")])
    mixed = mixing.mixed_documents(docs, word_count(F.col("text")), (5, 2, 1), 3)
    assert mixed.columns == docs.columns
    assert [r.doc_id for r in mixed.collect()].count(1) == 3
    assert mixing.mixed_documents(docs.limit(0), word_count(F.col("text")), (5, 2, 1), 3).count() == 0
