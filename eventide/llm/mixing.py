"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the number of times the mix should take it.  The rates
are the ones closest to taking every document once, in relative entropy, whose words
add up to each source's target.  Their convex dual has one multiplier m per source, and
the solution tilts the documents' rates exponentially: a document of n words has rate
exp(m * n), up to the most copies that the mix may take.  Newton iterations find the
multipliers of all sources side by side; each sums the dual's gradient and Hessian over
all documents.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import store

NEWTON_STEPS = 60
CLOSE = 1e-9      # relative distance from its target at which a source is solved
CANDIDATES = 32   # documents per source and size class that may settle what rounding leaves over


def cycled_targets(sources: DataFrame, weights: tuple[float, ...], cap: float) -> DataFrame:
    """Adds ``target`` to ``sources(source, source_size)``, one row per source.

    Sources in code-point order (NULL last) weigh ``weights``, repeating, and share
    the total size by weight.  A target stops at ``cap`` times its source's size,
    and what it leaves is reshared by weight until no target is above its stop.
    An empty source has target 0.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sources.withColumn("weight", F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1))
    # Sources reach their stops in the order of size per weight; the first that does not fixes the level of all later ones.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    stop = F.col("source_size") * F.lit(float(cap))
    return (weighed
            .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(stop).over(before), F.lit(0.0)))
                        / F.sum("weight").over(onwards))
            .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= stop, F.struct(F.row_number().over(order).alias("at"), "level"))).over(everything)["level"])
            .select("source", "source_size", F.least(F.coalesce("level", F.lit(0.0)) * F.col("weight"), stop).alias("target")))


def tilted_rate(multiplier: Column, size: Column, cap: float) -> Column:
    """How often a document of ``size`` words is taken; 0 without a multiplier."""
    return F.coalesce(F.exp(F.least(multiplier * size, F.lit(math.log(cap)))), F.lit(0.0))


def multipliers(sizes: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """Adds ``multiplier`` to ``targets(source, source_size, target)``: NULL for sources without size or target.

    ``sizes(source, own, size)`` has the documents' own sizes and the sizes of all their
    copies.  Newton's step is taken on the logarithm of a source's expected size.  That
    size grows with the multiplier, so a bracket around the solution narrows with each
    step and halves where a step would leave it.
    """
    # Documents of equal size share their terms of each sum.
    classes = store(sizes.where("size > 0").groupBy(F.col("source").alias("of"), "own").agg(F.sum("size").alias("size")), "size-classes")
    ends = classes.groupBy("of").agg(F.min("own").alias("least"))
    same = F.col("source").eqNullSafe(F.col("of"))
    share = F.try_divide(F.col("target"), F.col("source_size"))
    state = (targets.join(ends, same, "left").drop("of")
             .withColumn("low", F.when(share > 0, F.least(F.log(share), F.lit(0.0)) / F.col("least")))
             .withColumn("high", F.when(share > 0, F.when(share > 1, math.log(cap)).otherwise(0.0) / F.col("least")))
             .withColumn("multiplier", F.when(share >= cap, F.col("high")).when(share > 0, 0.0))
             .withColumn("error", F.when(share > 0, 1.0).otherwise(0.0)).drop("least"))
    columns = state.columns
    for _ in range(NEWTON_STEPS):
        taken = F.col("size") * tilted_rate(F.col("multiplier"), F.col("own"), cap)
        free = F.col("multiplier") * F.col("own") < math.log(cap)
        sums = (classes.join(state.select(F.col("source").alias("source_"), "multiplier"), F.col("of").eqNullSafe(F.col("source_")))
                .groupBy("of").agg(F.sum(taken).alias("gradient"), F.sum(F.when(free, taken * F.col("own")).otherwise(0.0)).alias("hessian")))
        gap = F.log(F.col("target") / F.col("gradient"))
        now = F.col("multiplier")
        solved = F.abs(gap) <= CLOSE
        low, high = F.when(gap > 0, now).otherwise(F.col("low")), F.when(gap < 0, now).otherwise(F.col("high"))
        step = now + F.try_divide(F.col("gradient") * gap, F.col("hessian"))
        inside = F.coalesce((step > low) & (step < high), F.lit(False))
        following = F.when(solved, now).when(inside, step).otherwise((low + high) / 2)
        new = {"low": low, "high": high, "multiplier": F.when(F.col("target") > 0, following), "error": F.coalesce(F.when(solved, 0.0).otherwise(F.abs(gap)), F.lit(0.0))}
        state = store(state.join(sums, same, "left").select(*(new.get(c, F.col(c)).alias(c) for c in columns)), "multipliers")
        if not state.agg(F.max("error")).first()[0]:
            break
    return state.select(*targets.columns, "multiplier")


def settle(candidates: pd.DataFrame) -> pd.DataFrame:
    """Moves single documents of one source up or down a copy, largest first, while that lessens the source's error."""
    error, moves = float(candidates["error"].iloc[0]), []
    for row in candidates.sort_values(["size", "key"], ascending=[False, True]).itertuples():
        move = 1 if error > 0 else -1
        if (row.up if move > 0 else row.down) and abs(error - move * row.size) < abs(error):
            error -= move * row.size
            moves.append((row.source, row.key, move))
    return pd.DataFrame(moves, columns=["source", "key", "move"]).astype({"key": "int64", "move": "int32"})


def mix(docs: DataFrame, size: Column, weights: tuple[float, ...], cap: int = 3) -> DataFrame:
    """Decides how many copies of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``size`` is an expression
    over it.  The result has the columns ``doc`` (the whole input row), ``size``,
    ``source_size``, ``target``, ``rate`` and ``copies`` (0 to ``cap``).  A hash of
    the id and text rounds each rate up or down, so reruns agree; then a bounded
    number of documents per source and size class settles the rounding error.
    Rows repeated exactly get equal copies.  NULL sources form a source of their
    own.  An empty table gives an empty result.
    """
    key = F.xxhash64("doc_id", "text")
    whole = docs.select(F.struct("*").alias("doc"), size.cast("long").alias("size"), F.col("source").alias("source"), key.alias("key"))
    # Rows repeated exactly in a source move together, so they count as one of their joint size.
    sizes = store(whole.groupBy("source", "key").agg(F.sum("size").alias("size"), F.max("size").alias("own")), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = multipliers(sizes, store(cycled_targets(sources, weights, cap), "targets"), cap)
    rates = rates.withColumnRenamed("source", "of")
    rated = lambda table, own: (table.join(rates, F.col("source").eqNullSafe(F.col("of")))
                                .withColumn("rate", tilted_rate(F.col("multiplier"), F.col(own), cap)).drop("of", "multiplier"))

    draw = (F.pmod(F.xxhash64(F.lit("round"), "key"), F.lit(1 << 52)) / F.lit(float(1 << 52)))
    copies = F.floor(F.col("rate") + draw).cast("int")
    drawn = store(rated(sizes, "own").withColumn("copies", copies).withColumn("gap", F.abs(F.col("rate") + draw - F.round(F.col("rate") + draw))), "drawn")
    errors = drawn.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("error")).withColumnRenamed("source", "of")
    nearest = Window.partitionBy("source", F.length(F.bin("size"))).orderBy("gap", "key")
    candidates = (drawn.where("size > 0").withColumn("at", F.row_number().over(nearest)).where(F.col("at") <= CANDIDATES)
                  .join(errors, F.col("source").eqNullSafe(F.col("of")))
                  .select("source", "key", "size", "error", (F.col("copies") < cap).alias("up"), (F.col("copies") > 0).alias("down")))
    moves = store(candidates.groupBy("source").applyInPandas(settle, "source string, key long, move int"), "moves")
    moves = moves.select(F.col("source").alias("of"), F.col("key").alias("moved"), "move")
    return (rated(whole, "size").join(moves, (F.col("key") == F.col("moved")) & F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("copies", copies + F.coalesce("move", F.lit(0)))
            .select("doc", "size", "source_size", "target", "rate", "copies"))


def mixed_documents(docs: DataFrame, size: Column, weights: tuple[float, ...], cap: int = 3) -> DataFrame:
    """The mix itself: every document as often as :func:`mix` takes it, with the columns of ``docs``."""
    taken = mix(docs, size, weights, cap).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
