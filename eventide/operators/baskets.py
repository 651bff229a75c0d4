"""Items that are bought together: companions ranked by the number of baskets they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import materialize

BLOCK = 256   # item groups of one basket that one task pairs with as many others


def _same_baskets() -> Column:
    """Identity of the set of baskets that hold an item: two 64-bit digests that do not depend on order."""
    return F.struct(F.bit_xor(F.xxhash64("basket")).alias("a"), F.bit_xor(F.xxhash64(F.lit("second"), "basket")).alias("b"))


def _shared_baskets(held: DataFrame) -> DataFrame:
    """Baskets shared by every two groups, in both directions.  ``held`` has one row per basket and group.

    The groups of a basket are dealt into blocks of about ``BLOCK``.  Every two blocks are
    paired under a key of their own, so many tasks share a large basket.
    """
    sizes = held.groupBy("basket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = materialize(held.join(sizes, "basket").withColumn("block", F.pmod(F.xxhash64("group"), F.col("blocks")).cast("int")))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("basket", F.col("group").alias("one"), F.col("block").alias("p"), others.alias("q"))
    right = dealt.select("basket", F.col("group").alias("two"), others.alias("p"), F.col("block").alias("q"))
    pairs = left.join(right, ["basket", "p", "q"]).where("one < two").groupBy("one", "two").agg(F.count("*").alias("shared"))
    both = F.explode(F.array(F.struct(F.col("one").alias("group"), F.col("two").alias("other")),
                             F.struct(F.col("two").alias("group"), F.col("one").alias("other"))))
    return pairs.select(both.alias("_pair"), "shared").select("_pair.*", "shared")


def companions(lines: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` items that share most baskets with each item, ties by the smaller item.

    ``lines(basket, item)`` may repeat.  Returns item, companion, shared (baskets holding
    both), share (of the item's baskets) and rank.

    Items held by the same baskets share equally many with any other item, so they are
    paired as one group, of which only the smallest ``top + 1`` items can rank.  One huge
    basket full of items that are sold nowhere else thus costs no more than its own rows.
    """
    lines = materialize(lines.distinct())
    items = materialize(lines.groupBy("item").agg(_same_baskets().alias("group"), F.count("*").alias("baskets")))
    lowest = (items.withColumn("_place", F.row_number().over(Window.partitionBy("group").orderBy("item")))
              .where(F.col("_place") <= top + 1).select(F.col("group").alias("other"), F.col("item").alias("companion"), "baskets"))
    between = _shared_baskets(lines.join(items, "item").select("basket", "group").distinct())
    within = lowest.select(F.col("other").alias("group"), "companion", F.col("baskets").alias("shared"))
    known = between.join(lowest, "other").select("group", "companion", "shared").unionByName(within)
    best = Window.partitionBy("group").orderBy(F.col("shared").desc(), "companion")
    # one more than asked for, as an item may meet itself among its group's companions
    ranked = known.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= top + 1)
    listed = ranked.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("_place", "companion", "shared"))).alias("_best"))
    others = F.slice(F.filter("_best", lambda c: c["companion"] != F.col("item")), 1, top)
    return (items.join(listed, "group").select("item", "baskets", F.posexplode(others).alias("_at", "_one"))
            .select("item", F.col("_one.companion").alias("companion"), F.col("_one.shared").alias("shared"),
                    (F.col("_one.shared") / F.col("baskets")).alias("share"), (F.col("_at") + 1).alias("rank")))
