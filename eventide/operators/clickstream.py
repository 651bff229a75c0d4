"""Clickstream reports over the visit action log.

Each function takes raw visit actions (see ``sources.tables``) and returns a
DataFrame; none of them collects anything to the driver.  Top-k selections are
expressed as ``orderBy().limit()`` or ``row_number() <= k`` so that Spark plans
them as ``TakeOrderedAndProject`` / ``WindowGroupLimit`` (partial top-k before
the shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.broadcast import broadcast_if_small
from eventide.operators.scan import positions
from eventide.sources.actions import is_click, list_present, parse_id_list

# Label of the remainder share in the city remark ("other").
OTHER_LABEL = "其他"


def category_actions(actions: DataFrame, *carried: str) -> DataFrame:
    """Each category that a row clicked, ordered or paid for: the ``carried`` columns, kind and category_id.

    A row is a click if it has a click category, else an order if it has an
    order list, else a payment if it has a pay list.  A click names one category;
    an order or payment gives a row for each element of its list, repeats included.
    """
    click = is_click()
    order = ~click & list_present(F.col("order_category_ids"))
    pay = ~click & ~order & list_present(F.col("pay_category_ids"))
    kind = (F.when(click, F.lit("click")).when(order, F.lit("order")).when(pay, F.lit("pay")))
    ids = (F.when(click, F.array(F.col("click_category_id")))
           .when(order, parse_id_list(F.col("order_category_ids")))
           .when(pay, parse_id_list(F.col("pay_category_ids"))))
    return (actions
            .select(*carried, kind.alias("kind"), ids.alias("ids"))
            .where(F.col("kind").isNotNull())
            .select(*carried, "kind", F.explode("ids").alias("category_id")))


def category_action_counts(actions: DataFrame) -> DataFrame:
    """Click, order and pay counts per category in one pass over the log."""
    return category_actions(actions).groupBy("category_id").agg(
        F.count_if(F.col("kind") == "click").alias("click_count"),
        F.count_if(F.col("kind") == "order").alias("order_count"),
        F.count_if(F.col("kind") == "pay").alias("pay_count"),
    )


def hot_categories(actions: DataFrame, top: int = 10) -> DataFrame:
    """Top categories by clicks, then orders, then payments (ties by category id)."""
    ordered = [F.col("click_count").desc(), F.col("order_count").desc(),
               F.col("pay_count").desc(), F.col("category_id").asc()]
    best = category_action_counts(actions).orderBy(*ordered).limit(top)
    # at most `top` rows reach this window
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*ordered)))


def top_sessions_per_category(actions: DataFrame, categories: DataFrame, top: int = 10) -> DataFrame:
    """For each category in ``categories``, the sessions with most clicks on it.

    ``categories`` is a top-k result (bounded by its limit), so it is broadcast
    to the click scan without a size check.
    """
    clicks = (actions.where(is_click())
              .select(F.col("click_category_id").alias("category_id"), "session_id"))
    hot = F.broadcast(categories.select("category_id"))
    counts = (clicks.join(hot, "category_id", "left_semi")
              .groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("click_count")))
    w = Window.partitionBy("category_id").orderBy(F.col("click_count").desc(), F.col("session_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top))


def page_conversion(actions: DataFrame, path: Sequence[int] = (1, 2, 3, 4, 5, 6, 7)) -> DataFrame:
    """Single-hop conversion rates along ``path``.

    ``from_count`` is every visit of a source page; ``pair_count`` counts the
    session's adjacent rows (by action time, then page id) that form a step of
    the path.  Steps that never occur are omitted.
    """
    path = [int(p) for p in path]
    steps = list(zip(path[:-1], path[1:]))
    spark = actions.sparkSession
    step_df = F.broadcast(spark.createDataFrame(steps, "from_page long, to_page long"))
    sources = [p for p, _ in steps]

    # rows are numbered per session by a bucketed scan (buckets = the hour prefix of
    # the action time), and each row meets its successor through an equi-join
    # on (session, position), so a very long session is still spread out
    numbered = positions(actions.select("session_id", "action_time", "page_id"), ["session_id"],
                         [F.col("action_time"), F.col("page_id")], F.substring("action_time", 1, 13))
    successors = numbered.select("session_id", (F.col("pos") - 1).alias("pos"), F.col("page_id").alias("to_page"))
    pairs = (numbered.where(F.col("page_id").isin(sources))
             .join(successors, ["session_id", "pos"])
             .where(F.col("to_page").isNotNull())
             .groupBy(F.col("page_id").alias("from_page"), "to_page")
             .agg(F.count(F.lit(1)).alias("pair_count"))
             .join(step_df, ["from_page", "to_page"], "left_semi"))
    visits = (actions.where(F.col("page_id").isin(sources))
              .groupBy(F.col("page_id").alias("from_page"))
              .agg(F.count(F.lit(1)).alias("from_count")))
    return (pairs.join(visits, "from_page")
            .select("from_page", "to_page", "pair_count", "from_count",
                    (F.col("pair_count") / F.col("from_count")).cast("double").alias("rate")))


def area_top_products(actions: DataFrame, products: DataFrame, cities: DataFrame,
                      top: int = 3, other_label: str = OTHER_LABEL) -> DataFrame:
    """Top clicked product names per area, with a remark on the two largest city shares.

    Clicks (``click_product_id > -1``) join products and cities; products that
    share a name merge.  ``rank()`` keeps ties, so more than ``top`` rows can
    appear per area.  The remark lists the two cities with most clicks as
    ``CITY SHARE%`` (shares floored) and, with more than two cities, the rest
    as ``<other_label> N``.
    """
    clicks = (actions.where(F.col("click_product_id") > -1)
              .select(F.col("click_product_id").alias("product_id"), "city_id"))
    per_city = (clicks
                .join(products.select("product_id", "product_name"), "product_id")
                .join(broadcast_if_small(cities.select("city_id", "city_name", "area")), "city_id")
                .groupBy("area", "product_name", "city_name")
                .agg(F.count(F.lit(1)).alias("n")))
    # one row per (area, product, city): a group holds at most one row per city
    city_w = Window.partitionBy("area", "product_name").orderBy(F.col("n").desc(), F.col("city_name"))
    ranked = per_city.withColumn("city_rank", F.row_number().over(city_w))
    groups = ranked.groupBy("area", "product_name").agg(
        F.sum("n").alias("click_count"),
        F.count(F.lit(1)).alias("n_cities"),
        F.max(F.when(F.col("city_rank") == 1, F.struct("city_name", "n"))).alias("c1"),
        F.max(F.when(F.col("city_rank") == 2, F.struct("city_name", "n"))).alias("c2"),
    )
    share1 = F.expr("(c1.n * 100) div click_count")
    share2 = F.expr("(c2.n * 100) div click_count")
    remark = F.concat_ws(
        ",",
        F.concat(F.col("c1.city_name"), F.lit(" "), share1.cast("string"), F.lit("%")),
        F.when(F.col("c2").isNotNull(),
               F.concat(F.col("c2.city_name"), F.lit(" "), share2.cast("string"), F.lit("%"))),
        F.when(F.col("n_cities") > 2,
               F.concat(F.lit(other_label), F.lit(" "), (F.lit(100) - share1 - share2).cast("string"))),
    )
    area_w = Window.partitionBy("area").orderBy(F.col("click_count").desc())
    return (groups.select("area", "product_name", "click_count", remark.alias("city_remark"))
            .withColumn("rank", F.rank().over(area_w))
            .where(F.col("rank") <= top))


def clicks_with_area(actions: DataFrame, cities: DataFrame, default_area: str = "0") -> DataFrame:
    """Click counts per city id with the city's area from a broadcast lookup (``default_area`` if absent)."""
    counts = (actions.where(is_click()).groupBy("city_id")
              .agg(F.count(F.lit(1)).alias("click_count")))
    lookup = broadcast_if_small(cities.select("city_id", "area"))
    return (counts.join(lookup, "city_id", "left")
            .select("city_id", "click_count", F.coalesce("area", F.lit(default_area)).alias("area")))


def keyword_search(actions: DataFrame, query: str) -> DataFrame:
    """Logged searches whose keyword contains ``query`` (literal, case-sensitive)."""
    return (actions.where(F.col("search_keyword").contains(query))
            .select("session_id", "action_time", "search_keyword"))


def count_by_value(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each value of ``column`` (NULL is its own value)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def click_count_map(actions: DataFrame) -> DataFrame:
    """One row: a map from clicked category id to its number of click rows."""
    per_cat = (actions.where(is_click()).groupBy("click_category_id")
               .agg(F.count(F.lit(1)).alias("n")))
    # one entry per distinct category: the map is the result itself
    return per_cat.agg(F.map_from_entries(
        F.collect_list(F.struct(F.col("click_category_id").alias("key"), F.col("n").alias("value")))
    ).alias("counts"))


def session_pages(actions: DataFrame) -> DataFrame:
    """Each session's page ids as one ascending list (repeats kept) and its smallest user id.

    Visits are first counted per (session, page) with a map-side partial
    aggregate, so the shuffle and the sort carry one row per distinct page of
    a session rather than every visit; the repeats are expanded only when the
    final list is built.
    """
    per_page = actions.groupBy("session_id", "page_id").agg(
        F.min("user_id").alias("user_id"), F.count(F.lit(1)).alias("n"))
    pages = F.sort_array(F.collect_list(F.when(F.col("page_id").isNotNull(),
                                               F.struct("page_id", F.col("n").cast("int").alias("n")))))
    return (per_page.groupBy("session_id")
            .agg(F.min("user_id").alias("user_id"), pages.alias("_pages"))
            .select("session_id", "user_id",
                    F.flatten(F.transform("_pages", lambda p: F.array_repeat(p["page_id"], p["n"])))
                    .alias("pages")))


def click_totals(actions: DataFrame, seed: int = 10, smallest: int = 3) -> DataFrame:
    """Whole-table totals: rows, sum of page ids, the sum folded from ``seed`` once, and
    the ``smallest`` smallest page ids (repeats kept)."""
    lowest = (actions.where(F.col("page_id").isNotNull()).select("page_id")
              .orderBy("page_id").limit(smallest)
              .agg(F.sort_array(F.collect_list("page_id"))))
    totals = actions.agg(F.count(F.lit(1)).alias("row_count"),
                         F.sum("page_id").alias("page_sum"))
    return totals.select(
        "row_count", "page_sum",
        (F.lit(seed) + F.coalesce(F.col("page_sum"), F.lit(0))).alias("seeded_sum"),
        lowest.scalar().alias("smallest_pages"))
