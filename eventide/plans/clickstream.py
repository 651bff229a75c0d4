"""Reports over the visit action log, products and cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import clickstream as cs
from eventide.sources.actions import typed_actions
from eventide.sources.tables import read_table


def hot_category_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten categories with most clicks, then orders, then payments."""
    return cs.hot_categories(read_table(spark, data_dir, "visit_actions"), top=10).select(
        "category_id", "click_count", "order_count", "pay_count", "rank")


HOT_CATEGORY_TOP10_SQL = """
WITH k AS (
  SELECT *, CASE
      WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
      WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN 'order'
      WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN 'pay' END AS kind
  FROM visit_actions),
e AS (
  SELECT kind, click_category_id AS category_id FROM k WHERE kind = 'click'
  UNION ALL
  SELECT kind, TRY_CAST(trim(x) AS BIGINT)
  FROM k, unnest(string_split(CASE kind WHEN 'order' THEN order_category_ids
                                        ELSE pay_category_ids END, ',')) AS t(x)
  WHERE kind IN ('order', 'pay') AND regexp_full_match(trim(x), '[+-]?[0-9]+')),
c AS (
  SELECT category_id,
         CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
         CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
         CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count
  FROM e WHERE category_id IS NOT NULL GROUP BY category_id)
SELECT category_id, click_count, order_count, pay_count,
       CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC,
                                         category_id) AS INTEGER) AS rank
FROM c QUALIFY rank <= 10
"""


def hot_category_top_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the ten hot categories, its ten sessions with most clicks."""
    actions = read_table(spark, data_dir, "visit_actions")
    hot = cs.hot_categories(actions, top=10)
    return cs.top_sessions_per_category(actions, hot, top=10).select(
        "category_id", "session_id", "click_count", "rank")


HOT_CATEGORY_TOP_SESSIONS_SQL = """
WITH hot AS (""" + HOT_CATEGORY_TOP10_SQL + """),
c AS (
  SELECT click_category_id AS category_id, session_id, CAST(count(*) AS BIGINT) AS click_count
  FROM visit_actions
  WHERE click_category_id IS NOT NULL AND click_category_id <> -1
    AND click_category_id IN (SELECT category_id FROM hot)
  GROUP BY 1, 2)
SELECT category_id, session_id, click_count,
       CAST(row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id)
            AS INTEGER) AS rank
FROM c QUALIFY rank <= 10
"""


def page_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-hop conversion rates along pages 1..7."""
    return cs.page_conversion(read_table(spark, data_dir, "visit_actions"), path=range(1, 8))


PAGE_CONVERSION_RATES_SQL = """
WITH s AS (
  SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS nxt
  FROM visit_actions),
p AS (
  SELECT page_id AS from_page, nxt AS to_page, CAST(count(*) AS BIGINT) AS pair_count
  FROM s WHERE page_id BETWEEN 1 AND 6 AND nxt = page_id + 1 GROUP BY 1, 2),
f AS (
  SELECT page_id AS from_page, CAST(count(*) AS BIGINT) AS from_count
  FROM visit_actions WHERE page_id BETWEEN 1 AND 6 GROUP BY 1)
SELECT from_page, to_page, pair_count, from_count, pair_count / from_count AS rate
FROM p JOIN f USING (from_page)
"""


def area_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three clicked product names per area with their city-share remark."""
    return cs.area_top_products(read_table(spark, data_dir, "visit_actions"),
                                read_table(spark, data_dir, "products"),
                                read_table(spark, data_dir, "cities"))


AREA_TOP_PRODUCTS_SQL = """
WITH j AS (
  SELECT c.area, p.product_name, c.city_name
  FROM visit_actions a
  JOIN products p ON a.click_product_id = p.product_id
  JOIN cities c ON a.city_id = c.city_id
  WHERE a.click_product_id > -1),
pc AS (SELECT area, product_name, city_name, count(*) AS n FROM j GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY area, product_name ORDER BY n DESC, city_name) AS cr,
             sum(n) OVER (PARTITION BY area, product_name) AS total,
             count(*) OVER (PARTITION BY area, product_name) AS ncity
      FROM pc),
g AS (
  SELECT area, product_name, max(total) AS click_count, max(ncity) AS ncity,
         max(CASE WHEN cr = 1 THEN city_name END) AS c1, max(CASE WHEN cr = 1 THEN n END) AS n1,
         max(CASE WHEN cr = 2 THEN city_name END) AS c2, max(CASE WHEN cr = 2 THEN n END) AS n2
  FROM r GROUP BY 1, 2),
m AS (
  SELECT *, (n1 * 100) // click_count AS s1, (n2 * 100) // click_count AS s2 FROM g)
SELECT area, product_name, CAST(click_count AS BIGINT) AS click_count,
       c1 || ' ' || s1 || '%'
         || CASE WHEN c2 IS NOT NULL THEN ',' || c2 || ' ' || s2 || '%' ELSE '' END
         || CASE WHEN ncity > 2 THEN ',其他 ' || (100 - s1 - s2) ELSE '' END AS city_remark,
       CAST(rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS INTEGER) AS rank
FROM m QUALIFY rank <= 3
"""


def action_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed, clean action table (rejected rows are available from ``typed_actions``)."""
    clean, _ = typed_actions(read_table(spark, data_dir, "visit_actions"))
    return clean


_CLEAN_LIST = ("len(list_filter(list_transform(string_split({c}, ','), lambda e: trim(e)), "
               "lambda e: e <> '' AND NOT regexp_full_match(e, '[+-]?[0-9]+'))) = 0")
_TYPED_LIST = ("CASE WHEN {c} IS NULL OR {c} = 'null' THEN NULL ELSE list_transform(list_filter("
               "list_transform(string_split({c}, ','), lambda e: trim(e)), lambda e: e <> ''), "
               "lambda e: CAST(e AS BIGINT)) END AS {c}")
_LISTS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")

ACTION_LOG_INGEST_SQL = (
    "SELECT date, user_id, session_id, page_id, "
    "try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_ts, "
    "CASE WHEN search_keyword = 'null' THEN NULL ELSE search_keyword END AS search_keyword, "
    "CASE WHEN click_category_id = -1 THEN NULL ELSE click_category_id END AS click_category_id, "
    "CASE WHEN click_product_id = -1 THEN NULL ELSE click_product_id END AS click_product_id, "
    + ", ".join(_TYPED_LIST.format(c=c) for c in _LISTS) + ", city_id FROM visit_actions "
    "WHERE try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND "
    + " AND ".join(f"({c} IS NULL OR {c} = 'null' OR {_CLEAN_LIST.format(c=c)})" for c in _LISTS))


def broadcast_lookup_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click counts per city id with the area looked up from the city table."""
    return cs.clicks_with_area(read_table(spark, data_dir, "visit_actions"),
                               read_table(spark, data_dir, "cities"))


BROADCAST_LOOKUP_CLICKS_SQL = """
SELECT a.city_id, CAST(count(*) AS BIGINT) AS click_count, coalesce(max(c.area), '0') AS area
FROM visit_actions a LEFT JOIN cities c ON a.city_id = c.city_id
WHERE a.click_category_id IS NOT NULL AND a.click_category_id <> -1
GROUP BY a.city_id
"""


def keyword_search_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches whose keyword contains 'phone' exactly."""
    return cs.keyword_search(read_table(spark, data_dir, "visit_actions"), "phone")


KEYWORD_SEARCH_CONTAINS_SQL = """
SELECT session_id, action_time, search_keyword FROM visit_actions
WHERE contains(search_keyword, 'phone')
"""


def count_by_value_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each page id."""
    return cs.count_by_value(read_table(spark, data_dir, "visit_actions"), "page_id")


COUNT_BY_VALUE_PAGES_SQL = """
SELECT page_id, CAST(count(*) AS BIGINT) AS count FROM visit_actions GROUP BY page_id
"""


def count_map_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click counts of all categories as one map."""
    return cs.click_count_map(read_table(spark, data_dir, "visit_actions"))


COUNT_MAP_CATEGORIES_SQL = """
WITH c AS (SELECT click_category_id AS k, count(*) AS n FROM visit_actions
           WHERE click_category_id IS NOT NULL AND click_category_id <> -1 GROUP BY 1)
SELECT coalesce((SELECT map_from_entries(list({'key': k, 'value': n})) FROM c), MAP {}) AS counts
"""


def group_collect_session_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's sorted page list."""
    return cs.session_pages(read_table(spark, data_dir, "visit_actions"))


GROUP_COLLECT_SESSION_PAGES_SQL = """
SELECT session_id, min(user_id) AS user_id,
       coalesce(list_sort(list(page_id) FILTER (WHERE page_id IS NOT NULL)), []) AS pages
FROM visit_actions GROUP BY session_id
"""


def global_click_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, page-id sum, seeded fold and three smallest page ids."""
    return cs.click_totals(read_table(spark, data_dir, "visit_actions"))


GLOBAL_CLICK_TOTALS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(sum(page_id) AS BIGINT) AS page_sum,
       CAST(10 + coalesce(sum(page_id), 0) AS BIGINT) AS seeded_sum,
       (SELECT list(page_id ORDER BY page_id)
        FROM (SELECT page_id FROM visit_actions WHERE page_id IS NOT NULL
              ORDER BY page_id LIMIT 3)) AS smallest_pages
FROM visit_actions
"""
