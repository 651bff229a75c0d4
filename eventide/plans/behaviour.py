"""Reports on what visitors do over time, from the visit action log and the page clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import baskets, behaviour
from eventide.sources.actions import list_present, parse_id_list
from eventide.sources.tables import read_table


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each paid product, the five products most often paid for in the same session."""
    paid = read_table(spark, data_dir, "visit_actions").where(list_present(F.col("pay_product_ids")))
    lines = paid.select(F.col("session_id").alias("basket"), F.explode(parse_id_list(F.col("pay_product_ids"))).alias("item"))
    return baskets.companions(lines, top=5).select(
        F.col("item").alias("product_id"), F.col("companion").alias("companion_id"), F.col("shared").alias("sessions"), "share", "rank")


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT session_id, TRY_CAST(trim(x) AS BIGINT) AS product_id
           FROM visit_actions, unnest(string_split(pay_product_ids, ',')) AS t(x)
           WHERE pay_product_ids <> 'null' AND regexp_full_match(trim(x), '[+-]?[0-9]+') AND TRY_CAST(trim(x) AS BIGINT) IS NOT NULL),
n AS (SELECT product_id, count(*) AS baskets FROM b GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS companion_id, count(*) AS sessions
      FROM b x JOIN b y ON x.session_id = y.session_id AND x.product_id <> y.product_id GROUP BY 1, 2)
SELECT product_id, companion_id, sessions, sessions / baskets AS share,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, companion_id) AS INTEGER) AS rank
FROM p JOIN n USING (product_id) QUALIFY rank <= 5
"""


def category_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each category, the sessions that clicked it, went on to order it, and then paid for it."""
    return behaviour.purchase_funnel(read_table(spark, data_dir, "visit_actions"))


CATEGORY_PURCHASE_FUNNEL_SQL = """
WITH k AS (
  SELECT *, CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                 WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN 'order'
                 WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN 'pay' END AS kind
  FROM visit_actions),
e AS (
  SELECT session_id, action_time, kind, click_category_id AS category_id FROM k WHERE kind = 'click'
  UNION ALL
  SELECT session_id, action_time, kind, TRY_CAST(trim(x) AS BIGINT)
  FROM k, unnest(string_split(CASE kind WHEN 'order' THEN order_category_ids ELSE pay_category_ids END, ',')) AS t(x)
  WHERE kind <> 'click' AND regexp_full_match(trim(x), '[+-]?[0-9]+')),
c AS (SELECT session_id, category_id, min(action_time) AS t FROM e WHERE kind = 'click' GROUP BY ALL),
o AS (SELECT session_id, category_id, min(e.action_time) AS t FROM e JOIN c USING (session_id, category_id)
      WHERE kind = 'order' AND e.action_time >= c.t GROUP BY ALL),
p AS (SELECT DISTINCT session_id, category_id FROM e JOIN o USING (session_id, category_id)
      WHERE kind = 'pay' AND e.action_time >= o.t)
SELECT category_id, count(*) AS click_sessions, count(o.t) AS order_sessions, count(p.session_id) AS pay_sessions,
       count(p.session_id) / count(*) AS purchase_rate
FROM c LEFT JOIN o USING (session_id, category_id) LEFT JOIN p USING (session_id, category_id) GROUP BY category_id
"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the users first seen on each day, the share that came back on each later day."""
    return behaviour.retention(read_table(spark, data_dir, "visit_actions"))


USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, TRY_CAST(date AS DATE) AS day FROM visit_actions
           WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL),
f AS (SELECT user_id, min(day) AS cohort_day FROM a GROUP BY 1),
s AS (SELECT cohort_day, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_offset, cohort_size, count(*) AS retained_users, count(*) / cohort_size AS rate
FROM a JOIN f USING (user_id) JOIN s USING (cohort_day) GROUP BY cohort_day, day, cohort_size
"""


def search_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search term, how often it was searched and how often a click followed before the next search."""
    return behaviour.search_click_through(read_table(spark, data_dir, "visit_actions"))


SEARCH_CLICK_THROUGH_SQL = """
WITH s AS (SELECT DISTINCT session_id, action_time, trim(regexp_replace(lower(search_keyword), '[ \\t\\r\\n]+', ' ', 'g')) AS term
           FROM visit_actions WHERE search_keyword <> 'null'),
t AS (SELECT session_id, action_time, lead(action_time) OVER (PARTITION BY session_id ORDER BY action_time) AS next_time
      FROM (SELECT DISTINCT session_id, action_time FROM s WHERE term <> '')),
c AS (SELECT t.session_id, t.action_time, count(v.session_id) > 0 AS clicked FROM t
      LEFT JOIN visit_actions v ON v.session_id = t.session_id AND v.click_category_id <> -1
                               AND v.action_time >= t.action_time AND (next_time IS NULL OR v.action_time < next_time) GROUP BY ALL)
SELECT term, count(*) AS searches, count(*) FILTER (WHERE clicked) AS clicked_searches, count(*) FILTER (WHERE clicked) / count(*) AS click_rate
FROM s JOIN c USING (session_id, action_time) WHERE term <> '' GROUP BY term
"""


def daily_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions, users, sessions, bounce rate and mean session length of each log day."""
    return behaviour.daily_traffic(read_table(spark, data_dir, "visit_actions"))


DAILY_TRAFFIC_REPORT_SQL = """
WITH r AS (SELECT *, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                          THEN epoch(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) END AS t
           FROM (SELECT DISTINCT * FROM visit_actions)),
s AS (SELECT date, session_id, count(*) AS n, max(t) - min(t) AS seconds FROM r GROUP BY ALL),
u AS (SELECT date, count(DISTINCT user_id) AS users FROM r GROUP BY 1)
SELECT date AS day, CAST(sum(n) AS BIGINT) AS actions, users, count(*) AS sessions,
       count(*) FILTER (WHERE n = 1) / count(*) AS bounce_rate, avg(seconds) AS mean_seconds
FROM s JOIN u USING (date) GROUP BY date, users
"""


def sessions_per_page_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page path, the click sessions that visited it and the page they went to next."""
    return behaviour.page_paths(read_table(spark, data_dir, "page_clicks"), gap_ms=10_000)


SESSIONS_PER_PAGE_PATH_SQL = """
WITH c AS (SELECT *, split_part(trim(url), '?', 1) AS page, ts - lag(ts) OVER w > 10000 AS new
           FROM page_clicks WHERE url IS NOT NULL WINDOW w AS (PARTITION BY "user" ORDER BY ts, click_seq)),
s AS (SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY "user" ORDER BY ts, click_seq) AS visit FROM c),
n AS (SELECT "user", visit, page, lead(page) OVER (PARTITION BY "user", visit ORDER BY ts, click_seq) AS next_page FROM s),
p AS (SELECT page, count(DISTINCT ("user", visit)) AS page_sessions FROM n GROUP BY 1)
SELECT page, next_page, count(DISTINCT ("user", visit)) AS hop_sessions, page_sessions, count(DISTINCT ("user", visit)) / page_sessions AS rate
FROM n JOIN p USING (page) GROUP BY page, next_page, page_sessions
"""
