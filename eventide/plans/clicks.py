"""Reports over the page click stream (``page_clicks``), in batch form.

Arrival order is ``click_seq``; event time is ``ts`` (epoch ms).  Jobs that a
streaming engine evaluates with a watermark are evaluated here with the
watermark each row would have seen on arrival (see ``operators.event_windows``).
"""

from __future__ import annotations

import logging

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.aggregates import flooring_div
from eventide.functions.hashing import string_hash
from eventide.functions.udfs import map_partitions_with_setup
from eventide.operators import event_windows as ew
from eventide.operators import running
from eventide.operators.periodic import periodic_counts
from eventide.operators.relational import sliding_count_windows
from eventide.operators.rollup import hourly_page_rollup
from eventide.sources.clicks import page_of
from eventide.sources.tables import read_table, spread_for_cpu


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_clicks")


# Arrival watermark shared by the windowed SQL below: the largest event time
# among rows that arrived earlier.
_ARRIVAL = """
m AS (SELECT *, max(ts) OVER (ORDER BY click_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS mb FROM page_clicks)"""


def running_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every click, the user's click count so far."""
    return running.running_count(_clicks(spark, data_dir), "user").select(
        "click_seq", "user", "running_count")


RUNNING_USER_CLICKS_SQL = """
SELECT click_seq, user,
       count(*) OVER (PARTITION BY user ORDER BY click_seq ROWS UNBOUNDED PRECEDING) AS running_count
FROM page_clicks
"""


def running_user_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every click, the user's largest event time so far with the URL of the user's first click."""
    out = running.running_max_with_first(_clicks(spark, data_dir), "user", "ts", "url")
    return out.select("click_seq", "user", F.col("first_url").alias("url"), "max_ts")


RUNNING_USER_MAX_SQL = """
SELECT click_seq, user,
       first_value(url) OVER (PARTITION BY user ORDER BY click_seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS url,
       max(ts) OVER (PARTITION BY user ORDER BY click_seq ROWS UNBOUNDED PRECEDING) AS max_ts
FROM page_clicks
"""


def running_user_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every click, the user's row with the latest event time so far (earliest on ties)."""
    out = running.running_max_by(_clicks(spark, data_dir), "user", "ts", ["url", "ts"])
    return out.select("click_seq", "user", "best_seq", F.col("best_url").alias("url"),
                      F.col("best_ts").alias("ts"))


RUNNING_USER_MAX_BY_SQL = """
WITH b AS (
  SELECT click_seq, user,
         max({'t': ts, 'ns': -click_seq}) OVER (PARTITION BY user ORDER BY click_seq
                                                ROWS UNBOUNDED PRECEDING) AS best
  FROM page_clicks)
SELECT b.click_seq, b.user, -(b.best).ns AS best_seq, p.url, p.ts
FROM b JOIN page_clicks p ON p.click_seq = -(b.best).ns
"""


def running_top_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every click, the most active user so far (newest row wins a tie)."""
    return running.running_leader(_clicks(spark, data_dir), "user").select(
        "click_seq", "leader", "leader_count")


RUNNING_TOP_USER_SQL = """
WITH c AS (
  SELECT click_seq, user,
         count(*) OVER (PARTITION BY user ORDER BY click_seq ROWS UNBOUNDED PRECEDING) AS n
  FROM page_clicks),
l AS (
  SELECT click_seq, max({'n': n, 's': click_seq}) OVER (ORDER BY click_seq ROWS UNBOUNDED PRECEDING) AS m
  FROM c)
SELECT l.click_seq, c.user AS leader, (l.m).n AS leader_count
FROM l JOIN c ON c.click_seq = (l.m).s
"""


def count_window_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's clicks in consecutive full groups of ten."""
    return running.count_windows(_clicks(spark, data_dir), "user", "ts", size=10)


COUNT_WINDOW_CLICKS_SQL = """
WITH p AS (SELECT user, ts, row_number() OVER (PARTITION BY user ORDER BY click_seq) AS pos
           FROM page_clicks)
SELECT user, CAST((pos - 1) // 10 AS BIGINT) AS group_no, arg_min(ts, pos) AS first_ts,
       arg_max(ts, pos) AS last_ts, max(ts) AS max_ts
FROM p GROUP BY 1, 2 HAVING count(*) = 10
"""


def stream_every_fifth_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every fifth click of a user, the floored mean click time so far."""
    return running.every_nth_mean(_clicks(spark, data_dir), "user", "ts", n=5)


STREAM_EVERY_FIFTH_AVG_SQL = """
WITH p AS (
  SELECT user, count(*) OVER w AS n, sum(ts) OVER w AS s FROM page_clicks
  WINDOW w AS (PARTITION BY user ORDER BY click_seq ROWS UNBOUNDED PRECEDING))
SELECT user, CAST(n AS BIGINT) AS n, CAST(floor(s / n) AS BIGINT) AS avg_ts FROM p WHERE n % 5 = 0
"""


def stream_changelog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A per-user click count emitted as insert / retract / update records."""
    return running.changelog_counts(_clicks(spark, data_dir), "user")


STREAM_CHANGELOG_COUNTS_SQL = """
WITH c AS (
  SELECT click_seq, user,
         count(*) OVER (PARTITION BY user ORDER BY click_seq ROWS UNBOUNDED PRECEDING) AS n
  FROM page_clicks)
SELECT click_seq, '+I' AS op, user, n AS click_count FROM c WHERE n = 1
UNION ALL SELECT click_seq, '-U', user, n - 1 FROM c WHERE n > 1
UNION ALL SELECT click_seq, '+U', user, n FROM c WHERE n > 1
"""


def url_view_top2_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most viewed URLs per 10 s window sliding by 5 s (ascending watermark)."""
    rows = ew.windowed_rows(_clicks(spark, data_dir), 10_000, 5_000,
                            keep=F.col("url").isNotNull())
    counts = rows.groupBy("window_start", "window_end", "url").agg(
        F.count(F.lit(1)).alias("view_count"))
    return ew.top_n_per_window(counts, "url", "view_count", 2).select(
        "window_start", "window_end", "url", "view_count", "rank")


URL_VIEW_TOP2_SLIDING_SQL = "WITH" + _ARRIVAL + """,
w AS (SELECT url, s FROM m, unnest([(ts // 5000) * 5000, (ts // 5000) * 5000 - 5000]) AS t(s)
      WHERE url IS NOT NULL AND (mb IS NULL OR s + 10000 > mb)),
c AS (SELECT s, url, count(*) AS view_count FROM w GROUP BY 1, 2)
SELECT epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end, url, view_count,
       CAST(row_number() OVER (PARTITION BY s ORDER BY view_count DESC, url) AS INTEGER) AS rank
FROM c QUALIFY rank <= 2
"""


def late_data_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-URL 10 s window counts accepting rows up to one minute late (5 s watermark delay)."""
    counts, _diverted = ew.late_window_counts(_clicks(spark, data_dir), "url", 10_000, 5_000, 60_000)
    return counts.select("url", "window_start", "window_end", "view_count", "late_count")


LATE_DATA_WINDOW_COUNTS_SQL = "WITH" + _ARRIVAL + """,
k AS (SELECT url, (ts // 10000) * 10000 AS s, mb FROM m),
c AS (SELECT url, s, CASE WHEN mb IS NULL OR s + 10000 > mb - 5000 THEN 'on'
                          WHEN s + 70000 > mb - 5000 THEN 'late' ELSE 'diverted' END AS st FROM k)
SELECT url, epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end,
       count(*) AS view_count, count(*) FILTER (WHERE st = 'late') AS late_count
FROM c WHERE st <> 'diverted' GROUP BY url, s
"""


def stream_tumbling_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user in 10 s tumbling windows with a 5 s bounded-disorder watermark."""
    rows = ew.windowed_rows(_clicks(spark, data_dir), 10_000, delay_ms=5_000)
    return rows.groupBy("user", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("click_count"))


STREAM_TUMBLING_USER_COUNTS_SQL = "WITH" + _ARRIVAL + """
SELECT user, epoch_ms((ts // 10000) * 10000) AS window_start,
       epoch_ms((ts // 10000) * 10000 + 10000) AS window_end, count(*) AS click_count
FROM m WHERE mb IS NULL OR (ts // 10000) * 10000 + 10000 > mb - 5000
GROUP BY 1, 2, 3
"""


def stream_top_n_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most active users per one-hour window (2 s watermark delay)."""
    rows = ew.windowed_rows(_clicks(spark, data_dir), 3_600_000, delay_ms=2_000)
    counts = rows.groupBy("window_start", "window_end", "user").agg(
        F.count(F.lit(1)).alias("click_count"))
    return ew.top_n_per_window(counts, "user", "click_count", 2).select(
        "window_start", "window_end", "user", "click_count", "rank")


STREAM_TOP_N_TUMBLING_SQL = "WITH" + _ARRIVAL + """,
c AS (SELECT (ts // 3600000) * 3600000 AS s, user, count(*) AS click_count FROM m
      WHERE mb IS NULL OR (ts // 3600000) * 3600000 + 3600000 > mb - 2000 GROUP BY 1, 2)
SELECT epoch_ms(s) AS window_start, epoch_ms(s + 3600000) AS window_end, user, click_count,
       CAST(row_number() OVER (PARTITION BY s ORDER BY click_count DESC, user) AS INTEGER) AS rank
FROM c QUALIFY rank <= 2
"""


def stream_window_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per 10 s tumbling window (ascending watermark)."""
    rows = ew.windowed_rows(_clicks(spark, data_dir), 10_000)
    return rows.groupBy("window_start", "window_end").agg(F.count_distinct("user").alias("uv"))


STREAM_WINDOW_UV_SQL = "WITH" + _ARRIVAL + """
SELECT epoch_ms((ts // 10000) * 10000) AS window_start,
       epoch_ms((ts // 10000) * 10000 + 10000) AS window_end, count(DISTINCT user) AS uv
FROM m WHERE mb IS NULL OR (ts // 10000) * 10000 + 10000 > mb
GROUP BY 1, 2
"""


def stream_pv_per_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per distinct user in 10 s windows sliding by 2 s."""
    rows = ew.windowed_rows(_clicks(spark, data_dir), 10_000, 2_000)
    return (rows.groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user").alias("uv"))
            .withColumn("ratio", (F.col("pv") / F.col("uv")).cast("double")))


STREAM_PV_PER_UV_SQL = "WITH" + _ARRIVAL + """,
w AS (SELECT user, s FROM m, unnest(range((ts // 2000) * 2000 - 8000, (ts // 2000) * 2000 + 1, 2000)) AS t(s)
      WHERE mb IS NULL OR s + 10000 > mb)
SELECT epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end, count(*) AS pv,
       count(DISTINCT user) AS uv, count(*) / count(DISTINCT user) AS ratio
FROM w GROUP BY s
"""


def stream_sliding_url_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per URL in 10 s windows sliding by 5 s, with window bounds."""
    rows = ew.windowed_rows(_clicks(spark, data_dir), 10_000, 5_000,
                            keep=F.col("url").isNotNull())
    return rows.groupBy("url", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("view_count"))


STREAM_SLIDING_URL_VIEWS_SQL = "WITH" + _ARRIVAL + """,
w AS (SELECT url, s FROM m, unnest([(ts // 5000) * 5000, (ts // 5000) * 5000 - 5000]) AS t(s)
      WHERE url IS NOT NULL AND (mb IS NULL OR s + 10000 > mb))
SELECT url, epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end, count(*) AS view_count
FROM w GROUP BY url, s
"""


def stream_tumbling_offset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user in one-hour windows starting ten minutes past each hour."""
    rows = ew.assign_windows(_clicks(spark, data_dir), 3_600_000, offset_ms=600_000)
    return rows.groupBy("user", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("click_count"))


STREAM_TUMBLING_OFFSET_COUNTS_SQL = """
WITH w AS (SELECT user, ((ts - 600000) // 3600000) * 3600000 + 600000 AS s FROM page_clicks)
SELECT user, epoch_ms(s) AS window_start, epoch_ms(s + 3600000) AS window_end, count(*) AS click_count
FROM w GROUP BY user, s
"""


def stream_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user sessions separated by more than 10 s without clicks."""
    return ew.sessions(_clicks(spark, data_dir), "user", 10_000)


STREAM_SESSION_WINDOWS_SQL = """
WITH p AS (SELECT user, ts, click_seq,
                  lag(ts) OVER (PARTITION BY user ORDER BY ts, click_seq) AS prev FROM page_clicks),
s AS (SELECT user, ts, sum(CASE WHEN prev IS NULL OR ts - prev > 10000 THEN 1 ELSE 0 END)
                       OVER (PARTITION BY user ORDER BY ts, click_seq ROWS UNBOUNDED PRECEDING) AS sid
      FROM p)
SELECT user, epoch_ms(min(ts)) AS session_start, epoch_ms(max(ts) + 10000) AS session_end,
       count(*) AS clicks
FROM s GROUP BY user, sid
"""


def stream_event_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    """An arrival record per click and a timer record when event time passes ts + 5 s."""
    return ew.event_timers(_clicks(spark, data_dir), 5_000)


STREAM_EVENT_TIMER_SQL = """
SELECT 'arrival' AS kind, ts AS event_ms FROM page_clicks
UNION ALL
SELECT DISTINCT 'timer' AS kind, ts + 5000 AS event_ms FROM page_clicks
"""


def stream_top_n_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two users with most clicks over the whole stream."""
    counts = _clicks(spark, data_dir).groupBy("user").agg(F.count(F.lit(1)).alias("click_count"))
    order = [F.col("click_count").desc(), F.col("user").asc()]
    top = counts.orderBy(*order).limit(2)
    # two rows reach this window
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


STREAM_TOP_N_GLOBAL_SQL = """
SELECT user, count(*) AS click_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, user) AS INTEGER) AS rank
FROM page_clicks GROUP BY user QUALIFY rank <= 2
"""


def stream_running_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total clicks per URL (the final state of the running per-URL count)."""
    return _clicks(spark, data_dir).groupBy("url").agg(F.count(F.lit(1)).alias("click_count"))


STREAM_RUNNING_URL_COUNTS_SQL = """
SELECT url, count(*) AS click_count FROM page_clicks GROUP BY url
"""


def user_name_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct user name with its 32-bit string hash."""
    users = _clicks(spark, data_dir).select("user").distinct()
    return users.select("user", string_hash("user").alias("name_hash"))


def mean_click_time_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted (weight one) mean click time per user, floored."""
    sums = _clicks(spark, data_dir).withColumn("w", F.lit(1).cast("long")).groupBy("user").agg(
        F.sum(F.col("ts").cast("decimal(38,0)") * F.col("w")).alias("_num"), F.sum("w").alias("_den"))
    return sums.select("user", flooring_div("_num", "_den").alias("avg_ts"))


MEAN_CLICK_TIME_PER_USER_SQL = """
SELECT user, CAST(floor(sum(ts) / count(*)) AS BIGINT) AS avg_ts FROM page_clicks GROUP BY user
"""


USER_NAME_HASH_SQL = """
WITH u AS (SELECT DISTINCT user FROM page_clicks),
c AS (SELECT user, flatten(list_transform(string_split(user, ''), lambda ch:
        CASE WHEN unicode(ch) < 65536 THEN [unicode(ch)]
             ELSE [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)] END))
        AS units FROM u),
h AS (SELECT user, CASE WHEN len(units) = 0 OR user = '' THEN 0
                        ELSE list_reduce(list_prepend(0, units), lambda acc, x: (acc * 31 + x) % 4294967296) END AS v
      FROM c)
SELECT user, CAST(CASE WHEN v >= 2147483648 THEN v - 4294967296 ELSE v END AS INTEGER) AS name_hash FROM h
"""


def url_split_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each URL split at '?' into pieces, one row per piece with its length."""
    clicks = _clicks(spark, data_dir).where(F.col("url").isNotNull())
    # trailing empty pieces are dropped, as a string split without limit does
    trimmed = F.regexp_replace("url", r"\?+$", "")
    pieces = F.when((trimmed == "") & (F.col("url") != ""), F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, r"\?", -1))
    return (clicks.select("click_seq", "user", F.posexplode(pieces).alias("pos", "word"))
            .select("click_seq", "user", F.col("pos").cast("int").alias("pos"), "word",
                    F.length("word").alias("len")))


URL_SPLIT_LATERAL_SQL = """
WITH p AS (SELECT click_seq, user, url, regexp_replace(url, '[?]+$', '') AS kept FROM page_clicks
           WHERE url IS NOT NULL),
l AS (SELECT click_seq, user, CASE WHEN kept = '' AND url <> '' THEN [] ELSE string_split(kept, '?') END AS pieces
      FROM p)
SELECT click_seq, user, CAST(i - 1 AS INTEGER) AS pos, pieces[i] AS word, CAST(length(pieces[i]) AS INTEGER) AS len
FROM l, range(1, len(pieces) + 1) AS r(i)
"""


def click_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero, one or two emitted values per click: a guest's URL, or user and URL of a cart visit."""
    clicks = _clicks(spark, data_dir)
    guest = F.col("user") == "guest"
    cart = F.ltrim(F.col("url")).startswith("./cart")
    values = (F.when(guest, F.array(F.col("url")))
              .when(cart, F.array(F.col("user"), F.col("url")))
              .otherwise(F.array().cast("array<string>")))
    return (clicks.select("click_seq", F.posexplode(values).alias("pos", "value"))
            .select("click_seq", F.col("pos").cast("int").alias("pos"), "value"))


CLICK_FLAT_MAP_SQL = """
SELECT click_seq, 0 AS pos, url AS value FROM page_clicks WHERE user = 'guest'
UNION ALL
SELECT click_seq, 0, user FROM page_clicks WHERE user <> 'guest' AND starts_with(ltrim(url), './cart')
UNION ALL
SELECT click_seq, 1, url FROM page_clicks WHERE user <> 'guest' AND starts_with(ltrim(url), './cart')
"""


def split_routes_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route of each click: 'guest', 'cart' or 'other' (first match wins)."""
    return _clicks(spark, data_dir).select("click_seq", route_column().alias("route"))


def route_column() -> F.Column:
    return (F.when(F.col("user") == "guest", F.lit("guest"))
            .when(F.coalesce(F.ltrim(F.col("url")).startswith("./cart"), F.lit(False)), F.lit("cart"))
            .otherwise(F.lit("other")))


SPLIT_ROUTES_BY_USER_SQL = """
SELECT click_seq, CASE WHEN user = 'guest' THEN 'guest'
                       WHEN starts_with(ltrim(url), './cart') THEN 'cart' ELSE 'other' END AS route
FROM page_clicks
"""

# Output bucket of each page path; other pages (and NULL) go to DEFAULT_BUCKET.
PAGE_BUCKETS = {"./home": 0, "./cart": 1, "./prod": 2}
DEFAULT_BUCKET = 3


def bucket_column(page_buckets: dict[str, int] = PAGE_BUCKETS, default: int = DEFAULT_BUCKET) -> F.Column:
    page = page_of(F.col("url"))
    expr = F.lit(default)
    for page_path, bucket in sorted(page_buckets.items(), key=lambda kv: kv[1], reverse=True):
        expr = F.when(page == page_path, F.lit(bucket)).otherwise(expr)
    return expr.cast("int")


def routed_files_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The output bucket of each click by the page-path key map."""
    return _clicks(spark, data_dir).select("click_seq", bucket_column().alias("bucket"))


ROUTED_FILES_BY_RULE_SQL = """
SELECT click_seq, CAST(CASE split_part(trim(url), '?', 1) WHEN './home' THEN 0 WHEN './cart' THEN 1
                            WHEN './prod' THEN 2 ELSE 3 END AS INTEGER) AS bucket
FROM page_clicks
"""


def latest_url_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's URL of the latest click (greatest ts, then greatest click_seq)."""
    best = _clicks(spark, data_dir).groupBy("user").agg(
        F.max_by(F.struct("url", "ts"), F.struct("ts", "click_seq")).alias("b"))
    return best.select("user", F.col("b.url").alias("url"), F.col("b.ts").alias("ts"))


LATEST_URL_PER_USER_SQL = """
SELECT user, url, ts FROM page_clicks
QUALIFY row_number() OVER (PARTITION BY user ORDER BY ts DESC, click_seq DESC) = 1
"""


def time_rollup_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly clicks and distinct users per page path."""
    return hourly_page_rollup(_clicks(spark, data_dir))


TIME_ROLLUP_CLICKS_SQL = """
SELECT epoch_ms((ts // 3600000) * 3600000) AS hour_start, split_part(trim(url), '?', 1) AS page,
       count(*) AS clicks, count(DISTINCT user) AS users
FROM page_clicks GROUP BY 1, 2
"""


def stream_periodic_user_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's cumulative view count, reported 10 s after the click that arms the report."""
    return periodic_counts(_clicks(spark, data_dir), "user", "ts", 10_000)


def _open_partition(number: int) -> int:
    logging.getLogger(__name__).info("partition %d: set up", number)
    return number


def _close_partition(number: int) -> None:
    logging.getLogger(__name__).info("partition %d: torn down", number)


def _times_of(number: int, clicks: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"click_seq": clicks["click_seq"], "value": clicks["ts"], "partition_no": number})


def partition_resource_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click's event time and the number of the partition that mapped it.

    The function's resource is set up before a partition's first row and torn down
    after its last one; both log the partition's number.
    """
    clicks = spread_for_cpu(_clicks(spark, data_dir).select("click_seq", "ts"))
    return map_partitions_with_setup(clicks, "click_seq bigint, value bigint, partition_no int", _open_partition, _times_of, _close_partition)


def sliding_count_window_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every second click of a user, the first, last and largest event time of the
    user's last ten clicks (only once ten clicks exist)."""
    out = sliding_count_windows(_clicks(spark, data_dir), "user", "click_seq", 10, 2,
                                {"first_ts": F.min_by("ts", "_pos"), "last_ts": F.max_by("ts", "_pos"),
                                 "max_ts": F.max("ts")})
    return out.select("user", F.col("window_end_pos").alias("click_no"), "first_ts", "last_ts", "max_ts")


SLIDING_COUNT_WINDOW_CLICKS_SQL = """
WITH p AS (SELECT user, ts, row_number() OVER (PARTITION BY user ORDER BY click_seq) AS pos FROM page_clicks),
w AS (SELECT a.user, a.pos AS click_no, b.pos, b.ts FROM p a JOIN p b
        ON a.user = b.user AND b.pos > a.pos - 10 AND b.pos <= a.pos
      WHERE a.pos % 2 = 0 AND a.pos >= 10)
SELECT user, click_no, arg_min(ts, pos) AS first_ts, arg_max(ts, pos) AS last_ts, max(ts) AS max_ts
FROM w GROUP BY user, click_no
"""


STREAM_PERIODIC_USER_VIEWS_SQL = """
WITH RECURSIVE t AS (SELECT DISTINCT user, ts FROM page_clicks),
chain(user, arm) AS (
  SELECT user, min(ts) FROM t GROUP BY user
  UNION ALL
  SELECT c.user, n.ts
  FROM chain c JOIN LATERAL (SELECT min(t.ts) AS ts FROM t WHERE t.user = c.user AND t.ts > c.arm + 10000) n
    ON n.ts IS NOT NULL)
SELECT c.user, c.arm + 10000 AS report_ts,
       (SELECT count(*) FROM page_clicks p WHERE p.user = c.user AND p.ts <= c.arm + 10000) AS view_count
FROM chain c
"""
