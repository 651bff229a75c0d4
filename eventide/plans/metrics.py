"""Queries over scraped host and service metrics (``metric_samples``)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import timeseries as ts
from eventide.operators.timeseries import Matcher
from eventide.sources.tables import read_table

EVALUATION_TIME = datetime(2026, 3, 8, 12, 0, 0, tzinfo=timezone.utc)


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.clean_samples(read_table(spark, data_dir, "metric_samples"))


def _instant(spark, data_dir, metric, matchers=(), offset=timedelta(0)) -> DataFrame:
    chosen = ts.select_series(_samples(spark, data_dir), metric, matchers)
    return ts.instant_vector(chosen, EVALUATION_TIME, offset)


def series_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """node_cpu_seconds_total{mode="idle", env!="staging", instance=~"node-0.*", cpu!~"1"}."""
    matchers = [Matcher("mode", "=", "idle"), Matcher("env", "!=", "staging"),
                Matcher("instance", "=~", "node-0.*"), Matcher("cpu", "!~", "1")]
    chosen = ts.select_series(_samples(spark, data_dir), "node_cpu_seconds_total", matchers)
    return chosen.select("metric", "series", "ts", "value")


def series_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """node_memory_MemAvailable_bytes offset 1h."""
    return _instant(spark, data_dir, "node_memory_MemAvailable_bytes",
                    offset=timedelta(hours=1)).select("series", "ts", "value")


def series_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """http_requests_total[1h] offset 1d."""
    chosen = ts.select_series(_samples(spark, data_dir), "http_requests_total", [])
    return ts.range_samples(chosen, EVALUATION_TIME, timedelta(hours=1), timedelta(days=1)).select(
        "series", "ts", "value")


def series_irate(spark: SparkSession, data_dir: str) -> DataFrame:
    """irate(node_cpu_seconds_total[5m])."""
    chosen = ts.select_series(_samples(spark, data_dir), "node_cpu_seconds_total", [])
    return ts.irate(chosen, EVALUATION_TIME, timedelta(minutes=5)).select("series", "rate")


def series_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 * (1 - node_memory_MemAvailable_bytes / node_memory_MemTotal_bytes)."""
    avail = _instant(spark, data_dir, "node_memory_MemAvailable_bytes")
    total = _instant(spark, data_dir, "node_memory_MemTotal_bytes")
    matched = ts.binary_on_labels(avail, total).where(F.col("right_value") != 0)
    return matched.select("series", (F.lit(100.0) * (F.lit(1.0) - F.col("left_value") / F.col("right_value")))
                          .alias("used_pct"))


def series_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """up == bool 0 (the filter form up == 0 is the rows with is_down = 1)."""
    up = _instant(spark, data_dir, "up")
    return up.select("series", "value", (F.col("value") == 0).cast("double").alias("is_down"))


def series_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """A and B, A or B, A unless B for A = http_requests_total{code="200"}, B = {method="GET"}."""
    a = _instant(spark, data_dir, "http_requests_total", [Matcher("code", "=", "200")])
    b = _instant(spark, data_dir, "http_requests_total", [Matcher("method", "=", "GET")])
    return ts.set_operations(a, b)


def series_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """sum/min/max/avg/stddev/stdvar/count by (instance) of http_requests_total."""
    return ts.aggregate_by(_instant(spark, data_dir, "http_requests_total"), ["instance"])


def series_count_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """count_values("value", up)."""
    return ts.count_values(_instant(spark, data_dir, "up"))


def series_top_bottom_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """topk(3, ...) and bottomk(3, ...) of node_memory_MemAvailable_bytes."""
    return ts.top_bottom_k(_instant(spark, data_dir, "node_memory_MemAvailable_bytes"), 3)


def series_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """quantile(0.9, node_memory_MemAvailable_bytes)."""
    return ts.quantile(_instant(spark, data_dir, "node_memory_MemAvailable_bytes"), 0.9)


# Shared DuckDB steps: canonical series text, de-duplicated samples, instant vectors at t.
_SERIES = """
s AS (SELECT DISTINCT metric,
             '{' || coalesce(array_to_string(list_transform(list_sort(list_filter(map_entries(labels),
                  lambda e: e.value <> '')), lambda e: e.key || '="' || e.value || '"'), ','), '') || '}' AS series,
             labels, ts, value
      FROM metric_samples WHERE NOT isnan(value)),
inst AS (SELECT metric, series, arg_max(labels, (ts, value)) AS labels, max(ts) AS ts,
                arg_max(value, (ts, value)) AS value
         FROM s WHERE ts > TIMESTAMPTZ '2026-03-08 11:55:00+00' AND ts <= TIMESTAMPTZ '2026-03-08 12:00:00+00'
         GROUP BY metric, series)"""

SERIES_SELECT_SQL = "WITH" + _SERIES + """
SELECT metric, series, ts, value FROM s
WHERE metric = 'node_cpu_seconds_total' AND coalesce(labels['mode'], '') = 'idle'
  AND coalesce(labels['env'], '') <> 'staging'
  AND regexp_full_match(coalesce(labels['instance'], ''), 'node-0.*')
  AND NOT regexp_full_match(coalesce(labels['cpu'], ''), '1')
"""

def host_cpu_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU use in percent per host and day, from the growth of the CPU time counters."""
    chosen = ts.select_series(_samples(spark, data_dir), "node_cpu_seconds_total", [])
    return ts.cpu_usage(chosen.where(F.abs("value") < F.lit(float("inf"))))


HOST_CPU_DAILY_USAGE_SQL = "WITH" + _SERIES + """,
g AS (SELECT labels, ts, value, lag(value) OVER (PARTITION BY series ORDER BY ts, value) AS before FROM s
      WHERE metric = 'node_cpu_seconds_total' AND isfinite(value)),
d AS (SELECT coalesce(labels['instance'], '') AS instance, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(labels['mode'], '') AS mode,
             CASE WHEN value < before THEN value ELSE value - before END AS growth FROM g WHERE before IS NOT NULL)
SELECT instance, day, coalesce(sum(growth) FILTER (WHERE mode <> 'idle'), 0) AS busy_seconds, sum(growth) AS total_seconds,
       100 * coalesce(sum(growth) FILTER (WHERE mode <> 'idle'), 0) / sum(growth) AS used_pct
FROM d GROUP BY ALL HAVING sum(growth) > 0
"""


def host_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outage of every monitored host: when it went down, when it came back, how long it was away."""
    return ts.outages(ts.select_series(_samples(spark, data_dir), "up", []))


HOST_OUTAGES_SQL = "WITH" + _SERIES + """,
u AS (SELECT series, ts, value, count(*) FILTER (WHERE value <> 0) OVER (PARTITION BY series ORDER BY ts, value) AS ups,
             lead(CASE WHEN value <> 0 THEN ts END IGNORE NULLS) OVER (PARTITION BY series ORDER BY ts, value) AS up_again
      FROM s WHERE metric = 'up')
SELECT series, min(ts) AS down_from, max(up_again) AS up_again,
       (epoch_us(max(up_again)) - epoch_us(min(ts))) / 1e6 AS seconds, count(DISTINCT ts) AS failed_checks
FROM u WHERE value = 0 GROUP BY series, ups
"""

SERIES_INSTANT_SQL = "WITH" + _SERIES + """
SELECT series, max(ts) AS ts, arg_max(value, (ts, value)) AS value FROM s
WHERE metric = 'node_memory_MemAvailable_bytes'
  AND ts > TIMESTAMPTZ '2026-03-08 10:55:00+00' AND ts <= TIMESTAMPTZ '2026-03-08 11:00:00+00'
GROUP BY series
"""

SERIES_RANGE_SQL = "WITH" + _SERIES + """
SELECT series, ts, value FROM s
WHERE metric = 'http_requests_total'
  AND ts > TIMESTAMPTZ '2026-03-07 11:00:00+00' AND ts <= TIMESTAMPTZ '2026-03-07 12:00:00+00'
"""

SERIES_IRATE_SQL = "WITH" + _SERIES + """,
r AS (SELECT series, ts, value, row_number() OVER (PARTITION BY series ORDER BY ts DESC) AS k FROM s
      WHERE metric = 'node_cpu_seconds_total'
        AND ts > TIMESTAMPTZ '2026-03-08 11:55:00+00' AND ts <= TIMESTAMPTZ '2026-03-08 12:00:00+00'),
p AS (SELECT a.series, a.value AS lv, b.value AS pv, epoch_us(a.ts) - epoch_us(b.ts) AS us
      FROM r a JOIN r b ON a.series = b.series AND a.k = 1 AND b.k = 2)
SELECT series, (CASE WHEN lv < pv THEN lv ELSE lv - pv END) / (us / 1e6) AS rate FROM p
"""

SERIES_ARITHMETIC_SQL = "WITH" + _SERIES + """
SELECT a.series, 100.0 * (1.0 - a.value / t.value) AS used_pct
FROM inst a JOIN inst t ON a.series = t.series
WHERE a.metric = 'node_memory_MemAvailable_bytes' AND t.metric = 'node_memory_MemTotal_bytes'
  AND t.value <> 0
"""

SERIES_COMPARE_SQL = "WITH" + _SERIES + """
SELECT series, value, CASE WHEN value = 0 THEN 1.0 ELSE 0.0 END AS is_down FROM inst WHERE metric = 'up'
"""

SERIES_SET_OPS_SQL = "WITH" + _SERIES + """,
a AS (SELECT series, value FROM inst WHERE metric = 'http_requests_total'
      AND coalesce(labels['code'], '') = '200'),
b AS (SELECT series, value FROM inst WHERE metric = 'http_requests_total'
      AND coalesce(labels['method'], '') = 'GET')
SELECT 'and' AS op, series, value FROM a WHERE series IN (SELECT series FROM b)
UNION ALL SELECT 'or', series, value FROM a
UNION ALL SELECT 'or', series, value FROM b WHERE series NOT IN (SELECT series FROM a)
UNION ALL SELECT 'unless', series, value FROM a WHERE series NOT IN (SELECT series FROM b)
"""

SERIES_AGGREGATE_SQL = "WITH" + _SERIES + """
SELECT coalesce(labels['instance'], '') AS instance, sum(value) AS sum, min(value) AS min,
       max(value) AS max, avg(value) AS avg, stddev_pop(value) AS stddev, var_pop(value) AS stdvar,
       count(*) AS count
FROM inst WHERE metric = 'http_requests_total' GROUP BY 1
"""

SERIES_COUNT_VALUES_SQL = "WITH" + _SERIES + """
SELECT CASE WHEN value = floor(value) THEN CAST(CAST(value AS BIGINT) AS VARCHAR)
            ELSE CAST(value AS VARCHAR) END AS value_text, count(*) AS count
FROM inst WHERE metric = 'up' GROUP BY 1
"""

SERIES_TOP_BOTTOM_K_SQL = "WITH" + _SERIES + """,
m AS (SELECT series, value FROM inst WHERE metric = 'node_memory_MemAvailable_bytes')
SELECT 'top' AS which, CAST(row_number() OVER (ORDER BY value DESC, series) AS INTEGER) AS rank, series, value
FROM m QUALIFY rank <= 3
UNION ALL
SELECT 'bottom', CAST(row_number() OVER (ORDER BY value, series) AS INTEGER) AS rank, series, value
FROM m QUALIFY rank <= 3
"""

SERIES_QUANTILE_SQL = "WITH" + _SERIES + """
SELECT quantile_cont(value, 0.9) AS q FROM inst WHERE metric = 'node_memory_MemAvailable_bytes'
"""
