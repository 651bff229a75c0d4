"""Jobs that store their results: each writes to the session's working folder in the
layout its consumers need (partitioned by day, by table, a quarantine beside the
clean table, a side output beside the counts) and returns the stored result
read back through its schema."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import changes
from eventide.operators import event_windows as ew
from eventide.operators.rollup import daily_visitors, hourly_page_rollup, range_report, trailing_visitors, write_rollup
from eventide.session import work_dir
from eventide.sinks import clustered_by, write_with_rejects
from eventide.sources import envelopes as env
from eventide.sources.actions import checked_actions
from eventide.sources.catalog import publish_table
from eventide.sources.tables import read_table, spread_for_cpu


def _read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def action_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed action table and quarantine rows that do not parse; return the clean table."""
    return write_with_rejects(checked_actions(read_table(spark, data_dir, "visit_actions")), work_dir(spark, "actions"))


def _stored_rollup(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    rollup = hourly_page_rollup(read_table(spark, data_dir, "page_clicks"))
    path = work_dir(spark, "click-rollup")
    write_rollup(rollup, path)
    return rollup, path


def time_rollup_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the hourly page roll-up partitioned by UTC day; return it."""
    return _read_back(spark, *_stored_rollup(spark, data_dir))


REPORT_FROM = datetime(2026, 3, 3, 18, tzinfo=timezone.utc)
REPORT_TO = datetime(2026, 3, 5, 6, tzinfo=timezone.utc)


def rollup_range_report(spark: SparkSession, data_dir: str, start: datetime = REPORT_FROM, end: datetime = REPORT_TO) -> DataFrame:
    """Click totals, active hours and peak hour of each page in a range of hours, from the stored roll-up."""
    _, path = _stored_rollup(spark, data_dir)
    return range_report(spark, path, start, end)


ROLLUP_RANGE_REPORT_SQL = """
WITH h AS (SELECT split_part(trim(url), '?', 1) AS page, ts // 3600000 AS hour, count(*) AS n FROM page_clicks
           WHERE ts >= epoch_ms(TIMESTAMP '2026-03-03 18:00:00') AND ts < epoch_ms(TIMESTAMP '2026-03-05 06:00:00')
           GROUP BY ALL)
SELECT page, CAST(sum(n) AS BIGINT) AS clicks, count(*) AS active_hours, sum(n) / count(*) AS mean_clicks,
       epoch_ms(arg_min(hour, {'n': -n, 'hour': hour}) * 3600000) AS peak_hour
FROM h GROUP BY page
"""


def weekly_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page and day, its clicks and the distinct visitors of the last seven days, from stored daily summaries."""
    daily = daily_visitors(read_table(spark, data_dir, "page_clicks"))
    path = work_dir(spark, "daily-visitors")
    clustered_by(daily, "day").write.partitionBy("day").parquet(path)
    return trailing_visitors(_read_back(spark, daily, path)).withColumnRenamed("visitors", "visitors_7d")


def log_etl_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """File valid, time-stamped app-log events under one folder per day; return them."""
    kept = env.stamp_event_time(env.with_body_object(spread_for_cpu(read_table(spark, data_dir, "log_envelopes")),
                                                     env.APP_LOG_TOPIC))
    path = work_dir(spark, "app-logs")
    clustered_by(kept, "dt").write.partitionBy("dt").parquet(path)
    return _read_back(spark, kept, path)


def change_log_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """File stamped change records under one folder per table and day; return them."""
    kept = env.stamp_table_and_time(env.with_body_object(spread_for_cpu(read_table(spark, data_dir, "log_envelopes")),
                                                         env.CHANGE_LOG_TOPIC))
    path = work_dir(spark, "change-logs")
    # A folder name cannot tell an empty table name from a missing one, so the rows keep the name too.
    filed = kept.withColumn("folder", F.col("table_name"))
    clustered_by(filed, "folder", "dt").write.partitionBy("folder", "dt").parquet(path)
    return _read_back(spark, kept, path)


def cdc_apply_current(spark: SparkSession, data_dir: str, table: str = "user_info_current") -> DataFrame:
    """Replace the stored table of current users with its state folded from the change records."""
    state = changes.user_info_state(spread_for_cpu(read_table(spark, data_dir, "log_envelopes")))
    return publish_table(state, table, work_dir(spark, "user-info-current"))


def _filed_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks with their 10 s window, stored in one pass and filed by arrival; diverted rows are the side output."""
    rows = ew.classified_rows(read_table(spark, data_dir, "page_clicks"), 10_000, 5_000, 60_000)
    path = work_dir(spark, "clicks-by-arrival")
    clustered_by(rows, "arrival").write.partitionBy("arrival").parquet(path)
    return _read_back(spark, rows, path)


def late_data_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window counts with allowed lateness; rows too late are in a side output."""
    rows = _filed_by_arrival(spark, data_dir).where("arrival != 'diverted'")
    return (rows.groupBy("url", "window_start", "window_end")
            .agg(F.count("*").alias("view_count"), F.count_if(F.col("arrival") == "late").alias("late_count")))


def stream_late_data_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every count that a late-accepting window emits; rows too late are in a side output."""
    return ew.window_revisions(_filed_by_arrival(spark, data_dir), "url")


STREAM_LATE_DATA_REVISIONS_SQL = """
WITH m AS (SELECT *, max(ts) OVER (ORDER BY click_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm FROM page_clicks),
k AS (SELECT url, click_seq, ts // 10000 * 10000 AS s, wm IS NULL OR ts // 10000 * 10000 + 10000 > wm AS on_time FROM m
      WHERE wm IS NULL OR ts // 10000 * 10000 + 70000 > wm),
r AS (SELECT *, count(*) FILTER (WHERE on_time) OVER (PARTITION BY url, s) AS first,
             count(*) FILTER (WHERE NOT on_time) OVER (PARTITION BY url, s ORDER BY click_seq) AS revision FROM k)
SELECT url, epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end, 0 AS revision, CAST(NULL AS BIGINT) AS click_seq, count(*) AS view_count
FROM k WHERE on_time GROUP BY url, s
UNION ALL
SELECT url, epoch_ms(s), epoch_ms(s + 10000), CAST(revision AS INTEGER), click_seq, first + revision FROM r WHERE NOT on_time
"""
