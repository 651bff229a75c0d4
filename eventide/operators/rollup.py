"""Time roll-ups: pre-aggregated counts by time bucket and dimensions, stored by day.

A roll-up keeps one row per (time bucket, dimensions) with additive measures,
so any range of buckets is answered by summing rows instead of rescanning the
raw events.  Distinct counts are exact per bucket (they are not additive across
buckets).
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.datetime import utc_day, utc_day_of_millis
from eventide.sinks import clustered_by
from eventide.sources.clicks import page_of

HOUR_MS = 3_600_000
STORED_ROLLUP = "hour_start timestamp, page string, clicks bigint, users bigint, day date"


def hourly_page_rollup(clicks: DataFrame, granularity_ms: int = HOUR_MS) -> DataFrame:
    """Clicks and distinct users per (bucket start, page path)."""
    bucket = F.timestamp_millis(F.col("ts") - F.col("ts") % granularity_ms)
    return (clicks.select(bucket.alias("hour_start"), page_of(F.col("url")).alias("page"), "user")
            .groupBy("hour_start", "page")
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("user").alias("users")))


def write_rollup(rollup: DataFrame, path: str, time_col: str = "hour_start") -> None:
    """Store a roll-up partitioned by UTC day; rewriting a day replaces only that day."""
    (clustered_by(rollup.withColumn("day", utc_day(F.col(time_col))), "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def range_report(spark: SparkSession, path: str, start: datetime, end: datetime) -> DataFrame:
    """Clicks of each page in the hours of ``[start, end)``, from the roll-up stored at ``path``.

    ``start`` and ``end`` are whole hours with a time zone.  Only the folders of the
    days that the range touches are read.
    """
    first, last = (t.astimezone(timezone.utc).date() for t in (start, end - timedelta(microseconds=1)))
    hour = F.col("hour_start")
    rows = spark.read.schema(STORED_ROLLUP).parquet(path).where(F.col("day").between(first, last) & (hour >= start) & (hour < end))
    return (rows.groupBy("page")
            .agg(F.sum("clicks").alias("clicks"), F.count_distinct(hour).alias("active_hours"),
                 F.max_by(hour, F.struct("clicks", -F.unix_seconds(hour))).alias("peak_hour"))
            .select("page", "clicks", "active_hours", (F.col("clicks") / F.col("active_hours")).alias("mean_clicks"), "peak_hour"))


SKETCH_BITS = 14   # 2^14 registers: counts are off by 0.8% (one standard error)


def daily_visitors(clicks: DataFrame) -> DataFrame:
    """Per page and UTC day, the clicks and a mergeable sketch of the distinct users.  Times beyond the calendar are skipped."""
    # the sketch leaves out empty texts, so every name gets a prefix
    named = F.concat(F.lit("u"), F.col("user"))
    return (clicks.select(utc_day_of_millis(F.col("ts")).alias("day"), page_of(F.col("url")).alias("page"), named.alias("named"))
            .where("day is not null").groupBy("day", "page")
            .agg(F.count("*").alias("clicks"), F.hll_sketch_agg("named", SKETCH_BITS).alias("visitors")))


def trailing_visitors(daily: DataFrame, days: int = 7) -> DataFrame:
    """For each stored page and day, its clicks and the distinct users of the last ``days`` days up to it.

    Each summary is merged into the days that it still counts for; raw clicks are not read.
    """
    age = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    reached = daily.select("day", "page", "clicks", "visitors", age.alias("age")).withColumn(
        "on", F.date_from_unix_date(F.unix_date("day") + F.col("age")))
    return (reached.groupBy(F.col("on").alias("day"), "page")
            .agg(F.sum(F.when(F.col("age") == 0, F.col("clicks"))).alias("clicks"),
                 F.hll_sketch_estimate(F.hll_union_agg("visitors")).cast("double").alias("visitors"))
            .where("clicks is not null"))
