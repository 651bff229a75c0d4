"""Ad-click reports: daily totals, the click-trend series and the click blacklist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.datetime import minute_second_of_millis, timestamp_of_millis, utc_day

BUCKET_MS = 10_000
TREND_SPAN_MS = 60_000


def daily_area_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (UTC day, area, city, ad)."""
    return (clicks.groupBy(utc_day(F.col("event_ts")).alias("dt"), "area", "city", "adid")
            .agg(F.count(F.lit(1)).alias("click_count")))


def clicks_per_ad(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("adid").agg(F.count(F.lit(1)).alias("click_count"))


def bucket_start(bucket_ms: int = BUCKET_MS) -> Column:
    """Start (epoch ms) of the epoch-aligned time bucket holding the click's ``ts``."""
    return F.col("ts") - F.col("ts") % bucket_ms


def bucket_counts(clicks: DataFrame, bucket_ms: int = BUCKET_MS, count: str = "n") -> DataFrame:
    """Clicks per epoch-aligned time bucket: ``bucket`` (start, epoch ms) and ``count``."""
    return (clicks.select(bucket_start(bucket_ms).alias("bucket"))
            .groupBy("bucket").agg(F.count(F.lit(1)).alias(count)))


def trend_series(per_bucket: DataFrame, bucket_ms: int = BUCKET_MS, span_ms: int = TREND_SPAN_MS,
                 count: str = "n") -> DataFrame:
    """For each window end E (a multiple of ``bucket_ms``) with clicks in ``[E - span, E)``, the
    per-bucket counts of that span as a time-sorted JSON array of ``{"xtime": "mm:ss", "yval": "n"}``.

    Each bucket row feeds the ``span / bucket`` window ends that cover it, so a
    window holds at most that many small rows.
    """
    steps = span_ms // bucket_ms
    ends = per_bucket.withColumn(
        "end", F.explode(F.sequence(F.col("bucket") + bucket_ms, F.col("bucket") + steps * bucket_ms,
                                    F.lit(bucket_ms).cast("long"))))
    point = F.struct(F.col("bucket"),
                     minute_second_of_millis(F.col("bucket")).alias("xtime"),
                     F.col(count).cast("string").alias("yval"))
    return (ends.groupBy("end").agg(F.sort_array(F.collect_list(point)).alias("_pts"))
            .select(timestamp_of_millis(F.col("end")).alias("window_end"),
                    F.to_json(F.transform("_pts", lambda p: F.struct(p["xtime"].alias("xtime"),
                                                                     p["yval"].alias("yval"))))
                    .alias("series")))


def click_trend(clicks: DataFrame, bucket_ms: int = BUCKET_MS, span_ms: int = TREND_SPAN_MS) -> DataFrame:
    """The click-trend series of every window end; clicks are counted per bucket first."""
    return trend_series(bucket_counts(clicks, bucket_ms), bucket_ms, span_ms)


def arrival_slot(width_ms: int = BUCKET_MS) -> Column:
    """Start (epoch ms) of the epoch-aligned slot of arrival time that holds the message's ``append_ts``."""
    arrived = F.unix_millis("append_ts")
    return arrived - F.pmod(arrived, F.lit(width_ms))


def refresh_series(per_slot: DataFrame, slot_ms: int = BUCKET_MS, span_ms: int = TREND_SPAN_MS) -> DataFrame:
    """One chart series for each refresh, from ``click_count`` per arrival ``slot`` and event-time ``bucket``.

    A refresh at E covers the clicks that arrived in ``[E - span, E)``; their buckets may be
    older than that.  Each count feeds the refreshes that cover its slot.
    """
    ends = per_slot.withColumn("end", F.explode(F.sequence(F.col("slot") + slot_ms, F.col("slot") + span_ms, F.lit(slot_ms).cast("long"))))
    points = ends.groupBy("end", "bucket").agg(F.sum("click_count").alias("n"))
    point = F.struct("bucket", minute_second_of_millis(F.col("bucket")).alias("xtime"), F.col("n").cast("string").alias("yval"))
    shown = F.transform(F.sort_array(F.collect_list(point)), lambda p: F.struct(p["xtime"].alias("xtime"), p["yval"].alias("yval")))
    return points.groupBy("end").agg(F.sum("n").alias("clicks"), F.to_json(shown).alias("series")).select(
        timestamp_of_millis(F.col("end")).alias("refresh_ts"), "clicks", "series")


def batch_number(append_ts: str, origin_ms: int, interval_ms: int) -> F.Column:
    """Micro-batch number of a message by its append time: ``floor((t - origin) / interval)``."""
    return F.floor((F.unix_millis(F.col(append_ts)) - F.lit(origin_ms)) / interval_ms).cast("long")


def click_ban_step(clicks: DataFrame, batch: F.Column, banned: DataFrame, totals: DataFrame, batch_limit: int = 30,
                   total_limit: int = 30, keep=lambda df: df) -> tuple[DataFrame, DataFrame]:
    """New bans and changed totals after the rule batches that ``clicks`` hold.

    ``banned(userid, ...)`` and ``totals(day, userid, adid, n)`` are the state
    before them.  Clicks of banned users are dropped.  Per (day, user, ad) and
    batch, a count of at least ``batch_limit`` bans and is not stored; otherwise it
    is added to the stored total, and a total above ``total_limit`` bans.  A ban acts
    from the next batch on, so a user's later clicks do not reach the totals.
    ``keep`` may store the per-batch counts, which several steps read.
    """
    counts = keep(clicks.join(banned.select("userid"), "userid", "left_anti").withColumn("batch", batch)
                  .groupBy(utc_day(F.col("event_ts")).alias("day"), "userid", "adid", "batch")
                  .agg(F.count(F.lit(1)).alias("n")))
    series = ["day", "userid", "adid"]
    before = totals.select(F.col("day").alias("_day"), F.col("userid").alias("_user"), F.col("adid").alias("_ad"), F.col("n").alias("_before"))
    known = counts.join(before, F.col("day").eqNullSafe(F.col("_day")) & (F.col("userid") == F.col("_user")) & (F.col("adid") == F.col("_ad")), "left")
    so_far = Window.partitionBy(*series).orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = F.when(F.col("n") < batch_limit, F.col("n")).otherwise(0)
    running = known.select(*series, "batch", "n", (F.coalesce("_before", F.lit(0)) + F.sum(added).over(so_far)).alias("total"))
    bans = (running.where((F.col("n") >= batch_limit) | (F.col("total") > total_limit))
            .groupBy("userid").agg(F.min("batch").alias("banned_batch")))
    updated = (running.join(bans, "userid", "left").where(F.col("banned_batch").isNull() | (F.col("batch") <= F.col("banned_batch")))
               .groupBy(*series).agg(F.max("total").alias("n")))
    return bans, updated
