"""Jobs that run as Structured Streaming queries over stored tables.

Most stream the table's own files.  The query is stopped after its first micro-batch,
restarted from its checkpoint and runs until it has drained its input; the result is
read back from the job's sink.  Only the blacklist and the fraud report, whose rules follow
the messages' order, have their input staged in that order.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.datetime import utc_day
from eventide.operators import ads
from eventide.session import work_dir
from eventide.sinks import delimited_line
from eventide.sources.ads import decode_clicks, republished
from eventide.sources.tables import read_table
from eventide.streaming import jobs, timers
from eventide.streaming.replay import BatchReplay, run_in_stages, run_with_restart, table_stream
from eventide.streaming.sinks import BatchAppend, KeyedTable

STAGES = 4
ONE_GIB = 1 << 30

# Rule batches of the click blacklist: 3 s of append time from this moment.
BLACKLIST_ORIGIN_MS = int(datetime(2026, 3, 2, tzinfo=timezone.utc).timestamp() * 1000)
BLACKLIST_INTERVAL_MS = 3_000


def staged_clicks(spark: SparkSession, data_dir: str, stages: int = STAGES) -> tuple[BatchReplay, list]:
    """Page clicks split into ``stages`` consecutive ranges of arrival order.

    The range bounds come from one aggregate over ``click_seq``; each stage is a
    separate append to the watched folder.
    """
    clicks = read_table(spark, data_dir, "page_clicks")
    bounds = clicks.agg(F.min("click_seq").alias("lo"), F.max("click_seq").alias("hi")).first()
    lo, hi = int(bounds["lo"] or 0), int(bounds["hi"] or 0)
    width = max(1, (hi - lo) // stages + 1)
    staged = clicks.withColumn("_stage", ((F.col("click_seq") - lo) / width).cast("long"))
    replay = BatchReplay(staged, "_stage", work_dir(spark, "click-stream-input"))
    return replay, [(s, s) for s in range(stages)]


def staged_ad_messages(spark: SparkSession, data_dir: str, stages: int = STAGES) -> tuple[BatchReplay, list]:
    """Ad-click topic messages split into ``stages`` consecutive ranges of append time.

    Ranges start and end between two rule batches of the blacklist.
    """
    messages = read_table(spark, data_dir, "ad_messages")
    bounds = messages.agg(F.min(F.unix_millis("append_ts")).alias("lo"),
                          F.max(F.unix_millis("append_ts")).alias("hi")).first()
    lo, hi = int(bounds["lo"] or 0), int(bounds["hi"] or 0)
    lo -= (lo - BLACKLIST_ORIGIN_MS) % BLACKLIST_INTERVAL_MS
    width = ((hi - lo) // stages // BLACKLIST_INTERVAL_MS + 1) * BLACKLIST_INTERVAL_MS
    staged = messages.withColumn("_stage", ((F.unix_millis("append_ts") - lo) / width).cast("long"))
    return BatchReplay(staged, "_stage", work_dir(spark, "ad-stream-input")), [(s, s) for s in range(stages)]


def _running_totals(spark: SparkSession, stream: DataFrame, keys: list[str], name: str) -> DataFrame:
    table = KeyedTable(work_dir(spark, name), keys)
    ckpt = work_dir(spark, f"{name}-ckpt")
    run_with_restart(lambda: jobs.start_running_totals(stream, keys, table, ckpt))
    return table.read(spark, schema=stream.select(*keys).schema.add("click_count", "long"))


def stream_running_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running click totals per URL, kept by a stream that is restarted on the way."""
    return _running_totals(spark, table_stream(spark, data_dir, "page_clicks"), ["url"], "url-totals").select("url", "click_count")


def _decoded(stream: DataFrame) -> DataFrame:
    clicks, _ = decode_clicks(stream)
    return clicks.withColumn("dt", utc_day(F.col("event_ts")))


def _decoded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decoded(table_stream(spark, data_dir, "ad_messages"))


def ad_daily_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad click totals per day, area, city and ad, upserted into a keyed table by each micro-batch."""
    keys = ["dt", "area", "city", "adid"]
    return _running_totals(spark, _decoded_stream(spark, data_dir), keys, "ad-area-totals").select(*keys, "click_count")


def ad_click_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click-trend series kept up to date by a stream of ad messages.

    Each micro-batch (every 10 s of arrival time when run with a processing-time
    trigger) adds its clicks to running per-bucket totals held in a keyed table;
    the chart reads the series of every window end from the current totals.
    A late click simply updates its bucket, so no click is dropped.
    """
    buckets = _decoded_stream(spark, data_dir).select(ads.bucket_start().alias("bucket"))
    return ads.trend_series(_running_totals(spark, buckets, ["bucket"], "ad-trend-buckets"), count="click_count")


def stream_ad_trend_refresh(spark: SparkSession, data_dir: str, chart: str | None = None) -> DataFrame:
    """The chart series of every refresh: the clicks that arrived in the last minute, by event time.

    Each micro-batch also replaces the JSON file ``chart`` (by default in the session's
    working folder) with the newest series.
    """
    job = jobs.TrendChart(work_dir(spark, "ad-trend-refresh"), chart or f"{work_dir(spark, 'ad-trend-chart')}/series.json")
    arrived = _decoded_stream(spark, data_dir).select(ads.arrival_slot().alias("slot"), ads.bucket_start().alias("bucket"))
    ckpt = work_dir(spark, "ad-trend-refresh-ckpt")
    run_with_restart(lambda: jobs.start_running_totals(arrived, ["slot", "bucket"], job, ckpt))
    return job.series(spark)


def ad_topic_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad messages published to a clean topic and a dead-letter topic by one stream; all published records.

    Both topics are folders of records, which take the place of a message broker.
    """
    topics, ckpt = work_dir(spark, "ad-topics"), work_dir(spark, "ad-topics-ckpt")
    records = republished(table_stream(spark, data_dir, "ad_messages"))
    run_with_restart(lambda: jobs.start_topic_sink(records, ckpt, {"path": topics}, fmt="parquet", available_now=True))
    return spark.read.schema(records.schema).parquet(topics)


def stream_resume_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per ad from a stream that is stopped on the way and resumed."""
    return _running_totals(spark, _decoded_stream(spark, data_dir), ["adid"], "ad-totals").select("adid", "click_count")


def _run_by_append_time(spark: SparkSession, data_dir: str, job, name: str) -> None:
    """Feed the valid ad clicks to ``job`` in the order of their append time, with a stop and restart between the parts."""
    replay, stages = staged_ad_messages(spark, data_dir)
    ckpt = work_dir(spark, f"{name}-ckpt")

    def start():
        clicks, _ = decode_clicks(replay.stream(spark))
        return (clicks.writeStream.option("checkpointLocation", ckpt).trigger(availableNow=True)
                .foreachBatch(job).start())
    run_in_stages(replay, stages, start)


def _rule_batch() -> Column:
    return ads.batch_number("append_ts", BLACKLIST_ORIGIN_MS, BLACKLIST_INTERVAL_MS)


def ad_blacklist_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users banned for clicking one ad too often in a day, with the rule batch that banned them.

    The stream is stopped and restarted between its parts and keeps the blacklist
    and the daily totals per user and ad in stored tables.
    """
    job = jobs.AdBlacklist(work_dir(spark, "ad-blacklist"), _rule_batch())
    _run_by_append_time(spark, data_dir, job, "ad-blacklist")
    return job.blacklist(spark)


def ad_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and ad, the clicks that count and those dropped because their user had been banned before."""
    job = jobs.ClickAudit(work_dir(spark, "ad-fraud"), _rule_batch())
    _run_by_append_time(spark, data_dir, job, "ad-fraud")
    return job.report(spark).select("dt", "adid", "total_clicks", "valid_clicks", "dropped_clicks", "dropped_users")


def latest_url_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's URL of the latest click, kept as a key-value table updated by the stream."""
    table = KeyedTable(work_dir(spark, "latest-url"), ["user"])
    ckpt = work_dir(spark, "latest-url-ckpt")
    clicks = table_stream(spark, data_dir, "page_clicks")
    run_with_restart(lambda: jobs.start_latest_value(clicks, "user", ["url", "ts"], ["ts", "click_seq"], table, ckpt))
    return table.read(spark, schema="user string, url string, ts long").select("user", "url", "ts")


def rolling_file_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click stream written as rolling text files 'user,url,ts'; the files' lines read back."""
    out, ckpt = work_dir(spark, "rolling-files"), work_dir(spark, "rolling-files-ckpt")
    line = delimited_line(["user", "url", "ts"])
    longest = read_table(spark, data_dir, "page_clicks").agg(F.max(F.octet_length(line))).first()[0] or 0
    lines = table_stream(spark, data_dir, "page_clicks").select(line.alias("value"))
    run_with_restart(lambda: jobs.start_rolling_files(lines, out, ckpt, max_records_per_file=ONE_GIB // (longest + 1), available_now=True))
    return spark.read.text(out).select(F.col("value").alias("line"))


ROLLING_FILE_SINK_SQL = """
SELECT user || ',' || coalesce(url, '') || ',' || CAST(ts AS VARCHAR) AS line FROM page_clicks
"""


def buffered_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks delivered in chunks of at most ten rows across a stop and restart; delivered rows."""
    folder, ckpt = work_dir(spark, "delivered-chunks"), work_dir(spark, "delivery-ckpt")
    clicks = table_stream(spark, data_dir, "page_clicks")
    run_with_restart(lambda: jobs.start_chunked_delivery(clicks, folder, ckpt, size=10))
    return BatchAppend(folder).read(spark).select("click_seq", "user", "url", "ts")


BUFFERED_DELIVERY_SQL = "SELECT click_seq, user, url, ts FROM page_clicks"

ARRIVAL_WINDOW = "6 seconds"
ARRIVAL_SLIDE = "3 seconds"


def arrival_window_counts(events: DataFrame, arrival: str, key: str, size: str = ARRIVAL_WINDOW,
                          slide: str = ARRIVAL_SLIDE) -> DataFrame:
    """Counts over sliding windows of arrival time, in total (``key`` NULL) and per key."""
    win = F.window(F.col(arrival), size, slide)
    per_key = events.groupBy(win.alias("w"), F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    total = (per_key.groupBy("w").agg(F.sum("n").alias("n"))
             .select("w", F.lit(None).cast("string").alias("key"), "n"))
    return (per_key.unionByName(total)
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.col("key").alias(key), F.col("n").alias("click_count")))


def stream_arrival_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad clicks per 6 s arrival-time window sliding by 3 s, in total and per ad.

    Arrival time is the topic's append time; on a live stream without one the
    processing time (``current_timestamp()``) takes its place.
    """
    clicks, _ = decode_clicks(read_table(spark, data_dir, "ad_messages"))
    return arrival_window_counts(clicks, "append_ts", "adid")


STREAM_ARRIVAL_WINDOW_COUNTS_SQL = """
WITH v AS (SELECT append_ts, string_split(value, ' ')[5] AS adid FROM ad_messages
           WHERE value IS NOT NULL AND len(string_split(value, ' ')) = 5
             AND regexp_full_match(string_split(value, ' ')[1], '[+-]?[0-9]+')),
w AS (SELECT adid, s FROM v, unnest([epoch_ms(epoch_ms(append_ts) // 3000 * 3000),
                                     epoch_ms(epoch_ms(append_ts) // 3000 * 3000 - 3000)]) AS t(s)),
k AS (SELECT s, adid, count(*) AS n FROM w GROUP BY s, adid)
SELECT s AS window_start, s + INTERVAL 6 SECOND AS window_end, adid, n AS click_count FROM k
UNION ALL
SELECT s, s + INTERVAL 6 SECOND, NULL, sum(n) FROM k GROUP BY s
"""


def stream_processing_timer(spark: SparkSession, data_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """For each click, an arrival record and a timer record ``delay_ms`` later by the wall clock.

    The stream runs on a one-second processing-time trigger until every click's
    timer has fired, then stops.  Output: user, click_seq, kind, scheduled_ms
    (arrival time, or arrival + delay for timers) and fired_ms (when emitted).
    """
    replay, stages = staged_clicks(spark, data_dir, stages=1)
    out, ckpt = work_dir(spark, "click-timers"), work_dir(spark, "click-timers-ckpt")
    expected = 2 * read_table(spark, data_dir, "page_clicks").count()
    replay.stage_range(0, 0)
    records = timers.processing_timers(replay.stream(spark), "user", "click_seq", delay_ms)
    query = (records.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
             .outputMode("append").trigger(processingTime="1 second").start())
    try:
        while query.lastProgress is None or _committed_rows(spark, out) < expected:
            if query.exception() is not None:
                raise query.exception()
            time.sleep(1)
    finally:
        query.stop()
    result = spark.read.parquet(out)
    return result.select(F.col("key").alias("user"), F.col("seq").alias("click_seq"), "kind",
                         "scheduled_ms", "fired_ms")


def _committed_rows(spark: SparkSession, path: str) -> int:
    """Rows committed so far by a file sink (read through its metadata log)."""
    try:
        return spark.read.parquet(path).count()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return 0
        raise
