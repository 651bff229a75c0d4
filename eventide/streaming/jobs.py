"""Streaming jobs.  Each ``start_*`` function wires a streaming DataFrame to its sink
and returns the running ``StreamingQuery``; the checkpoint folder makes every job
resumable after a stop or a lost executor."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.datetime import utc_day
from eventide.functions.text import word_counts
from eventide.operators.event_windows import event_time
from eventide.operators.ads import BUCKET_MS, TREND_SPAN_MS, click_ban_step, refresh_series
from eventide.session import materialize
from eventide.sinks import replace_file
from eventide.streaming.sinks import BatchAppend, KeyedTable, in_chunks


def _writer(df: DataFrame, checkpoint: str, available_now: bool, processing_time: str | None):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w


def start_running_totals(stream: DataFrame, keys: Sequence[str], table: Callable[[DataFrame, int], None], checkpoint: str,
                         count_name: str = "click_count", available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Running row counts per key across all micro-batches, upserted into a keyed table.

    The aggregation state lives in the checkpoint; in update mode each batch
    emits absolute totals for the keys it touched, so upserting them is
    idempotent when a batch is replayed.
    """
    totals = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    return (_writer(totals, checkpoint, available_now, processing_time)
            .outputMode("update").foreachBatch(table).start())


def start_latest_value(stream: DataFrame, key: str, value: Sequence[str], order: Sequence[str],
                       table: KeyedTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Latest ``value`` columns per key (greatest ``order``), kept in a keyed table."""
    best = stream.groupBy(key).agg(F.max_by(F.struct(*value), F.struct(*order)).alias("_b"))
    flat = best.select(key, *[F.col(f"_b.{c}").alias(c) for c in value])
    return (_writer(flat, checkpoint, available_now, None)
            .outputMode("update").foreachBatch(table).start())


def start_window_counts(stream: DataFrame, ts_ms: str, keys: Sequence[str], size: str, slide: str | None,
                        delay: str, sink: BatchAppend, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Counts per key and event-time window; a window is emitted once the watermark passes it."""
    timed = stream.withColumn("_et", event_time(ts_ms)).withWatermark("_et", delay)
    win = F.window("_et", size, slide) if slide else F.window("_et", size)
    counts = (timed.groupBy(win.alias("w"), *keys).agg(F.count(F.lit(1)).alias("n"))
              .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))
    return (_writer(counts, checkpoint, available_now, None)
            .outputMode("append").foreachBatch(sink).start())


def start_per_batch_word_count(stream: DataFrame, sink_root: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Word counts of each micro-batch on its own, stored with the batch id."""
    def per_batch(df: DataFrame, batch_id: int) -> DataFrame:
        return word_counts(df.withColumn("batch", F.lit(batch_id).cast("long")), by=("batch",))
    return (_writer(stream, checkpoint, available_now, None)
            .foreachBatch(BatchAppend(sink_root, per_batch)).start())


def start_chunked_delivery(stream: DataFrame, root: str, checkpoint: str, size: int = 10,
                           available_now: bool = True) -> StreamingQuery:
    """Deliver rows to ``root`` in numbered chunks of at most ``size`` rows; a replayed batch replaces its own."""
    return _writer(stream, checkpoint, available_now, None).foreachBatch(BatchAppend(root, in_chunks(size))).start()


def start_rolling_files(lines: DataFrame, path: str, checkpoint: str, roll_every: str = "15 minutes",
                        max_records_per_file: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Write text lines as rolling files: a new set of files every ``roll_every``.

    The file sink commits each micro-batch exactly once through its metadata log,
    so a restart never writes a row twice.  Spark rolls by trigger interval and
    by record count; a byte limit is approximated with ``max_records_per_file``
    (for example 1 GiB divided by the typical line length).
    """
    w = lines.writeStream.format("text").option("path", path).option("checkpointLocation", checkpoint)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", str(max_records_per_file))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=roll_every)
    return w.start()


def start_topic_sink(records: DataFrame, checkpoint: str, options: dict[str, str], fmt: str = "kafka",
                     available_now: bool = False) -> StreamingQuery:
    """Publish (key, value) records; the checkpoint keeps the position across restarts.

    A message topic needs the options ``kafka.bootstrap.servers`` and ``topic``; a
    file format with the option ``path`` keeps the same records in a folder.
    """
    return _writer(records, checkpoint, available_now, None).format(fmt).options(**options).start()


def start_jdbc_append(stream: DataFrame, url: str, table: str, checkpoint: str,
                      properties: dict[str, str] | None = None, batch_column: str = "batch_id") -> StreamingQuery:
    """Append each micro-batch to a database table once.

    Rows carry the micro-batch id; before appending, rows of the same batch id
    are skipped if the table already holds them (a replay after a failure
    between the insert and the checkpoint commit).
    """
    props = properties or {}

    def append(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        try:
            done = spark.read.jdbc(url, f"(SELECT 1 AS x FROM {table} WHERE {batch_column} = {batch_id}) t",
                                   properties=props).limit(1).count() > 0
        except Exception:
            done = False
        if not done:
            df.withColumn(batch_column, F.lit(batch_id).cast("long")).write.jdbc(
                url, table, mode="append", properties=props)

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append).start()


class TrendChart:
    """Running click counts per arrival slot and event-time bucket, and the chart file drawn from them.

    Each micro-batch stores the counts it changed and replaces the chart's JSON file
    with the newest refresh; a replayed batch writes the same counts and file again.
    """

    def __init__(self, root: str, chart: str):
        self.counts = KeyedTable(root, ["slot", "bucket"])
        self.chart = chart

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        self.counts.upsert(changed, batch_id)
        counts = self.counts.read(changed.sparkSession, batch_id)
        last = counts.agg(F.max("slot")).first()[0]
        if last is not None:
            newest = refresh_series(counts.where(F.col("slot") > last - TREND_SPAN_MS)).where(F.unix_millis("refresh_ts") == last + BUCKET_MS)
            replace_file(self.chart, newest.first()["series"])

    def series(self, spark: SparkSession) -> DataFrame:
        """The series of every refresh."""
        return refresh_series(self.counts.read(spark, schema="slot long, bucket long, click_count long"))


class AdBlacklist:
    """The click blacklist as a ``foreachBatch`` job over two stored tables.

    A micro-batch may cover many rule batches; ``batch`` numbers them (by default
    the micro-batch is one rule batch).  Each run starts from the blacklist and the
    per-(day, user, ad) totals stored before it, applies the rules to its rule
    batches in order and stores what changed.  A replayed micro-batch reads the
    same earlier state and rewrites the same rows, so nothing is counted twice.
    """

    def __init__(self, root: str, batch: Column | None = None, batch_limit: int = 30, total_limit: int = 30):
        self.banned = KeyedTable(f"{root}/blacklist", ["userid"])
        self.totals = KeyedTable(f"{root}/user_ad_count", ["day", "userid", "adid"])
        self.batch = batch
        self.limits = batch_limit, total_limit

    def __call__(self, clicks: DataFrame, batch_id: int) -> None:
        spark = clicks.sparkSession
        banned = self.banned.read(spark, batch_id - 1, "userid string, banned_batch long")
        totals = self.totals.read(spark, batch_id - 1, "day date, userid string, adid string, n long")
        number = F.lit(batch_id).cast("long") if self.batch is None else self.batch
        bans, updated = click_ban_step(clicks, number, banned, totals, *self.limits, keep=materialize)
        self.totals.upsert(updated, batch_id)
        self.banned.upsert(bans, batch_id)

    def blacklist(self, spark: SparkSession) -> DataFrame:
        return self.banned.read(spark, schema="userid string, banned_batch long")


class ClickAudit:
    """Counts, per day, ad and user, the clicks and those that came after the user's ban, as a ``foreachBatch`` job.

    Each micro-batch first goes through the blacklist.  Its own counts are stored under
    its number, so a replayed micro-batch replaces them.
    """

    def __init__(self, root: str, batch: Column):
        self.blacklist = AdBlacklist(f"{root}/bans", batch)
        self.counts = BatchAppend(f"{root}/counts")
        self.batch = batch

    def __call__(self, clicks: DataFrame, batch_id: int) -> None:
        self.blacklist(clicks, batch_id)
        banned = self.blacklist.banned.read(clicks.sparkSession, batch_id)
        # a busy user's clicks are counted before they meet the ban
        counted = (clicks.groupBy(utc_day(F.col("event_ts")).alias("dt"), "adid", "userid", self.batch.alias("batch"))
                   .agg(F.count("*").alias("n")).join(banned, "userid", "left"))
        after_ban = F.when(F.col("batch") > F.col("banned_batch"), F.col("n")).otherwise(0)
        self.counts(counted.groupBy("dt", "adid", "userid").agg(F.sum("n").alias("clicks"), F.sum(after_ban).alias("dropped")), batch_id)

    def report(self, spark: SparkSession) -> DataFrame:
        """Total, dropped and valid clicks and the users with dropped clicks, per day and ad."""
        stored = self.counts.read(spark, "dt date, adid string, userid string, clicks long, dropped long")
        users = stored.groupBy("dt", "adid", "userid").agg(F.sum("clicks").alias("clicks"), F.sum("dropped").alias("dropped"))
        return (users.groupBy("dt", "adid")
                .agg(F.sum("clicks").alias("total_clicks"), F.sum(F.col("clicks") - F.col("dropped")).alias("valid_clicks"),
                     F.sum("dropped").alias("dropped_clicks"), F.count_if(F.col("dropped") > 0).alias("dropped_users")))
