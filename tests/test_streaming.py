import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.plans import ads as ad_plans
from eventide.plans import clicks as click_plans
from eventide.plans import streams
from eventide.session import work_dir
from eventide.sources.tables import read_table
from eventide.streaming import jobs
from eventide.streaming.replay import BatchReplay, run_in_stages, run_until_done
from eventide.streaming.sinks import BatchAppend, KeyedTable, in_chunks
from tests.oracle import assert_same_rows


def test_rolling_file_sink_writes_every_row_once(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = Counter(r["line"] for r in streams.rolling_file_sink(spark, data_dir).collect())
    want = Counter(f"{r['user']},{r['url'] if r['url'] is not None else ''},{r['ts']}"
                   for r in pq.read_table(f"{data_dir}/page_clicks.parquet").to_pylist())
    assert got == want


def test_buffered_delivery_survives_restart(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = streams.buffered_delivery(spark, data_dir)
    rows = Counter(tuple(r) for r in got.collect())
    want = Counter((r["click_seq"], r["user"], r["url"], r["ts"])
                   for r in pq.read_table(f"{data_dir}/page_clicks.parquet").to_pylist())
    assert rows == want


@pytest.mark.parametrize("name", ["rolling_file_sink", "buffered_delivery"])
def test_stream_outputs_match_sql(spark, data_root, name):
    data_dir = f"{data_root}/odd"
    assert_same_rows(getattr(streams, name)(spark, data_dir), data_dir, getattr(streams, name.upper() + "_SQL"))


@pytest.mark.parametrize("name,sql", [
    ("stream_running_url_counts", click_plans.STREAM_RUNNING_URL_COUNTS_SQL),
    ("latest_url_per_user", click_plans.LATEST_URL_PER_USER_SQL),
    ("ad_daily_area_counts", ad_plans.AD_DAILY_AREA_COUNTS_SQL),
    ("stream_resume_counts", ad_plans.STREAM_RESUME_COUNTS_SQL),
    ("ad_click_trend_stream", ad_plans.AD_CLICK_TREND_SQL),
    ("ad_blacklist_stream", ad_plans.AD_BLACKLIST_STREAM_SQL),
])
def test_keyed_stream_tables_match_sql(spark, data_root, name, sql):
    data_dir = f"{data_root}/odd"
    assert_same_rows(getattr(streams, name)(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_chunks_hold_at_most_ten_rows_and_a_replay_replaces_them(spark, partitions):
    sink = BatchAppend(work_dir(spark, "chunks-test"), in_chunks(10))
    sink(spark.range(57).repartition(5), 0)
    sink(spark.range(57).repartition(partitions), 0)
    rows = sink.read(spark).collect()
    assert sorted(r["id"] for r in rows) == list(range(57))
    assert max(Counter(r["chunk"] for r in rows).values()) <= 10


def test_a_stream_past_its_limit_is_an_error(spark):
    import time
    source = work_dir(spark, "slow-in")
    spark.range(3).write.parquet(source)
    out, ckpt = work_dir(spark, "slow-out"), work_dir(spark, "slow-ckpt")

    def slow(df, batch_id):
        time.sleep(3)
        df.write.mode("append").parquet(out)

    def start():
        return (spark.readStream.schema("id long").parquet(source).writeStream.option("checkpointLocation", ckpt)
                .trigger(availableNow=True).foreachBatch(slow).start())
    with pytest.raises(TimeoutError):
        run_until_done(start, timeout_s=0.5)
    run_until_done(start)
    assert spark.read.parquet(out).count() == 3


def test_running_url_counts_stream_with_restarts_equals_batch(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    replay, stages = streams.staged_clicks(spark, data_dir, stages=3)
    table = KeyedTable(work_dir(spark, "url-totals"), ["url"])
    ckpt = work_dir(spark, "url-totals-ckpt")
    last = {}

    def start():
        q = jobs.start_running_totals(replay.stream(spark), ["url"], table, ckpt)
        last["q"] = q
        return q
    run_in_stages(replay, stages, start)
    final = table.read(spark, last["q"].lastProgress["batchId"])
    assert_same_rows(final.select("url", "click_count"), data_dir, click_plans.STREAM_RUNNING_URL_COUNTS_SQL)


def test_replayed_batch_leaves_keyed_table_unchanged(spark):
    table = KeyedTable(work_dir(spark, "replay-test"), ["k"])
    b0 = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    b1 = spark.createDataFrame([("b", 5)], "k string, n long")
    table(b0, 0)
    table(b1, 1)
    table(b1, 1)
    assert sorted(tuple(r) for r in table.read(spark, 1).collect()) == [("a", 1), ("b", 5)]


def test_latest_url_stream_equals_batch(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    replay, stages = streams.staged_clicks(spark, data_dir, stages=2)
    table = KeyedTable(work_dir(spark, "latest-url"), ["user"])
    ckpt = work_dir(spark, "latest-url-ckpt")
    last = {}

    def start():
        last["q"] = jobs.start_latest_value(replay.stream(spark), "user", ["url", "ts"], ["ts", "click_seq"],
                                            table, ckpt)
        return last["q"]
    run_in_stages(replay, stages, start)
    final = table.read(spark, last["q"].lastProgress["batchId"]).select("user", "url", "ts")
    assert_same_rows(final, data_dir, click_plans.LATEST_URL_PER_USER_SQL)


def test_window_counts_stream_equals_batch_for_ordered_rows(spark):
    # arrival in event-time order: no row is late, so the stream must count every row
    rows = [(i, f"u{i % 3}", 1_000 * i) for i in range(60)]
    df = spark.createDataFrame(rows, "click_seq long, user string, ts long").withColumn(
        "_stage", (F.col("click_seq") / 20).cast("long"))
    replay = BatchReplay(df, "_stage", work_dir(spark, "win-in"))
    sink = BatchAppend(work_dir(spark, "win-out"))
    ckpt = work_dir(spark, "win-ckpt")
    # a final far-future row closes the last window
    closing = spark.createDataFrame([(10_000, "end", 10_000_000, 3)], df.schema)
    replay.df = df.unionByName(closing)

    def start():
        return jobs.start_window_counts(replay.stream(spark), "ts", ["user"], "10 seconds", None, "5 seconds",
                                        sink, ckpt)
    run_in_stages(replay, [(0, 0), (1, 1), (2, 3)], start)
    got = Counter((r["user"], r["window_start"].timestamp(), r["n"])
                  for r in sink.read(spark).collect() if r["user"] != "end")
    want = Counter()
    for _, user, ts in rows:
        want[(user, float(ts // 10_000 * 10))] += 1
    assert got == Counter({(u, s, n) for (u, s), n in want.items()})


def test_per_batch_word_count_stream(spark, data_root):
    from eventide.plans.text import document_batches, word_counts
    data_dir = f"{data_root}/sf0.001"
    docs = document_batches(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    replay = BatchReplay(docs.withColumn("_b", F.col("batch")).drop("batch"), "_b", work_dir(spark, "docs-in"))
    root, ckpt = work_dir(spark, "wc-out"), work_dir(spark, "wc-ckpt")
    n_batches = docs.agg(F.max("batch")).first()[0] + 1

    def start():
        return jobs.start_per_batch_word_count(replay.stream(spark), root, ckpt)
    run_in_stages(replay, [(b, b) for b in range(n_batches)], start)
    got = Counter(tuple(r) for r in spark.read.parquet(root).select("batch", "word", "count").collect())
    want = Counter(tuple(r) for r in word_counts(docs, by=("batch",)).select("batch", "word", "count").collect())
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_arrival_window_counts_match_sql(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(streams.stream_arrival_window_counts(spark, data_dir), data_dir,
                     streams.STREAM_ARRIVAL_WINDOW_COUNTS_SQL)


def test_stream_interval_and_window_joins_equal_batch(spark):
    from eventide.operators.joins import band_join, window_join as batch_window_join
    from eventide.streaming.joins import interval_join, window_join
    # made-up orders and clicks in the shape of a small interval-join example
    orders = spark.createDataFrame([("Mary", "order-1", 5000, 0), ("Alice", "order-2", 5000, 0),
                                    ("Bob", "order-3", 20000, 1), ("Alice", "order-4", 20000, 1),
                                    ("Cary", "order-5", 51000, 2)],
                                   "user_id string, order_id string, order_ts long, _b long")
    clicks = spark.createDataFrame([("Bob", "./cart", 2000, 0), ("Alice", "./prod?id=100", 3000, 0),
                                    ("Alice", "./prod?id=200", 3500, 0), ("Bob", "./prod?id=2", 2500, 0),
                                    ("Alice", "./prod?id=300", 36000, 1), ("Bob", "./home", 30000, 1),
                                    ("Bob", "./prod?id=1", 23000, 1), ("Bob", "./prod?id=3", 33000, 2)],
                                   "uid string, url string, click_ts long, _b long")
    want_band = Counter(tuple(r) for r in band_join(orders.drop("_b"), clicks.drop("_b"), "user_id", "uid",
                                                    "order_ts", "click_ts", -5000, 10000)
                        .select("order_id", "url").collect())
    want_win = Counter(tuple(r) for r in batch_window_join(orders.drop("_b"), clicks.drop("_b"), "user_id", "uid",
                                                           "order_ts", "click_ts", 5000)
                       .select("order_id", "url").collect())
    o_replay = BatchReplay(orders, "_b", work_dir(spark, "orders-in"))
    c_replay = BatchReplay(clicks, "_b", work_dir(spark, "clicks-in"))
    for name, build, want in [("band", lambda o, c: interval_join(o, c, "user_id", "uid", "order_ts", "click_ts",
                                                                    -5000, 10000), want_band),
                              ("win", lambda o, c: window_join(o, c, "user_id", "uid", "order_ts", "click_ts"),
                               want_win)]:
        sink = BatchAppend(work_dir(spark, f"join-out-{name}"))
        ckpt = work_dir(spark, f"join-ckpt-{name}")

        def start():
            joined = build(o_replay.stream(spark), c_replay.stream(spark)).select("order_id", "url")
            return (joined.writeStream.option("checkpointLocation", ckpt).trigger(availableNow=True)
                    .foreachBatch(sink).start())
        for b in range(3):
            if name == "band":
                o_replay.stage(b)
                c_replay.stage(b)
            run_until_done(start)
        got = Counter(tuple(r) for r in sink.read(spark).select("order_id", "url").collect())
        assert got == want, name
    assert want_band[("order-2", "./prod?id=100")] == 1 and want_band[("order-4", "./prod?id=1")] == 0


def test_processing_timers_fire_once_per_click(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    out = streams.stream_processing_timer(spark, data_dir, delay_ms=2_000).collect()
    clicks = pq.read_table(f"{data_dir}/page_clicks.parquet").to_pylist()
    kinds = Counter((r["click_seq"], r["kind"]) for r in out)
    assert kinds == Counter({(c["click_seq"], k): 1 for c in clicks for k in ("arrival", "timer")})
    arrivals = {r["click_seq"]: r["fired_ms"] for r in out if r["kind"] == "arrival"}
    for r in out:
        if r["kind"] == "timer":
            assert r["scheduled_ms"] == arrivals[r["click_seq"]] + 2_000
            assert r["fired_ms"] >= r["scheduled_ms"]


def _one_row_per_batch(spark, data_dir, n):
    clicks = read_table(spark, data_dir, "page_clicks").orderBy("click_seq").limit(n)
    w = Window.orderBy("click_seq")
    return clicks.withColumn("_b", F.row_number().over(w) - 1)


def test_changelog_stream_with_one_row_per_batch_equals_batch(spark, data_root):
    from eventide.operators.running import changelog_counts
    from eventide.streaming.stateful import Changelog
    # a bounded prefix of the click log, one row per micro-batch
    staged = _one_row_per_batch(spark, f"{data_root}/sf0.001", 12)
    replay = BatchReplay(staged, "_b", work_dir(spark, "changelog-in"))
    root, ckpt = work_dir(spark, "changelog-out"), work_dir(spark, "changelog-ckpt")
    sink = Changelog(root, "user")

    def start():
        counts = replay.stream(spark).groupBy("user").agg(F.count(F.lit(1)).alias("click_count"))
        return (counts.writeStream.option("checkpointLocation", ckpt).outputMode("update")
                .trigger(availableNow=True).foreachBatch(sink).start())
    run_in_stages(replay, [(b, b) for b in range(12)], start)
    got = Counter((r["op"], r["user"], r["click_count"])
                  for r in spark.read.parquet(f"{root}/records").collect())
    want = Counter((r["op"], r["user"], r["click_count"])
                   for r in changelog_counts(staged.drop("_b"), "user").collect())
    assert got == want


def test_every_fifth_mean_stream_equals_batch(spark, data_root):
    from eventide.operators.running import every_nth_mean as batch_mean
    from eventide.streaming.stateful import every_nth_mean
    data_dir = f"{data_root}/sf0.001"
    replay, stages = streams.staged_clicks(spark, data_dir, stages=3)
    sink, ckpt = BatchAppend(work_dir(spark, "mean-out")), work_dir(spark, "mean-ckpt")

    def start():
        out = every_nth_mean(replay.stream(spark), "user", "ts", "click_seq", 5)
        return (out.writeStream.option("checkpointLocation", ckpt).outputMode("append")
                .trigger(availableNow=True).foreachBatch(sink).start())
    run_in_stages(replay, stages, start)
    got = Counter((r["key"], r["n"], r["avg_ts"]) for r in sink.read(spark).collect())
    want = Counter(tuple(r) for r in batch_mean(read_table(spark, data_dir, "page_clicks"), "user", "ts", 5)
                   .collect())
    assert got == want


def test_top_n_snapshot_after_restart(spark, data_root):
    from eventide.streaming.stateful import top_n_snapshot
    data_dir = f"{data_root}/sf0.001"
    replay, stages = streams.staged_clicks(spark, data_dir, stages=2)
    sink, ckpt = BatchAppend(work_dir(spark, "top-out")), work_dir(spark, "top-ckpt")
    last = {}

    def start():
        counts = replay.stream(spark).groupBy("user").agg(F.count(F.lit(1)).alias("click_count"))
        last["q"] = (counts.writeStream.option("checkpointLocation", ckpt).outputMode("complete")
                     .trigger(availableNow=True).foreachBatch(top_n_snapshot(sink, "user", "click_count", 2))
                     .start())
        return last["q"]
    run_in_stages(replay, stages, start)
    final = spark.read.parquet(f"{sink.root}/batch={last['q'].lastProgress['batchId']}")
    assert_same_rows(final.select("user", "click_count", F.col("rank").cast("int")), data_dir,
                     click_plans.STREAM_TOP_N_GLOBAL_SQL)


def test_late_window_counts_stream_with_one_row_per_batch_equals_batch(spark, data_root):
    from eventide.operators.event_windows import late_window_counts
    from eventide.streaming.stateful import LateWindowCounts
    # made-up arrivals: on time, late within the allowed minute, and too late
    rows = [(0, "a", 10_000), (1, "a", 95_000), (2, "a", 12_000), (3, "a", 50_000), (4, "b", 49_000),
            (5, "a", 200_000), (6, "b", 141_000), (7, "a", 131_000)]
    df = spark.createDataFrame(rows, "click_seq long, url string, ts long").withColumn("_b", F.col("click_seq"))
    replay = BatchReplay(df, "_b", work_dir(spark, "late-in"))
    job = LateWindowCounts(work_dir(spark, "late-out"), "url", "ts", 10_000, 5_000, 60_000)
    ckpt = work_dir(spark, "late-ckpt")
    last = {}

    def start():
        last["q"] = (replay.stream(spark).writeStream.option("checkpointLocation", ckpt)
                     .trigger(availableNow=True).foreachBatch(job).start())
        return last["q"]
    run_in_stages(replay, [(b, b) for b in range(len(rows))], start)
    counts, diverted = late_window_counts(df.drop("_b"), "url", 10_000, 5_000, 60_000)
    final = job.counts.read(spark, last["q"].lastProgress["batchId"])
    cols = ["url", "window_start", "window_end", "view_count", "late_count"]
    assert Counter(tuple(r) for r in final.select(*cols).collect()) == \
        Counter(tuple(r) for r in counts.select(*cols).collect())
    assert sorted(r["click_seq"] for r in job.side.read(spark).collect()) == \
        sorted(r["click_seq"] for r in diverted.collect())


def test_login_failure_stream_equals_batch(spark, data_root):
    import time as _time

    from eventide.operators.patterns import consecutive_failures as batch_failures
    from eventide.streaming.patterns import consecutive_failures
    data_dir = f"{data_root}/sf0.001"
    logins = read_table(spark, data_dir, "login_events")
    bounds = logins.agg(F.min("ts"), F.max("ts")).first()
    span = (bounds[1] - bounds[0]) // 3 + 1
    staged = logins.withColumn("_b", ((F.col("ts") - bounds[0]) / span).cast("long"))
    # a far-future event closes every user's buffer
    closing = spark.createDataFrame([("~end", None, "success", bounds[1] + 86_400_000, 9)], staged.schema)
    replay = BatchReplay(staged.unionByName(closing), "_b", work_dir(spark, "login-in"))
    sink, ckpt = BatchAppend(work_dir(spark, "login-out")), work_dir(spark, "login-ckpt")
    replay.stage(0)
    query = (consecutive_failures(replay.stream(spark)).writeStream.option("checkpointLocation", ckpt)
             .outputMode("append").foreachBatch(sink).start())
    try:
        query.processAllAvailable()
        for b in (1, 2, 3, 9):
            replay.stage(b)
            query.processAllAvailable()
        _time.sleep(3)
        query.processAllAvailable()
    finally:
        query.stop()
    got = Counter(tuple(r) for r in sink.read(spark)
                  .select("user_id", "first_fail_ts", "second_fail_ts", "third_fail_ts").collect())
    want = Counter(tuple(r) for r in batch_failures(logins).collect())
    assert sum(want.values()) > 0
    assert got == want


def test_order_timeout_stream_equals_batch(spark, data_root):
    import time as _time

    from eventide.operators.patterns import order_timeouts as batch_timeouts
    from eventide.streaming.patterns import order_timeouts
    data_dir = f"{data_root}/sf0.001"
    orders = read_table(spark, data_dir, "order_events")
    bounds = orders.agg(F.min("ts"), F.max("ts")).first()
    span = (bounds[1] - bounds[0]) // 3 + 1
    staged = orders.withColumn("_b", ((F.col("ts") - bounds[0]) / span).cast("long"))
    # a far-future event closes every open payment window
    closing = spark.createDataFrame([("~end", "~end", "modify", bounds[1] + 86_400_000, 9)], staged.schema)
    replay = BatchReplay(staged.unionByName(closing), "_b", work_dir(spark, "orders-in"))
    sink, ckpt = BatchAppend(work_dir(spark, "orders-out")), work_dir(spark, "orders-ckpt")
    replay.stage(0)
    query = (order_timeouts(replay.stream(spark)).writeStream.option("checkpointLocation", ckpt)
             .outputMode("append").foreachBatch(sink).start())
    try:
        query.processAllAvailable()
        for b in (1, 2, 3, 9):
            replay.stage(b)
            query.processAllAvailable()
        _time.sleep(3)
        query.processAllAvailable()
    finally:
        query.stop()
    cols = ["order_id", "user_id", "create_ts", "pay_ts", "status"]
    got = Counter(tuple(r) for r in sink.read(spark).select(*cols).collect())
    want = Counter(tuple(r) for r in batch_timeouts(orders).select(*cols).collect())
    assert got == want


def test_event_timer_streams_equal_batch(spark, data_root):
    import time as _time

    from eventide.plans.clicks import stream_event_timer
    from eventide.streaming.patterns import event_timers
    data_dir = f"{data_root}/sf0.001"
    clicks = read_table(spark, data_dir, "page_clicks").select("ts")
    bounds = clicks.agg(F.min("ts"), F.max("ts")).first()
    span = (bounds[1] - bounds[0]) // 2 + 1
    staged = clicks.withColumn("_b", ((F.col("ts") - bounds[0]) / span).cast("long"))
    replay = BatchReplay(staged, "_b", work_dir(spark, "timer-in"))
    replay.stage(0)
    a_sink, t_sink = BatchAppend(work_dir(spark, "arrivals")), BatchAppend(work_dir(spark, "timers"))
    arrivals, timers = event_timers(replay.stream(spark), "ts", 5_000)
    qa = arrivals.writeStream.option("checkpointLocation", work_dir(spark, "a-ckpt")).foreachBatch(a_sink).start()
    qt = (timers.writeStream.option("checkpointLocation", work_dir(spark, "t-ckpt")).outputMode("append")
          .foreachBatch(t_sink).start())
    try:
        for q in (qa, qt):
            q.processAllAvailable()
        replay.stage(1)
        # a far-future row lets event time pass every timer
        spark.createDataFrame([(bounds[1] + 86_400_000,)], "ts long").write.mode("append").parquet(replay.folder)
        for q in (qa, qt):
            q.processAllAvailable()
        _time.sleep(2)
        qt.processAllAvailable()
    finally:
        qa.stop()
        qt.stop()
    far = bounds[1] + 86_400_000
    got = Counter((r["kind"], r["event_ms"]) for r in a_sink.read(spark).collect() if r["event_ms"] != far)
    got.update((r["kind"], r["event_ms"]) for r in t_sink.read(spark).collect() if r["event_ms"] != far + 5_000)
    want = Counter((r["kind"], r["event_ms"]) for r in stream_event_timer(spark, data_dir).collect())
    assert got == want


def test_merged_payment_streams_follow_the_slower_feed(spark, data_root):
    from datetime import datetime

    from eventide.plans.events import merged_payment_feeds, payment_feed_union
    data_dir = f"{data_root}/sf0.001"
    app = read_table(spark, data_dir, "app_payments")
    provider = read_table(spark, data_dir, "provider_payments")
    cut = provider.agg(F.percentile_approx("ts", 0.5)).first()[0]
    app_max = app.agg(F.max("ts")).first()[0]
    provider_early_max = provider.where(F.col("ts") <= cut).agg(F.max("ts")).first()[0]
    app_delay_ms, provider_delay_ms = 2_000, 5_000
    # the provider feed lags: its later half arrives only in the second run
    assert provider_early_max - provider_delay_ms < app_max - app_delay_ms
    app_replay = BatchReplay(app.withColumn("_b", F.lit(0)), "_b", work_dir(spark, "app-feed-in"))
    provider_replay = BatchReplay(provider.withColumn("_b", (F.col("ts") > cut).cast("int")), "_b",
                                  work_dir(spark, "provider-feed-in"))
    sink = BatchAppend(work_dir(spark, "feeds-out"))
    ckpt = work_dir(spark, "feeds-ckpt")

    def start():
        a = app_replay.stream(spark).withColumn("et", F.timestamp_millis("ts")) \
            .withWatermark("et", f"{app_delay_ms // 1000} seconds")
        p = provider_replay.stream(spark).withColumn("et", F.timestamp_millis("ts")) \
            .withWatermark("et", f"{provider_delay_ms // 1000} seconds")
        merged = merged_payment_feeds(a, p, carry=("et",)).drop("et")
        return (merged.writeStream.option("checkpointLocation", ckpt).trigger(availableNow=True)
                .foreachBatch(sink).start())

    app_replay.stage(0)
    provider_replay.stage(0)
    run_until_done(start)
    provider_replay.stage(1)
    second = run_until_done(start)

    def millis(text):
        return int(datetime.fromisoformat(text.replace("Z", "+00:00")).timestamp() * 1000)
    marks = [millis(p["eventTime"]["watermark"]) for p in second.recentProgress
             if p.get("eventTime", {}).get("watermark")]
    assert marks and marks[0] == provider_early_max - provider_delay_ms
    cols = ["source", "order_id", "detail", "ts"]
    assert Counter(tuple(r) for r in sink.read(spark).select(*cols).collect()) == \
        Counter(tuple(r) for r in payment_feed_union(spark, data_dir).select(*cols).collect())


def test_keyed_table_stores_changes_and_folds_them(spark):
    root = work_dir(spark, "fold-test")
    table = KeyedTable(root, ["k"], fold_every=2)
    state = {}
    for b in range(7):
        rows = [(f"k{b}", b), ("shared", b), (None, -b)]
        state.update(rows)
        for _ in range(2):   # every batch is replayed once
            table(spark.createDataFrame(rows, "k string, n long"), b)
        assert dict(tuple(r) for r in table.read(spark, b).collect()) == state
    assert pq.read_table(f"{root}/changes-3/version=6").num_rows == 3
    assert KeyedTable(root, ["k"], fold_every=2).last_batch(spark) == 6   # as found by a later process
    assert sorted(n for n in os.listdir(root) if n.startswith("folded")) == ["folded-0", "folded-1"]
    assert table.read(spark, -1) is None
    with pytest.raises(AnalysisException):
        KeyedTable(work_dir(spark, "never-written"), ["k"]).read(spark, 3, "k string, n long").count()


def test_periodic_report_stream_equals_batch(spark, data_root):
    from eventide.plans.clicks import stream_periodic_user_views
    from eventide.streaming.patterns import periodic_reports
    data_dir = f"{data_root}/sf0.001"
    clicks = read_table(spark, data_dir, "page_clicks").select("user", "ts")
    bounds = clicks.agg(F.min("ts"), F.max("ts")).first()
    span = (bounds[1] - bounds[0]) // 3 + 1
    staged = clicks.withColumn("_b", ((F.col("ts") - bounds[0]) / span).cast("long"))
    replay = BatchReplay(staged, "_b", work_dir(spark, "periodic-in"))
    replay.stage(0)
    sink = BatchAppend(work_dir(spark, "periodic-out"))
    query = (periodic_reports(replay.stream(spark), "user", "ts", 10_000, delay="0 seconds")
             .writeStream.option("checkpointLocation", work_dir(spark, "periodic-ckpt")).outputMode("append")
             .foreachBatch(sink).start())
    try:
        query.processAllAvailable()
        replay.stage(1)
        query.processAllAvailable()
        replay.stage(2)
        # made-up far-future click of a separate user lets event time pass every report
        far = bounds[1] + 86_400_000
        spark.createDataFrame([("end-of-input", far)], "user string, ts long") \
            .write.mode("append").parquet(replay.folder)
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    got = Counter(tuple(r) for r in sink.read(spark).where(F.col("user") != "end-of-input")
                  .select("user", "report_ts", "view_count").collect())
    want = Counter(tuple(r) for r in stream_periodic_user_views(spark, data_dir)
                   .select("user", "report_ts", "view_count").collect())
    assert got == want and sum(want.values()) > 0


def test_timers_of_one_key_wait_in_many_blocks(spark):
    from eventide.streaming.timers import processing_timers
    replay = BatchReplay(spark.range(300_000).selectExpr("id", "'one' AS user", "0 AS _b"), "_b", work_dir(spark, "hot-timers-in"))
    replay.stage(0)
    timers = processing_timers(replay.stream(spark), "user", "id", delay_ms=600_000)
    query = (timers.writeStream.format("noop").option("checkpointLocation", work_dir(spark, "hot-timers-ckpt"))
             .outputMode("append").start())
    try:
        while query.isActive and not (done := [p for p in query.recentProgress if p["numInputRows"]]):
            query.awaitTermination(0.5)
    finally:
        query.stop()
    assert done[0]["stateOperators"][0]["numRowsTotal"] == 3
