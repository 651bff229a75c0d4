import json
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from eventide.plans import ads as plans
from eventide.plans import streams
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", ["topic_source_decode", "ad_daily_area_counts", "stream_resume_counts",
                                  "ad_click_trend"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(getattr(plans, name)(spark, data_dir), data_dir, getattr(plans, name.upper() + "_SQL"))


def parsed_messages(data_dir):
    out = []
    for m in pq.read_table(f"{data_dir}/ad_messages.parquet").to_pylist():
        v = m["value"]
        if v is None:
            continue
        f = v.split(" ")
        if len(f) != 5:
            continue
        digits = f[0][1:] if f[0][:1] in "+-" else f[0]
        if not digits.isdigit() or not digits.isascii():
            continue
        out.append((m, int(f[0]), f[1], f[2], f[3], f[4]))
    return out


def simulate_blacklist(msgs, origin_ms, interval_ms, batch_limit=30, total_limit=30):
    batches = defaultdict(list)
    for m, ts, _area, _city, user, ad in msgs:
        t = m["append_ts"].replace(tzinfo=timezone.utc).timestamp() * 1000
        batches[int((round(t) - origin_ms) // interval_ms)].append((ts, user, ad))
    banned, totals = {}, Counter()
    for b in sorted(batches):
        counts = Counter()
        for ts, user, ad in batches[b]:
            if user in banned:
                continue
            day = datetime.fromtimestamp(ts / 1000, tz=timezone.utc).date()
            counts[(day, user, ad)] += 1
        newly = set()
        for key, n in counts.items():
            if n >= batch_limit:
                newly.add(key[1])
            else:
                totals[key] += n
                if totals[key] > total_limit:
                    newly.add(key[1])
        for user in newly:
            banned.setdefault(user, b)
    return banned


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_blacklist_equals_batch_by_batch_simulation(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    want = simulate_blacklist(parsed_messages(data_dir), streams.BLACKLIST_ORIGIN_MS, streams.BLACKLIST_INTERVAL_MS)
    got = {r["userid"]: r["banned_batch"] for r in streams.ad_blacklist_stream(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fraud_report_matches_sql(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(streams.ad_fraud_report(spark, data_dir), data_dir, plans.AD_FRAUD_REPORT_SQL)


def test_a_repeated_micro_batch_changes_no_fraud_count(spark, tmp_path):
    from pyspark.sql import functions as F

    from eventide.streaming.jobs import ClickAudit
    t0 = 1772409600000

    def clicks(counts):
        rows = [(t0, user, "a", b) for user, b, n in counts for _ in range(n)]
        return spark.createDataFrame(rows, "ts long, userid string, adid string, b long").withColumn("event_ts", F.timestamp_millis("ts"))
    audit = ClickAudit(str(tmp_path), F.col("b"))
    # "bot" is banned in rule batch 0, whose own clicks still count
    first, second = clicks([("bot", 0, 30), ("bot", 1, 2), ("eve", 1, 3)]), clicks([("bot", 2, 4), ("eve", 2, 1)])
    for batch_id, part in [(0, first), (0, first), (1, second), (1, second)]:
        audit(part, batch_id)
    assert [tuple(r)[1:] for r in audit.report(spark).collect()] == [("a", 40, 34, 6, 1)]


@pytest.mark.parametrize("stored", [False, True])
def test_ban_thresholds_with_and_without_stored_state(spark, stored):
    from pyspark.sql import functions as F

    from eventide.operators.ads import click_ban_step
    t0 = 1772409600000
    # u30: 30 clicks in one batch; u15: a total of 30, which is allowed; u16: 31 over two batches
    first, second = {"u30": 30, "u15": 15, "u16": 15}, {"u30": 1, "u15": 15, "u16": 16}
    rows = lambda counts, b: [(t0, user, "a", b) for user, n in counts.items() for _ in range(n)]
    frame = lambda rows: spark.createDataFrame(rows, "ts long, userid string, adid string, b long").withColumn("event_ts", F.timestamp_millis("ts"))
    banned = spark.createDataFrame([], "userid string, banned_batch long")
    totals = spark.createDataFrame([], "day date, userid string, adid string, n long")
    if stored:
        banned, totals = click_ban_step(frame(rows(first, 0)), F.col("b"), banned, totals)
        new, totals = click_ban_step(frame(rows(second, 1)), F.col("b"), banned, totals)
        banned = banned.unionByName(new)
    else:
        banned, totals = click_ban_step(frame(rows(first, 0) + rows(second, 1)), F.col("b"), banned, totals)
    assert {r["userid"]: r["banned_batch"] for r in banned.collect()} == {"u30": 0, "u16": 1}
    assert {r["userid"]: r["n"] for r in totals.where("userid <> 'u30'").collect()} == {"u15": 30, "u16": 31}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_click_trend_matches_brute_force(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    buckets = Counter(ts - ts % 10000 for _m, ts, *_ in parsed_messages(data_dir))
    ends = defaultdict(list)
    for b, n in buckets.items():
        for k in range(1, 7):
            ends[b + k * 10000].append((b, n))
    want = {}
    for e, pts in ends.items():
        want[e] = [{"xtime": datetime.fromtimestamp(b / 1000, tz=timezone.utc).strftime("%M:%S"),
                    "yval": str(n)} for b, n in sorted(pts)]
    got = {}
    for r in plans.ad_click_trend(spark, data_dir).collect():
        got[int(r["window_end"].replace(tzinfo=timezone.utc).timestamp() * 1000)] = json.loads(r["series"])
    assert got == want


def test_days_and_labels_do_not_depend_on_session_time_zone(spark, data_root):
    from pyspark.sql import functions as F

    from eventide.plans import metrics
    data_dir = f"{data_root}/sf0.01"

    def snapshot():
        days = sorted(tuple(r) for r in plans.ad_daily_area_counts(spark, data_dir).collect())
        trend = sorted(tuple(r) for r in plans.ad_click_trend(spark, data_dir)
                       .select(F.unix_millis("window_end"), "series").collect())
        inst = sorted(tuple(r) for r in metrics.series_instant(spark, data_dir)
                      .select("series", F.unix_millis("ts"), "value").collect())
        return days, trend, inst
    before = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_decoded_and_rejected_messages_make_up_the_input(spark, data_root):
    import os

    from eventide.session import checkpoint_root
    before = set(os.listdir(checkpoint_root(spark)))
    accepted = plans.topic_source_decode(spark, f"{data_root}/odd").count()
    root, = (d for d in set(os.listdir(checkpoint_root(spark))) - before if d.startswith("decoded"))
    rejected = spark.read.parquet(f"{checkpoint_root(spark)}/{root}/outcome=rejected").count()
    values = pq.read_table(f"{data_root}/odd/ad_messages.parquet")["value"]
    assert rejected > 0 and accepted + rejected == len(values) - values.null_count


def test_a_time_in_nanoseconds_stops_no_job(spark):
    from eventide.operators import ads
    from eventide.sources.ads import decode_clicks
    messages = spark.createDataFrame([("1772409600000 a c u 1",), ("1772409600000000000 a c u 1",)], "value string")
    clicks, rejected = decode_clicks(messages)
    assert {r["event_ts"] is None for r in clicks.collect()} == {True, False} and rejected.count() == 0
    assert ads.click_trend(clicks).count() > 6 and ads.daily_area_counts(clicks).count() == 2
