from collections import Counter

import pytest

from eventide.plans import clicks, clickstream, events, jobs
from eventide.sources import envelopes as env


def _hashable(v):
    if isinstance(v, list):
        return tuple(_hashable(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def rows(df):
    return Counter(tuple(_hashable(x) for x in r) for r in df.collect())


@pytest.mark.parametrize("name,plain", [
    ("action_log_ingest", clickstream.action_log_ingest),
    ("time_rollup_clicks", clicks.time_rollup_clicks),
    ("cdc_apply_current", events.cdc_apply_current),
    ("late_data_window_counts", clicks.late_data_window_counts),
])
def test_stored_jobs_equal_their_plans(spark, data_root, name, plain):
    data_dir = f"{data_root}/odd"
    assert rows(getattr(jobs, name)(spark, data_dir)) == rows(plain(spark, data_dir))


@pytest.mark.parametrize("name,plain", [
    ("log_etl_validate", events.log_etl_validate),
    ("change_log_routing", events.change_log_routing),
])
def test_filed_envelopes_equal_their_plans(spark, data_root, name, plain):
    from pyspark.sql import functions as F
    data_dir = f"{data_root}/sf0.01"

    def key(df):
        return rows(df.select(F.array_sort(F.map_entries("headers")), "body"))
    assert key(getattr(jobs, name)(spark, data_dir)) == key(plain(spark, data_dir))


def test_action_log_ingest_splits_every_row(spark, data_root):
    from eventide.sources.actions import typed_actions
    from eventide.sources.tables import read_table
    raw = read_table(spark, f"{data_root}/odd", "visit_actions")
    clean, rejected = typed_actions(raw)
    assert clean.count() + rejected.count() == raw.count()
    # made-up action rows with a malformed time and a malformed id list
    bad = spark.createDataFrame(
        [("2026-03-02", 1, "s", 1, "2026-03-02 25:00:00", "null", -1, -1, "null", "null", "null", "null", 1),
         ("2026-03-02", 1, "s", 1, "2026-03-02 10:00:00", "null", -1, -1, "1,x", "2", "null", "null", 1),
         ("2026-03-02", 1, "s", 1, "2026-03-02 10:00:00", "null", 5, 7, "1,,2 ", "null", None, "null", None)],
        raw.schema)
    ok, rej = typed_actions(bad)
    assert rej.count() == 2
    r = ok.first()
    assert r["order_category_ids"] == [1, 2] and r["pay_category_ids"] is None and r["click_category_id"] == 5


def test_one_pass_stores_accepted_and_rejected_rows(spark, tmp_path):
    from eventide.sinks import write_with_rejects
    from eventide.sources.clicks import checked_click_lines
    # made-up click lines; the middle ones do not parse
    lines = spark.createDataFrame([("ann, /a, 5",), ("ann,/a",), (None,), ("bo,/b,x",), ("bo,,7",)], "value string")
    kept = write_with_rejects(checked_click_lines(lines), f"{tmp_path}/lines")
    assert {tuple(r) for r in kept.collect()} == {("ann", "/a", 5), ("bo", "", 7)}
    rejected = spark.read.parquet(f"{tmp_path}/lines/outcome=rejected").select("rejected.value")
    assert rows(rejected) == Counter([("ann,/a",), (None,), ("bo,/b,x",)])
    assert write_with_rejects(checked_click_lines(lines.limit(0)), f"{tmp_path}/none").count() == 0


def test_change_log_routing_keeps_an_empty_table_name(spark, tmp_path):
    # made-up change records: an empty table name, none, and a plain one
    bodies = [b'{"table":"","ts":1700000000}', b'{"ts":1700000000}', b'{"table":"orders","ts":1700000000}']
    spark.createDataFrame([({"topic": env.CHANGE_LOG_TOPIC}, bytearray(b)) for b in bodies],
                          "headers map<string,string>, body binary").write.parquet(f"{tmp_path}/log_envelopes.parquet")
    names = [r["table_name"] for r in jobs.change_log_routing(spark, str(tmp_path)).collect()]
    assert Counter(names) == Counter(["", None, "orders"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weekly_visitors_are_close_to_the_exact_number(spark, data_root, scale):
    from tests.oracle import duckdb_frame
    data_dir = f"{data_root}/{scale}"
    want = duckdb_frame(data_dir, """
        WITH c AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, split_part(trim(url), '?', 1) AS page, "user" FROM page_clicks
                   WHERE ts BETWEEN 0 AND 4102444800000),
        d AS (SELECT day, page, count(*) AS clicks FROM c GROUP BY ALL)
        SELECT d.day, d.page, clicks, count(DISTINCT "user") AS visitors
        FROM d JOIN c ON c.page IS NOT DISTINCT FROM d.page AND c.day BETWEEN d.day - 6 AND d.day GROUP BY ALL""")
    want = {(r.day.date(), r.page if isinstance(r.page, str) else None): (r.clicks, r.visitors) for r in want.itertuples()}
    stored = jobs.weekly_active_visitors(spark, data_dir).where("day between '1970-01-01' and '2099-12-31'")
    got = {(r["day"], r["page"]): (r["clicks"], r["visitors_7d"]) for r in stored.collect()}
    assert got.keys() == want.keys() and len(got) > 0
    for key, (n, visitors) in want.items():
        assert got[key][0] == n and abs(got[key][1] - visitors) <= 0.05 * visitors


def test_weekly_visitors_count_once_and_leave_after_a_week(spark):
    from eventide.operators.rollup import daily_visitors, trailing_visitors
    day = 86_400_000
    # made-up clicks; a user without a name is a visitor too, and so are those of a missing URL
    rows = [(0, "/a?x", "ann"), (0, "/a", ""), (day, "/a", "ann"), (7 * day, " /a", "bo"), (7 * day, None, "bo"), (1 << 62, "/a", "far")]
    clicks = spark.createDataFrame(rows, "ts long, url string, user string")
    got = {(r["day"].toordinal() - 719163, r["page"]): (r["clicks"], r["visitors"]) for r in trailing_visitors(daily_visitors(clicks)).collect()}
    assert got == {(0, "/a"): (2, 2), (1, "/a"): (1, 2), (7, "/a"): (1, 2), (7, None): (1, 1)}
