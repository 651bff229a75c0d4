"""Streams over tables of several files: each is stopped after its first micro-batch and resumed."""

import json
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventide.functions.udfs import map_partitions_with_setup
from eventide.plans import clicks, events, jobs, metrics, streams
from eventide.sources.tables import read_table
from eventide.streaming import replay
from tests.oracle import assert_same_rows, duckdb_frame


@pytest.fixture
def in_files(spark, data_root, tmp_path, monkeypatch):
    """The odd tables of ad messages and clicks, cut into files that are streamed one by one."""
    monkeypatch.setattr(replay.table_stream, "__defaults__", (1,))
    for name in ("ad_messages", "page_clicks"):
        read_table(spark, f"{data_root}/odd", name).repartition(5).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


REPUBLISHED = """
SELECT value, msg_key, topic_partition, topic_offset FROM ad_messages WHERE value IS NOT NULL
"""


def test_every_message_is_published_once(spark, data_root, in_files):
    got = {(r.source_partition, r.source_offset): r for r in streams.ad_topic_republish(spark, in_files).collect()}
    messages = duckdb_frame(f"{data_root}/odd", REPUBLISHED)
    assert len(got) == len(messages)
    for m in messages.itertuples():
        r, parts = got[m.topic_partition, m.topic_offset], m.value.split(" ")
        if len(parts) == 5 and parts[0].lstrip("+-").isdigit():
            assert (r.topic, r.key) == ("ad_click_clean", parts[4])
            assert json.loads(r.value) == {"ts": int(parts[0]), **dict(zip(("area", "city", "userid", "adid"), parts[1:]))}
        else:
            assert (r.topic, r.value) == ("ad_click_dead", m.value) and (r.key or None) == (m.msg_key or None)
    assert {r.topic for r in got.values()} == {"ad_click_clean", "ad_click_dead"}


def test_trend_refreshes(spark, data_root, in_files, tmp_path):
    chart = tmp_path / "charts" / "series.json"
    got = {r.refresh_ts.replace(tzinfo=timezone.utc).timestamp(): (r.clicks, json.loads(r.series))
           for r in streams.stream_ad_trend_refresh(spark, in_files, str(chart)).collect()}
    want: dict[int, Counter] = {}
    for m in duckdb_frame(f"{data_root}/odd", "SELECT value, epoch_ms(append_ts) AS at FROM ad_messages WHERE value IS NOT NULL").itertuples():
        parts = m.value.split(" ")
        if len(parts) == 5 and parts[0].lstrip("+-").isdigit():
            for k in range(1, 7):
                want.setdefault(m.at // 10_000 * 10 + 10 * k, Counter())[int(parts[0]) // 10_000 * 10] += 1
    clock = lambda second: datetime.fromtimestamp(second, timezone.utc).strftime("%M:%S")
    assert got == {end: (sum(c.values()), [{"xtime": clock(b), "yval": str(n)} for b, n in sorted(c.items())]) for end, c in want.items()}
    newest = max(end for end in want) - 50   # the refresh just after the last message
    assert json.loads(chart.read_text()) == got[newest][1] and [p.name for p in chart.parent.iterdir()] == ["series.json"]


@pytest.mark.parametrize("name", ["stream_running_url_counts", "latest_url_per_user", "rolling_file_sink", "buffered_delivery"])
def test_streams_of_several_files(spark, data_root, in_files, name):
    whole, parts = (getattr(streams, name)(spark, folder) for folder in (f"{data_root}/odd", in_files))
    assert whole.exceptAll(parts).count() == parts.exceptAll(whole).count() == 0 and parts.count() > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan,sql", [
    (jobs.stream_late_data_revisions, jobs.STREAM_LATE_DATA_REVISIONS_SQL),
    (events.orders_after_login_attack, events.ORDERS_AFTER_LOGIN_ATTACK_SQL),
])
def test_plans_match_sql(spark, data_root, plan, sql, scale):
    assert_same_rows(plan(spark, f"{data_root}/{scale}"), f"{data_root}/{scale}", sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cpu_usage_matches_sql(spark, data_root, scale):
    """Sums of many seconds, so equal but for the order of adding up."""
    found = {(r.instance, r.day): r[2:] for r in metrics.host_cpu_daily_usage(spark, f"{data_root}/{scale}").collect()}
    wanted = duckdb_frame(f"{data_root}/{scale}", metrics.HOST_CPU_DAILY_USAGE_SQL)
    assert len(found) == len(wanted) > 0
    for row in wanted.itertuples(index=False):
        assert found[row.instance, row.day.date()] == pytest.approx(tuple(row[2:]), rel=1e-9)


def test_orders_after_made_up_logins(spark):
    """Three failures and a success, with an order in time, one too late and one of another user."""
    logins = [("u", None, kind, ts) for ts, kind in enumerate(["fail", "fail", "fail", "success"], 1)] + [("v", "ip", "success", 5)]
    orders = [("u", "a", "create", 4), ("u", "b", "create", 3_600_003), ("u", "c", "create", 3_600_004), ("u", "d", "create", 3), ("v", "e", "create", 9)]
    found = events.patterns.orders_after_attack(spark.createDataFrame(orders, "user_id string, order_id string, event_type string, ts long"),
                                                spark.createDataFrame(logins, "user_id string, ip_addr string, event_type string, ts long"))
    assert sorted(map(tuple, found.collect())) == [("a", "u", 4, 4, None), ("b", "u", 3_600_003, 4, None)]


def test_partitions_are_closed_after_an_error(spark, data_root, tmp_path):
    got = clicks.partition_resource_map(spark, f"{data_root}/odd")
    source = read_table(spark, f"{data_root}/odd", "page_clicks").select("click_seq", F.col("ts").alias("value"))
    assert got.select("click_seq", "value").exceptAll(source).count() == 0 and got.count() == source.count()

    def set_up(number):
        (tmp_path / f"open-{number}").touch()
        return number

    def fail(number, rows):
        if 7 in set(rows["id"]):
            raise ValueError("a row that fails")
        return rows

    mapped = map_partitions_with_setup(spark.range(20).repartitionByRange(4, "id"), "id long", set_up, fail,
                                       lambda number: (tmp_path / f"closed-{number}").touch())
    with pytest.raises(Exception, match="a row that fails"):
        mapped.collect()
    names = {p.name for p in tmp_path.iterdir()}
    assert "open-1" in names and "closed-1" in names
