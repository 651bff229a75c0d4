from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventide.operators import changes, rollup
from eventide.plans import events, jobs, warehouse
from eventide.session import work_dir
from eventide.sources.catalog import publish_table
from eventide.sources.delimited import read_text_table, write_text_table
from eventide.sources.tables import read_table
from tests.oracle import assert_same_rows

# Made-up strings that text files like to lose.
STRINGS = [None, "", "null", "\\N", "\\", "\\n", "a\tb", "\t", "line\nbreak", "\r\n", " blank ", '"quoted"', "é😀", "\\\\t", "a,b"]


def test_text_tables_keep_every_value(spark, tmp_path):
    rows = [(i, s, None if i % 3 else i / 7, s) for i, s in enumerate(STRINGS)]
    df = spark.createDataFrame(rows, "id long, first string, `a b` double, last string")
    write_text_table(df, f"{tmp_path}/t")
    got = read_text_table(spark, f"{tmp_path}/t", "id long, first string, `a b` double, last string")
    assert sorted(map(tuple, got.collect())) == sorted(rows) and got.schema == df.schema
    single = df.select("first")
    write_text_table(single, f"{tmp_path}/single")
    assert sorted(str(r[0]) for r in read_text_table(spark, f"{tmp_path}/single", "s string").collect()) == sorted(map(str, STRINGS))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_click_detail_twice(spark, data_root, scale):
    files = {}
    for name, source in (("user_visit_action", "visit_actions"), ("product_info", "products"), ("city_info", "cities")):
        files[name] = work_dir(spark, f"text-{source}")
        write_text_table(read_table(spark, f"{data_root}/{scale}", source), files[name])
    for _ in range(2):
        assert_same_rows(warehouse.click_detail_table(spark, files), f"{data_root}/{scale}", warehouse.CLICK_DETAIL_TABLE_SQL)
    assert spark.table("user_visit_action").count() == read_table(spark, f"{data_root}/{scale}", "visit_actions").count()


def test_publishing_replaces_a_table(spark):
    first = publish_table(spark.range(3), "published", work_dir(spark, "published"))
    assert first.count() == 3
    assert publish_table(spark.range(5), "published", work_dir(spark, "published")).count() == 5
    other = publish_table(spark.range(2).select(F.col("id").cast("string").alias("name")), "published", work_dir(spark, "published"))
    assert other.columns == ["name"] and spark.table("published").count() == 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_range_report_equals_the_clicks(spark, data_root, scale):
    assert_same_rows(jobs.rollup_range_report(spark, f"{data_root}/{scale}"), f"{data_root}/{scale}", jobs.ROLLUP_RANGE_REPORT_SQL)


def test_range_report_reads_only_the_days_it_touches(spark, tmp_path):
    hour = lambda day, h: int(datetime(2026, 3, day, h, tzinfo=timezone.utc).timestamp() * 1000)
    clicks = [("u", "/a?x", hour(2, 23)), ("u", "/a", hour(3, 0)), ("v", "/a", hour(3, 5)), ("v", None, hour(3, 5)), ("v", "/b", hour(4, 0))]
    rolled = rollup.hourly_page_rollup(spark.createDataFrame(clicks, "user string, url string, ts long"))
    rollup.write_rollup(rolled, f"{tmp_path}/r")
    for day in ("2026-03-02", "2026-03-04"):   # these days can no longer be read
        for file in (tmp_path / "r" / f"day={day}").glob("*.parquet"):
            file.write_bytes(b"not a table")
        for file in (tmp_path / "r" / f"day={day}").glob(".*.crc"):
            file.write_bytes(b"")
    start = datetime(2026, 3, 3, tzinfo=timezone.utc)
    got = rollup.range_report(spark, f"{tmp_path}/r", start, start + timedelta(days=1)).collect()
    assert {(r.page, r.clicks, r.active_hours, r.mean_clicks) for r in got} == {("/a", 2, 2, 1.0), (None, 1, 1, 1.0)}
    assert {r.page: r.peak_hour.hour for r in got} == {"/a": 0, None: 5}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_user_history(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    history = events.user_dimension_history(spark, data_dir)
    assert_same_rows(history, data_dir, events.USER_DIMENSION_HISTORY_SQL)
    current = events.cdc_apply_current(spark, data_dir).select("id", "name", "age", "updated_at")
    kept = history.where("is_current").select("id", "name", "age", "valid_from")
    assert kept.exceptAll(current).count() == current.exceptAll(kept).count() == 0


# Made-up change records: an update, a delete, a new start, a repeated record, and times beyond any calendar.
CHANGES = [(1, 10, "insert", "Ann", 100), (1, 30, "update", "Anna", 90), (1, 30, "update", "Anna", 90), (1, 40, "delete", "Anna", 300),
           (1, 70_000, "insert", "Ann", 400), (2, 20, "insert", "Bo", 10 ** 18), (2, 50, "update", "Bob", 10 ** 22), (3, 60, "delete", "Cy", 5)]


def test_versions_follow_positions(spark, tmp_path):
    bodies = [f'{{"table":"user_info","type":"{kind}","ts":{ts},"pos":{pos},"data":{{"id":{i},"name":"{name}"}}}}' for i, pos, kind, name, ts in CHANGES]
    spark.createDataFrame([({"topic": "topic_db"}, bytearray(b.encode())) for b in bodies],
                          "headers map<string,string>, body binary").write.parquet(f"{tmp_path}/log_envelopes.parquet")
    seconds = lambda t: None if t is None else int(t.timestamp())
    found = {(r.id, r.pos): (r.name, seconds(r.valid_from), seconds(r.valid_to), r.is_current) for r in events.user_dimension_history(spark, str(tmp_path)).collect()}
    assert found == {(1, 10): ("Ann", 100, 90, False), (1, 30): ("Anna", 90, 300, False), (1, 70_000): ("Ann", 400, None, True),
                     (2, 20): ("Bo", None, None, False), (2, 50): ("Bob", None, None, True)}
    current = {r.id: (r.name, seconds(r.updated_at)) for r in jobs.cdc_apply_current(spark, str(tmp_path), "made_up_users").collect()}
    assert current == {1: ("Ann", 400), 2: ("Bob", None)}
    assert changes.truncated_mean_age(changes.user_info_state(read_table(spark, str(tmp_path), "log_envelopes"))).first()[0] is None
