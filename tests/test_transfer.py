import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.plans import transfer as plans
from tests.oracle import assert_same_rows

SQL_NAMES = ["import_table_subset", "import_all_tables", "import_incremental_append",
             "import_incremental_merge", "merge_datasets", "import_partition_overwrite",
             "export_delimited_roundtrip", "click_csv_roundtrip", "topic_sink_json", "click_document_export"]


@pytest.mark.parametrize("name", SQL_NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(getattr(plans, name)(spark, data_dir), data_dir, getattr(plans, name.upper() + "_SQL"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_upsert_equals_totals_over_all(spark, data_root, scale):
    from eventide.plans.ads import AD_DAILY_AREA_COUNTS_SQL
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(plans.export_upsert(spark, data_dir), data_dir, AD_DAILY_AREA_COUNTS_SQL)


def test_update_only_ignores_new_keys(spark):
    from eventide.transfer import ALLOW_INSERT, UPDATE_ONLY, upsert_through_staging
    from eventide.session import work_dir
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    export = spark.createDataFrame([("b", 20), ("c", 30)], "k string, n long")
    root = work_dir(spark, "upsert-test")
    upd = {r["k"]: r["n"] for r in upsert_through_staging(target, export, ["k"], f"{root}/s1", f"{root}/r1",
                                                          UPDATE_ONLY).collect()}
    assert upd == {"a": 1, "b": 20}
    ins = {r["k"]: r["n"] for r in upsert_through_staging(target, export, ["k"], f"{root}/s2", f"{root}/r2",
                                                          ALLOW_INSERT).collect()}
    assert ins == {"a": 1, "b": 20, "c": 30}


def test_incremental_append_rerun_adds_nothing(spark):
    from eventide.session import work_dir
    from eventide.transfer import incremental_append, stored_mark
    src = spark.createDataFrame([(1, "a"), (5, "b"), (9, "c")], "ts long, v string")
    root = work_dir(spark, "append-test")
    target, marks = f"{root}/rows", f"{root}/marks"
    first = incremental_append(src, "ts", stored_mark(spark, marks, first=4), target, marks).collect()
    assert sorted(r["v"] for r in first) == ["b", "c"] and {r["next_value"] for r in first} == {9}
    assert stored_mark(spark, marks, first=4) == 9
    assert incremental_append(src, "ts", stored_mark(spark, marks, first=4), target, marks).count() == 0
    assert spark.read.parquet(target).count() == 2


def test_incremental_append_after_a_stop_before_its_mark_repeats_nothing(spark, tmp_path):
    from eventide.transfer import incremental_append, stored_mark
    rows = [(1, "a"), (5, "b"), (9, "c"), (12, "d")]
    target, marks, lost = (f"{tmp_path}/{name}" for name in ("rows", "marks", "lost-marks"))
    source = lambda n: spark.createDataFrame(rows[:n], "ts long, v string")
    incremental_append(source(2), "ts", stored_mark(spark, marks, first=0), target, marks)
    # the second import stores its rows, but its mark does not arrive
    incremental_append(source(3), "ts", stored_mark(spark, marks, first=0), target, lost)
    incremental_append(source(4), "ts", stored_mark(spark, marks, first=0), target, marks)
    assert sorted(r["v"] for r in spark.read.parquet(target).collect()) == ["a", "b", "c", "d"]
    assert stored_mark(spark, marks, first=0) == 12


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_records_and_documents(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    clicks = pq.read_table(f"{data_dir}/page_clicks.parquet").to_pylist()
    want = Counter((c["user"], json.dumps({"user": c["user"], "url": c["url"], "timestamp": c["ts"]},
                                          sort_keys=True)) for c in clicks)
    got = Counter((r["key"], json.dumps(json.loads(r["value"]), sort_keys=True))
                  for r in plans.topic_sink_json(spark, data_dir).collect())
    assert got == want
    docs = {r["doc_id"]: json.loads(r["source"]) for r in plans.click_document_export(spark, data_dir).collect()}
    assert docs == {c["click_seq"]: {c["user"]: c["url"]} for c in clicks}


def test_routed_and_split_outputs_match_columns(spark, data_root):
    from eventide.plans.clicks import routed_files_by_rule, split_routes_by_user
    data_dir = f"{data_root}/odd"
    a = sorted(tuple(r) for r in plans.routed_click_files(spark, data_dir).collect())
    b = sorted(tuple(r) for r in routed_files_by_rule(spark, data_dir).collect())
    assert a == b
    c = sorted(tuple(r) for r in plans.split_click_routes(spark, data_dir).collect())
    d = sorted(tuple(r) for r in split_routes_by_user(spark, data_dir).collect())
    assert c == d
    assert F is not None


def test_csv_table_keeps_blanks(spark):
    from eventide import sinks
    from eventide.session import work_dir
    rows = [("Mary", " ./home", 1000), (" Alice ", None, 2000), ("Bob", "", 3000), ("Cary", "./a\r\n./b\n", 4000),
            ("Dora", "\\n, \"\\N\" \\s", 5000), ("Emil", "\\N", 6000)]
    df = spark.createDataFrame(rows, "user string, url string, ts long")
    location = work_dir(spark, "csv-test")
    sinks.create_csv_table(spark, "csv_blank_test", "uid STRING, url STRING, ts BIGINT", location)
    sinks.insert_by_position(df, "csv_blank_test")
    got = sorted(tuple(r) for r in sinks.read_csv_table(
        spark, location, [("uid", "string"), ("url", "string"), ("ts", "bigint")]).collect())
    assert got == sorted(rows)


def test_routed_write_splits_a_hot_route_over_several_files(spark):
    import os

    from eventide.session import work_dir
    from eventide.sinks import write_routed
    # one route holds 90% of the rows
    df = spark.range(20_000).select(F.when(F.col("id") % 10 == 0, F.lit("cold")).otherwise(F.lit("hot"))
                                    .alias("route"), F.col("id"), F.sha2(F.col("id").cast("string"), 256)
                                    .alias("payload"))
    path = work_dir(spark, "hot-route")
    saved = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        write_routed(df, "route", path)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", saved)
    hot_files = [f for f in os.listdir(os.path.join(path, "route=hot")) if f.endswith(".parquet")]
    assert len(hot_files) > 1
    assert spark.read.parquet(path).groupBy("route").count().orderBy("route").collect() == \
        [("cold", 2_000), ("hot", 18_000)]
