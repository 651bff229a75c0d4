"""Single unusual values that must neither stop a job nor change other rows."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from eventide.functions.text import words_of
from eventide.operators.running import every_nth_mean
from eventide.plans import events
from eventide.session import work_dir
from eventide.sources import envelopes as env
from eventide.sources.actions import parse_id_list, typed_actions
from eventide.transfer import ALLOW_INSERT, UPDATE_ONLY, upsert_through_staging


def test_blank_before_a_final_carriage_return_is_kept(spark):
    assert spark.range(1).select(words_of(F.lit("foo \r"))).first()[0] == ["foo", "\r"]


def test_objects_with_repeated_keys_and_far_times(spark):
    bodies = ['{"ts": 1772409600000, "a": 1, "a": 2}', '{"ts": 1772409600000000000}', '{"ts": 99999999999999999999999}']
    rows = spark.createDataFrame([({"topic": env.APP_LOG_TOPIC}, bytearray(b.encode())) for b in bodies], "headers map<string,string>, body binary")
    days = [r["dt"] for r in env.stamp_event_time(env.with_body_object(rows, env.APP_LOG_TOPIC)).collect()]
    assert len(days) == 3 and str(days[0]) == "2026-03-02"
    assert env.stamp_table_and_time(env.with_body_object(rows)).count() == 3


def test_sums_of_times_beyond_64_bits(spark):
    big = (1 << 62) - 1
    rows = spark.createDataFrame([(i, "u", big) for i in range(10)], "click_seq long, user string, ts long")
    assert {(r["n"], r["avg_ts"]) for r in every_nth_mean(rows, "user", "ts").collect()} == {(5, big), (10, big)}


def test_ids_beyond_64_bits_reject_the_row_and_times_are_utc(spark):
    lists = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")
    row = {"date": "2026-03-02", "user_id": 1, "session_id": "s", "page_id": 1, "action_time": "2026-03-02 10:00:00", "search_keyword": None,
           "click_category_id": -1, "click_product_id": -1, "city_id": 1} | dict.fromkeys(lists, "1, 2")
    schema = ", ".join(f"{k} {'long' if k.endswith('_id') and k != 'session_id' else 'string'}" for k in row)
    rows = spark.createDataFrame([tuple(row.values()), tuple((row | {"pay_product_ids": "1,99999999999999999999"}).values())], schema)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        clean, rejected = typed_actions(rows)
        assert clean.select(F.unix_millis("action_ts")).first()[0] == datetime(2026, 3, 2, 10, tzinfo=timezone.utc).timestamp() * 1000
        assert clean.count() == rejected.count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert spark.range(1).select(parse_id_list(F.lit("1,,2"))).first()[0] == [1, 2]


def test_rules_with_far_off_times(spark, tmp_path):
    """Made-up rules: one from long ago is in force until the next; one far in the future never is."""
    rule = lambda ts, pos, i: f'{{"table":"action_rule","type":"insert","ts":{ts},"pos":{pos},"data":{{"id":{i},"action1":"view","action2":"pay"}}}}'
    action = lambda ts, name: f'{{"common":{{"uid":"u"}},"action":"{name}","ts":{ts}}}'
    bodies = [("topic_db", rule(-10 ** 20, 1, 1)), ("topic_db", rule(2_000, 2, 2)), ("topic_db", rule(10 ** 17, 3, 3)), ("topic_db", rule(10 ** 20, 4, 4)),
              *(("topic_log", action(t, name)) for t, name in [(1_000_000, "view"), (1_500_000, "pay"), (3_000_000, "view"), (3_500_000, "pay")])]
    spark.createDataFrame([({"topic": t}, bytearray(b.encode())) for t, b in bodies], "headers map<string,string>, body binary").write.parquet(
        f"{tmp_path}/log_envelopes.parquet")
    assert sorted((r.ts, r.rule_id) for r in events.action_rule_match(spark, str(tmp_path)).collect()) == [(1_500_000, 1), (3_500_000, 2)]


def test_upserts_match_null_keys_and_take_null_values(spark):
    schema = "day string, ad string, n long"
    target = spark.createDataFrame([(None, "a", 1), ("mon", "b", 2), ("mon", None, 3)], schema)
    export = spark.createDataFrame([(None, "a", 5), ("mon", "b", None), (None, None, 7)], schema)
    for mode, more in ((UPDATE_ONLY, set()), (ALLOW_INSERT, {(None, None, 7)})):
        merged = upsert_through_staging(target, export, ["day", "ad"], work_dir(spark, "staged"), work_dir(spark, "merged"), mode)
        rows = list(map(tuple, merged.collect()))
        assert set(rows) == {(None, "a", 5), ("mon", "b", None), ("mon", None, 3)} | more and len(rows) == len(set(rows))
