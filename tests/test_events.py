import json
from collections import Counter
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.plans import events as plans
from tests.oracle import assert_same_rows

SQL_NAMES = ["login_fail_alerts", "login_fail_state_machine", "order_pay_timeout", "payment_reconcile",
             "stream_unbounded_join", "payment_feed_union", "join_cogroup_lists", "cdc_apply_current",
             "mean_age_truncated", "order_view_interval_join", "stream_window_join", "stream_window_cogroup",
             "action_rule_match", "log_etl_validate", "user_snapshot_diff"]


@pytest.mark.parametrize("name", SQL_NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(getattr(plans, name)(spark, data_dir), data_dir, getattr(plans, name.upper() + "_SQL"))


def test_change_log_routing_matches_sql(spark, data_root):
    # the odd tables hold a change time far beyond year 9999, which Python dates cannot hold
    data_dir = f"{data_root}/sf0.01"
    assert_same_rows(plans.change_log_routing(spark, data_dir), data_dir, plans.CHANGE_LOG_ROUTING_SQL)


def _no_constants(_):
    raise ValueError("not JSON")


def parse_object(body):
    """Brute-force validity check: strict UTF-8 and exactly one JSON object."""
    if body is None:
        return None
    try:
        text = bytes(body).decode("utf-8")
        obj = json.loads(text, parse_constant=_no_constants)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def envelopes(data_dir):
    return pq.read_table(f"{data_dir}/log_envelopes.parquet").to_pylist()


def ts_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return json.dumps(v)
    if isinstance(v, (int, float, str)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def day_of_ms(text):
    if text is None or not text.lstrip("-").isdigit():
        return None
    if abs(int(text)) >= 253402300800000:
        return "beyond year 9999"
    return datetime.fromtimestamp(int(text) / 1000, tz=timezone.utc).date()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_log_etl_validate_matches_brute_force(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    want = Counter()
    for e in envelopes(data_dir):
        headers = dict(e["headers"] or [])
        if headers.get("topic") != "topic_log":
            continue
        obj = parse_object(e["body"])
        if obj is None:
            continue
        stamp = ts_text(obj.get("ts"))
        headers.pop("timestamp", None)
        if stamp is not None:
            headers["timestamp"] = stamp
        want[(tuple(sorted(headers.items())), bytes(e["body"]), day_of_ms(stamp))] += 1
    got = Counter()
    for r in plans.log_etl_validate(spark, data_dir).collect():
        got[(tuple(sorted(r["headers"].items())), bytes(r["body"]), r["dt"])] += 1
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_change_log_routing_matches_brute_force(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    want = Counter()
    for e in envelopes(data_dir):
        headers = dict(e["headers"] or [])
        if headers.get("topic") != "topic_db":
            continue
        obj = parse_object(e["body"])
        if obj is None:
            continue
        headers.pop("tableName", None)
        headers.pop("timestamp", None)
        if obj.get("table") is not None:
            headers["tableName"] = ts_text(obj["table"])
        if isinstance(obj.get("ts"), int) and not isinstance(obj.get("ts"), bool):
            headers["timestamp"] = str(obj["ts"] * 1000)
        want[(tuple(sorted(headers.items())), headers.get("tableName"),
              day_of_ms(headers.get("timestamp")))] += 1
    got = Counter()
    out = plans.change_log_routing(spark, data_dir)
    out = out.select("headers", "table_name", F.when(F.year("dt") <= 9999, F.col("dt")).alias("dt"),
                     (F.year("dt") > 9999).alias("far"))
    for r in out.collect():
        got[(tuple(sorted(r["headers"].items())), r["table_name"],
             "beyond year 9999" if r["far"] else r["dt"])] += 1
    assert got == want


def brute_force_user_state(data_dir):
    latest = {}
    for e in envelopes(data_dir):
        obj = parse_object(e["body"])
        if obj is None or obj.get("table") != "user_info":
            continue
        pos, data = obj.get("pos"), obj.get("data")
        if not isinstance(pos, int) or isinstance(pos, bool) or not isinstance(data, dict):
            continue
        key = data.get("id")
        if not isinstance(key, int) or isinstance(key, bool):
            continue
        if key not in latest or pos > latest[key][0]:
            latest[key] = (pos, obj)
    out = {}
    for key, (_, obj) in latest.items():
        if obj.get("type") == "delete":
            continue
        age = obj["data"].get("age")
        out[key] = (obj["data"].get("name"), age if isinstance(age, int) else None, obj.get("ts"))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cdc_apply_current_matches_brute_force(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    want = brute_force_user_state(data_dir)
    got = {r["id"]: (r["name"], r["age"], int(r["updated_at"].replace(tzinfo=timezone.utc).timestamp())
                     if r["updated_at"] else None)
           for r in plans.cdc_apply_current(spark, data_dir).collect()}
    assert got == want
    ages = [a for _, a, _ in want.values() if a is not None]
    mean = plans.mean_age_truncated(spark, data_dir).first()["avg_age"]
    assert mean == (int(sum(ages) / len(ages)) if ages else None)


def brute_force_actions(data_dir):
    seen = set()
    out = []
    for e in envelopes(data_dir):
        headers = dict(e["headers"] or [])
        key = (tuple(sorted(headers.items())), bytes(e["body"]))
        if key in seen:
            continue
        seen.add(key)
        if headers.get("topic") != "topic_log":
            continue
        obj = parse_object(e["body"])
        if obj is None:
            continue
        common = obj.get("common")
        uid = common.get("uid") if isinstance(common, dict) else None
        ts = obj.get("ts")
        if not isinstance(uid, str) or not isinstance(obj.get("action"), str):
            continue
        if not isinstance(ts, int) or isinstance(ts, bool):
            continue
        page = obj.get("page")
        page_id = page.get("page_id") if isinstance(page, dict) else None
        out.append((uid, obj["action"], ts_text(page_id), ts))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_interval_and_window_joins_match_brute_force(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    actions = brute_force_actions(data_dir)
    orders = pq.read_table(f"{data_dir}/order_events.parquet").to_pylist()
    by_user = {}
    for a in actions:
        by_user.setdefault(a[0], []).append(a)
    band, window = Counter(), Counter()
    for o in orders:
        for uid, action, page_id, ts in by_user.get(o["user_id"], []):
            if o["ts"] - 5000 <= ts <= o["ts"] + 10000:
                band[(o["user_id"], o["order_id"], o["event_type"], o["ts"], action, page_id, ts)] += 1
            if o["ts"] // 5000 == ts // 5000:
                window[(o["user_id"], o["ts"] // 5000 * 5000, o["order_id"], action, ts)] += 1
    got_band = Counter(tuple(r) for r in plans.order_view_interval_join(spark, data_dir).collect())
    assert got_band == band
    got_window = Counter()
    for r in plans.stream_window_join(spark, data_dir).collect():
        start = int(r["window_start"].replace(tzinfo=timezone.utc).timestamp() * 1000)
        got_window[(r["user_id"], start, r["order_id"], r["action"], r["action_ts"])] += 1
    assert got_window == window


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_window_cogroup_matches_brute_force(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    groups = {}
    for o in pq.read_table(f"{data_dir}/order_events.parquet").to_pylist():
        groups.setdefault((o["user_id"], o["ts"] // 5000 * 5000), ([], []))[0].append(
            f"{o['order_id']}:{o['event_type']}:{o['ts']}")
    for uid, action, _, ts in brute_force_actions(data_dir):
        groups.setdefault((uid, ts // 5000 * 5000), ([], []))[1].append(f"{action}:{ts}")
    want = {k: (sorted(a), sorted(b)) for k, (a, b) in groups.items()}
    got = {}
    for r in plans.stream_window_cogroup(spark, data_dir).collect():
        start = int(r["window_start"].replace(tzinfo=timezone.utc).timestamp() * 1000)
        got[(r["user_id"], start)] = (list(r["order_events"]), list(r["actions"]))
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_action_rule_match_matches_brute_force(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    rules = []
    for e in envelopes(data_dir):
        obj = parse_object(e["body"])
        if obj is None or obj.get("table") != "action_rule":
            continue
        pos, ts = obj.get("pos"), obj.get("ts")
        if not isinstance(pos, int) or not isinstance(ts, int):
            continue
        data = obj.get("data") or {}
        rules.append(((ts * 1000, pos), obj.get("type") == "delete", data.get("id"),
                      data.get("action1"), data.get("action2")))
    rules.sort()
    by_user = {}
    for uid, action, _, ts in brute_force_actions(data_dir):
        by_user.setdefault(uid, []).append((ts, action))
    want = Counter()
    for uid, acts in by_user.items():
        acts.sort()
        for (pts, pact), (ts, act) in zip(acts, acts[1:]):
            in_force = [r for r in rules if r[0][0] <= ts]
            if not in_force or in_force[-1][1]:
                continue
            rule = in_force[-1]
            if pact == rule[3] and act == rule[4]:
                want[(uid, pact, act, pts, ts, rule[2])] += 1
    got = Counter(tuple(r) for r in plans.action_rule_match(spark, data_dir).collect())
    assert got == want


@pytest.mark.parametrize("tasks", [None, 12])
def test_previous_actions_with_ties_and_a_busy_user(spark, tasks):
    """Every action meets the one before it; with ``tasks`` no task holds much more than its share."""
    from pyspark.sql import functions as F

    from eventide.operators.patterns import consecutive_actions
    # made-up actions: one user has half of them, and many share their time
    rows = [("ana" if i % 2 else f"u{i % 50}", "abc"[i % 3], i // 4 * 9_000) for i in range(6_000)]
    want, last = Counter(), {}
    for uid, action, ts in sorted(rows, key=lambda r: (r[2], r[1])):
        want[(uid, action, ts, *last.get(uid, (None, None)))] += 1
        last[uid] = (action, ts)
    found = consecutive_actions(spark.createDataFrame(rows, "uid string, action string, ts long"), tasks=tasks)
    assert found.columns == ["uid", "action", "ts", "prev_action", "prev_ts"]
    assert Counter(tuple(r) for r in found.collect()) == want
    if tasks:
        assert found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 3 * len(rows) / tasks


def test_login_failures_with_ties_gaps_and_other_events(spark):
    """Runs of three, a run of four, tied times, a missing address and an event type nobody knows."""
    from eventide.operators.patterns import consecutive_failures, login_state_alerts
    made_up = {"ana": ["fail", "fail", "fail"], "ben": ["fail", "success", "fail", "fail"], "cy": ["fail"] * 4, "dee": ["fail", "locked", "fail", "fail"]}
    rows = [(user, f"10.0.0.{i}", kind, 10 * i) for user, kinds in made_up.items() for i, kind in enumerate(kinds)]
    rows += [("eve", None, "fail", 5), ("eve", "10.0.0.1", "fail", 5), ("eve", "10.0.0.2", "fail", 5)]
    df = spark.createDataFrame(rows, "user_id string, ip_addr string, event_type string, ts long")
    runs = sorted(tuple(r) for r in consecutive_failures(df).collect())
    assert runs[:3] == [("ana", 0, 10, 20), ("cy", 0, 10, 20), ("cy", 10, 20, 30)]
    assert {r[0] for r in runs} <= {"ana", "cy", "eve"}
    alerts = [r["user_id"] for r in login_state_alerts(df).collect()]
    assert "ana" in alerts and "cy" in alerts and "ben" not in alerts


def test_reconciliation_and_time_outs_at_their_limits(spark):
    """Feeds exactly at and just beyond the allowed distance; payments at and after the time-out."""
    from eventide.operators.joins import reconcile
    from eventide.operators.patterns import order_timeouts
    app = spark.createDataFrame([("near", 10_000), ("far", 10_000), ("alone", 1)], "order_id string, app_ts long")
    other = spark.createDataFrame([("near", 15_000), ("far", 15_001)], "order_id string, provider_ts long")
    got = {(r[0], r[1]) for r in reconcile(app, other, "order_id", "app_ts", "provider_ts", 5000, "missing_app", "missing_provider").collect()}
    assert got == {("near", "matched"), ("alone", "missing_provider"), *{g for g in got if g[0] == "far"}} and ("far", "matched") not in got
    limit = 15 * 60_000
    orders = [("early", 1, "pay"), ("late", limit + 1, "pay"), ("never", 5, "modify")]
    rows = [("u", order, "create", 0) for order, _, _ in orders] + [("u", order, kind, ts) for order, ts, kind in orders]
    df = spark.createDataFrame(rows, "user_id string, order_id string, event_type string, ts long")
    assert {r["order_id"]: r["status"] for r in order_timeouts(df).collect()} == {"early": "paid", "late": "timeout", "never": "timeout"}


def test_app_log_json_scan_reads_bodies(spark, data_root):
    df = plans.app_log_json_scan(spark, f"{data_root}/sf0.001")
    assert "action" in df.columns and df.count() > 0


@pytest.mark.parametrize("max_rows", [100_000, 0])
def test_as_of_lookup_matches_brute_force_on_both_paths(spark, max_rows):
    from eventide.operators.joins import as_of_lookup
    hour = 3_600_000
    # made-up versions: two at the same time (the larger order wins), one on a bucket edge,
    # one spanning several buckets, and one without a time (never applies)
    versions = [(1_000, 0, "a"), (1_000, 1, "b"), (hour, 0, "c"), (hour + 5, 0, None),
                (5 * hour + 7, 0, "e"), (None, 0, "z")]
    events = [(0, "before"), (999, "just-before"), (1_000, "on-first"), (hour - 1, "edge-1"), (hour, "on-edge"),
              (hour + 4, "between"), (hour + 5, "on-null-payload"), (3 * hour, "mid"), (5 * hour + 6, "late-1"),
              (5 * hour + 7, "on-last"), (50 * hour, "far"), (None, "no-time")]
    vdf = spark.createDataFrame(versions, "vt long, pos long, label string")
    edf = spark.createDataFrame(events, "ts long, name string")
    got = {r["name"]: (None if r["rule"] is None else r["rule"]["label"], r["rule"] is None)
           for r in as_of_lookup(edf, "ts", vdf, "vt", ["pos"], ["label"], name="rule",
                                 max_broadcast_rows=max_rows).collect()}
    want = {}
    for ts, name in events:
        live = [v for v in versions if v[0] is not None and ts is not None and v[0] <= ts]
        best = max(live, key=lambda v: (v[0], v[1]), default=None)
        want[name] = (None if best is None else best[2], best is None)
    assert got == want


def test_applying_a_snapshot_diff_gives_the_new_snapshot(spark):
    from eventide.operators.changes import snapshot_diff
    # made-up users: unchanged, renamed, age lost, deleted; the last one is new
    old = [(1, "Ann", 30), (2, "Bo", None), (3, "Cy", 40), (4, "Di", 50)]
    new = [(1, "Ann", 30), (2, "bo", None), (3, "Cy", None), (5, None, None)]
    frames = [spark.createDataFrame(rows, "id long, name string, age long") for rows in (old, new)]
    diff = {r["id"]: tuple(r)[1:] for r in snapshot_diff(*frames, "id", ["name", "age"]).collect()}
    assert diff == {2: ("update", "Bo", None, "bo", None), 3: ("update", "Cy", 40, "Cy", None),
                    4: ("delete", "Di", 50, None, None), 5: ("insert", None, None, None, None)}
    back = {r["id"]: r["change"] for r in snapshot_diff(*reversed(frames), "id", ["name", "age"]).collect()}
    assert back == {2: "update", 3: "update", 4: "insert", 5: "delete"}
