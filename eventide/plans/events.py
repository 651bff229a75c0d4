"""Jobs over log envelopes, order events, logins and the two payment feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import changes, joins, patterns
from eventide.operators.scan import tasks_for
from eventide.session import materialize, work_dir
from eventide.sources import envelopes as env
from eventide.sources.files import scan_json
from eventide.sources.tables import read_table, spread_for_cpu
from eventide.streaming.joins import connect_streams


# DuckDB steps shared by the SQL below: envelopes whose body is UTF-8 holding one JSON object.
_VALID_BODIES = """
e AS (SELECT headers, body, try(decode(body)) AS t FROM log_envelopes),
v AS (SELECT headers, body, t FROM e
      WHERE t IS NOT NULL AND json_valid(t) AND (CASE WHEN json_valid(t) THEN json_type(t) END) = 'OBJECT')"""

# App actions: distinct envelopes of the app-log topic with string uid and action and an integer ts.
_APP_ACTIONS = _VALID_BODIES + """,
a0 AS (SELECT DISTINCT headers, body, t FROM v WHERE headers['topic'] = 'topic_log'),
a AS (SELECT json_extract_string(t, '$.common.uid') AS uid, json_extract_string(t, '$.action') AS action,
             json_extract_string(t, '$.page.page_id') AS page_id, CAST(json_extract(t, '$.ts') AS BIGINT) AS ts
      FROM a0
      WHERE json_type(t, '$.common.uid') = 'VARCHAR' AND json_type(t, '$.action') = 'VARCHAR'
        AND json_type(t, '$.ts') IN ('BIGINT', 'UBIGINT'))"""


def _envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_for_cpu(read_table(spark, data_dir, "log_envelopes"))


def log_etl_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """App-log envelopes with a one-object JSON body, stamped with their event time and day."""
    logs = env.with_body_object(_envelopes(spark, data_dir), env.APP_LOG_TOPIC)
    return env.stamp_event_time(logs)


LOG_ETL_VALIDATE_SQL = "WITH" + _VALID_BODIES + """,
s AS (SELECT headers, body, json_extract_string(t, '$.ts') AS stamp FROM v WHERE headers['topic'] = 'topic_log')
SELECT map_from_entries(list_concat(list_filter(map_entries(headers), lambda x: x.key <> 'timestamp'),
                                    CASE WHEN stamp IS NULL THEN [] ELSE [{'key': 'timestamp', 'value': stamp}] END))
         AS headers,
       body,
       CASE WHEN regexp_full_match(stamp, '-?[0-9]+') THEN CAST(epoch_ms(CAST(stamp AS BIGINT)) AS DATE) END AS dt
FROM s
"""


def change_log_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records stamped with their table name and event time (ms), with table and day."""
    logs = env.with_body_object(_envelopes(spark, data_dir), env.CHANGE_LOG_TOPIC)
    return env.stamp_table_and_time(logs)


CHANGE_LOG_ROUTING_SQL = "WITH" + _VALID_BODIES + """,
s AS (SELECT headers, body, json_extract_string(t, '$.table') AS tbl,
             CASE WHEN regexp_full_match(json_extract_string(t, '$.ts'), '-?[0-9]+')
                  THEN CAST(CAST(json_extract_string(t, '$.ts') AS BIGINT) * 1000 AS VARCHAR) END AS stamp
      FROM v WHERE headers['topic'] = 'topic_db'),
h AS (SELECT map_from_entries(list_concat(
               list_filter(map_entries(headers), lambda x: x.key NOT IN ('tableName', 'timestamp')),
               CASE WHEN tbl IS NULL THEN [] ELSE [{'key': 'tableName', 'value': tbl}] END,
               CASE WHEN stamp IS NULL THEN [] ELSE [{'key': 'timestamp', 'value': stamp}] END)) AS headers,
             body, tbl, stamp FROM s)
SELECT headers, body, tbl AS table_name, CAST(epoch_ms(CAST(stamp AS BIGINT)) AS DATE) AS dt FROM h
"""


def cdc_apply_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current user_info table folded from its change records."""
    return changes.user_info_state(_envelopes(spark, data_dir))


_USER_STATE = _VALID_BODIES + """,
u AS (SELECT CAST(json_extract(t, '$.data.id') AS BIGINT) AS id, json_extract_string(t, '$.type') AS type,
             CAST(json_extract(t, '$.pos') AS BIGINT) AS pos, json_extract_string(t, '$.data.name') AS name,
             CASE WHEN json_type(t, '$.data.age') IN ('BIGINT', 'UBIGINT')
                  THEN CAST(json_extract(t, '$.data.age') AS BIGINT) END AS age,
             to_timestamp(TRY_CAST(json_extract_string(t, '$.ts') AS BIGINT)) AS updated_at
      FROM v
      WHERE json_extract_string(t, '$.table') = 'user_info' AND json_type(t, '$.pos') IN ('BIGINT', 'UBIGINT')
        AND json_type(t, '$.data.id') IN ('BIGINT', 'UBIGINT')),
cur AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos DESC) = 1)"""

CDC_APPLY_CURRENT_SQL = "WITH" + _USER_STATE + """
SELECT id, name, age, updated_at FROM cur WHERE type IS DISTINCT FROM 'delete'
"""


def mean_age_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean age of the current users."""
    return changes.truncated_mean_age(changes.user_info_state(_envelopes(spark, data_dir)))


def user_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every captured user, with the time it was valid."""
    return changes.version_history(changes.user_info_records(_envelopes(spark, data_dir)), "id")


USER_DIMENSION_HISTORY_SQL = "WITH" + _USER_STATE + """,
one AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY id, pos ORDER BY type, name, age) = 1),
h AS (SELECT *, lead(pos) OVER w AS next_pos, lead(updated_at) OVER w AS valid_to FROM one WINDOW w AS (PARTITION BY id ORDER BY pos))
SELECT id, pos, name, age, updated_at AS valid_from, valid_to, next_pos IS NULL AS is_current
FROM h WHERE type IS DISTINCT FROM 'delete'
"""


SNAPSHOT_TIME = 1_772_668_800   # 2026-03-05 00:00 UTC


def user_snapshot_diff(spark: SparkSession, data_dir: str, old: int = SNAPSHOT_TIME) -> DataFrame:
    """Users inserted, updated and deleted since the snapshot of the user table at ``old`` (epoch seconds)."""
    envelopes = _envelopes(spark, data_dir)
    return changes.snapshot_diff(changes.user_info_state(envelopes, before=old), changes.user_info_state(envelopes), "id", ["name", "age"])


USER_SNAPSHOT_DIFF_SQL = "WITH" + _USER_STATE + """,
before AS (SELECT u.* FROM u WHERE epoch(updated_at) < 1772668800 QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos DESC) = 1),
o AS (SELECT * FROM before WHERE type IS DISTINCT FROM 'delete'),
n AS (SELECT * FROM cur WHERE type IS DISTINCT FROM 'delete')
SELECT coalesce(o.id, n.id) AS id, CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.name AS old_name, o.age AS old_age, n.name AS new_name, n.age AS new_age
FROM o FULL JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.name IS DISTINCT FROM n.name OR o.age IS DISTINCT FROM n.age
"""

MEAN_AGE_TRUNCATED_SQL = "WITH" + _USER_STATE + """
SELECT CAST(CASE WHEN count(age) = 0 THEN NULL ELSE sum(age) // count(age) END AS BIGINT) AS avg_age
FROM cur WHERE type IS DISTINCT FROM 'delete'
"""


def app_log_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """App-log bodies read back as JSON lines with a schema inferred from the data.

    The bodies are first exported as text files (one JSON document per line)
    under the session's working folder, then scanned with the JSON reader;
    lines that do not parse land in ``_corrupt_record``.
    """
    logs = _envelopes(spark, data_dir).where(
        F.col("headers").getItem("topic") == F.lit(env.APP_LOG_TOPIC))
    folder = work_dir(spark, "app-log-json")
    (logs.select(F.regexp_replace(env.body_text("body"), r"[\r\n]+", " ").alias("value"))
     .write.text(folder))
    return scan_json(spark, folder)


def order_view_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order event paired with the user's app actions from 5 s before to 10 s after it."""
    orders = read_table(spark, data_dir, "order_events")
    actions = env.app_actions(_envelopes(spark, data_dir)).select(
        F.col("uid"), "action", "page_id", F.col("ts").alias("action_ts"))
    pairs = joins.band_join(orders.withColumnRenamed("ts", "order_ts"), actions,
                            "user_id", "uid", "order_ts", "action_ts", -5_000, 10_000)
    return pairs.select("user_id", "order_id", "event_type", "order_ts", "action", "page_id", "action_ts")


ORDER_VIEW_INTERVAL_JOIN_SQL = "WITH" + _APP_ACTIONS + """
SELECT o.user_id, o.order_id, o.event_type, o.ts AS order_ts, a.action, a.page_id, a.ts AS action_ts
FROM order_events o JOIN a ON a.uid = o.user_id AND a.ts BETWEEN o.ts - 5000 AND o.ts + 10000
"""


def stream_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events and app actions of one user in the same 5 s tumbling window."""
    orders = read_table(spark, data_dir, "order_events").withColumnRenamed("ts", "order_ts")
    actions = env.app_actions(_envelopes(spark, data_dir)).select(
        "uid", "action", F.col("ts").alias("action_ts"))
    pairs = joins.window_join(orders, actions, "user_id", "uid", "order_ts", "action_ts", 5_000)
    return pairs.select("user_id", "window_start", "order_id", "event_type", "order_ts", "action",
                        "action_ts")


STREAM_WINDOW_JOIN_SQL = "WITH" + _APP_ACTIONS + """
SELECT o.user_id, epoch_ms(o.ts // 5000 * 5000) AS window_start, o.order_id, o.event_type, o.ts AS order_ts,
       a.action, a.ts AS action_ts
FROM order_events o JOIN a ON a.uid = o.user_id AND a.ts // 5000 = o.ts // 5000
"""


def stream_window_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and 5 s window, both sides' event lists (empty when a side has none)."""
    orders = read_table(spark, data_dir, "order_events")
    actions = env.app_actions(_envelopes(spark, data_dir)).withColumnRenamed("uid", "user_id")
    order_item = F.concat_ws(":", "order_id", "event_type", F.col("ts").cast("string"))
    action_item = F.concat_ws(":", "action", F.col("ts").cast("string"))
    return joins.window_cogroup(orders, actions, "user_id", "ts", "ts", 5_000,
                                order_item, action_item, "order_events", "actions")


STREAM_WINDOW_COGROUP_SQL = "WITH" + _APP_ACTIONS + """,
k AS (SELECT user_id, ts // 5000 AS w FROM order_events UNION SELECT uid, ts // 5000 FROM a)
SELECT k.user_id, epoch_ms(k.w * 5000) AS window_start,
       coalesce((SELECT list_sort(list(o.order_id || ':' || o.event_type || ':' || CAST(o.ts AS VARCHAR)))
                 FROM order_events o WHERE o.user_id = k.user_id AND o.ts // 5000 = k.w), []) AS order_events,
       coalesce((SELECT list_sort(list(a.action || ':' || CAST(a.ts AS VARCHAR)))
                 FROM a WHERE a.uid = k.user_id AND a.ts // 5000 = k.w), []) AS actions
FROM k
"""


def _millis_of_seconds(text: Column) -> Column:
    """Epoch seconds, written as an integer of any length, in milliseconds; far-off times stop at the ends of 64 bits."""
    most = (1 << 63) // 1000 - 1
    digits = F.length(F.regexp_replace(text, "^-?0*", ""))
    seconds = F.when(digits > 18, F.when(text.startswith("-"), -most).otherwise(most)).otherwise(text.try_cast("long"))
    return F.greatest(F.least(seconds, F.lit(most)), F.lit(-most)) * 1000


def action_rule_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose previous and current actions equal the pair of the rule in force."""
    envelopes = _envelopes(spark, data_dir)
    # parsed and de-duplicated once: the count and the pairing below read the actions several times
    actions = materialize(env.app_actions(envelopes).select("uid", "action", "ts"))
    pairs = (patterns.consecutive_actions(actions, tasks=tasks_for(actions.count()))
             .where(F.col("prev_action").isNotNull())
             .select("uid", "prev_action", "action", "prev_ts", "ts"))
    recs = env.change_records(envelopes, "action_rule")
    obj = F.col("obj")
    rules = (recs.where(F.col("ts_text").rlike(r"^-?[0-9]+$"))
             .select(_millis_of_seconds(F.col("ts_text")).alias("rule_time"), "pos",
                     F.col("type").eqNullSafe(F.lit(changes.DELETE)).alias("is_delete"),
                     env.field(obj, "$.data.id", "long").alias("rule_id"),
                     env.field(obj, "$.data.action1").alias("action1"),
                     env.field(obj, "$.data.action2").alias("action2")))
    tagged = joins.as_of_lookup(pairs, "ts", rules, "rule_time", ["pos"],
                                ["is_delete", "rule_id", "action1", "action2"], name="rule")
    return (tagged.where(F.col("rule").isNotNull() & ~F.col("rule.is_delete")
                         & (F.col("prev_action") == F.col("rule.action1"))
                         & (F.col("action") == F.col("rule.action2")))
            .select("uid", "prev_action", "action", "prev_ts", "ts", F.col("rule.rule_id").alias("rule_id")))


ACTION_RULE_MATCH_SQL = "WITH" + _APP_ACTIONS + """,
p AS (SELECT uid, action, ts, lag(action) OVER w AS prev_action, lag(ts) OVER w AS prev_ts
      FROM a WINDOW w AS (PARTITION BY uid ORDER BY ts, action)),
r0 AS (SELECT CAST(json_extract_string(t, '$.ts') AS BIGINT) * 1000 AS rt,
              CAST(json_extract(t, '$.pos') AS BIGINT) AS pos,
              json_extract_string(t, '$.type') = 'delete' AS is_delete,
              TRY_CAST(json_extract_string(t, '$.data.id') AS BIGINT) AS rule_id,
              json_extract_string(t, '$.data.action1') AS a1, json_extract_string(t, '$.data.action2') AS a2
       FROM v WHERE json_extract_string(t, '$.table') = 'action_rule'
         AND json_type(t, '$.pos') IN ('BIGINT', 'UBIGINT')
         AND regexp_full_match(json_extract_string(t, '$.ts'), '-?[0-9]+')),
r AS (SELECT * FROM r0 QUALIFY row_number() OVER (PARTITION BY rt ORDER BY pos DESC) = 1)
SELECT p.uid, p.prev_action, p.action, p.prev_ts, p.ts, r.rule_id
FROM p ASOF JOIN r ON p.ts >= r.rt
WHERE p.prev_action IS NOT NULL AND NOT coalesce(r.is_delete, false)
  AND p.prev_action = r.a1 AND p.action = r.a2
"""


def login_fail_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per three consecutive failed logins of a user."""
    out = patterns.consecutive_failures(read_table(spark, data_dir, "login_events"), run=3)
    return out.select("user_id", F.col("fail_ts_1").alias("first_fail_ts"),
                      F.col("fail_ts_2").alias("second_fail_ts"), F.col("fail_ts_3").alias("third_fail_ts"))


LOGIN_FAIL_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT user_id, ip_addr, event_type, ts FROM login_events),
s AS (SELECT user_id, ts, event_type,
             lag(event_type, 1) OVER w AS e1, lag(event_type, 2) OVER w AS e2,
             lag(ts, 1) OVER w AS t1, lag(ts, 2) OVER w AS t2
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_type, ip_addr NULLS FIRST))
SELECT user_id, t2 AS first_fail_ts, t1 AS second_fail_ts, ts AS third_fail_ts
FROM s WHERE event_type = 'fail' AND e1 = 'fail' AND e2 = 'fail'
"""


def login_fail_state_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the per-user login state machine."""
    return patterns.login_state_alerts(read_table(spark, data_dir, "login_events"))


LOGIN_FAIL_STATE_MACHINE_SQL = """
WITH d AS (SELECT DISTINCT user_id, ip_addr, event_type, ts FROM login_events),
s AS (SELECT user_id, ts, event_type, lag(event_type, 1) OVER w AS e1, lag(event_type, 2) OVER w AS e2
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_type, ip_addr NULLS FIRST))
SELECT user_id, ts AS alert_ts FROM s WHERE event_type = 'fail' AND e1 = 'fail' AND e2 = 'fail'
"""


def orders_after_login_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders created within an hour after a successful login that followed three failed ones."""
    return patterns.orders_after_attack(read_table(spark, data_dir, "order_events"), read_table(spark, data_dir, "login_events"))


ORDERS_AFTER_LOGIN_ATTACK_SQL = """
WITH d AS (SELECT DISTINCT user_id, ip_addr, event_type, ts FROM login_events),
s AS (SELECT *, lag(event_type, 1) OVER w AS e1, lag(event_type, 2) OVER w AS e2, lag(event_type, 3) OVER w AS e3, row_number() OVER w AS pos
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_type, ip_addr NULLS FIRST)),
a AS (SELECT * FROM s WHERE event_type = 'success' AND e1 = 'fail' AND e2 = 'fail' AND e3 = 'fail'),
o AS (SELECT order_id, min({'ts': ts, 'u': user_id}) AS m FROM order_events WHERE event_type = 'create' GROUP BY order_id)
SELECT o.order_id, a.user_id, (o.m).ts AS order_ts, a.ts AS login_ts, a.ip_addr
FROM o JOIN a ON a.user_id = (o.m).u AND a.ts <= (o.m).ts AND (o.m).ts < a.ts + 3600000
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY a.pos DESC) = 1
"""


def order_lifecycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of each order and the events that its lifecycle forbids."""
    return patterns.order_audit(read_table(spark, data_dir, "order_events"))


ORDER_LIFECYCLE_AUDIT_SQL = """
WITH RECURSIVE t(state, event_type, next_state) AS (VALUES ('NEW', 'create', 'CREATED'), ('CREATED', 'modify', 'CREATED'), ('CREATED', 'pay', 'PAID')),
d AS (SELECT DISTINCT order_id, user_id, event_type, ts FROM order_events),
e AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, event_type, user_id) AS pos FROM d),
r AS (SELECT DISTINCT order_id, CAST(0 AS BIGINT) AS pos, 'NEW' AS state, CAST(NULL AS VARCHAR) AS bad, CAST(NULL AS BIGINT) AS bad_ts FROM d
      UNION ALL
      SELECT e.order_id, e.pos, coalesce(t.next_state, r.state), CASE WHEN t.state IS NULL THEN e.event_type END,
             CASE WHEN t.state IS NULL THEN e.ts END
      FROM r JOIN e ON e.order_id = r.order_id AND e.pos = r.pos + 1
             LEFT JOIN t ON t.state = r.state AND t.event_type = e.event_type)
SELECT order_id, arg_max(state, pos) AS final_state, max(pos) AS event_count, count(bad) AS violation_count,
       arg_min(bad, pos) FILTER (WHERE bad IS NOT NULL) AS first_violation_type,
       arg_min(bad_ts, pos) FILTER (WHERE bad IS NOT NULL) AS first_violation_ts
FROM r GROUP BY order_id
"""


def order_pay_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders paid within 15 minutes of creation, or timed out."""
    return patterns.order_timeouts(read_table(spark, data_dir, "order_events"))


ORDER_PAY_TIMEOUT_SQL = """
WITH c AS (SELECT order_id, min({'ts': ts, 'u': user_id}) AS m FROM order_events
           WHERE event_type = 'create' GROUP BY order_id),
p AS (SELECT c.order_id, (c.m).u AS user_id, (c.m).ts AS create_ts, min(o.ts) AS pay_ts
      FROM c LEFT JOIN order_events o
        ON o.order_id = c.order_id AND o.event_type = 'pay'
       AND o.ts >= (c.m).ts AND o.ts < (c.m).ts + 900000
      GROUP BY 1, 2, 3)
SELECT order_id, user_id, create_ts, pay_ts,
       CASE WHEN pay_ts IS NOT NULL THEN 'paid' ELSE 'timeout' END AS status
FROM p
"""


def payment_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """App and provider payments matched per order within 5 s, else the missing side named."""
    app = (read_table(spark, data_dir, "app_payments").where(F.col("event_type") == "pay")
           .select("order_id", F.col("ts").alias("app_ts")))
    provider = read_table(spark, data_dir, "provider_payments").select(
        "order_id", F.col("ts").alias("provider_ts"))
    return joins.reconcile(app, provider, "order_id", "app_ts", "provider_ts", 5_000,
                           left_missing="missing_app", right_missing="missing_provider")


PAYMENT_RECONCILE_SQL = """
WITH a AS (SELECT order_id, min(ts) AS app_ts FROM app_payments WHERE event_type = 'pay' GROUP BY 1),
p AS (SELECT order_id, min(ts) AS provider_ts FROM provider_payments GROUP BY 1),
j AS (SELECT coalesce(a.order_id, p.order_id) AS order_id, app_ts, provider_ts
      FROM a FULL OUTER JOIN p ON a.order_id = p.order_id)
SELECT order_id, 'matched' AS status, app_ts, provider_ts FROM j
WHERE app_ts IS NOT NULL AND provider_ts IS NOT NULL AND abs(app_ts - provider_ts) <= 5000
UNION ALL
SELECT order_id, 'missing_provider', app_ts, NULL FROM j
WHERE app_ts IS NOT NULL AND NOT (provider_ts IS NOT NULL AND abs(app_ts - provider_ts) <= 5000)
UNION ALL
SELECT order_id, 'missing_app', NULL, provider_ts FROM j
WHERE provider_ts IS NOT NULL AND NOT (app_ts IS NOT NULL AND abs(app_ts - provider_ts) <= 5000)
"""


def stream_unbounded_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of app and provider payment rows with the same order id."""
    app = read_table(spark, data_dir, "app_payments").select(
        "order_id", F.col("event_type").alias("app_event"), F.col("ts").alias("app_ts"))
    provider = read_table(spark, data_dir, "provider_payments").select(
        "order_id", "channel", "status", F.col("ts").alias("provider_ts"))
    return app.join(provider, "order_id", "inner").select(
        "order_id", "app_event", "app_ts", "channel", "status", "provider_ts")


STREAM_UNBOUNDED_JOIN_SQL = """
SELECT a.order_id, a.event_type AS app_event, a.ts AS app_ts, p.channel, p.status, p.ts AS provider_ts
FROM app_payments a JOIN provider_payments p ON a.order_id = p.order_id
"""


def merged_payment_feeds(app: DataFrame, provider: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Both payment feeds in one shape: source, order_id, detail, ts, plus the ``carry`` columns.

    Works on tables and on streams alike.  On streams with a watermark on each
    feed, the merged stream's event time follows the slower feed (Spark's
    ``multipleWatermarkPolicy=min``), so windows downstream wait for both.
    """
    kept = {c: F.col(c) for c in carry}
    return connect_streams(
        app, provider,
        {"source": F.lit("app"), "order_id": F.col("order_id"), "detail": F.col("event_type"),
         "ts": F.col("ts"), **kept},
        {"source": F.lit("provider"), "order_id": F.col("order_id"),
         "detail": F.concat(F.col("channel"), F.lit(":"), F.col("status")), "ts": F.col("ts"), **kept})


def payment_feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both payment feeds as one stream of common shape."""
    return merged_payment_feeds(read_table(spark, data_dir, "app_payments"),
                                read_table(spark, data_dir, "provider_payments"))


PAYMENT_FEED_UNION_SQL = """
SELECT 'app' AS source, order_id, event_type AS detail, ts FROM app_payments
UNION ALL
SELECT 'provider', order_id, channel || ':' || status, ts FROM provider_payments
"""


def join_cogroup_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every order id in either feed, both feeds' sorted time lists."""
    return joins.cogroup_lists(read_table(spark, data_dir, "app_payments"),
                               read_table(spark, data_dir, "provider_payments"),
                               "order_id", "ts", "ts", "app_ts", "provider_ts")


JOIN_COGROUP_LISTS_SQL = """
WITH k AS (SELECT order_id FROM app_payments UNION SELECT order_id FROM provider_payments)
SELECT k.order_id,
       coalesce((SELECT list_sort(list(ts)) FROM app_payments a WHERE a.order_id = k.order_id), [])
         AS app_ts,
       coalesce((SELECT list_sort(list(ts)) FROM provider_payments p WHERE p.order_id = k.order_id), [])
         AS provider_ts
FROM k
"""
