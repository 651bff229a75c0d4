"""Event patterns per key: runs of failures, a login state machine, order time-outs and
consecutive-action rules.

Sequences are numbered per key with the bucketed prefix scan (``positions``)
and neighbours are fetched with equi-joins on (key, position), so a key with a
third of all rows is still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.joins import band_join
from eventide.operators.machines import audit, run_machine, transition_table
from eventide.operators.scan import Running, positions, prefix_aggregate
from eventide.session import materialize

TIME_BUCKET_MS = 60_000
FAIL = "fail"
SUCCESS = "success"


def _time_bucket(ts: str, width: int = TIME_BUCKET_MS) -> F.Column:
    return F.floor(F.col(ts) / width).cast("long")


def login_sequence(logins: DataFrame) -> DataFrame:
    """Distinct login events numbered per user by (ts, event_type, ip_addr with NULL first)."""
    events = logins.select("user_id", "ip_addr", "event_type", "ts").distinct()
    order = [F.col("ts"), F.col("event_type"), F.col("ip_addr").asc_nulls_first()]
    numbered = positions(events, ["user_id"], order, _time_bucket("ts"))
    return numbered.withColumn("is_fail", F.col("event_type") == F.lit(FAIL))


def consecutive_failures(logins: DataFrame, run: int = 3) -> DataFrame:
    """One alert per ``run`` consecutive failures of a user (runs overlap: n failures give n-run+1).

    Output: user_id and the ts of each failure of the run, oldest first
    (``fail_ts_1`` .. ``fail_ts_<run>``).
    """
    seq = login_sequence(logins).select("user_id", "pos", "ts", "is_fail")
    # numbered once and stored: each of the run's positions reads the failures again
    fails = materialize(seq.where("is_fail").select("user_id", "pos", "ts"))
    out = fails.withColumnRenamed("ts", f"fail_ts_{run}")
    for back in range(1, run):
        prior = fails.select("user_id", (F.col("pos") + back).alias("pos"),
                             F.col("ts").alias(f"fail_ts_{run - back}"))
        out = out.join(prior, ["user_id", "pos"], "inner")
    return out.select("user_id", *[f"fail_ts_{i}" for i in range(1, run + 1)])


def suspicious_logins(logins: DataFrame, failures: int = 3) -> DataFrame:
    """Successful logins that directly follow ``failures`` failed ones of the same user: user_id, login_ts, ip_addr."""
    seq = materialize(login_sequence(logins).select("user_id", "pos", "ts", "ip_addr", "event_type"))
    found = seq.where(F.col("event_type") == SUCCESS)
    for back in range(1, failures + 1):
        failed = seq.where(F.col("event_type") == FAIL).select("user_id", (F.col("pos") + back).alias("pos"))
        found = found.join(failed, ["user_id", "pos"], "left_semi")
    return found.select("user_id", F.col("ts").alias("login_ts"), "ip_addr", "pos")


def orders_after_attack(orders: DataFrame, logins: DataFrame, within_ms: int = 3_600_000) -> DataFrame:
    """Orders created less than ``within_ms`` after a suspicious login of their user, with the latest such login."""
    attacks = suspicious_logins(logins).withColumnRenamed("user_id", "attacked")
    pairs = band_join(first_creates(orders), attacks, "user_id", "attacked", "create_ts", "login_ts", 1 - within_ms, 0)
    latest = F.max_by(F.struct("login_ts", "ip_addr"), "pos").alias("_login")
    return (pairs.groupBy("order_id", "user_id", F.col("create_ts").alias("order_ts")).agg(latest)
            .select("order_id", "user_id", "order_ts", "_login.login_ts", "_login.ip_addr"))


# The login machine counts failures in a row; any other event returns it to the start.
LOGIN_START = "INITIAL"
LOGIN_TRANSITIONS = {
    ("INITIAL", "fail"): "S1", ("INITIAL", None): "INITIAL",
    ("S1", "fail"): "S2", ("S1", None): "INITIAL",
    ("S2", "fail"): "S2", ("S2", None): "INITIAL",
}
LOGIN_ALERT_ON = ("S2", FAIL)


def login_state_alerts(logins: DataFrame, transitions: DataFrame | None = None) -> DataFrame:
    """Run the login machine over each user's events; one row per alert (user_id, alert_ts).

    An alert is the event ``LOGIN_ALERT_ON[1]`` in state ``LOGIN_ALERT_ON[0]``;
    another table of ``transitions`` changes what leads there.
    """
    if transitions is None:
        transitions = transition_table(logins.sparkSession, LOGIN_TRANSITIONS)
    events = logins.select("user_id", "ip_addr", "event_type", "ts").distinct()
    order = [F.col("ts"), F.col("event_type"), F.col("ip_addr").asc_nulls_first()]
    played = run_machine(events, ["user_id"], order, _time_bucket("ts"), "event_type", transitions, LOGIN_START)
    state, event = LOGIN_ALERT_ON
    return played.where((F.col("state_before") == state) & (F.col("event_type") == event)).select("user_id", F.col("ts").alias("alert_ts"))


ORDER_START = "NEW"
ORDER_TRANSITIONS = {("NEW", "create"): "CREATED", ("CREATED", "modify"): "CREATED", ("CREATED", "pay"): "PAID"}


def order_audit(orders: DataFrame, transitions: DataFrame | None = None) -> DataFrame:
    """Each order's final state and the events that the transition table forbids; exact repeats count once."""
    if transitions is None:
        transitions = transition_table(orders.sparkSession, ORDER_TRANSITIONS)
    events = orders.select("order_id", "user_id", "event_type", "ts").distinct()
    played = run_machine(events, ["order_id"], ["ts", "event_type", "user_id"], _time_bucket("ts"), "event_type", transitions, ORDER_START)
    return audit(played, "order_id", "event_type", "ts")


def first_creates(orders: DataFrame) -> DataFrame:
    """The earliest 'create' of each order (smallest user_id on ties): order_id, user_id, create_ts."""
    return (orders.where(F.col("event_type") == "create")
            .groupBy("order_id")
            .agg(F.min(F.struct("ts", "user_id")).alias("_c"))
            .select("order_id", F.col("_c.user_id").alias("user_id"), F.col("_c.ts").alias("create_ts")))


def order_timeouts(orders: DataFrame, within_ms: int = 15 * 60 * 1000) -> DataFrame:
    """Orders created and then paid within ``within_ms`` ('paid') or not ('timeout').

    The create is the earliest 'create' row (smallest user_id on ties); the pay
    is the earliest 'pay' with ``create_ts <= pay_ts < create_ts + within_ms``.
    """
    creates = first_creates(orders)
    pays = orders.where(F.col("event_type") == "pay").select(
        F.col("order_id").alias("_oid"), F.col("ts").alias("_pay"))
    cond = ((creates["order_id"] == pays["_oid"]) & (pays["_pay"] >= creates["create_ts"])
            & (pays["_pay"] < creates["create_ts"] + within_ms))
    paid = (creates.join(pays, cond, "left")
            .groupBy("order_id", "user_id", "create_ts").agg(F.min("_pay").alias("pay_ts")))
    return paid.select("order_id", "user_id", "create_ts", "pay_ts",
                       F.when(F.col("pay_ts").isNotNull(), F.lit("paid"))
                       .otherwise(F.lit("timeout")).alias("status"))


def consecutive_actions(actions: DataFrame, key: str = "uid", ts: str = "ts",
                        action: str = "action", tasks: int | None = None) -> DataFrame:
    """Each action with the key's previous action (ordered by ts, then action).

    In that order the previous action is the greatest (ts, action) before the row, so one
    running maximum finds it.  ``tasks``: over how many tasks the actions are dealt.
    """
    latest = Running("_previous", "max", F.struct(ts, action))
    found = prefix_aggregate(actions, [ts, action], _time_bucket(ts), [latest], keys=[key], inclusive=False, tasks=tasks)
    return found.select(*actions.columns, *[F.col(f"_previous.{c}").alias(f"prev_{c}") for c in (action, ts)])
