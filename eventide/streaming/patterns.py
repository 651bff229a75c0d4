"""Event patterns over streams, evaluated in event-time order inside keyed state.

Rows of a key arrive unsorted and in pieces.  Each key buffers its rows in
state until the watermark has passed them, then feeds them to its pattern in
order of (ts, then the tie-break columns) and keeps only the small pattern
state.  An event-time time-out wakes the key when the watermark passes its
oldest buffered row, so the last rows are processed once event time moves on
(a replay ends its input with a far-future row for that reason).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_LOGIN_STATE = ("buf_ts array<long>, buf_type array<string>, buf_ip array<string>, "
                "run long, prev1 long, prev2 long")
_LOGIN_OUT = "user_id string, first_fail_ts long, second_fail_ts long, third_fail_ts long"


def _login_step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        buf_ts, buf_type, buf_ip, run, prev1, prev2 = state.get
        rows = list(zip(buf_ts, buf_type, buf_ip))
    else:
        rows, run, prev1, prev2 = [], 0, None, None
    for pdf in batches:
        rows.extend(zip(pdf["ts"].tolist(), pdf["event_type"].tolist(), pdf["ip_addr"].tolist()))
    watermark = state.getCurrentWatermarkMs()
    ready = sorted({r for r in rows if r[0] < watermark},
                   key=lambda r: (r[0], r[1], r[2] is not None, r[2] or ""))
    waiting = [r for r in rows if r[0] >= watermark]
    alerts = []
    for ts, kind, _ip in ready:
        if kind == "fail":
            run += 1
            if run >= 3:
                alerts.append((key[0], prev2, prev1, ts))
            prev2, prev1 = prev1, ts
        else:
            run, prev1, prev2 = 0, None, None
    if waiting or run:
        state.update(([r[0] for r in waiting], [r[1] for r in waiting], [r[2] for r in waiting],
                      run, prev1, prev2))
        if waiting:
            state.setTimeoutTimestamp(min(r[0] for r in waiting) + 1)
    else:
        state.remove()
    yield pd.DataFrame(alerts, columns=["user_id", "first_fail_ts", "second_fail_ts", "third_fail_ts"])


def consecutive_failures(logins: DataFrame, delay: str = "10 seconds") -> DataFrame:
    """Three failed logins in a row per user, over a stream of login events (append output).

    Exact repeats are counted once; events are ordered by ts, event type and
    IP address (NULL first) as in the batch form.
    """
    timed = (logins.select("user_id", "ip_addr", "event_type", "ts")
             .withColumn("_et", F.timestamp_millis("ts")).withWatermark("_et", delay))
    return (timed.groupBy("user_id")
            .applyInPandasWithState(_login_step, _LOGIN_OUT, _LOGIN_STATE, "append",
                                    GroupStateTimeout.EventTimeTimeout))


_ORDER_STATE = "create_ts long, user_id string, pays array<long>"
_ORDER_OUT = "order_id string, user_id string, create_ts long, pay_ts long, status string"


def _order_step(within_ms: int):
    def run(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        create_ts, user_id, pays = state.get if state.exists else (None, None, [])
        pays = list(pays)
        for pdf in batches:
            for user, kind, ts in zip(pdf["user_id"].tolist(), pdf["event_type"].tolist(), pdf["ts"].tolist()):
                if kind == "create" and (create_ts is None or (ts, user) < (create_ts, user_id)):
                    create_ts, user_id = ts, user
                elif kind == "pay":
                    pays.append(ts)
        watermark = state.getCurrentWatermarkMs()
        out = []
        if create_ts is not None and watermark >= create_ts + within_ms:
            hits = [p for p in pays if create_ts <= p < create_ts + within_ms]
            pay = min(hits) if hits else None
            out.append((key[0], user_id, create_ts, pay, "paid" if hits else "timeout"))
            state.remove()
        elif create_ts is None and (not pays or watermark > max(pays)):
            if state.exists:
                state.remove()
        else:
            state.update((create_ts, user_id, pays))
            wake = create_ts + within_ms if create_ts is not None else max(pays) + 1
            state.setTimeoutTimestamp(max(wake, watermark + 1))
        yield pd.DataFrame(out, columns=["order_id", "user_id", "create_ts", "pay_ts", "status"])
    return run


def order_timeouts(orders: DataFrame, within_ms: int = 15 * 60 * 1000, delay: str = "30 seconds") -> DataFrame:
    """Orders paid within ``within_ms`` of their creation ('paid') or not ('timeout'), over a stream.

    Each order keeps its earliest create and the pay times seen; the decision
    is made once the watermark has passed the end of the payment window, so
    creates and pays may arrive in any order within the watermark delay.
    """
    timed = (orders.select("user_id", "order_id", "event_type", "ts")
             .withColumn("_et", F.timestamp_millis("ts")).withWatermark("_et", delay))
    return (timed.groupBy("order_id")
            .applyInPandasWithState(_order_step(within_ms), _ORDER_OUT, _ORDER_STATE, "append",
                                    GroupStateTimeout.EventTimeTimeout))


_PERIODIC_STATE = "count long, deadline long, buf_ts array<long>"


def _periodic_step(key_name: str, period_ms: int):
    def run(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        count, deadline, buf = state.get if state.exists else (0, None, [])
        buf = list(buf)
        for pdf in batches:
            buf.extend(pdf["ts"].tolist())
        watermark = state.getCurrentWatermarkMs()
        buf.sort()
        ready = [t for t in buf if t <= watermark]
        rest = [t for t in buf if t > watermark]
        out = []
        for t in ready:
            if deadline is not None and t > deadline:
                out.append((key[0], deadline, count))
                deadline = None
            count += 1
            if deadline is None:
                deadline = t + period_ms
        if deadline is not None and deadline <= watermark:
            # every event at or before the deadline is at or before the watermark: all counted
            out.append((key[0], deadline, count))
            deadline = None
        state.update((count, deadline, rest))
        wakes = ([deadline] if deadline is not None else []) + rest[:1]
        if wakes:
            state.setTimeoutTimestamp(max(min(wakes), watermark + 1))
        yield pd.DataFrame(out, columns=[key_name, "report_ts", "view_count"])
    return run


def periodic_reports(stream: DataFrame, key: str, ts: str, period_ms: int = 10_000,
                     delay: str = "5 seconds") -> DataFrame:
    """Per key, a report ``period_ms`` after the event that arms it, with the key's
    cumulative event count up to that time; the first event after a report arms the next.

    Events wait in the key's state until the watermark passes them and are then
    taken in event-time order; a report is emitted once the watermark has passed
    its time, so every event up to it has been counted.  The running count is
    kept for the key's whole life.  Output: key, report_ts (epoch ms), view_count.
    """
    timed = (stream.select(F.col(key).cast("string").alias(key), F.col(ts).cast("long").alias("ts"))
             .withColumn("_et", F.timestamp_millis("ts")).withWatermark("_et", delay))
    return (timed.groupBy(key)
            .applyInPandasWithState(_periodic_step(key, period_ms),
                                    f"{key} string, report_ts long, view_count long", _PERIODIC_STATE,
                                    "append", GroupStateTimeout.EventTimeTimeout))


def event_timers(stream: DataFrame, ts: str, delay_ms: int = 5_000,
                 watermark_delay: str = "0 seconds") -> tuple[DataFrame, DataFrame]:
    """Arrival records and event-time timer records of a stream, as two streams.

    Every row arrives as ``('arrival', ts)``.  Its timer at ``ts + delay_ms``
    is grouped by the timer time itself, so timers with equal times fire once,
    and the append-mode aggregation emits a timer only when the watermark has
    passed it: the timer records appear as event time moves on, spread over
    tasks by their times rather than held under one key.
    """
    arrivals = stream.select(F.lit("arrival").alias("kind"), F.col(ts).alias("event_ms"))
    timers = (stream.select((F.col(ts) + delay_ms).alias("event_ms"))
              .withColumn("_tt", F.timestamp_millis("event_ms"))
              .withWatermark("_tt", watermark_delay)
              .groupBy("_tt", "event_ms").agg(F.count(F.lit(1)).alias("_n"))
              .select(F.lit("timer").alias("kind"), "event_ms"))
    return arrivals, timers
