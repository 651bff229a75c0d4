"""Joins of two event streams in batch form: time bands, shared windows, co-groups,
reconciliation and as-of lookups.

Band joins (``left.ts + lower <= right.ts <= left.ts + upper``) are turned into
equi-joins on (key, time bucket): each left row is copied into the one or two
buckets its band overlaps, right rows fall into exactly one bucket, and an exact
band filter follows.  The shuffle is keyed by time as well as by key, so a hot
key is spread across buckets instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.broadcast import DEFAULT_MAX_BROADCAST_ROWS
from eventide.operators.scan import Running, prefix_aggregate
from eventide.session import checkpoint_root


def band_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              left_ts: str, right_ts: str, lower_ms: int, upper_ms: int) -> DataFrame:
    """Pairs with equal keys and ``left_ts + lower_ms <= right_ts <= left_ts + upper_ms``.

    Column names of the two sides must be distinct.
    """
    width = max(1, upper_ms - lower_ms)
    lo = F.floor((F.col(left_ts) + lower_ms) / width).cast("long")
    hi = F.floor((F.col(left_ts) + upper_ms) / width).cast("long")
    l_b = left.withColumn("_band", F.explode(F.sequence(lo, hi)))
    r_b = right.withColumn("_band", F.floor(F.col(right_ts) / width).cast("long"))
    cond = ((l_b[left_key] == r_b[right_key]) & (l_b["_band"] == r_b["_band"])
            & (r_b[right_ts] >= l_b[left_ts] + lower_ms) & (r_b[right_ts] <= l_b[left_ts] + upper_ms))
    return l_b.join(r_b, cond, "inner").drop(l_b["_band"]).drop(r_b["_band"])


def tumbling_start(ts: str, size_ms: int) -> F.Column:
    return F.timestamp_millis(F.col(ts) - F.col(ts) % size_ms)


def window_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                left_ts: str, right_ts: str, size_ms: int) -> DataFrame:
    """Pairs with equal keys whose event times fall in the same tumbling window; adds ``window_start``."""
    l_w = left.withColumn("window_start", tumbling_start(left_ts, size_ms))
    r_w = right.withColumn("_rw", tumbling_start(right_ts, size_ms))
    cond = (l_w[left_key] == r_w[right_key]) & (l_w["window_start"] == r_w["_rw"])
    return l_w.join(r_w, cond, "inner").drop("_rw")


def window_cogroup(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                   size_ms: int, left_item: F.Column, right_item: F.Column,
                   left_name: str, right_name: str) -> DataFrame:
    """Per key and tumbling window, both sides' items as sorted arrays (an absent side is empty)."""
    def tagged(df, ts, item, side):
        return df.select(F.col(key).alias(key), tumbling_start(ts, size_ms).alias("window_start"),
                         F.lit(side).alias("_side"), item.alias("_item"))
    both = tagged(left, left_ts, left_item, 0).unionByName(tagged(right, right_ts, right_item, 1))
    return both.groupBy(key, "window_start").agg(
        F.array_sort(F.collect_list(F.when(F.col("_side") == 0, F.col("_item")))).alias(left_name),
        F.array_sort(F.collect_list(F.when(F.col("_side") == 1, F.col("_item")))).alias(right_name))


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
                  left_name: str, right_name: str) -> DataFrame:
    """For every key on either side, both sides' values as ascending arrays (absent side empty)."""
    both = (left.select(key, F.lit(0).alias("_side"), F.col(left_value).alias("_v"))
            .unionByName(right.select(key, F.lit(1).alias("_side"), F.col(right_value).alias("_v"))))
    return both.groupBy(key).agg(
        F.sort_array(F.collect_list(F.when(F.col("_side") == 0, F.col("_v")))).alias(left_name),
        F.sort_array(F.collect_list(F.when(F.col("_side") == 1, F.col("_v")))).alias(right_name))


def reconcile(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
              tolerance_ms: int, left_missing: str, right_missing: str,
              matched: str = "matched") -> DataFrame:
    """Match one record per key and side within ``tolerance_ms``; otherwise report the missing side.

    Each side is first reduced to its earliest record per key.  Output:
    key, status, left_ts, right_ts (NULL for the side a row reports missing).
    """
    l1 = left.groupBy(key).agg(F.min(left_ts).alias("_l"))
    r1 = right.groupBy(key).agg(F.min(right_ts).alias("_r"))
    both = l1.join(r1, key, "full_outer")
    is_match = F.col("_l").isNotNull() & F.col("_r").isNotNull() & \
        (F.abs(F.col("_l") - F.col("_r")) <= tolerance_ms)
    rows = F.when(is_match, F.array(F.struct(F.lit(matched).alias("status"), F.col("_l").alias("l"),
                                             F.col("_r").alias("r")))) \
        .otherwise(F.filter(F.array(
            F.when(F.col("_l").isNotNull(), F.struct(F.lit(right_missing).alias("status"),
                                                     F.col("_l").alias("l"),
                                                     F.lit(None).cast("long").alias("r"))),
            F.when(F.col("_r").isNotNull(), F.struct(F.lit(left_missing).alias("status"),
                                                     F.lit(None).cast("long").alias("l"),
                                                     F.col("_r").alias("r")))),
            lambda e: e.isNotNull()))
    return (both.select(key, F.explode(rows).alias("_o"))
            .select(key, F.col("_o.status").alias("status"), F.col("_o.l").alias(left_ts),
                    F.col("_o.r").alias(right_ts)))


def as_of_lookup(events: DataFrame, event_time: str, versions: DataFrame, version_time: str,
                 version_order: Sequence[str], payload: Sequence[str], bucket_ms: int = 3_600_000,
                 name: str = "in_force", max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Attach to each event the latest version with ``version_time <= event_time``.

    Versions are ordered by (``version_time``, *``version_order``*); versions
    without a time never apply.  The result column ``name`` is a struct of the
    payload columns, or NULL before the first version.

    A version table is usually small next to the events (rules, prices, settings).
    When its validity intervals, cut at ``bucket_ms`` boundaries, number at most
    ``max_broadcast_rows`` (counted, not assumed), they are broadcast and each
    event finds its interval through an equi-join on its time bucket, so the
    events are not shuffled at all; the open-ended interval of the last version
    is a single-row scalar.  Otherwise events and versions are merged into one
    timeline and the latest version is carried forward with a bucketed running
    arg-max, so no side is broadcast and no task holds more than one time bucket.
    """
    v_struct = F.struct(F.col(version_time).alias("_t"), *[F.col(c).alias(f"_o{i}")
                                                           for i, c in enumerate(version_order)],
                        *[F.col(c).alias(c) for c in payload])
    timed = versions.where(F.col(version_time).isNotNull())
    # at most max + 1 version rows are computed and stored once (in the shared checkpoint
    # folder), so the size check, the intervals and the last version share one evaluation
    checkpoint_root(versions.sparkSession)
    head = timed.limit(max_broadcast_rows + 1).checkpoint()
    if head.count() <= max_broadcast_rows:
        intervals = _validity_intervals(head, version_time, v_struct, bucket_ms)
        # counted before they are cut: one far-off version time spans millions of buckets
        if (intervals.agg(F.sum(F.col("_last_b") - F.col("_first_b") + 1)).first()[0] or 0) <= max_broadcast_rows:
            pieces = intervals.withColumn("_b", F.explode(F.sequence("_first_b", "_last_b")))
            return _as_of_broadcast(events, event_time, head, v_struct, pieces, payload, bucket_ms, name)
    return _as_of_timeline(events, event_time, timed, version_time, v_struct, payload, bucket_ms, name)


def _validity_intervals(timed: DataFrame, version_time: str, v_struct, bucket_ms: int) -> DataFrame:
    """For a small version table: each closed validity interval [t, next t) of the version in
    force from t (_start, _end, _v), with the first and last time bucket it touches."""
    latest = timed.groupBy(F.col(version_time).alias("_start")).agg(F.max(v_struct).alias("_v"))
    # the table is bounded by the caller's count check, so one ordered window is cheap
    closed = (latest.withColumn("_end", F.lead("_start").over(Window.orderBy("_start")))
              .where(F.col("_end").isNotNull()))
    return (closed.withColumn("_first_b", F.floor(F.col("_start") / bucket_ms).cast("long"))
            .withColumn("_last_b", F.floor((F.col("_end") - 1) / bucket_ms).cast("long")))


def _as_of_broadcast(events: DataFrame, event_time: str, timed: DataFrame, v_struct, pieces: DataFrame,
                     payload: Sequence[str], bucket_ms: int, name: str) -> DataFrame:
    ev_cols = events.columns
    last = (timed.select(v_struct.alias("_v")).agg(F.max("_v").alias("_v")))
    last_t, last_v = last.select("_v._t").scalar(), last.select("_v").scalar()
    e = events.withColumn("_eb", F.floor(F.col(event_time) / bucket_ms).cast("long"))
    p = F.broadcast(pieces.select("_b", "_start", "_end", F.col("_v").alias("_pv")))
    t = F.col(event_time)
    joined = e.join(p, (F.col("_eb") == F.col("_b")) & (t >= F.col("_start")) & (t < F.col("_end")), "left")
    current = F.coalesce(F.col("_pv"), F.when(t >= last_t, last_v))
    return joined.select(*[F.col(c) for c in ev_cols],
                         F.when(current.isNotNull(),
                                F.struct(*[current.getField(c).alias(c) for c in payload])).alias(name))


def _as_of_timeline(events: DataFrame, event_time: str, timed: DataFrame, version_time: str, v_struct,
                    payload: Sequence[str], bucket_ms: int, name: str) -> DataFrame:
    vs = timed.select(F.col(version_time).alias("_time"), F.lit(0).alias("_kind"),
                      v_struct.alias("_v"))
    ev_cols = events.columns
    es = events.select(F.col(event_time).alias("_time"), F.lit(1).alias("_kind"),
                       F.lit(None).cast(vs.schema["_v"].dataType).alias("_v"),
                       F.struct(*[F.col(c) for c in ev_cols]).alias("_e"))
    timeline = vs.withColumn("_e", F.lit(None).cast(es.schema["_e"].dataType)).unionByName(es)
    carried = prefix_aggregate(
        timeline, [F.col("_time"), F.col("_kind")], F.floor(F.col("_time") / bucket_ms).cast("long"),
        [Running("_cur", "max", F.col("_v"))])
    return (carried.where(F.col("_kind") == 1)
            .select(*[F.col(f"_e.{c}").alias(c) for c in ev_cols],
                    F.struct(*[F.col(f"_cur.{c}").alias(c) for c in payload]).alias(name),
                    F.col("_cur").isNull().alias("_none"))
            .withColumn(name, F.when(~F.col("_none"), F.col(name))).drop("_none"))
