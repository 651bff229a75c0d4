"""Stream-stream joins and unions.

Each streaming join declares a watermark on both inputs and a time bound in
the join condition, which is what lets Spark drop old join state; an
unbounded join keeps every row of both inputs in state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_ts: str, right_ts: str, lower_ms: int, upper_ms: int,
                  left_delay: str = "30 seconds", right_delay: str = "30 seconds") -> DataFrame:
    """Pairs with equal keys and ``left_ts + lower <= right_ts <= left_ts + upper`` (epoch ms columns)."""
    lt = left.withColumn("_lt", F.timestamp_millis(left_ts)).withWatermark("_lt", left_delay)
    rt = right.withColumn("_rt", F.timestamp_millis(right_ts)).withWatermark("_rt", right_delay)
    cond = ((lt[left_key] == rt[right_key])
            & (rt["_rt"] >= lt["_lt"] + F.expr(f"INTERVAL {lower_ms / 1000} SECONDS"))
            & (rt["_rt"] <= lt["_lt"] + F.expr(f"INTERVAL {upper_ms / 1000} SECONDS")))
    return lt.join(rt, cond, "inner").drop("_lt", "_rt")


def window_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                left_ts: str, right_ts: str, size: str = "5 seconds",
                delay: str = "30 seconds") -> DataFrame:
    """Pairs with equal keys whose event times fall into the same tumbling window."""
    lt = (left.withColumn("_lt", F.timestamp_millis(left_ts)).withWatermark("_lt", delay)
          .withColumn("window_start", F.window("_lt", size).start))
    rt = (right.withColumn("_rt", F.timestamp_millis(right_ts)).withWatermark("_rt", delay)
          .withColumn("_rw", F.window("_rt", size).start))
    cond = (lt[left_key] == rt[right_key]) & (lt["window_start"] == rt["_rw"])
    return lt.join(rt, cond, "inner").drop("_lt", "_rt", "_rw")


def union_streams(first: DataFrame, second: DataFrame) -> DataFrame:
    """Bag union of two streams of the same shape.

    With watermarks on both inputs, event time advances with the slower input
    under Spark's default ``spark.sql.streaming.multipleWatermarkPolicy=min``.
    """
    return first.unionByName(second)


def connect_streams(first: DataFrame, second: DataFrame, first_map: dict, second_map: dict) -> DataFrame:
    """Merge two differently shaped streams by mapping each side to common columns."""
    return (first.select(*[c.alias(n) for n, c in first_map.items()])
            .unionByName(second.select(*[c.alias(n) for n, c in second_map.items()])))
