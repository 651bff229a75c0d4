"""Stateful streaming operators: changelogs, continuously updated top-N, running
per-key means, and window counts that revise late rows or divert them.

All of them keep their state in the query checkpoint or in versioned tables
written per micro-batch id, so a replayed batch reproduces the same output.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.streaming.sinks import BatchAppend, KeyedTable


class Changelog:
    """Turn an update-mode count per key into changelog records.

    Each micro-batch of absolute counts is compared with the counts stored by
    the previous batch: a new key gives ``+I``, a changed key ``-U`` (old count)
    and ``+U`` (new count).  Records go to ``<root>/records/batch=<id>`` and the
    counts to a versioned keyed table.
    """

    def __init__(self, root: str, key: str, count: str = "click_count"):
        self.key, self.count = key, count
        self.state = KeyedTable(f"{root}/state", [key])
        self.records = BatchAppend(f"{root}/records")

    def __call__(self, counts: DataFrame, batch_id: int) -> None:
        spark = counts.sparkSession
        previous = self.state.read(spark, batch_id - 1, counts.schema)
        joined = counts.join(previous.withColumnRenamed(self.count, "_old"), self.key, "left")
        recs = F.when(F.col("_old").isNull(),
                      F.array(F.struct(F.lit("+I").alias("op"), F.col(self.count).alias("n")))) \
            .otherwise(F.array(F.struct(F.lit("-U").alias("op"), F.col("_old").alias("n")),
                               F.struct(F.lit("+U").alias("op"), F.col(self.count).alias("n"))))
        out = (joined.where(F.col("_old").isNull() | (F.col("_old") != F.col(self.count)))
               .select(self.key, F.posexplode(recs).alias("seq", "r"))
               .select(F.lit(batch_id).cast("long").alias("batch_id"), "seq", F.col("r.op").alias("op"),
                       self.key, F.col("r.n").alias(self.count)))
        self.records(out, batch_id)
        self.state.upsert(counts, batch_id)


def top_n_snapshot(sink: BatchAppend, key: str, count: str, n: int):
    """foreachBatch function for a complete-mode count: store the top ``n`` keys of each batch
    (count descending, key ascending)."""
    def write(counts: DataFrame, batch_id: int) -> None:
        order = [F.col(count).desc(), F.col(key).asc()]
        top = counts.orderBy(*order).limit(n)
        # n rows reach this window
        sink(top.withColumn("rank", F.row_number().over(Window.orderBy(*order))), batch_id)
    return write


_MEAN_STATE = "n long, total string"   # the total as text: it may outgrow 64 bits
_MEAN_OUT = "key string, n long, avg_ts long"


def _every_nth(n: int, value: str, seq: str):
    def run(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        count, total = state.get if state.exists else (0, "0")
        total = int(total)
        rows = []
        frames = [b for b in batches if len(b)]
        if frames:
            pdf = pd.concat(frames).sort_values(seq)
            for v in pdf[value].tolist():
                count, total = count + 1, total + int(v)
                if count % n == 0:
                    rows.append((key[0], count, total // count))
            state.update((count, str(total)))
        yield pd.DataFrame(rows, columns=["key", "n", "avg_ts"])
    return run


def every_nth_mean(stream: DataFrame, key: str, value: str, seq: str, n: int = 5) -> DataFrame:
    """At every ``n``-th row of a key (rows of a batch taken in ``seq`` order), the floored mean of
    ``value`` over all of the key's rows so far.  State per key: a count and a sum."""
    return (stream.select(F.col(key).cast("string").alias(key), F.col(value).cast("long").alias(value),
                          F.col(seq).cast("long").alias(seq))
            .groupBy(key)
            .applyInPandasWithState(_every_nth(n, value, seq), _MEAN_OUT, _MEAN_STATE, "append",
                                    GroupStateTimeout.NoTimeout))


class LateWindowCounts:
    """Window counts that revise windows for late rows within an allowed lateness and divert
    rows later than that, against a high-water mark stored per micro-batch.

    For batch ``b`` the watermark is the largest event time of batches before
    ``b`` minus ``delay_ms``.  A row is on time if its window end is after the
    watermark, accepted late if ``end + lateness_ms`` is, and diverted
    otherwise.  Counts (``view_count``, ``late_count``) live in a versioned keyed
    table; diverted rows are appended to a side output.
    """

    def __init__(self, root: str, key: str, ts: str, size_ms: int, delay_ms: int, lateness_ms: int):
        self.key, self.ts = key, ts
        self.size_ms, self.delay_ms, self.lateness_ms = size_ms, delay_ms, lateness_ms
        self.counts = KeyedTable(f"{root}/counts", [key, "window_start"])
        self.marks = KeyedTable(f"{root}/high_water", ["k"])
        self.side = BatchAppend(f"{root}/late_rows")

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        marks = self.marks.read(spark, batch_id - 1, "k int, max_ts long")
        high = marks.agg(F.max("max_ts")).scalar()
        start = F.col(self.ts) - F.pmod(F.col(self.ts), F.lit(self.size_ms))
        end = start + F.lit(self.size_ms)
        wm = high - F.lit(self.delay_ms)
        status = (F.when(high.isNull() | (end > wm), F.lit("on_time"))
                  .when(end + F.lit(self.lateness_ms) > wm, F.lit("late")).otherwise(F.lit("diverted")))
        classified = rows.withColumn("_start", start).withColumn("_status", status)
        self.side(classified.where(F.col("_status") == "diverted").drop("_start", "_status"), batch_id)
        delta = (classified.where(F.col("_status") != "diverted")
                 .groupBy(self.key, "_start")
                 .agg(F.count(F.lit(1)).alias("_v"), F.count_if(F.col("_status") == "late").alias("_l"))
                 .select(self.key, F.timestamp_millis("_start").alias("window_start"),
                         F.timestamp_millis(F.col("_start") + self.size_ms).alias("window_end"), "_v", "_l"))
        previous = self.counts.read(spark, batch_id - 1,
                                    f"{self.key} string, window_start timestamp, window_end timestamp, "
                                    "view_count long, late_count long")
        merged = (delta.join(previous.drop("window_end"), [self.key, "window_start"], "left")
                  .select(self.key, "window_start", "window_end",
                          (F.coalesce("view_count", F.lit(0)) + F.col("_v")).alias("view_count"),
                          (F.coalesce("late_count", F.lit(0)) + F.col("_l")).alias("late_count")))
        self.counts.upsert(merged, batch_id)
        batch_high = rows.agg(F.max(self.ts)).scalar()
        new_mark = spark.range(1).select(F.lit(0).alias("k"), F.greatest(batch_high, high).alias("max_ts"))
        self.marks.upsert(new_mark, batch_id)
