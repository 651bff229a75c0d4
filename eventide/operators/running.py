"""Per-key running aggregates in arrival order, built on the bucketed prefix scan.

Rows are ordered by a unique sequence column (``click_seq``); buckets are
``seq div bucket_width`` so no task holds more than ``bucket_width`` rows of a
key, however hot the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.aggregates import flooring_div
from eventide.operators.scan import Running, positions, prefix_aggregate

SEQ_BUCKET_WIDTH = 1 << 16


def seq_bucket(seq: str, width: int) -> F.Column:
    return F.floor(F.col(seq) / F.lit(width)).cast("long")


def running_count(df: DataFrame, key: str, seq: str = "click_seq",
                  bucket_width: int = SEQ_BUCKET_WIDTH, name: str = "running_count") -> DataFrame:
    """Number of the key's rows up to and including each row."""
    return prefix_aggregate(df, [seq], seq_bucket(seq, bucket_width),
                            [Running(name, "sum", F.lit(1).cast("long"))], keys=[key])


def running_max_with_first(df: DataFrame, key: str, value: str, carry: str,
                           seq: str = "click_seq", bucket_width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """Running maximum of ``value`` per key, carried with ``carry`` of the key's first row."""
    out = prefix_aggregate(
        df, [seq], seq_bucket(seq, bucket_width),
        [Running("_first", "min", F.struct(F.col(seq).alias("s"), F.col(carry).alias("v"))),
         Running(f"max_{value}", "max", F.col(value))],
        keys=[key])
    return out.withColumn(f"first_{carry}", F.col("_first.v")).drop("_first")


def running_max_by(df: DataFrame, key: str, value: str, fields: list[str],
                   seq: str = "click_seq", bucket_width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """The whole row holding the largest ``value`` so far per key; ties keep the earliest row.

    Adds ``best_seq`` and ``best_<field>`` columns.
    """
    best = F.struct(F.col(value).alias("v"), (-F.col(seq)).alias("neg_seq"),
                    *[F.col(f).alias(f) for f in fields])
    out = prefix_aggregate(df, [seq], seq_bucket(seq, bucket_width),
                           [Running("_best", "max", best)], keys=[key])
    return out.select("*", (-F.col("_best.neg_seq")).alias("best_seq"),
                      *[F.col(f"_best.{f}").alias(f"best_{f}") for f in fields]).drop("_best")


def running_leader(df: DataFrame, key: str, seq: str = "click_seq",
                   bucket_width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """After each row, the key with the highest count so far; the newest row wins a tie.

    Two scans: a per-key running count, then a global running arg-max of
    (count, seq) — both spread over buckets of the sequence.
    """
    counted = running_count(df, key, seq, bucket_width, name="_cnt")
    lead = prefix_aggregate(
        counted, [seq], seq_bucket(seq, bucket_width),
        [Running("_lead", "max", F.struct(F.col("_cnt").alias("c"), F.col(seq).alias("s"),
                                           F.col(key).alias("k")))])
    return lead.select("*", F.col("_lead.k").alias("leader"),
                       F.col("_lead.c").alias("leader_count")).drop("_lead", "_cnt")


def count_windows(df: DataFrame, key: str, ts: str, size: int = 10, seq: str = "click_seq",
                  bucket_width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """Consecutive groups of ``size`` rows per key; only full groups are reported."""
    numbered = positions(df, [key], [seq], seq_bucket(seq, bucket_width), name="_pos")
    return (numbered.groupBy(key, ((F.col("_pos") - 1) / size).cast("long").alias("group_no"))
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.min_by(ts, "_pos").alias("first_ts"),
                 F.max_by(ts, "_pos").alias("last_ts"),
                 F.max(ts).alias("max_ts"))
            .where(F.col("_n") == size).drop("_n"))


def every_nth_mean(df: DataFrame, key: str, ts: str, n: int = 5, seq: str = "click_seq",
                   bucket_width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """At every ``n``-th row of a key, the floored mean of ``ts`` over all its rows so far."""
    out = prefix_aggregate(df, [seq], seq_bucket(seq, bucket_width),
                           [Running("n", "sum", F.lit(1).cast("long")),
                            Running("_sum", "sum", F.col(ts).cast("decimal(38,0)"))], keys=[key])
    return (out.where(F.col("n") % n == 0)
            .select(key, "n", flooring_div("_sum", "n").alias(f"avg_{ts}")))


def changelog_counts(df: DataFrame, key: str, seq: str = "click_seq",
                     bucket_width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """A per-key count as a changelog: ``+I`` for the first row, then ``-U``/``+U`` pairs."""
    counted = running_count(df, key, seq, bucket_width, name="_c")
    recs = F.when(F.col("_c") == 1, F.array(F.struct(F.lit("+I").alias("op"), F.col("_c").alias("n")))) \
        .otherwise(F.array(F.struct(F.lit("-U").alias("op"), (F.col("_c") - 1).alias("n")),
                           F.struct(F.lit("+U").alias("op"), F.col("_c").alias("n"))))
    return (counted.select(seq, key, F.explode(recs).alias("r"))
            .select(seq, F.col("r.op").alias("op"), key, F.col("r.n").alias("click_count")))
