"""General relational building blocks: re-partitioning, SQL over views, count windows,
top-k per group and keyed aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.scan import positions


def spread_evenly(df: DataFrame, partitions: int, key: str | None = None) -> DataFrame:
    """Spread rows over ``partitions``: round-robin, or by a 64-bit hash of ``key``."""
    if key is None:
        return df.repartition(partitions)
    return df.repartition(partitions, F.xxhash64(F.col(key)))


def gather(df: DataFrame) -> DataFrame:
    """All rows in one partition (for a small, final result only)."""
    return df.repartition(1)


def place_by_rule(df: DataFrame, partitions: int, rule: Column) -> DataFrame:
    """Place each row in the partition numbered by ``rule`` (an integer expression such as
    ``col('k') % 2``), modulo ``partitions``."""
    return df.repartitionById(partitions, F.pmod(rule, F.lit(partitions)).cast("int"))


def sql_over(spark: SparkSession, views: dict[str, DataFrame], query: str) -> DataFrame:
    """Run SQL text over DataFrames registered as temporary views under the given names.

    The same query written with DataFrame methods gives the same plan; views
    work over streaming DataFrames as well.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank", ties: bool = False) -> DataFrame:
    """The first ``k`` rows per group by ``order``; with ``ties`` rank() keeps equal rows
    (and may return more than ``k``), otherwise row_number() numbers them 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(name, fn.over(w)).where(F.col(name) <= k)


def aggregate_by_key(df: DataFrame, keys: Sequence[str], aggregations: dict[str, Column]) -> DataFrame:
    """Partial (map-side) and final aggregation per key of built-in aggregate expressions."""
    return df.groupBy(*keys).agg(*[c.alias(n) for n, c in aggregations.items()])


def sliding_count_windows(df: DataFrame, key: str, seq: str, size: int, slide: int,
                          aggregations: dict[str, Column], bucket_width: int = 1 << 16) -> DataFrame:
    """Per key, every ``slide`` rows, an aggregate of the key's last ``size`` rows.

    Rows are numbered per key (a bucketed scan), then each row is copied into
    the ``ceil(size / slide)`` windows that contain it; windows end at
    positions that are multiples of ``slide`` and only complete windows are
    kept.  ``aggregations`` may use the ``_pos`` column for ordering.
    """
    numbered = positions(df, [key], [F.col(seq)], F.floor(F.col(seq) / bucket_width).cast("long"), name="_pos")
    copies = -(-size // slide)
    first_end = F.ceil(F.col("_pos") / slide) * slide
    ends = F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), lambda i: first_end + i * slide)
    exploded = numbered.withColumn("window_end_pos", F.explode(
        F.filter(ends, lambda e: e - F.col("_pos") < size)))
    grouped = exploded.groupBy(key, "window_end_pos").agg(
        F.count(F.lit(1)).alias("_n"), *[c.alias(n) for n, c in aggregations.items()])
    return grouped.where(F.col("_n") == size).drop("_n")
