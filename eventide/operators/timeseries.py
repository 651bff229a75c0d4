"""Labelled time-series queries over metric samples.

A series is identified by its metric name and label set.  Spark cannot group
or join on maps, so each series is keyed by its canonical text
``{name="value",...}`` (labels sorted by name, empty values omitted, so a
missing label and an empty one are the same).  Instant and range selections are
time filters followed by grouped arg-max aggregates; vector matching is an
equi-join on the canonical label text.
"""

from __future__ import annotations

from collections.abc import Sequence
import re
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.datetime import utc_day
from eventide.operators.scan import Running, prefix_aggregate

LOOKBACK = timedelta(minutes=5)


def series_text(labels: Column) -> Column:
    """Canonical text of a label map: ``{a="1",b="2"}``, sorted by name, empty values left out."""
    entries = F.array_sort(F.map_entries(F.map_filter(labels, lambda k, v: v != F.lit(""))))
    pairs = F.transform(entries, lambda e: F.concat(e["key"], F.lit('="'), e["value"], F.lit('"')))
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def label(name: str) -> Column:
    """A label's value; a missing label reads as ''."""
    return F.coalesce(F.col("labels").getItem(name), F.lit(""))


def clean_samples(samples: DataFrame) -> DataFrame:
    """Samples with their series text; exact repeats counted once and NaN values skipped."""
    keyed = samples.where(~F.isnan("value")).withColumn("series", series_text(F.col("labels")))
    return keyed.dropDuplicates(["metric", "series", "ts", "value"])


@dataclass(frozen=True)
class Matcher:
    """One label matcher: ``op`` is ``=``, ``!=``, ``=~`` or ``!~``; regexes match whole values."""

    label: str
    op: str
    value: str

    def column(self) -> Column:
        v = label(self.label)
        if self.op == "=":
            return v == F.lit(self.value)
        if self.op == "!=":
            return v != F.lit(self.value)
        anchored = f"^(?:{self.value})$"
        if self.op == "=~":
            return v.rlike(anchored)
        if self.op == "!~":
            return ~v.rlike(anchored)
        raise ValueError(f"unknown matcher operator {self.op!r}")

    def matches_empty(self) -> bool:
        if self.op == "=":
            return self.value == ""
        if self.op == "!=":
            return self.value != ""
        hit = re.fullmatch(self.value, "") is not None
        return hit if self.op == "=~" else not hit


def select_series(samples: DataFrame, metric: str | None, matchers: Sequence[Matcher]) -> DataFrame:
    """Samples of the series chosen by a metric name and label matchers.

    A selector without a metric name whose matchers all match the empty value
    would select every series; it is rejected, as is an empty selector.
    """
    if metric is None and all(m.matches_empty() for m in matchers):
        raise ValueError("selector must contain a metric name or a matcher that excludes empty values")
    cond = F.lit(True)
    if metric is not None:
        cond = cond & (F.col("metric") == F.lit(metric))
    for m in matchers:
        cond = cond & m.column()
    return samples.where(cond)


def range_samples(samples: DataFrame, at: datetime, length: timedelta,
                  offset: timedelta = timedelta(0)) -> DataFrame:
    """Samples with ``at - offset - length < ts <= at - offset``."""
    end = at - offset
    return samples.where((F.col("ts") > F.lit(end - length)) & (F.col("ts") <= F.lit(end)))


def instant_vector(samples: DataFrame, at: datetime, offset: timedelta = timedelta(0),
                   lookback: timedelta = LOOKBACK) -> DataFrame:
    """The latest sample of each series in ``(t - lookback, t]`` with ``t = at - offset``:
    metric, series, labels, ts, value."""
    window = range_samples(samples, at, lookback, offset)
    latest = window.groupBy("metric", "series").agg(
        F.max(F.struct("ts", "value")).alias("_s"), F.first("labels").alias("labels"))
    return latest.select("metric", "series", "labels", F.col("_s.ts").alias("ts"),
                         F.col("_s.value").alias("value"))


def irate(samples: DataFrame, at: datetime, length: timedelta) -> DataFrame:
    """Per-second growth between each series' last two samples in the range (a drop is a reset)."""
    window = range_samples(samples, at, length)
    w = Window.partitionBy("metric", "series").orderBy(F.col("ts").desc())
    last2 = window.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    pair = last2.groupBy("metric", "series").agg(
        F.max(F.when(F.col("_r") == 1, F.struct("ts", "value"))).alias("_last"),
        F.max(F.when(F.col("_r") == 2, F.struct("ts", "value"))).alias("_prev"))
    growth = F.when(F.col("_last.value") < F.col("_prev.value"), F.col("_last.value")) \
        .otherwise(F.col("_last.value") - F.col("_prev.value"))
    seconds = (F.unix_micros(F.col("_last.ts")) - F.unix_micros(F.col("_prev.ts"))) / F.lit(1e6)
    return (pair.where(F.col("_prev").isNotNull())
            .select("metric", "series", (growth / seconds).alias("rate")))


def counter_growth(samples: DataFrame) -> DataFrame:
    """Adds ``growth`` to each sample of a counter: the rise since the series' previous sample.

    A value below the previous one is a reset and counts in full; a series' first sample
    has growth NULL.  Samples are ordered by time, then value.  The previous sample is
    carried over from day to day, so a long series is worked on by many tasks.
    """
    previous = Running("_previous", "max", F.struct("ts", "value"))
    before = prefix_aggregate(samples, ["ts", "value"], F.unix_date(utc_day(F.col("ts"))), [previous], keys=["metric", "series"], inclusive=False)
    last = F.col("_previous.value")
    return before.withColumn("growth", F.when(F.col("value") < last, F.col("value")).otherwise(F.col("value") - last)).drop("_previous")


def cpu_usage(samples: DataFrame) -> DataFrame:
    """CPU use per host and UTC day, from the growth of its time counters: busy and total seconds and the share in percent."""
    grown = counter_growth(samples)
    busy = F.when(label("mode") != "idle", F.col("growth")).otherwise(0.0)
    return (grown.where("growth is not null").groupBy(label("instance").alias("instance"), utc_day(F.col("ts")).alias("day"))
            .agg(F.sum(busy).alias("busy_seconds"), F.sum("growth").alias("total_seconds"))
            .where("total_seconds > 0").withColumn("used_pct", 100 * F.col("busy_seconds") / F.col("total_seconds")))


def outages(samples: DataFrame) -> DataFrame:
    """Every unbroken run of zero samples of each series, ordered by time, then value.

    Returns series, down_from, up_again (the next sample that is not zero; NULL if there is
    none), seconds between them and failed_checks (distinct times in the run).  Samples
    with as many non-zero ones before them belong together: a run, if there is one,
    and the sample that ends it.  The count is carried over from day to day, so
    a long series is worked on by many tasks.
    """
    up = F.col("value") != 0
    ups = Running("_ups", "sum", up.cast("long"))
    counted = prefix_aggregate(samples, ["ts", "value"], F.unix_date(utc_day(F.col("ts"))), [ups], keys=["series"], inclusive=False)
    down_at = F.when(~up, F.col("ts"))
    return (counted.groupBy("series", "_ups")
            .agg(F.min(down_at).alias("down_from"), F.max(F.when(up, F.col("ts"))).alias("up_again"), F.count_distinct(down_at).alias("failed_checks"))
            .where("down_from is not null")
            .select("series", "down_from", "up_again",
                    ((F.unix_micros("up_again") - F.unix_micros("down_from")) / 1_000_000).alias("seconds"), "failed_checks"))


def binary_on_labels(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Match two instant vectors on equal label sets; values as ``left_value`` / ``right_value``."""
    return (left.select("series", F.col("value").alias("left_value"))
            .join(right.select("series", F.col("value").alias("right_value")), "series", how))


def set_operations(a: DataFrame, b: DataFrame) -> DataFrame:
    """``and``, ``or`` and ``unless`` of two instant vectors by label set: op, series, value.

    Each of A's rows is flagged once by whether its label set occurs in B and
    then yields its ``and`` / ``or`` / ``unless`` rows; B adds only its rows
    whose label set is absent from A.  Each vector is read twice, not once per
    operator.
    """
    a1, b1 = a.select("series", "value"), b.select("series", "value")
    in_b = b1.select("series").distinct().withColumn("_in_b", F.lit(True))
    flagged = a1.join(in_b, "series", "left")
    found = F.col("_in_b").isNotNull()
    ops = F.array(F.when(found, F.lit("and")), F.lit("or"), F.when(~found, F.lit("unless")))
    from_a = (flagged.select("series", "value", F.explode(ops).alias("op"))
              .where(F.col("op").isNotNull()))
    only_b = b1.join(a1.select("series"), "series", "left_anti")
    return (from_a.select("op", "series", "value")
            .unionByName(only_b.select(F.lit("or").alias("op"), "series", "value")))


def aggregate_by(vector: DataFrame, by: Sequence[str]) -> DataFrame:
    """sum, min, max, avg, stddev, stdvar (population) and count across series per kept labels."""
    keys = [label(n).alias(n) for n in by]
    return (vector.groupBy(*keys).agg(
        F.sum("value").alias("sum"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("avg"), F.stddev_pop("value").alias("stddev"),
        F.var_pop("value").alias("stdvar"), F.count(F.lit(1)).alias("count")))


def shortest_text(value: Column) -> Column:
    """A double as its shortest decimal text: ``0``, ``1``, ``0.5``."""
    whole = (value == F.floor(value)) & (F.abs(value) < F.lit(1e15))
    return F.when(whole, value.cast("long").cast("string")).otherwise(value.cast("string"))


def count_values(vector: DataFrame) -> DataFrame:
    return vector.groupBy(shortest_text(F.col("value")).alias("value_text")).agg(
        F.count(F.lit(1)).alias("count"))


def top_bottom_k(vector: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest ('top') and smallest ('bottom') series by value, ties by series text."""
    top = vector.orderBy(F.col("value").desc(), F.col("series")).limit(k)
    bottom = vector.orderBy(F.col("value").asc(), F.col("series")).limit(k)
    # at most k rows reach each window below
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("value").desc(), "series")))
    bottom = bottom.withColumn("rank", F.row_number().over(Window.orderBy(F.col("value").asc(), "series")))
    return (top.select(F.lit("top").alias("which"), F.col("rank").cast("int"), "series", "value")
            .unionByName(bottom.select(F.lit("bottom").alias("which"), F.col("rank").cast("int"),
                                       "series", "value")))


def quantile(vector: DataFrame, phi: float) -> DataFrame:
    """One row: the ``phi`` quantile of the values by linear interpolation (NULL when empty)."""
    return vector.agg(F.percentile(F.col("value"), F.lit(phi)).alias("q"))
