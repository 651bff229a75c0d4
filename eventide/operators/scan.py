"""Ordered prefix aggregates ("running" sums, maxima and minima) that survive skew.

A plain ``F.sum(x).over(Window.partitionBy(key).orderBy(t))`` puts every row of
a key into one task, and a window with no ``partitionBy`` puts the whole table
into one task.  Here the ordered domain is cut into buckets (a column that is
monotone in the sort order, such as ``click_seq div 65536`` or ``ts div 3600000``):

1. inside each (key, bucket) a window computes the local running value;
2. a grouped aggregate over the same windowed rows (no second shuffle) gives
   one summary row per (key, bucket);
3. a window over the summaries (one row per bucket, so small) gives the value
   carried into each bucket from all earlier buckets;
4. the carry is joined back on (key, bucket) and combined with the local value.

A hot key is therefore spread over as many tasks as it has buckets, and no task
ever holds more than one bucket of one key.  The operations are associative
(sum, max, min; a ``max`` of a struct is an arg-max), which is what makes the
two-level evaluation exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}

# Rows of a few short columns that one task sorts and joins in some tens of megabytes.
ROWS_PER_TASK = 50_000


def tasks_for(rows: int, per_task: int = ROWS_PER_TASK) -> int:
    """Number of tasks over which ``rows`` rows are dealt, so that a task's share does not grow with the table."""
    return max(1, -(-rows // per_task))


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column ``name`` = ``op`` of ``expr`` over the prefix."""

    name: str
    op: str
    expr: Column


def _combine(op: str, carry: Column, local: Column) -> Column:
    if op == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if op == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def prefix_aggregate(
    df: DataFrame,
    order_by: Sequence[Column | str],
    bucket: Column,
    aggregates: Sequence[Running],
    keys: Sequence[str] = (),
    inclusive: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Add running aggregates over rows ordered by ``order_by`` within each key.

    ``bucket`` must be non-decreasing in the ``order_by`` order (rows of a
    lower bucket always come first).  With ``inclusive=False`` each row sees only
    the rows strictly before it (the first row of a key gets NULL for max/min and
    0 for sum).  Key columns must not be NULL.

    ``tasks`` (see :func:`tasks_for`) fixes over how many tasks the rows are dealt.
    Without it adaptive execution chooses by compressed bytes, and short rows that
    compress well then meet in few tasks that need much memory.
    """
    keys = list(keys)
    for r in aggregates:
        if r.op not in _AGGS:
            raise ValueError(f"unsupported running operation: {r.op}")
    work = df.withColumn("_pb", bucket)
    if tasks:
        work = work.repartition(tasks, *keys, "_pb")
    for i, r in enumerate(aggregates):
        work = work.withColumn(f"_pv{i}", r.expr)

    frame_end = Window.currentRow if inclusive else -1
    local_w = (Window.partitionBy(*keys, "_pb").orderBy(*order_by)
               .rowsBetween(Window.unboundedPreceding, frame_end))
    local = work
    for i, r in enumerate(aggregates):
        local = local.withColumn(f"_pl{i}", _AGGS[r.op](f"_pv{i}").over(local_w))

    # the summary reads the windowed rows: they are already partitioned by
    # (key, bucket), so the input is evaluated and shuffled once for both uses
    summary = local.groupBy(*keys, "_pb").agg(
        *[_AGGS[r.op](f"_pv{i}").alias(f"_ps{i}") for i, r in enumerate(aggregates)])
    if tasks and keys:
        summary = summary.repartition(tasks, *keys)
    carry_w = (Window.partitionBy(*keys).orderBy("_pb")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(
        *keys, "_pb",
        *[_AGGS[r.op](f"_ps{i}").over(carry_w).alias(f"_pc{i}") for i, r in enumerate(aggregates)])

    if tasks and keys:
        # nearly a row per input row if keys are sparse: too many to broadcast, whatever the estimate says
        carry = carry.hint("merge")
    out = local.join(carry, on=[*keys, "_pb"], how="left")
    for i, r in enumerate(aggregates):
        out = out.withColumn(r.name, _combine(r.op, F.col(f"_pc{i}"), F.col(f"_pl{i}")))
    helper = ["_pb"] + [f"_p{p}{i}" for i in range(len(aggregates)) for p in ("v", "l", "c")]
    return out.drop(*helper)


def positions(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str],
              bucket: Column, name: str = "pos") -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order_by`` order (a skew-safe ``row_number``)."""
    return prefix_aggregate(df, order_by, bucket, [Running(name, "sum", F.lit(1).cast("long"))],
                            keys=keys)


def previous_rows(df: DataFrame, keys: Sequence[str], pos: str, columns: Sequence[str],
                  back: int, prefix: str) -> DataFrame:
    """Attach the columns of the row ``back`` positions earlier in the same key.

    Positions come from :func:`positions`; the lookup is an equi-join on
    (key, position), which spreads a hot key evenly over the join's partitions.
    """
    earlier = df.select(*keys, (F.col(pos) + back).alias(pos),
                        *[F.col(c).alias(f"{prefix}{c}") for c in columns])
    return df.join(earlier, on=[*keys, pos], how="left")
