"""Registration routes for user-defined functions.

The default form of every function in this library is a built-in column
expression (it stays in the JVM and inside whole-stage code generation).  The
routes below register the same logic where SQL users need a named function or
a table function: a vectorised (Arrow) grouped-aggregate UDF, a Python table
function for lateral splits, and a per-partition map with set-up, task index
and tear-down.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.types import LongType


@pandas_udf(LongType())
def truncated_mean_udaf(values: pd.Series) -> int | None:
    """Mean of non-NULL values truncated toward zero (NULL when there are none)."""
    v = values.dropna()
    if v.empty:
        return None
    total, n = int(v.astype("int64").sum()), len(v)
    q = abs(total) // n
    return q if total >= 0 else -q


def register_truncated_mean(spark: SparkSession, name: str = "age_avg") -> None:
    """Register the truncated mean as a SQL aggregate function.

    A grouped-aggregate pandas UDF has no partial aggregation; prefer
    ``sum(x) div count(x)`` in large plans.
    """
    spark.udf.register(name, truncated_mean_udaf)


@udtf(returnType="word string, len int")
class SplitPieces:
    """Lateral split of a text at '?': one row per piece with its length (trailing empties dropped)."""

    def eval(self, text: str | None):
        if text is None:
            return
        pieces = text.split("?")
        while pieces and pieces[-1] == "" and text != "":
            pieces.pop()
        for p in pieces:
            yield p, len(p)


def register_split(spark: SparkSession, name: str = "split_pieces") -> None:
    """Register the splitter as a SQL table function usable with ``LATERAL``."""
    spark.udtf.register(name, SplitPieces)


def map_partitions_with_setup(df: DataFrame, schema: str,
                              setup: Callable[[int], object],
                              row_fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                              teardown: Callable[[object], None] | None = None) -> DataFrame:
    """Map each partition in Arrow batches with a resource opened once per task.

    ``setup(task_index)`` opens the resource before the first row, ``row_fn(resource, batch)``
    maps a pandas batch, and ``teardown(resource)`` closes it after the last row, also
    when a row fails.  A partition without rows opens nothing.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        filled = (batch for batch in batches if len(batch))
        first = next(filled, None)
        if first is None:
            return
        resource = setup(TaskContext.get().partitionId())
        try:
            for batch in chain([first], filled):
                yield row_fn(resource, batch)
        finally:
            if teardown is not None:
                teardown(resource)
    return df.mapInPandas(run, schema)
