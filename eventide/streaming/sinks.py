"""Streaming sinks built on ``foreachBatch``.

Every sink here is idempotent per micro-batch id, so a batch replayed after a
failure or restart leaves the output unchanged:

* ``KeyedTable`` keeps the latest row per key.  Each micro-batch writes only the
  keys it changed, under its own id, and readers take the newest row of each key;
* ``BatchAppend`` appends each micro-batch under ``<root>/batch=<id>``,
  replacing that folder on replay;
* ``in_chunks`` numbers a batch's rows for delivery in chunks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_BITS = 33   # monotonically_increasing_id() keeps the row's place in its partition in the low 33 bits


class KeyedTable:
    """A table of the latest row per key, updated by each micro-batch.

    Changes lie in one folder for every ``fold_every`` batches.  At the end of each the
    current rows are folded into one of two folders, written in turn.  A reader needs one
    folded copy and the changes after it, however many batches have run, and a failure
    while folding leaves the other copy whole.
    """

    def __init__(self, root: str, keys: Sequence[str], fold_every: int = 20):
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.fold_every = fold_every

    def read(self, spark: SparkSession, batch_id: int | None = None, schema=None) -> DataFrame | None:
        """The table after micro-batch ``batch_id``, or after the last one that was stored.

        Before the first batch it is empty, or None without a ``schema``.  A table whose
        batches are missing is an error.
        """
        if batch_id is None:
            batch_id = self.last_batch(spark)
        if batch_id < 0:
            return None if schema is None else spark.createDataFrame([], schema)
        return self._latest(spark, batch_id, batch_id).drop("version")

    def last_batch(self, spark: SparkSession) -> int:
        """The last micro-batch that was stored, in this process or an earlier one; -1 before the first."""
        folded = self._folded(spark, None)
        last = -1 if folded is None else folded[0]
        changes = self._stored(spark, f"changes-{(last + 1) // self.fold_every}")
        newest = None if changes is None else changes.agg(F.max("version")).first()[0]
        return last if newest is None else max(last, newest)

    def _stored(self, spark: SparkSession, folder: str) -> DataFrame | None:
        try:
            return spark.read.parquet(f"{self.root}/{folder}")
        except AnalysisException as missing:
            if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def _latest(self, spark: SparkSession, batch_id: int, folded_up_to: int) -> DataFrame:
        folded = self._folded(spark, folded_up_to)
        up_to, tables = (-1, []) if folded is None else (folded[0], [folded[1]])
        for part in range((up_to + 1) // self.fold_every, batch_id // self.fold_every + 1):
            changes = spark.read.parquet(f"{self.root}/changes-{part}")
            tables.append(changes.where((F.col("version") > up_to) & (F.col("version") <= batch_id)))
        rows = reduce(DataFrame.unionByName, tables)
        values = [c for c in rows.columns if c not in (*self.keys, "version")]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values, "version"), "version").alias("_row"))
        return newest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in (*values, "version")])

    def _folded(self, spark: SparkSession, batch_id: int | None) -> tuple[int, DataFrame] | None:
        """The newest folded copy, not after ``batch_id`` if one is given, with the last batch it holds."""
        found = []
        for slot in range(2 if batch_id is None or batch_id + 1 >= self.fold_every else 0):
            copy = self._stored(spark, f"folded-{slot}")
            first = None if copy is None else copy.select("up_to").first()
            if first is not None and (batch_id is None or first["up_to"] <= batch_id):
                found.append((first["up_to"], copy.drop("up_to")))
        return max(found, key=lambda f: f[0], default=None)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Write the rows that batch ``batch_id`` adds or replaces (one per key)."""
        changes.write.mode("overwrite").parquet(f"{self.root}/changes-{batch_id // self.fold_every}/version={batch_id}")
        if (batch_id + 1) % self.fold_every == 0:
            latest = self._latest(changes.sparkSession, batch_id, batch_id - 1)
            latest.withColumn("up_to", F.lit(batch_id)).write.mode("overwrite").parquet(
                f"{self.root}/folded-{batch_id // self.fold_every % 2}")

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        self.upsert(batch_df, batch_id)


class BatchAppend:
    """Append each micro-batch's rows under ``<root>/batch=<id>`` (replaced on replay)."""

    def __init__(self, root: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
        self.root = root.rstrip("/")
        self.transform = transform

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        out = self.transform(batch_df, batch_id) if self.transform else batch_df
        out.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.root)


def in_chunks(size: int) -> Callable[[DataFrame, int], DataFrame]:
    """A batch transform that adds ``chunk``: rows with the same number, at most ``size`` of them, go out together.

    Rows are numbered where they lie, so nothing is shuffled, and the last chunk
    of every partition is closed with its batch.
    """
    def number(batch_df: DataFrame, batch_id: int) -> DataFrame:
        numbered = batch_df.withColumn("chunk", F.monotonically_increasing_id())
        place = F.col("chunk").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
        return numbered.withColumn("chunk", F.col("chunk") - place % size)
    return number
