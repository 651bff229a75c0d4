"""Stored tables as file streams.

:func:`table_stream` streams a table's own files, a bounded number per micro-batch, for
jobs whose result does not depend on the order in which rows arrive.  Where it does,
:class:`BatchReplay` stages a table batch by batch into a folder that the stream
watches, so that each staged batch becomes (at least) one micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide.sources.tables import SCHEMAS

FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """One table of a data folder as a stream of its own files; nothing is copied."""
    # As a pattern, the path may name a folder of files or a single file.
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", str(files_per_batch))
            .parquet(f"{data_dir.rstrip('/')}/{{{name}}}.parquet"))


class BatchReplay:
    """Stage rows of ``df`` into ``folder``, one call per batch value of ``batch_col``."""

    def __init__(self, df: DataFrame, batch_col: str, folder: str):
        self.df = df
        self.batch_col = batch_col
        self.folder = folder
        self.schema = df.drop(batch_col).schema

    def stage(self, batch_value) -> None:
        """Append the rows of one batch to the watched folder."""
        rows = self.df.where(self.df[self.batch_col] == batch_value).drop(self.batch_col)
        rows.write.mode("append").parquet(self.folder)

    def stage_range(self, first, last) -> None:
        """Append the rows of batches ``first..last`` (inclusive) in one write."""
        col = self.df[self.batch_col]
        self.df.where((col >= first) & (col <= last)).drop(self.batch_col) \
            .write.mode("append").parquet(self.folder)

    def stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        reader = spark.readStream.schema(self.schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(self.folder)


def run_until_done(start: Callable[[], StreamingQuery], timeout_s: float | None = None) -> StreamingQuery:
    """Start an ``availableNow`` query and wait until it has drained its input.

    There is no limit unless the caller sets one; a query still running then is
    stopped and a ``TimeoutError`` raised, since its output is incomplete.
    """
    query = start()
    try:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            raise TimeoutError(f"the stream had not drained its input after {timeout_s} s")
    finally:
        if query.isActive:
            query.stop()
    return query


def run_in_stages(replay: BatchReplay, stages: Iterable[tuple], start: Callable[[], StreamingQuery],
                  timeout_s: float | None = None) -> int | None:
    """Stage each (first, last) batch range, then run the query from its checkpoint until it drains.

    Every run after the first is a restart that resumes from the checkpoint.
    Returns the id of the last micro-batch run (None if none ran).
    """
    last_batch = None
    for first, last in stages:
        replay.stage_range(first, last)
        query = run_until_done(start, timeout_s)
        if query.lastProgress is not None:
            last_batch = query.lastProgress["batchId"]
    return last_batch


def run_with_restart(start: Callable[[], StreamingQuery]) -> None:
    """Stop an ``availableNow`` query after its first micro-batch, then run it from its checkpoint until it has drained its input."""
    query = start()
    try:
        while query.isActive and query.lastProgress is None:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    run_until_done(start)
