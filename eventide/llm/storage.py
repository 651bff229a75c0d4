"""Intermediate tables and binary files in the session's shared folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from eventide.session import work_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    The table is compact (Parquet), its lineage is cut, and any executor can
    re-read it after another one is lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession, name: str) -> str:
    """Create and return a fresh shared folder for binary files written by tasks."""
    path = work_dir(spark, name)
    system, inner = fs.FileSystem.from_uri(path)
    system.create_dir(inner, recursive=True)
    return path


def open_for_write(path: str):
    """Binary output stream for a path or URI that all executors can reach."""
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_output_stream(inner, compression=None)


def open_for_read(path: str):
    """Random-access binary input for a path or URI written by :func:`open_for_write`."""
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)
