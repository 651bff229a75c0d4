"""Rows tested once by an ingest: what was accepted and what was rejected, in one DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def checked_rows(rows: DataFrame, ok: Column, accepted: Sequence[Column | str], rejected: Sequence[Column | str]) -> DataFrame:
    """One row per input row with the structs ``accepted`` and ``rejected``, of which one is NULL.

    A row whose test ``ok`` is NULL is rejected.
    """
    tested = rows.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    return tested.select(F.when(F.col("_ok"), F.struct(*accepted)).alias("accepted"), F.when(~F.col("_ok"), F.struct(*rejected)).alias("rejected"))


def both_outcomes(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The accepted and the rejected rows of :func:`checked_rows`, each with its own columns."""
    return tuple(checked.where(F.col(side).isNotNull()).select(f"{side}.*") for side in ("accepted", "rejected"))
