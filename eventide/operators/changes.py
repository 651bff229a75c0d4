"""Change-data capture: fold change records into the current state of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.datetime import timestamp_of_seconds
from eventide.operators.scan import positions, previous_rows
from eventide.session import materialize
from eventide.sources.envelopes import change_records, field, is_integer_field

DELETE = "delete"


def current_state(records: DataFrame, key: str, columns: dict[str, str], position: str = "pos",
                  kind: str = "type") -> DataFrame:
    """Latest record per key (greatest ``position``); keys whose latest record is a delete drop out.

    ``records`` holds the key, ``position``, ``kind`` and the value columns.
    The arg-max is a partial aggregate, so a key with many changes is folded
    map-side before the shuffle.
    """
    latest = records.groupBy(key).agg(
        F.max_by(F.struct(F.col(kind).alias("_kind"), *[F.col(c) for c in columns]),
                 F.col(position)).alias("_last"))
    return (latest.where(F.coalesce(F.col("_last._kind") != F.lit(DELETE), F.lit(True)))
            .select(key, *[F.col(f"_last.{c}").cast(t).alias(c) for c, t in columns.items()]))


def user_info_records(envelopes: DataFrame, before: int | None = None) -> DataFrame:
    """Change records of ``user_info``: id, type, pos, name, age and changed_at (NULL for a time beyond the calendar).

    With ``before``, only those whose time in epoch seconds is a smaller integer.
    """
    recs = change_records(envelopes, "user_info")
    obj = F.col("obj")
    if before is not None:
        recs = recs.where(is_integer_field(obj, "$.ts") & (F.col("ts_text").try_cast("decimal(38,0)") < before))
    return (recs.where(is_integer_field(obj, "$.data.id"))
            .select(field(obj, "$.data.id", "long").alias("id"), "type", "pos",
                    field(obj, "$.data.name").alias("name"),
                    F.when(is_integer_field(obj, "$.data.age"), field(obj, "$.data.age", "long")).alias("age"),
                    timestamp_of_seconds(F.col("ts_text").try_cast("long")).alias("changed_at")))


def user_info_state(envelopes: DataFrame, before: int | None = None) -> DataFrame:
    """Current ``user_info`` rows (id, name, age, updated_at) from captured change records, or those of a time ``before``."""
    rows = user_info_records(envelopes, before).withColumnRenamed("changed_at", "updated_at")
    return current_state(rows, "id", {"name": "string", "age": "bigint", "updated_at": "timestamp"})


def snapshot_diff(old: DataFrame, new: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The rows to insert, update and delete to turn one snapshot of a table into another.

    ``key`` is unique and not NULL in both.  Returns the key, change, and old_ and new_ for each
    of ``columns``, NULL on a side without the key.  A row is updated if any of ``columns``
    differs, NULL being equal to NULL only; unchanged rows are left out.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(key, F.lit(True).alias(f"_in_{name}"), *(F.col(c).alias(f"{name}_{c}") for c in columns))
    change = F.when(F.col("_in_old").isNull(), "insert").when(F.col("_in_new").isNull(), DELETE)
    for c in columns:
        change = change.when(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), "update")
    return (side(old, "old").join(side(new, "new"), key, "full").withColumn("change", change).where("change is not null")
            .select(key, "change", *(f"{name}_{c}" for name in ("old", "new") for c in columns)))


POSITION_BUCKET = 1 << 16   # log positions that are numbered in one task


def version_history(records: DataFrame, key: str, position: str = "pos", kind: str = "type", time: str = "changed_at") -> DataFrame:
    """Every version of every row of a captured table, with the time it was valid.

    ``records`` follow each other by ``position``; records that share key and position
    are one.  A version ends with the key's next record, a delete included, and a delete
    itself gives no version.  Adds valid_from, valid_to and is_current to the record's
    other columns.  A key with very many changes is numbered and looked up by many tasks.
    """
    values = [c for c in records.columns if c not in (key, position)]
    single = (records.groupBy(key, position).agg(F.max(F.struct(*values)).alias("_record"))
              .select(key, position, *(F.col(f"_record.{c}").alias(c) for c in values)))
    numbered = materialize(positions(single, [key], [position], F.floor(F.col(position) / POSITION_BUCKET).cast("long"), name="_at"))
    followed = previous_rows(numbered, [key], "_at", [position, time], back=-1, prefix="_next_")
    return (followed.where(F.coalesce(F.col(kind) != DELETE, F.lit(True)))
            .select(key, position, *(c for c in values if c not in (kind, time)), F.col(time).alias("valid_from"),
                    F.col(f"_next_{time}").alias("valid_to"), F.col(f"_next_{position}").isNull().alias("is_current")))


def truncated_mean_age(state: DataFrame) -> DataFrame:
    """One row: the mean of known ages truncated toward zero (NULL if none)."""
    return (state.agg(F.sum("age").alias("_s"), F.count("age").alias("_n"))
            .select(F.expr("CASE WHEN _n = 0 THEN NULL ELSE _s div _n END").alias("avg_age")))
