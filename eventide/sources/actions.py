"""Parsing of the shop's visit action log.

Raw rows write "absent" as ``-1`` for ids and as the text ``null`` for strings,
and keep id lists as comma-separated text.  These helpers turn that encoding
into SQL NULLs and arrays once, at the edge, so downstream jobs see typed data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.sources.checked import both_outcomes, checked_rows

ACTION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_INTEGER = r"^[+-]?[0-9]+$"

LIST_COLUMNS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")


def null_text(c: Column) -> Column:
    """NULL where the text column is NULL or the literal text ``null``."""
    return F.when(c.isNull() | (c == F.lit("null")), F.lit(None).cast("string")).otherwise(c)


def list_present(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit("null"))


def parse_id_list(c: Column) -> Column:
    """Comma-separated ids to ``array<bigint>``: elements trimmed; empty or non-integer ones dropped."""
    parts = F.transform(F.split(c, ",", -1), lambda x: F.trim(x))
    ints = F.filter(parts, lambda x: x.rlike(_INTEGER))
    return F.filter(F.transform(ints, lambda x: x.try_cast("bigint")), lambda x: x.isNotNull())


def id_list_is_clean(c: Column) -> Column:
    """True when every trimmed element of the list is empty or an integer of 64 bits (NULL/'null' lists are clean)."""
    parts = F.transform(F.split(c, ",", -1), lambda x: F.trim(x))
    bad = F.exists(parts, lambda x: (x != F.lit("")) & ~(x.rlike(_INTEGER) & x.try_cast("bigint").isNotNull()))
    return ~list_present(c) | ~bad


def checked_actions(actions: DataFrame) -> DataFrame:
    """Visit actions as clean typed rows (``accepted``) or unchanged ones (``rejected``).

    A row is rejected when ``action_time`` is not ``yyyy-MM-dd HH:mm:ss`` or an
    id-list element is neither empty nor an integer of 64 bits.
    """
    ts = F.try_to_timestamp(F.concat("action_time", F.lit("+00:00")), F.lit(ACTION_TIME_FORMAT + "XXX"))
    ok = ts.isNotNull()
    for c in LIST_COLUMNS:
        ok = ok & id_list_is_clean(F.col(c))

    def sentinel_id(name: str) -> Column:
        return F.when(F.col(name) == -1, F.lit(None).cast("long")).otherwise(F.col(name))

    def typed_list(name: str) -> Column:
        return F.when(list_present(F.col(name)), parse_id_list(F.col(name)))

    typed = [
        "date", "user_id", "session_id", "page_id",
        ts.alias("action_ts"),
        null_text(F.col("search_keyword")).alias("search_keyword"),
        sentinel_id("click_category_id").alias("click_category_id"),
        sentinel_id("click_product_id").alias("click_product_id"),
        *[typed_list(c).alias(c) for c in LIST_COLUMNS],
        "city_id",
    ]
    return checked_rows(actions, ok, typed, actions.columns)


def typed_actions(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Visit actions split into (clean typed rows, rejected raw rows), which together hold every row once."""
    return both_outcomes(checked_actions(actions))


def is_click() -> Column:
    """A click row: ``click_category_id`` is neither NULL nor -1."""
    c = F.col("click_category_id")
    return c.isNotNull() & (c != -1)
