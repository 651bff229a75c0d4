"""The 32-bit polynomial string hash used to tag user names.

``h = 31 * h + u`` over the UTF-16 code units ``u`` of the string, starting at
0 and wrapped to a signed 32-bit integer after each step (the hash Java strings
use).  It is written as a built-in higher-order expression so it runs inside
whole-stage code generation, and can be registered as a SQL function with the
same body.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _hash_sql(arg: str) -> str:
    units = f"encode({arg}, 'UTF-16BE')"
    n = f"(octet_length({units}) div 2)"
    step = (f"pmod(31 * h + CAST(conv(hex(substring({units}, 2 * i + 1, 2)), 16, 10) AS BIGINT)"
            f" + 2147483648, 4294967296) - 2147483648")
    return (f"CASE WHEN {arg} IS NULL THEN NULL WHEN {n} = 0 THEN 0 ELSE "
            f"CAST(aggregate(sequence(0, {n} - 1), CAST(0 AS BIGINT), (h, i) -> {step}) AS INT) END")


def string_hash(column: str) -> Column:
    """Column expression: the 32-bit string hash of ``column`` (a column name)."""
    return F.expr(_hash_sql(f"`{column}`"))


def register_string_hash(spark: SparkSession, name: str = "name_hash") -> None:
    """Register ``name(s STRING) -> INT`` as a temporary SQL function."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT "
              f"RETURN {_hash_sql('s')}")
