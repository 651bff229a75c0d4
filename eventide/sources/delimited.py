"""Tab-delimited text files that keep every value as it was.

One line is one row.  NULL is written as ``\\N``; tabs, line breaks and backslashes inside
strings are written as escapes, so NULL, the empty string and the text ``null`` stay
apart and a row never spans lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NULL = "\\N"
# Each character and what stands for it.  The backslash comes first on writing and last on reading.
ESCAPES = (("\\", "\\s"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))


def _written(value: Column) -> Column:
    for plain, escape in ESCAPES:
        value = F.replace(value, F.lit(plain), F.lit(escape))
    return value


def _read(value: Column) -> Column:
    for plain, escape in reversed(ESCAPES):
        value = F.replace(value, F.lit(escape), F.lit(plain))
    return value


def write_text_table(df: DataFrame, path: str) -> None:
    """Write the rows as tab-delimited lines under ``path``, which must not exist yet."""
    fields = [F.coalesce(_written(F.col(f"`{name}`").cast("string")), F.lit(NULL)) for name in df.columns]
    df.select(F.concat_ws("\t", *fields).alias("value")).write.text(path)


def read_text_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a file or folder written by :func:`write_text_table` through its declared schema.

    A value that does not fit its column's type stops the read, so nothing is lost unnoticed.
    """
    parts = F.split("value", "\t", -1)
    fields = StructType.fromDDL(schema)
    value = lambda at: F.when(parts[at] != NULL, _read(parts[at]))
    return spark.read.text(path).select(*(value(at).cast(f.dataType).alias(f.name) for at, f in enumerate(fields)))
