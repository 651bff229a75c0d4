"""Catalog tables: create and load named tables, list them, read them by name.

A catalog table is a name over files in a shared location, so later jobs and
SQL text refer to the name rather than to paths.  Tables are created as
external tables at an explicit ``location`` (a folder the caller owns), which
keeps the data where the caller chose and lets dropping the name leave the
files alone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from eventide.sources.tables import read_table
from eventide.transfer import read_delimited


def create_table_from(df: DataFrame, table: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` as catalog table ``table`` at ``location``; fails if the table exists."""
    df.write.format(fmt).option("path", location).mode("errorifexists").saveAsTable(table)
    return df.sparkSession.table(table)


def load_delimited_table(spark: SparkSession, path: str, schema: str, table: str, location: str,
                         sep: str = "\t", null_token: str = "\\N") -> DataFrame:
    """Create ``table`` with a declared schema and load a delimited text file (or folder) into it."""
    return create_table_from(read_delimited(spark, path, schema, sep=sep, null_token=null_token),
                             table, location)


def publish_table(df: DataFrame, table: str, location: str) -> DataFrame:
    """Make ``df`` the content of catalog table ``table``, replacing what the table held.

    The rows are written to ``location`` first, a folder that must not exist yet; then
    the name is switched to it.  Readers see the old rows or the new ones, never a mix,
    and a failed write leaves the table as it was.
    """
    spark = df.sparkSession
    df.write.parquet(location)
    columns = lambda schema: [(f.name, f.dataType) for f in schema]
    if spark.catalog.tableExists(table) and columns(spark.table(table).schema) == columns(df.schema):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=location, source="parquet", schema=df.schema)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """The catalog's tables (namespace, tableName, isTemporary), as ``SHOW TABLES`` lists them."""
    return spark.sql("SHOW TABLES" if database is None else f"SHOW TABLES IN `{database}`")


def register_views(spark: SparkSession, data_dir: str, names: Iterable[str]) -> list[str]:
    """Register each named table of a data folder as a temporary view of the same name."""
    names = list(names)
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return names
