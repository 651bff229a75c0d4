"""Batch sinks: routed folders, text lines, topic records, bulk-index documents and
declared CSV tables.

Every writer takes its target path (or table name) as an argument and writes
with Spark's distributed writers; nothing is collected to the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Writers fail when their target exists unless the caller passes another save mode.
DEFAULT_MODE = "errorifexists"


def clustered_by(df: DataFrame, *columns: str) -> DataFrame:
    """Rows clustered by output folder columns before a partitioned write.

    The rebalance hint shuffles by ``columns`` so each folder gets few files,
    and lets adaptive execution split a value too large for one task (a day or
    route holding a third of all rows) and merge small ones.  A plain
    ``repartition(column)`` would write each value from a single task.
    """
    return df.hint("rebalance", *columns)


def write_routed(df: DataFrame, route: str, path: str, fmt: str = "parquet", mode: str = DEFAULT_MODE) -> None:
    """Write each route (a column value) to its own sub-folder ``<route>=<value>`` of ``path``."""
    clustered_by(df, route).write.mode(mode).partitionBy(route).format(fmt).save(path)


def delimited_line(columns: Sequence[str], sep: str = ",") -> Column:
    """One text line of the columns' values; NULL written as an empty field."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def write_lines(df: DataFrame, columns: Sequence[str], path: str, sep: str = ",",
                max_records_per_file: int | None = None, mode: str = DEFAULT_MODE) -> None:
    """Write the rows as delimited text lines."""
    writer = df.select(delimited_line(columns, sep).alias("value")).write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.text(path)


def topic_records(df: DataFrame, key: str, fields: dict[str, Column]) -> DataFrame:
    """Message records: ``key`` text and ``value`` = a JSON object of ``fields`` (NULL as JSON null)."""
    value = F.to_json(F.struct(*[c.alias(n) for n, c in fields.items()]), {"ignoreNullFields": "false"})
    return df.select(F.col(key).cast("string").alias("key"), value.alias("value"))


def write_topic(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish (key, value) records to a message topic (needs the Kafka connector)."""
    (records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def single_field_documents(df: DataFrame, doc_id: str, name: str, value: str) -> DataFrame:
    """Documents ``{<name>: <value>}`` (the field named by one column, valued by another)."""
    return df.select(F.col(doc_id).alias("doc_id"),
                     F.to_json(F.create_map(F.col(name), F.col(value))).alias("source"))


def bulk_index_lines(docs: DataFrame, index: str) -> DataFrame:
    """Newline-delimited bulk-index text: an action line, then the document line, per document."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                         F.col("doc_id").cast("string").alias("_id")).alias("index")))
    return docs.select(F.explode(F.array(action, F.col("source"))).alias("value"))


def write_bulk_index(docs: DataFrame, index: str, path: str, mode: str = DEFAULT_MODE) -> None:
    bulk_index_lines(docs, index).write.mode(mode).text(path)


# Token for NULL in CSV tables, so that an empty string and NULL stay distinct.
CSV_NULL = "\\N"


def create_csv_table(spark: SparkSession, name: str, columns: str, location: str) -> None:
    """Declare a CSV table over ``location``; strings keep leading and trailing blanks."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING csv "
              "OPTIONS (ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false', "
              f"nullValue '{_sql_literal(CSV_NULL)}') LOCATION '{location}'")


def _sql_literal(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


# How line breaks are written in CSV tables, so that a row stays one line; the backslash comes first
# on writing and last on reading.
CSV_ESCAPES = (("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r"))


def insert_by_position(df: DataFrame, table: str) -> None:
    """Insert rows into a CSV table matching columns by position, not by name.

    Line breaks and backslashes in strings are written as the escapes that
    :func:`read_csv_table` restores.
    """
    def written(name: str, kind: str) -> Column:
        value = F.col(name)
        for plain, escape in CSV_ESCAPES if kind == "string" else ():
            value = F.replace(value, F.lit(plain), F.lit(escape))
        return value.alias(name)

    df.select(*[written(n, t) for n, t in df.dtypes]).write.insertInto(table)


def read_csv_table(spark: SparkSession, location: str, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Read a CSV table through its declared schema.

    Strings are read as they were before writing; numeric fields are read as text and cast after
    trimming, so a number written with surrounding blanks still parses.
    """
    as_text = ", ".join(f"`{n}` STRING" for n, _ in schema)
    raw = (spark.read.schema(as_text).option("ignoreLeadingWhiteSpace", "false")
           .option("ignoreTrailingWhiteSpace", "false").option("nullValue", CSV_NULL).csv(location))
    cols = []
    for n, t in schema:
        c = F.col(n)
        if t.lower() == "string":
            for plain, escape in reversed(CSV_ESCAPES):
                c = F.replace(c, F.lit(escape), F.lit(plain))
        else:
            c = F.trim(c).try_cast(t)
        cols.append(c.alias(n))
    return raw.select(*cols)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a relational table (one connection per partition, batched inserts)."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def replace_file(path: str, text: str) -> None:
    """Replace one small text file in one step: readers see the old text or the new one, never a part."""
    system, inner = fs.FileSystem.from_uri(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    fresh = f"{inner}.{uuid.uuid4().hex}"
    with system.open_output_stream(fresh) as out:
        out.write(text.encode())
    system.move(fresh, inner)


def write_with_rejects(checked: DataFrame, root: str) -> DataFrame:
    """Store what an ingest accepted and what it rejected, side by side; returns the accepted rows read back.

    ``checked`` (see ``sources.checked``) is read and tested once for both.  They lie in the
    folders ``outcome=accepted`` and ``outcome=rejected`` of ``root``.
    """
    outcome = F.when(F.col("accepted").isNotNull(), "accepted").otherwise("rejected")
    checked.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(root)
    stored = checked.sparkSession.read.schema(checked.schema.add("outcome", "string")).parquet(root)
    return stored.where("outcome = 'accepted'").select("accepted.*")
