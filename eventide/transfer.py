"""Bulk transfer between relational sources and files: table imports in parallel
splits, incremental imports, merges, partition overwrites, delimited exports
and keyed upserts.

Sources are described by :class:`JdbcTable` (a database table read through
JDBC in parallel ranges of a numeric column) or :class:`FileTable` (a Parquet
or other file table, which Spark already splits by file blocks).  Both give a
DataFrame on which column selection and row filters are pushed to the source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sinks import clustered_by


@dataclass(frozen=True)
class JdbcTable:
    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, split_by: str | None = None, num_splits: int = 4,
             where: str | None = None) -> DataFrame:
        """Read the table; with ``split_by`` the read runs as ``num_splits`` parallel range queries.

        The range bounds come from a boundary query (``min``/``max`` of the split
        column under the same condition); rows with NULL in the split column land
        in the first split, so the split count never changes the rows.
        """
        source = self.table if not where else f"(SELECT * FROM {self.table} WHERE {where}) t"
        if split_by is None:
            return spark.read.jdbc(self.url, source, properties=self.properties)
        bounds = spark.read.jdbc(
            self.url, f"(SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {source}) b",
            properties=self.properties).first()
        if bounds is None or bounds["lo"] is None:
            return spark.read.jdbc(self.url, source, properties=self.properties)
        return spark.read.jdbc(self.url, source, column=split_by, lowerBound=int(bounds["lo"]),
                               upperBound=int(bounds["hi"]) + 1, numPartitions=num_splits,
                               properties=self.properties)


@dataclass(frozen=True)
class FileTable:
    path: str
    fmt: str = "parquet"
    schema: str | None = None

    def read(self, spark: SparkSession, split_by: str | None = None, num_splits: int = 4,
             where: str | None = None) -> DataFrame:
        """Read the files with the condition pushed to the scan; with ``split_by``, in ranges of that column."""
        reader = spark.read.format(self.fmt)
        if self.schema:
            reader = reader.schema(self.schema)
        df = reader.load(self.path)
        df = df.where(where) if where else df
        return df.repartitionByRange(num_splits, split_by) if split_by else df


# Writers fail when their target exists unless the caller passes another save mode.
DEFAULT_MODE = "errorifexists"


def import_table(spark: SparkSession, source: JdbcTable | FileTable, target: str,
                 columns: Sequence[str] | None = None, where: str | None = None,
                 split_by: str | None = None, num_splits: int = 4, mode: str = DEFAULT_MODE) -> DataFrame:
    """Copy the chosen columns and rows of a source table into Parquet files at ``target``.

    Returns the imported rows read back from ``target``.
    """
    df = source.read(spark, split_by=split_by, num_splits=num_splits, where=where)
    if columns:
        df = df.select(*columns)
    df.write.mode(mode).parquet(target)
    return spark.read.parquet(target)


def import_all_tables(spark: SparkSession, sources: dict[str, JdbcTable | FileTable],
                      warehouse: str) -> DataFrame:
    """Copy every table whole into ``<warehouse>/<table name>``; one row per table with the
    number of rows written (counted from the written files)."""
    counts = None
    for name, source in sorted(sources.items()):
        written = import_table(spark, source, f"{warehouse.rstrip('/')}/{name}")
        one = written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def stored_mark(spark: SparkSession, marks: str, first: int) -> int:
    """The mark that the last append stored under ``marks``, or ``first`` before any."""
    try:
        return spark.read.schema("next_value long").parquet(marks).agg(F.max("next_value")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return first


def incremental_append(source: DataFrame, check_column: str, last_value: int, target: str, marks: str) -> DataFrame:
    """Append source rows with ``check_column > last_value`` to ``target`` and store the next mark under ``marks``.

    The next mark is read first and bounds the import, so rows that arrive
    meanwhile wait for the next one.  Returns the appended rows with
    ``next_value``; a rerun from the stored mark appends nothing.

    Rows are filed under the mark they follow (column ``imported_after``).  An import that
    stopped before its mark was stored starts from the same mark, and so replaces its rows.
    """
    newer = source.where(F.col(check_column) > F.lit(last_value))
    next_value = newer.agg(F.coalesce(F.max(check_column), F.lit(last_value)).cast("long")).first()[0]
    new = newer.where(F.col(check_column) <= F.lit(next_value))
    (new.withColumn("imported_after", F.lit(last_value)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("imported_after").parquet(target))
    source.sparkSession.range(1).select(F.lit(next_value).alias("next_value")).write.mode("append").parquet(marks)
    return new.withColumn("next_value", F.lit(next_value))


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The latest row per key by the ``order`` columns (greatest wins; later columns break ties)."""
    others = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in order],
                                              *[F.col(c).alias(f"_v_{c}") for c in others])).alias("_b"))
    return best.select(key, *[F.col(f"_b._v_{c}").alias(c) for c in others])


def incremental_merge(stored: DataFrame, source: DataFrame, key: str, check_column: str, mark: int,
                      order: Sequence[str]) -> DataFrame:
    """Rows modified at or after ``mark`` merged onto the stored table: the latest row per key wins."""
    increment = source.where(F.col(check_column) >= F.lit(mark)).select(*stored.columns)
    return latest_per_key(stored.unionByName(increment), key, order)


def merge_datasets(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Every new row, plus every old row whose key has no new row."""
    return new.unionByName(old.join(new.select(key), key, "left_anti"))


def import_partitioned(df: DataFrame, target: str, partition_by: str,
                       casts: dict[str, str] | None = None, only: str | None = None) -> None:
    """Load rows into a table partitioned by ``partition_by``, overriding column types.

    With ``only`` set, just that partition value is loaded, and only that
    partition is replaced (dynamic partition overwrite); other partitions stay.
    Without it the target must not exist yet.
    """
    out = df
    for c, t in (casts or {}).items():
        out = out.withColumn(c, F.col(c).cast(t))
    if only is not None:
        out = out.where(F.col(partition_by) == F.lit(only))
    cols = [c for c in out.columns if c != partition_by] + [partition_by]
    writer = clustered_by(out.select(*cols), partition_by).write
    if only is not None:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_by).parquet(target)


# Characters removed from string fields before a delimited export: tab, line feed,
# carriage return and U+0001 (a common field delimiter of warehouse text tables).
DELIMITER_CHARS = "\t\n\r\u0001"


def export_delimited(df: DataFrame, path: str, sep: str = "\t", null_token: str = "\\N",
                     drop_chars: str = DELIMITER_CHARS, compression: str = "gzip", mode: str = DEFAULT_MODE) -> None:
    """Write delimited text: strings cleaned of ``drop_chars``, NULL as ``null_token``, compressed."""
    pattern = "[" + "".join(_escape_class(c) for c in drop_chars) + "]"
    cleaned = df.select(*[F.regexp_replace(F.col(c), pattern, "").alias(c) if t == "string" else F.col(c)
                          for c, t in df.dtypes])
    (cleaned.write.mode(mode).option("sep", sep).option("nullValue", null_token)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("compression", compression).csv(path))


def _escape_class(c: str) -> str:
    return {"\t": "\\t", "\n": "\\n", "\r": "\\r"}.get(c, "\\x{%x}" % ord(c))


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "\t",
                   null_token: str = "\\N") -> DataFrame:
    """Read delimited text written by :func:`export_delimited` with a declared schema."""
    return (spark.read.schema(schema).option("sep", sep).option("nullValue", null_token)
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(path))


UPDATE_ONLY = "updateonly"
ALLOW_INSERT = "allowinsert"


def upsert_through_staging(target: DataFrame, export: DataFrame, keys: Sequence[str],
                           staging_path: str, result_path: str, mode: str) -> DataFrame:
    """Export rows to a keyed target through a staging table, applied in one step.

    The export is written to ``staging_path`` first; the new target version is
    then computed from the old target and the staging table and written to
    ``result_path`` in a single job.  Neither path may exist yet: the old
    target stays untouched, so readers switch versions at once.  ``updateonly`` replaces the non-key values
    of keys already in the target and ignores new keys; ``allowinsert`` also
    inserts new keys.  A NULL in a key equals a NULL, and a NULL value replaces the old one.
    """
    if mode not in (UPDATE_ONLY, ALLOW_INSERT):
        raise ValueError(f"mode must be {UPDATE_ONLY!r} or {ALLOW_INSERT!r}")
    export.write.parquet(staging_path)
    staged = export.sparkSession.read.parquet(staging_path)
    keys = list(keys)
    values = [c for c in target.columns if c not in keys]
    new = staged.select(F.lit(True).alias("_staged"), *[F.col(c).alias(f"_new_{c}") for c in (*keys, *values)])
    same_key = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys]
    merged = target.join(new, same_key, "left" if mode == UPDATE_ONLY else "full_outer").select(
        *[F.when(F.col("_staged"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in (*keys, *values)])
    merged.write.parquet(result_path)
    return export.sparkSession.read.parquet(result_path)
