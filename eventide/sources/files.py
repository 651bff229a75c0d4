"""File sources: text lines, whole files, JSON lines and declared CSV tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NAMES_PER_BATCH = 10_000
BYTES_PER_BATCH = 8 << 20
READERS_PER_CORE = 4


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files under ``path`` (a file, folder or glob), one row per line (``value``)."""
    return spark.read.text(path)


def _list_files(root: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def names(batches):
        for _ in batches:
            files, base = fs.FileSystem.from_uri(root)
            found = [files.get_file_info(base)]
            if found[0].type == fs.FileType.Directory:
                found = files.get_file_info(fs.FileSelector(base))
            for at in range(0, len(found), NAMES_PER_BATCH):
                part = [f.path[len(base):] for f in found[at:at + NAMES_PER_BATCH]
                        if f.type == fs.FileType.File and not f.base_name.startswith(("_", "."))]
                yield pa.RecordBatch.from_pydict({"name": pa.array(part, pa.string())})
    return names


def _read_files(root: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def as_batch(rows):
        names, contents = zip(*rows, strict=True)
        return pa.RecordBatch.from_pydict({"path": pa.array([root + n for n in names], pa.string()),
                                           "content": pa.array(contents, pa.binary())})

    def contents(batches):
        files, base = fs.FileSystem.from_uri(root)
        rows, held = [], 0
        for name in (n for batch in batches for n in batch.column("name").to_pylist()):
            with files.open_input_stream(base + name) as stream:
                rows.append((name, stream.read()))
            held += len(rows[-1][1])
            if held >= BYTES_PER_BATCH or len(rows) >= NAMES_PER_BATCH:
                yield as_batch(rows)
                rows, held = [], 0
        if rows:
            yield as_batch(rows)
    return contents


def scan_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file of the folder ``path``: its ``path`` and the whole ``content`` (UTF-8) with line breaks kept.

    ``path`` is absolute or a URI (file, hdfs, viewfs, s3, gs).  Spark's own file readers
    skip zero-length files and plan every file on the driver, a few per task.  Here one task
    lists the names and a fixed number of tasks read the files, some megabytes at a time, so
    empty files are kept and millions of small ones need no more tasks than a few.
    """
    root = path.rstrip("/")
    tasks = READERS_PER_CORE * spark.sparkContext.defaultParallelism
    names = spark.range(1, numPartitions=1).mapInArrow(_list_files(root), "name STRING")
    return (names.repartition(tasks, "name").mapInArrow(_read_files(root), "path STRING, content BINARY")
            .select("path", F.col("content").cast("string").alias("content")))


def scan_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred from the data unless one is given."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_numbered_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """One row per ``<number>.txt`` file under ``path``: the number as ``id_column`` and the
    whole ``content``."""
    files = scan_whole_files(spark, path).where(F.col("path").rlike(r"[0-9]+\.txt$"))
    number = F.regexp_extract(F.col("path"), r"([0-9]+)\.txt$", 1)
    return files.select(number.try_cast("long").alias(id_column), "content")
