"""Text jobs over the document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import word_counts
from eventide.operators.broadcast import DEFAULT_MAX_BROADCAST_ROWS, broadcast_if_small
from eventide.operators.scan import positions, tasks_for
from eventide.sources.tables import read_table, spread_for_cpu

DOCS_PER_BATCH = 100
# Documents whose words one task counts: 20 batches.
DOCS_PER_TASK = 2_000
ID_BUCKET_WIDTH = 1 << 16
ID_CELL_WIDTH = 1 << 10


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all document texts."""
    return word_counts(spread_for_cpu(read_table(spark, data_dir, "documents").select("text")))


WORD_COUNT_SQL = """
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
w AS (SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM l)
SELECT word, count(*) AS count FROM w GROUP BY word
"""


def document_batches(docs: DataFrame, per_batch: int = DOCS_PER_BATCH) -> DataFrame:
    """Number documents into micro-batches of ``per_batch`` in doc_id order (``batch`` from 0).

    Only the ids go through the ranking scan.  A batch is a span of ids, so the spans,
    cut into cells of equal width, are broadcast if they are few enough (counted), and the
    texts are not shuffled.  Ids too sparse for that get their batch by a join on ``doc_id``.
    """
    ids = docs.select("doc_id")
    numbered = positions(ids, [], [F.col("doc_id")],
                         F.floor(F.col("doc_id") / ID_BUCKET_WIDTH).cast("long"), name="_rank")
    batches = numbered.select("doc_id", ((F.col("_rank") - 1) / per_batch).cast("long").alias("batch"))
    spans = batches.groupBy("batch").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"))
    first, last, own = (F.floor(F.col(c) / ID_CELL_WIDTH).cast("long") for c in ("_first", "_last", "doc_id"))
    if (spans.agg(F.sum(last - first + 1)).first()[0] or 0) > DEFAULT_MAX_BROADCAST_ROWS:
        return docs.join(broadcast_if_small(batches), "doc_id")
    pieces = spans.withColumn("_cell", F.explode(F.sequence(first, last)))
    return (docs.withColumn("_cell", own).join(F.broadcast(pieces), "_cell")
            .where(F.col("doc_id").between(F.col("_first"), F.col("_last"))).drop("_cell", "_first", "_last"))


def per_batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts within each batch of 100 documents taken in doc_id order.

    Whole batches are dealt over tasks in proportion to the number of documents, so a
    task counts the words of about 20 batches, however large the collection is.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tasks = max(tasks_for(docs.count(), DOCS_PER_TASK), spark.sparkContext.defaultParallelism)
    return word_counts(document_batches(docs).repartition(tasks, "batch"), by=("batch",))


PER_BATCH_WORD_COUNT_SQL = """
WITH d AS (SELECT (row_number() OVER (ORDER BY doc_id) - 1) // 100 AS batch, text FROM documents),
l AS (SELECT batch, unnest(string_split(text, chr(10))) AS line FROM d WHERE text IS NOT NULL),
w AS (SELECT batch, unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM l)
SELECT CAST(batch AS BIGINT) AS batch, word, count(*) AS count FROM w GROUP BY batch, word
"""
