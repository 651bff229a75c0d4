"""A training corpus from raw documents: filter, deduplicate, mix and encode.

``run(spark, data_dir)`` takes the documents through every stage.  Each stage's
result is written to the shared folder and read back as the next one's documents,
so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import mixing, quality, queries, simhash, substrings
from eventide.llm.storage import store
from eventide.llm.words import word_count


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judge(docs, queries.trusted_ids(spark, data_dir)).where("kept").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one(docs, shingle_words=3, max_bits=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with passages that an earlier one holds cut out."""
    return substrings.drop_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    return mixing.mixed_documents(docs, word_count(F.col("text")), queries.SOURCE_WEIGHTS, queries.MOST_COPIES)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document in the mix, as an array in the column ``ids``."""
    return queries.piece_ids(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("piece ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of the last stage over ``<data_dir>/documents.parquet``."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
