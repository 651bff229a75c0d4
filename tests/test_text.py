import pytest

from eventide.plans import text as plans
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", ["word_count", "per_batch_word_count"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(getattr(plans, name)(spark, data_dir), data_dir, getattr(plans, name.upper() + "_SQL"))


def test_word_split_rules(spark):
    from eventide.functions.text import word_counts
    docs = spark.createDataFrame([("Hello  hello \nworld\n",), (None,), ("a\tb\r",)], "text string")
    got = {r["word"]: r["count"] for r in word_counts(docs).collect()}
    assert got == {"Hello": 1, "": 2, "hello": 1, "world": 1, "a\tb\r": 1}


def test_batches_are_dealt_over_tasks(spark, tmp_path):
    """No task counts the words of many batches, however small the texts are."""
    from pyspark.sql import functions as F
    spark.range(40_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("a a"), F.col("id") % 3).alias("text")).write.parquet(f"{tmp_path}/documents.parquet")
    counts = plans.per_batch_word_count(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).persist()
    assert counts.where("word = 'a'").agg(F.count("*"), F.min("count"), F.max("count")).first()[:] == (400, 200, 200)
    assert counts.groupBy("task").agg(F.countDistinct("batch").alias("n")).agg(F.max("n")).first()[0] <= 60
    counts.unpersist()


@pytest.mark.parametrize("step", [1, 700, 10**15])
def test_batches_follow_ids_however_sparse(spark, step):
    ids = [(i - 300) * step for i in range(1_050)]
    docs = spark.createDataFrame([(i, str(i)) for i in reversed(ids)], "doc_id long, text string")
    found = plans.document_batches(docs).collect()
    assert sorted((r.doc_id, r.text, r.batch) for r in found) == [(i, str(i), n // 100) for n, i in enumerate(ids)]
