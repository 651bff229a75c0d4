"""Declared schemas of the analytics tables and a loader that applies them.

Every input gets a declared ``StructType`` (as DDL) so a job never depends on
schema inference; Parquet column pruning and filter pushdown still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "visit_actions": (
        "date STRING, user_id BIGINT, session_id STRING, page_id BIGINT, action_time STRING, "
        "search_keyword STRING, click_category_id BIGINT, click_product_id BIGINT, "
        "order_category_ids STRING, order_product_ids STRING, pay_category_ids STRING, "
        "pay_product_ids STRING, city_id BIGINT"
    ),
    "products": "product_id BIGINT, product_name STRING, extend_info STRING",
    "cities": "city_id BIGINT, city_name STRING, area STRING",
    "ad_messages": (
        "topic STRING, topic_partition INT, topic_offset BIGINT, append_ts TIMESTAMP, "
        "msg_key STRING, value STRING"
    ),
    "page_clicks": "click_seq BIGINT, user STRING, url STRING, ts BIGINT",
    "login_events": "user_id STRING, ip_addr STRING, event_type STRING, ts BIGINT",
    "order_events": "user_id STRING, order_id STRING, event_type STRING, ts BIGINT",
    "app_payments": "order_id STRING, event_type STRING, ts BIGINT",
    "provider_payments": "order_id STRING, channel STRING, status STRING, ts BIGINT",
    "log_envelopes": "headers MAP<STRING, STRING>, body BINARY",
    "metric_samples": "metric STRING, labels MAP<STRING, STRING>, ts TIMESTAMP, value DOUBLE",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder (``<data_dir>/<name>.parquet``) with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores before CPU-heavy per-row work.

    A large input already arrives in many splits and is returned unchanged;
    an input read as fewer splits than the default parallelism (one small file,
    one row group) is redistributed round-robin so that parsing or splitting
    does not run in a single task.  The check inspects the plan only.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # sessions without RDD access (remote clients) keep the scan as planned
        return df
    return df if current >= target else df.repartition(target)
