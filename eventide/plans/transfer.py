"""Import, export and sink jobs.  Each writes under the session's working folder
(``session.work_dir``) and returns what it wrote, read back from storage."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import sinks, transfer
from eventide.operators import ads
from eventide.plans.clicks import bucket_column, route_column
from eventide.session import materialize, work_dir
from eventide.sources.ads import decode_clicks
from eventide.sources.tables import SCHEMAS, read_table, table_path
from eventide.streaming.jobs import start_topic_sink
from eventide.streaming.replay import run_with_restart, table_stream

# Split point of the incremental and merge jobs: 2026-03-05T00:00:00Z in epoch ms.
INCREMENTAL_MARK = 1772668800000
# The day the partition job reloads.
RELOAD_DAY = "2026-03-04"


def import_table_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid order events' order_id, user_id and ts, imported in parallel splits of ts."""
    source = transfer.FileTable(table_path(data_dir, "order_events"), schema=SCHEMAS["order_events"])
    return transfer.import_table(spark, source, work_dir(spark, "import-table"),
                                 columns=["order_id", "user_id", "ts"], where="event_type = 'pay'",
                                 split_by="ts", num_splits=4)


IMPORT_TABLE_SUBSET_SQL = """
SELECT order_id, user_id, ts FROM order_events WHERE event_type = 'pay'
"""


def import_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and cities copied whole, one folder each, with the rows written per table."""
    sources = {name: transfer.FileTable(table_path(data_dir, name), schema=SCHEMAS[name])
               for name in ("products", "cities")}
    return transfer.import_all_tables(spark, sources, work_dir(spark, "warehouse"))


IMPORT_ALL_TABLES_SQL = """
SELECT 'cities' AS table_name, count(*) AS row_count FROM cities
UNION ALL SELECT 'products', count(*) FROM products
"""


def import_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events newer than the last imported mark, with the next mark."""
    source = read_table(spark, data_dir, "order_events")
    root = work_dir(spark, "incremental")
    mark = transfer.stored_mark(spark, f"{root}/marks", first=INCREMENTAL_MARK)
    return transfer.incremental_append(source, "ts", mark, f"{root}/rows", f"{root}/marks")


IMPORT_INCREMENTAL_APPEND_SQL = """
SELECT user_id, order_id, event_type, ts,
       (SELECT coalesce(max(ts), 1772668800000) FROM order_events WHERE ts > 1772668800000) AS next_value
FROM order_events WHERE ts > 1772668800000
"""

_LATEST = ["ts", "event_type"]


def import_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows modified since the mark merged by order id onto the stored order status table."""
    events = read_table(spark, data_dir, "order_events")
    stored_path = work_dir(spark, "order-status")
    transfer.latest_per_key(events.where(F.col("ts") < INCREMENTAL_MARK), "order_id", _LATEST) \
        .write.parquet(stored_path)
    stored = spark.read.parquet(stored_path)
    merged = transfer.incremental_merge(stored, events, "order_id", "ts", INCREMENTAL_MARK, _LATEST)
    # The merge reads the stored table, so its result is kept aside before it takes the table's place.
    materialize(merged.select(*stored.columns)).write.mode("overwrite").parquet(stored_path)
    return spark.read.parquet(stored_path).select("order_id", "user_id", "event_type", "ts")


IMPORT_INCREMENTAL_MERGE_SQL = """
SELECT order_id, user_id, event_type, ts FROM order_events
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, event_type DESC, user_id DESC) = 1
"""


def merge_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newer order rows replace older rows with the same order id."""
    events = read_table(spark, data_dir, "order_events")
    old = transfer.latest_per_key(events.where(F.col("ts") < INCREMENTAL_MARK), "order_id", _LATEST)
    new = transfer.latest_per_key(events.where(F.col("ts") >= INCREMENTAL_MARK), "order_id", _LATEST)
    return transfer.merge_datasets(old, new, "order_id").select("order_id", "user_id", "event_type", "ts")


MERGE_DATASETS_SQL = IMPORT_INCREMENTAL_MERGE_SQL


def import_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visit log loaded into a day-partitioned table, then one day reloaded."""
    actions = read_table(spark, data_dir, "visit_actions")
    target = work_dir(spark, "visit-actions-by-day")
    transfer.import_partitioned(actions, target, "date", casts={"city_id": "string"})
    transfer.import_partitioned(actions, target, "date", casts={"city_id": "string"}, only=RELOAD_DAY)
    return spark.read.parquet(target).withColumn("date", F.col("date").cast("string"))


IMPORT_PARTITION_OVERWRITE_SQL = """
SELECT user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
       order_category_ids, order_product_ids, pay_category_ids, pay_product_ids,
       CAST(city_id AS VARCHAR) AS city_id, date
FROM visit_actions
"""


def export_delimited_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visit log exported as gzip tab-delimited text and read back."""
    actions = read_table(spark, data_dir, "visit_actions")
    path = work_dir(spark, "visit-actions-tsv")
    transfer.export_delimited(actions, path)
    return transfer.read_delimited(spark, path, SCHEMAS["visit_actions"])


_STRIP = "regexp_replace({c}, '[\\t\\n\\r\\x01]', '', 'g')"


def _cleaned(c: str) -> str:
    return f"CASE WHEN {_STRIP.format(c=c)} = '\\N' THEN NULL ELSE {_STRIP.format(c=c)} END AS {c}"


EXPORT_DELIMITED_ROUNDTRIP_SQL = "SELECT " + ", ".join(
    _cleaned(c) if t == "STRING" else c
    for c, t in (p.strip().split(" ") for p in SCHEMAS["visit_actions"].split(","))) + " FROM visit_actions"


def export_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad click totals upserted ('allowinsert') into a target holding the earlier totals."""
    clicks, _ = decode_clicks(read_table(spark, data_dir, "ad_messages"))
    cutoff = datetime(2026, 3, 5, tzinfo=timezone.utc)
    root = work_dir(spark, "ad-totals")
    target_path = f"{root}/target-v0"
    ads.daily_area_counts(clicks.where(F.col("append_ts") < F.lit(cutoff))) \
        .write.parquet(target_path)
    return transfer.upsert_through_staging(
        spark.read.parquet(target_path), ads.daily_area_counts(clicks), ["dt", "area", "city", "adid"],
        f"{root}/staging", f"{root}/target-v1", transfer.ALLOW_INSERT)


def click_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page clicks inserted by position into a declared CSV table and read back."""
    clicks = read_table(spark, data_dir, "page_clicks").select("user", "url", "ts")
    location = work_dir(spark, "clicks-csv")
    name = f"clicks_csv_{uuid.uuid4().hex[:10]}"
    sinks.create_csv_table(spark, name, "uid STRING, url STRING, ts BIGINT", location)
    sinks.insert_by_position(clicks, name)
    return sinks.read_csv_table(spark, location, [("uid", "string"), ("url", "string"), ("ts", "bigint")])


CLICK_CSV_ROUNDTRIP_SQL = "SELECT user AS uid, url, ts FROM page_clicks"


def topic_sink_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page clicks published by a stream as records keyed by user with a JSON value; the records read back.

    The stream is stopped on the way and resumes from its checkpoint.  It writes to a
    folder of records, which takes the place of a message topic.
    """
    topic, ckpt = work_dir(spark, "click-topic"), work_dir(spark, "click-topic-ckpt")
    records = sinks.topic_records(table_stream(spark, data_dir, "page_clicks"), "user",
                                  {"user": F.col("user"), "url": F.col("url"), "timestamp": F.col("ts")})
    run_with_restart(lambda: start_topic_sink(records, ckpt, {"path": topic}, fmt="parquet", available_now=True))
    return spark.read.schema("key string, value string").parquet(topic)


TOPIC_SINK_JSON_SQL = """
SELECT user AS key, CAST(json_object('user', user, 'url', url, 'timestamp', ts) AS VARCHAR) AS value
FROM page_clicks
"""


def click_document_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click as a one-field JSON document, written as bulk-index lines."""
    clicks = read_table(spark, data_dir, "page_clicks")
    docs = sinks.single_field_documents(clicks, "click_seq", "user", "url")
    path = work_dir(spark, "click-documents")
    sinks.write_bulk_index(docs, "clicks", path)
    return docs


CLICK_DOCUMENT_EXPORT_SQL = """
SELECT click_seq AS doc_id, CAST(json_object(user, url) AS VARCHAR) AS source FROM page_clicks
"""


def routed_click_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks written to one folder per output bucket of the page-path key map; read back."""
    clicks = read_table(spark, data_dir, "page_clicks").select("click_seq", bucket_column().alias("bucket"))
    path = work_dir(spark, "routed-clicks")
    sinks.write_routed(clicks, "bucket", path)
    return spark.read.parquet(path).select("click_seq", F.col("bucket").cast("int"))


def split_click_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks written to one folder per route; read back."""
    clicks = read_table(spark, data_dir, "page_clicks").select("click_seq", route_column().alias("route"))
    path = work_dir(spark, "click-routes")
    sinks.write_routed(clicks, "route", path)
    return spark.read.parquet(path).select("click_seq", "route")
