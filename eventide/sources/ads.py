"""Ad-click messages from the ``ad_click`` topic.

A message value is ``"<epoch ms> <area> <city> <user id> <ad id>"`` with single
spaces.  It is valid when it splits on single spaces into exactly five fields
and the first is an integer; NULL values are skipped and other values go to a
reject output.  The same parsing serves batch reads of stored topic data and
streaming reads of a live topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.datetime import timestamp_of_millis
from eventide.sources.checked import checked_rows

_INTEGER = r"^[+-]?[0-9]+$"

TOPIC_COLUMNS = ("topic", "topic_partition", "topic_offset", "append_ts", "msg_key", "value")


def _fields(value: Column) -> Column:
    return F.split(value, " ", -1)


def valid_click(value: str = "value") -> Column:
    parts = _fields(F.col(value))
    ts = parts.getItem(0)
    return F.coalesce((F.size(parts) == 5) & ts.rlike(_INTEGER) & ts.try_cast("long").isNotNull(),
                      F.lit(False))


def decode_clicks(messages: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split topic messages into (typed clicks, rejected messages).

    Clicks keep every other input column and add ``ts`` (epoch ms),
    ``event_ts``, ``area``, ``city``, ``userid`` and ``adid``.  Rejected
    messages are the non-NULL values that are not valid; NULL values are
    dropped from both outputs.
    """
    present = messages.where(F.col(value).isNotNull())
    ok = valid_click(value)
    parts = _fields(F.col(value))
    clicks = (present.where(ok)
              .withColumn("_p", parts)
              .withColumn("ts", F.col("_p").getItem(0).cast("long"))
              .withColumn("event_ts", timestamp_of_millis(F.col("ts")))
              .withColumn("area", F.col("_p").getItem(1))
              .withColumn("city", F.col("_p").getItem(2))
              .withColumn("userid", F.col("_p").getItem(3))
              .withColumn("adid", F.col("_p").getItem(4))
              .drop("_p"))
    rejected = present.where(~ok)
    return clicks, rejected


def checked_clicks(messages: DataFrame) -> DataFrame:
    """Messages with a value as typed clicks (``accepted``) or unchanged values (``rejected``), each with its partition and offset."""
    place, parts = ["topic_partition", "topic_offset"], _fields(F.col("value"))
    names = (F.get(parts, F.lit(at)).alias(name) for at, name in enumerate(("area", "city", "userid", "adid"), 1))
    click = [*place, timestamp_of_millis(F.get(parts, F.lit(0)).try_cast("long")).alias("event_ts"), *names]
    return checked_rows(messages.where(F.col("value").isNotNull()), valid_click(), click, [*place, "value"])


CLEAN_TOPIC, DEAD_TOPIC = "ad_click_clean", "ad_click_dead"


def republished(messages: DataFrame) -> DataFrame:
    """Records for two topics: valid clicks as JSON keyed by ad, other values unchanged under their own key.

    One row for each message with a value, with the partition and offset it came from.
    """
    parts = _fields(F.col("value"))
    click = F.struct(F.get(parts, F.lit(0)).try_cast("long").alias("ts"), *(F.get(parts, F.lit(at)).alias(name) for at, name in enumerate(("area", "city", "userid", "adid"), 1)))
    choose = lambda good, bad: F.when(valid_click(), good).otherwise(bad)
    return messages.where(F.col("value").isNotNull()).select(
        choose(F.lit(CLEAN_TOPIC), F.lit(DEAD_TOPIC)).alias("topic"), choose(F.get(parts, F.lit(4)), F.col("msg_key")).alias("key"),
        choose(F.to_json(click), F.col("value")).alias("value"), F.col("topic_partition").alias("source_partition"),
        F.col("topic_offset").alias("source_offset"))


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", streaming: bool = True,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a message topic and expose it with the stored-topic column names.

    ``startingOffsets=earliest`` reads every partition from its first offset.
    Requires the Kafka connector on the cluster's classpath.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(F.col("topic"), F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("topic_offset"), F.col("timestamp").alias("append_ts"),
                      F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"))
