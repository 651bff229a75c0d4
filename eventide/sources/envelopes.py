"""Collected log envelopes: ``headers MAP<STRING,STRING>`` plus a UTF-8 ``body``.

Two kinds of bodies travel in envelopes: app logs (topic ``topic_log``; JSON
objects with ``common.uid``, ``page``, ``action`` and ``ts`` in epoch ms) and
database change records (topic ``topic_db``; ``database``, ``table``, ``type``,
``ts`` in epoch seconds, ``pos``, ``data`` and ``old``).

A body is accepted only if it is valid UTF-8 holding exactly one JSON object,
optionally surrounded by white space.  Spark's JSON readers tolerate trailing
text, so the body is parsed wrapped as ``[<body>, <end marker>]``: the parse
must yield a two-element array whose first element is an object and whose
second element is the marker, which fails for truncated bodies, trailing text,
several objects, arrays, scalars and single quotes alike.  Fields are then
read from the parsed variant, which keeps JSON types (so "a string uid" and
"an integer ts" can be checked exactly).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.datetime import utc_day_of_millis

APP_LOG_TOPIC = "topic_log"
CHANGE_LOG_TOPIC = "topic_db"
_END_MARKER = "__end_of_body__"
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def body_text(body: str = "body") -> Column:
    """The body as a string (invalid UTF-8 sequences make it fail ``valid_json_object``)."""
    return F.col(body).cast("string")


def parsed_body(text: Column) -> Column:
    """The wrapped parse of a body text: a variant array ``[object, marker]`` or NULL."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]')))


def _is_one_object(text: Column, wrapped: Column) -> Column:
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    return F.coalesce(
        F.is_valid_utf8(text)
        & wrapped.isNotNull()
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARKER))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
        & F.schema_of_variant(first).startswith("OBJECT"),
        F.lit(False))


def valid_json_object(body: str = "body") -> Column:
    """True when the binary ``body`` is UTF-8 text holding exactly one JSON object."""
    text = body_text(body)
    return _is_one_object(text, parsed_body(text))


def field(obj: Column, path: str, as_type: str = "string") -> Column:
    """A field of the parsed object (``$.a.b`` path), cast to ``as_type``; NULL if absent or JSON null."""
    return F.try_variant_get(obj, path, as_type)


def field_type(obj: Column, path: str) -> Column:
    """The JSON type of a field (``STRING``, ``BIGINT``, ``OBJECT<...>``...), NULL if absent."""
    return F.schema_of_variant(F.try_variant_get(obj, path, "variant"))


def is_integer_field(obj: Column, path: str) -> Column:
    return F.coalesce(field_type(obj, path).isin(*_INTEGER_TYPES), F.lit(False))


def is_string_field(obj: Column, path: str) -> Column:
    return F.coalesce(field_type(obj, path) == F.lit("STRING"), F.lit(False))


def with_body_object(envelopes: DataFrame, topic: str | None = None) -> DataFrame:
    """Keep envelopes of ``topic`` whose body is one JSON object; add ``obj`` (the parsed object).

    The body is parsed once per row: the parse is produced by a one-element
    ``explode`` (a generator), which the optimizer never folds into the filter
    or the projections that read it, so the checks and the field reads all use
    the same parsed value.
    """
    # an object with a repeated key is still one JSON object
    envelopes.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = envelopes
    if topic is not None:
        df = df.where(F.col("headers").getItem("topic") == F.lit(topic))
    parsed = df.select("*", F.explode(F.array(parsed_body(body_text("body")))).alias("_wrapped"))
    return (parsed.where(_is_one_object(body_text("body"), F.col("_wrapped")))
            .withColumn("obj", F.try_variant_get(F.col("_wrapped"), "$[0]", "variant"))
            .drop("_wrapped"))


def distinct_envelopes(envelopes: DataFrame) -> DataFrame:
    """Drop exact repeats (same headers and body).

    Maps cannot be grouped on directly, so the headers are keyed by their
    sorted entries.
    """
    keyed = envelopes.withColumn("_hk", F.array_sort(F.map_entries("headers")))
    return keyed.dropDuplicates(["_hk", "body"]).drop("_hk")


def _replace_headers(headers: Column, entries: list[tuple[str, Column]]) -> Column:
    """``headers`` with the given keys replaced; a key whose value is NULL is left out."""
    names = [k for k, _ in entries]
    kept = F.map_filter(headers, lambda k, v: ~k.isin(*names))
    added = F.map_from_entries(F.filter(
        F.array(*[F.struct(F.lit(k).alias("key"), v.alias("value")) for k, v in entries]),
        lambda e: e["value"].isNotNull()))
    return F.map_concat(kept, added)


def stamp_event_time(app_logs: DataFrame) -> DataFrame:
    """Copy the body's top-level ``ts`` (epoch ms) into the ``timestamp`` header; add its UTC day ``dt``.

    Input must carry ``obj`` (see :func:`with_body_object`).
    """
    ts_text = field(F.col("obj"), "$.ts", "string")
    ts_ms = F.when(ts_text.rlike(r"^-?[0-9]+$"), ts_text.try_cast("long"))
    return app_logs.select(
        _replace_headers(F.col("headers"), [("timestamp", ts_text)]).alias("headers"),
        "body",
        utc_day_of_millis(ts_ms).alias("dt"))


def _seconds_text_to_millis_text(text: Column) -> Column:
    as_decimal = text.try_cast("decimal(38,9)") * F.lit(1000)
    plain = F.regexp_replace(F.regexp_replace(as_decimal.cast("string"), r"(\.[0-9]*?)0+$", "$1"),
                             r"\.$", "")
    return F.when(text.rlike(r"^-?[0-9]+$"), (text.try_cast("decimal(30,0)") * F.lit(1000)).cast("string")) \
        .otherwise(plain)


def stamp_table_and_time(change_logs: DataFrame) -> DataFrame:
    """Copy ``table`` into the ``tableName`` header and ``ts`` (seconds) as milliseconds into
    ``timestamp``; add ``table_name`` and the UTC day ``dt``.  Input must carry ``obj``."""
    table = field(F.col("obj"), "$.table", "string")
    stamp = _seconds_text_to_millis_text(field(F.col("obj"), "$.ts", "string"))
    headers = _replace_headers(F.col("headers"), [("tableName", table), ("timestamp", stamp)])
    return (change_logs.select(headers.alias("headers"), "body")
            .select("headers", "body", F.col("headers").getItem("tableName").alias("table_name"),
                    utc_day_of_millis(
                        F.col("headers").getItem("timestamp").try_cast("long")).alias("dt")))


def app_actions(envelopes: DataFrame) -> DataFrame:
    """App actions from distinct app-log envelopes: uid, action, page_id, ts (epoch ms).

    Kept only when ``common.uid`` and ``action`` are JSON strings and ``ts`` a
    JSON integer.  Exact repeats of an envelope count once; they are found
    after parsing by the sorted headers and a SHA-256 digest of the body, so
    the de-duplicating shuffle carries a fixed-size digest instead of bodies.
    """
    logs = with_body_object(envelopes, APP_LOG_TOPIC)
    obj = F.col("obj")
    actions = (logs.where(is_string_field(obj, "$.common.uid") & is_string_field(obj, "$.action")
                          & is_integer_field(obj, "$.ts"))
               .select(field(obj, "$.common.uid").alias("uid"),
                       field(obj, "$.action").alias("action"),
                       field(obj, "$.page.page_id").alias("page_id"),
                       field(obj, "$.ts", "long").alias("ts"),
                       F.array_sort(F.map_entries("headers")).alias("_hk"),
                       F.sha2(F.col("body"), 256).alias("_bh")))
    return actions.dropDuplicates(["_hk", "_bh"]).drop("_hk", "_bh")


def change_records(envelopes: DataFrame, table: str) -> DataFrame:
    """Valid change records of one table with an integer ``pos``: type, ts (seconds), pos, obj."""
    logs = with_body_object(envelopes, None)
    obj = F.col("obj")
    return (logs.where((field(obj, "$.table") == F.lit(table)) & is_integer_field(obj, "$.pos"))
            .select(field(obj, "$.type").alias("type"),
                    field(obj, "$.ts", "string").alias("ts_text"),
                    field(obj, "$.pos", "long").alias("pos"),
                    "obj"))
