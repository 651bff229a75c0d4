"""Jobs over the ad-click topic (``ad_messages``)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ads
from eventide.session import work_dir
from eventide.sinks import write_with_rejects
from eventide.sources.ads import checked_clicks, decode_clicks
from eventide.sources.tables import read_table

# Where the export target of ``export_upsert`` stops before the export.
EXPORT_TARGET_BEFORE = datetime(2026, 3, 5, tzinfo=timezone.utc)


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks, _ = decode_clicks(read_table(spark, data_dir, "ad_messages"))
    return clicks


_VALID = """
v AS (SELECT *, string_split(value, ' ') AS f FROM ad_messages
      WHERE value IS NOT NULL AND len(string_split(value, ' ')) = 5
        AND regexp_full_match(string_split(value, ' ')[1], '[+-]?[0-9]+')
        AND TRY_CAST(string_split(value, ' ')[1] AS BIGINT) IS NOT NULL),
c AS (SELECT *, CAST(f[1] AS BIGINT) AS ts, f[2] AS area, f[3] AS city, f[4] AS userid, f[5] AS adid
      FROM v)"""


def topic_source_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ad-click messages decoded into typed clicks with their partition and offset.

    Malformed values are stored beside them with their partition and offset.
    """
    return write_with_rejects(checked_clicks(read_table(spark, data_dir, "ad_messages")), work_dir(spark, "decoded-ad-messages"))


TOPIC_SOURCE_DECODE_SQL = "WITH" + _VALID + """
SELECT topic_partition, topic_offset, epoch_ms(ts) AS event_ts, area, city, userid, adid FROM c
"""


def ad_daily_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad clicks per day, area, city and ad."""
    return ads.daily_area_counts(_clicks(spark, data_dir))


AD_DAILY_AREA_COUNTS_SQL = "WITH" + _VALID + """
SELECT CAST(epoch_ms(ts) AS DATE) AS dt, area, city, adid, count(*) AS click_count FROM c GROUP BY 1, 2, 3, 4
"""


def ad_click_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last minute's clicks in 10 s buckets as a JSON series, for every 10 s window end."""
    return ads.click_trend(_clicks(spark, data_dir))


AD_CLICK_TREND_SQL = "WITH" + _VALID + """,
b AS (SELECT ts - ts % 10000 AS bucket, count(*) AS n FROM c GROUP BY 1),
e AS (SELECT bucket + k * 10000 AS wend, bucket, n FROM b, range(1, 7) AS r(k))
SELECT epoch_ms(wend) AS window_end,
       '[' || string_agg('{"xtime":"' || lpad(CAST((bucket // 60000) % 60 AS VARCHAR), 2, '0') || ':'
                          || lpad(CAST((bucket // 1000) % 60 AS VARCHAR), 2, '0') || '","yval":"'
                          || CAST(n AS VARCHAR) || '"}', ',' ORDER BY bucket) || ']' AS series
FROM e GROUP BY wend
"""


def stream_resume_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per ad (the result a stopped-and-resumed stream must reach)."""
    return ads.clicks_per_ad(_clicks(spark, data_dir))


STREAM_RESUME_COUNTS_SQL = "WITH" + _VALID + """
SELECT adid, count(*) AS click_count FROM c GROUP BY adid
"""


# Clicks with their rule batch and the bans that follow from them.
_BANS = _VALID + """,
k AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, userid, adid,
             CAST(floor((epoch_ms(append_ts) - 1772409600000) / 3000) AS BIGINT) AS batch FROM c),
n AS (SELECT day, userid, adid, batch, count(*) AS n FROM k GROUP BY ALL),
s AS (SELECT *, sum(CASE WHEN n < 30 THEN n ELSE 0 END)
                  OVER (PARTITION BY day, userid, adid ORDER BY batch ROWS UNBOUNDED PRECEDING) AS stored
      FROM n),
bans AS (SELECT userid, min(batch) AS banned_batch FROM s WHERE n >= 30 OR stored > 30 GROUP BY userid)"""

AD_BLACKLIST_STREAM_SQL = "WITH" + _BANS + """
SELECT userid, banned_batch FROM bans
"""

AD_FRAUD_REPORT_SQL = "WITH" + _BANS + """,
d AS (SELECT k.*, coalesce(batch > banned_batch, false) AS dropped FROM k LEFT JOIN bans USING (userid))
SELECT day AS dt, adid, count(*) AS total_clicks, count(*) FILTER (WHERE NOT dropped) AS valid_clicks,
       count(*) FILTER (WHERE dropped) AS dropped_clicks, count(DISTINCT userid) FILTER (WHERE dropped) AS dropped_users
FROM d GROUP BY day, adid
"""
