"""Event-time windows over an arrival-ordered stream, evaluated as batch plans.

A streaming engine with an ascending or bounded-disorder watermark drops a row
from a window whose end is at or below the watermark when the row arrives.  In
batch form the watermark seen by each row is the largest event time among all
rows that arrived before it (minus the allowed delay): an exclusive running
maximum over the arrival sequence.  That maximum is computed with the bucketed
prefix scan, so the whole evaluation stays distributed; the windows themselves
use Spark's ``window`` function and ordinary grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.running import SEQ_BUCKET_WIDTH, seq_bucket
from eventide.operators.scan import Running, prefix_aggregate

TIME_BUCKET_MS = 60_000
CHUNK_MS = 600_000   # a key's rows of this span are put in order by one task


def _ms(seconds: float) -> int:
    return int(round(seconds * 1000))


def _duration(ms: int) -> str:
    return f"{ms} milliseconds"


def with_arrival_watermark(df: DataFrame, ts: str = "ts", seq: str = "click_seq",
                           bucket_width: int = SEQ_BUCKET_WIDTH, name: str = "max_before") -> DataFrame:
    """Add ``name`` = the largest ``ts`` among rows with a smaller ``seq`` (NULL for the first)."""
    return prefix_aggregate(df, [seq], seq_bucket(seq, bucket_width),
                            [Running(name, "max", F.col(ts))], inclusive=False)


def event_time(ts: str = "ts") -> Column:
    return F.timestamp_millis(F.col(ts))


def assign_windows(df: DataFrame, size_ms: int, slide_ms: int | None = None, offset_ms: int = 0,
                   ts: str = "ts") -> DataFrame:
    """Explode each row into the windows ``[start, start + size)`` containing it."""
    slide_ms = slide_ms or size_ms
    if offset_ms:
        w = F.window(event_time(ts), _duration(size_ms), _duration(slide_ms), _duration(offset_ms))
    else:
        w = F.window(event_time(ts), _duration(size_ms), _duration(slide_ms))
    return df.withColumn("_w", w).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")).drop("_w")


def counted_in_window(delay_ms: int = 0, watermark: str = "max_before") -> Column:
    """A row counts in its window unless the window end is at or below the watermark it saw."""
    limit = F.timestamp_millis(F.col(watermark) - F.lit(delay_ms))
    return F.col(watermark).isNull() | (F.col("window_end") > limit)


def windowed_rows(clicks: DataFrame, size_ms: int, slide_ms: int | None = None,
                  delay_ms: int = 0, ts: str = "ts", seq: str = "click_seq",
                  keep: Column | None = None) -> DataFrame:
    """Rows exploded into their windows, keeping only the (row, window) pairs the watermark admits.

    Every row advances the watermark; ``keep`` then selects the rows to count
    (a row excluded from the report still moves event time forward).
    """
    marked = with_arrival_watermark(clicks, ts=ts, seq=seq)
    if keep is not None:
        marked = marked.where(keep)
    return assign_windows(marked, size_ms, slide_ms, ts=ts).where(counted_in_window(delay_ms))


def top_n_per_window(counts: DataFrame, key: str, count: str, n: int) -> DataFrame:
    """The ``n`` keys with largest ``count`` per window (ties by key ascending), ranked 1..n."""
    w = Window.partitionBy("window_start").orderBy(F.col(count).desc(), F.col(key).asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def classified_rows(clicks: DataFrame, size_ms: int, delay_ms: int, lateness_ms: int,
                    ts: str = "ts", seq: str = "click_seq") -> DataFrame:
    """Rows with their window and ``arrival``: on_time, late or diverted.

    For each row ``wm`` = largest earlier event time minus ``delay_ms``; it is on time
    if ``window_end > wm``, accepted late if ``window_end + lateness > wm``, otherwise diverted.
    """
    marked = assign_windows(with_arrival_watermark(clicks, ts=ts, seq=seq), size_ms, ts=ts)
    wm = F.col("max_before") - F.lit(delay_ms)
    end_ms = F.unix_millis(F.col("window_end"))
    status = (F.when(F.col("max_before").isNull() | (end_ms > wm), F.lit("on_time"))
              .when(end_ms + F.lit(lateness_ms) > wm, F.lit("late"))
              .otherwise(F.lit("diverted")))
    return marked.withColumn("arrival", status).drop("max_before")


def late_window_counts(clicks: DataFrame, key: str, size_ms: int, delay_ms: int, lateness_ms: int,
                       ts: str = "ts", seq: str = "click_seq") -> tuple[DataFrame, DataFrame]:
    """Window counts that accept late rows for ``lateness_ms`` and divert later ones.

    Returns (counts per key and window with ``view_count`` and ``late_count``,
    diverted rows); see :func:`classified_rows`.
    """
    classified = classified_rows(clicks, size_ms, delay_ms, lateness_ms, ts=ts, seq=seq)
    counts = (classified.where(F.col("arrival") != "diverted")
              .groupBy(key, "window_start", "window_end")
              .agg(F.count(F.lit(1)).alias("view_count"),
                   F.count_if(F.col("arrival") == "late").alias("late_count")))
    return counts, classified.where(F.col("arrival") == "diverted").drop("arrival")


def window_revisions(classified: DataFrame, key: str, seq: str = "click_seq") -> DataFrame:
    """Every count that a late-accepting window emits, from :func:`classified_rows`.

    Revision 0 counts the rows on time; each late row then gives the next revision, in
    the order of ``seq``.  Only late rows are numbered, and those of one key and window
    are bounded by the window's length and lateness.
    """
    window = [key, "window_start", "window_end"]
    on_time = (classified.where(F.col("arrival") == "on_time").groupBy(*window)
               .agg(F.count("*").alias("view_count")))
    number = F.row_number().over(Window.partitionBy(*window).orderBy(seq))
    late = classified.where(F.col("arrival") == "late").select(*window, seq, number.alias("revision"))
    first = on_time.select(*(F.col(c).alias(f"_{c}") for c in window), F.col("view_count").alias("_on_time"))
    revised = (late.join(first, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in window], "left")
               .select(*window, "revision", seq, (F.coalesce("_on_time", F.lit(0)) + F.col("revision")).alias("view_count")))
    return on_time.select(*window, F.lit(0).alias("revision"), F.lit(None).cast("long").alias(seq), "view_count").unionByName(revised)


def chunked_sessions(df: DataFrame, key: str, gap_ms: int, ts: str = "ts", seq: str = "click_seq",
                     chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Add the time chunk of each row (``_chunk``), its session's start (``_start``), and whether the session lies ``_inside`` the chunk.

    Sessions are those of :func:`numbered_sessions`.  One that may go on across an edge of its
    chunk is not inside, and its start is only known from the rows of all its chunks.  Rows
    without a key or a time are never inside.
    """
    rows = df.withColumn("_chunk", F.floor(F.col(ts) / F.lit(chunk_ms)).cast("long"))
    in_order = Window.partitionBy(key, "_chunk").orderBy(ts, seq)
    chunk = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # rows of other chunks may lie right at the edges
    before = F.coalesce(F.lag(ts).over(in_order), F.col("_chunk") * chunk_ms - 1)
    starts = (rows.withColumn("_first", F.when(F.col(ts) - before > gap_ms, F.col(ts)))
              .withColumn("_start", F.max("_first").over(in_order)).drop("_first"))
    # only the last session of a chunk can go on after it
    ended = ((F.col("_chunk") + 1) * chunk_ms - F.max(ts).over(chunk) > gap_ms) | (F.col("_start") < F.max("_start").over(chunk))
    return starts.withColumn("_inside", F.col(key).isNotNull() & F.col("_start").isNotNull() & ended)


def numbered_sessions(df: DataFrame, key: str, gap_ms: int, ts: str = "ts", seq: str = "click_seq",
                      bucket_ms: int = TIME_BUCKET_MS) -> DataFrame:
    """Add the number of each row's session (``_session``) and its place among the key's rows (``_pos``).

    A new session starts where an event is more than ``gap_ms`` after the previous one.
    Two bucketed scans (previous event time, then running counts) number the
    sessions without gathering a key's rows into one task.
    """
    bucket = F.floor(F.col(ts) / F.lit(bucket_ms)).cast("long")
    order = [F.col(ts), F.col(seq)]
    prev = prefix_aggregate(df, order, bucket, [Running("_prev", "max", F.col(ts))], keys=[key], inclusive=False)
    starts = prev.withColumn(
        "_start", (F.col("_prev").isNull() | (F.col(ts) - F.col("_prev") > gap_ms)).cast("long"))
    counts = [Running("_session", "sum", F.col("_start")), Running("_pos", "sum", F.lit(1).cast("long"))]
    return prefix_aggregate(starts, order, bucket, counts, keys=[key]).drop("_prev", "_start")


def sessions(df: DataFrame, key: str, gap_ms: int, ts: str = "ts", seq: str = "click_seq",
             bucket_ms: int = TIME_BUCKET_MS) -> DataFrame:
    """Activity sessions per key: key, session_start, session_end (last event + gap) and the number of rows."""
    numbered = numbered_sessions(df.select(key, ts, seq), key, gap_ms, ts, seq, bucket_ms)
    return (numbered.groupBy(key, "_session")
            .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("clicks"))
            .select(key, F.timestamp_millis("_first").alias("session_start"),
                    F.timestamp_millis(F.col("_last") + gap_ms).alias("session_end"), "clicks"))


def event_timers(df: DataFrame, delay_ms: int, ts: str = "ts") -> DataFrame:
    """Arrival records for every row and one timer record per distinct ``ts + delay_ms``."""
    arrivals = df.select(F.lit("arrival").alias("kind"), F.col(ts).alias("event_ms"))
    timers = (df.select((F.col(ts) + delay_ms).alias("event_ms")).distinct()
              .select(F.lit("timer").alias("kind"), "event_ms"))
    return arrivals.unionByName(timers)
