"""Periodic per-key reports armed by events.

The first event of a key arms a report at ``ts + period``; the report counts
all of the key's events up to that deadline (never reset); the first event
after the deadline arms the next report.  The deadlines form a greedy chain,
which no associative scan expresses.  But an event more than ``period`` after the
one before it always arms a report, so each visit (a run of events without such a
pause) has a chain of its own:

1. events are dealt out by key and time chunk.  A visit that ends well inside its chunk
   gets its reports there, each with the number of events it covers;
2. visits that may go on across a chunk's edge are followed over chunks of growing
   width, none of which needs more than a bounded slice of a key:

   - upwards: a chain can enter a chunk only at an event of the chunk's first
     ``period`` or at the first event after it.  For each of these, find the deadline
     with which the chain leaves the chunk.  These few links stand for the chunk's
     events when the next wider chunks are worked on;
   - downwards: per key, follow the links of the widest chunks from the first event.
     The links that are taken show where the chain enters each narrower chunk,
     and at last which events arm a report;

3. the cumulative counts are a running sum over the reports, not over the events.

Links are followed in Arrow batch functions over partitions sorted by key and chunk.
All groups of a batch take their steps together, so that many small groups cost no
more than a few large ones; only the current batch and group are held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.datetime import DAY_MS
from eventide.operators.scan import Running, prefix_aggregate
from eventide.session import materialize

CHUNKS_MS = (600_000, DAY_MS)   # each width is a multiple of the one before
TIME_BUCKET_MS = 60_000
# Reports of a key are more than a period apart, so this many periods hold no more reports than that.
PERIODS_PER_BUCKET = 10_000

# From the event ``at``, the chain goes on at the first event after ``deadline``.
_LINK_SCHEMA = "key string, at long, deadline long"
# A report and the number of events it covers or, if ``open``, a moment of a visit that may cross the chunk's edge and its events.
_VISIT_SCHEMA = f"{_LINK_SCHEMA}, events long, open boolean"


def _run_numbers(table: pa.Table, cols: list[str]) -> np.ndarray:
    """For each row, the number of its run of equal ``cols``."""
    change = np.zeros(table.num_rows, dtype=bool)
    for c in cols:
        codes = table.column(c).combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        change[1:] |= codes[1:] != codes[:-1]
    return np.cumsum(change)


def _groups(batches: Iterator[pa.RecordBatch], cols: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups (runs of equal ``cols``) from batches sorted by ``cols``, with the group number of each row."""
    pending = None
    for rb in batches:
        table = pa.Table.from_batches([rb])
        if pending is not None:
            table = pa.concat_tables([pending, table])
        if table.num_rows == 0:
            continue
        group = _run_numbers(table, cols)
        last = int(np.searchsorted(group, group[-1]))
        if last:
            yield table.slice(0, last), group[:last]
        pending = table.slice(last)
    if pending is not None and pending.num_rows:
        yield pending, np.zeros(pending.num_rows, dtype=np.int64)


def _first_rows(group: np.ndarray, at: np.ndarray, wanted: np.ndarray, time: np.ndarray, side: str) -> np.ndarray:
    """For each wanted group and time, the first row of the group from that time on (``left``) or after it (``right``); -1 if there is none."""
    times = np.unique(at)
    width = len(times) + 1
    found = np.searchsorted(group * width + np.searchsorted(times, at), wanted * width + np.searchsorted(times, time, side=side))
    return np.where(found < np.searchsorted(group, wanted, side="right"), found, -1)


def _links(table: pa.Table, rows: np.ndarray, at: np.ndarray, deadline: np.ndarray) -> pa.RecordBatch:
    key = table.column("key").take(pa.array(rows)).combine_chunks()
    return pa.RecordBatch.from_arrays([key, pa.array(at, pa.int64()), pa.array(deadline, pa.int64())], names=["key", "at", "deadline"])


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The events of one moment as one row with their number, so that a burst takes little memory; the next batch may have more of the last moment."""
    for rb in batches:
        first = np.flatnonzero(np.diff(_run_numbers(pa.Table.from_batches([rb]), ["key", "chunk", "at"]), prepend=-1))
        yield rb.take(pa.array(first)).append_column("events", pa.array(np.diff(np.append(first, rb.num_rows)), pa.int64()))


def _within(period: int, width: int):
    """The reports of the visits that lie inside one chunk; the moments of all other visits stay ``open``."""
    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in _groups(_moments(batches), ["key", "chunk"]):
            at, events, chunk = (table.column(c).to_numpy() for c in ("at", "events", "chunk"))
            keyed = table.column("key").is_valid().to_numpy()
            entry = np.ones(len(at), dtype=bool)
            entry[1:] = group[1:] != group[:-1]
            # events of other chunks may lie right at the edges
            paused = at - np.where(entry, chunk * width - 1, np.roll(at, 1)) > period
            first = np.flatnonzero(entry | paused)
            end = np.append(first[1:], len(at))
            inside = paused[first] & ((chunk[first] + 1) * width - at[end - 1] > period) & keyed[first]
            visit = np.repeat(np.arange(len(first)), end - first)

            following = _first_rows(visit, at, visit, at + period, "right")
            kept = ~inside[visit]
            now = first[inside]
            while now.size:
                kept[now] = True
                now = following[now]
                now = now[now >= 0]
            rows = np.flatnonzero(kept)
            is_open = ~inside[visit[rows]]
            before = np.concatenate([[0], np.cumsum(events)])
            covered = before[np.where(following < 0, end[visit], following)] - before[:-1]
            links = _links(table, rows, at[rows], at[rows] + period)
            yield (links.append_column("events", pa.array(np.where(is_open, events[rows], covered[rows]), pa.int64()))
                   .append_column("open", pa.array(is_open)))
    return reports


def _across(period: int, width: int):
    """Links across whole chunks, from the events at which a chain can enter one."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in _groups(batches, ["key", "chunk"]):
            at, deadline, chunk = (table.column(c).to_numpy() for c in ("at", "deadline", "chunk"))
            following = _first_rows(group, at, group, deadline, "right")
            last = np.where(following < 0, np.arange(len(at)), following)
            while (last[last] != last).any():
                last = last[last]   # doubles the steps taken
            # the events of a chunk's first period and the one after them
            entry = np.ones(len(at), dtype=bool)
            entry[1:] = (group[1:] != group[:-1]) | (at[:-1] <= chunk[:-1] * width + period)
            rows = np.flatnonzero(entry)
            yield _links(table, rows, at[rows], deadline[last[rows]])
    return links


def _taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links that the chain takes in each chunk from the event marked ``entry`` on; none where it passes the chunk by."""
    for table, group in _groups(batches, ["key", "chunk"]):
        at, deadline, entry = (table.column(c).to_numpy() for c in ("at", "deadline", "entry"))
        entries, rows = np.flatnonzero(entry), np.flatnonzero(~entry)
        entered, first = np.unique(group[entries], return_index=True)
        following = _first_rows(group[rows], at[rows], group[rows], deadline[rows], "right")
        now = _first_rows(group[rows], at[rows], entered, at[entries[first]], "left")
        taken = np.zeros(len(rows), dtype=bool)
        while (now := now[now >= 0]).size:
            taken[now] = True
            now = following[now]
        yield _links(table, rows[taken], at[rows[taken]], deadline[rows[taken]])


def _armed(events: DataFrame, period: int, widths: Sequence[int]) -> DataFrame:
    """The links of ``events(key, at, deadline)`` that lie on each key's chain."""
    # an explicit partition count: the work is CPU-bound per row, so adaptive execution
    # must not merge its input into a few partitions because the rows are small
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def chunked(links: DataFrame, width: int) -> DataFrame:
        return (links.withColumn("chunk", F.floor(F.col("at") / width).cast("long"))
                .repartition(parts, "key", "chunk").sortWithinPartitions("key", "chunk", "at"))
    levels = [events]
    for width in widths:
        levels.append(materialize(chunked(levels[-1], width).mapInArrow(_across(period, width), _LINK_SCHEMA)))
    entries = levels[-1].groupBy("key").agg(F.min("at").alias("at"))
    # the widest links of a key are followed as one chunk
    for links, width in zip(reversed(levels), [None, *reversed(widths)]):
        marked = (links.withColumn("entry", F.lit(False))
                  .unionByName(entries.select("key", "at", F.col("at").alias("deadline"), F.lit(True).alias("entry"))))
        if width is None:
            sliced = marked.withColumn("chunk", F.lit(0)).repartition(parts, "key").sortWithinPartitions("key", "at")
        else:
            sliced = chunked(marked, width)
        entries = sliced.mapInArrow(_taken, _LINK_SCHEMA)
    return entries


def periodic_counts(events: DataFrame, key: str, ts: str, period_ms: int, chunks_ms: Sequence[int] = CHUNKS_MS) -> DataFrame:
    """One row per report: key, ``report_ts`` (the deadline) and ``view_count``.

    ``chunks_ms`` are the widths of the time chunks, rising, each a multiple of the one
    before and longer than ``period_ms``.
    """
    spark = events.sparkSession
    chunked = (events.select(F.col(key).cast("string").alias("key"), F.col(ts).cast("long").alias("at"))
               .withColumn("chunk", F.floor(F.col("at") / chunks_ms[0]).cast("long"))
               .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "key", "chunk")
               .sortWithinPartitions("key", "chunk", "at"))
    visits = materialize(chunked.mapInArrow(_within(period_ms, chunks_ms[0]), _VISIT_SCHEMA))

    crossing = visits.where("open")
    deadlines = _armed(crossing.select("key", "at", "deadline").distinct(), period_ms, chunks_ms).select(
        "key", F.col("deadline").alias("t"), F.lit(1).alias("kind"), F.lit(0).cast("long").alias("w"))
    timeline = crossing.select("key", F.col("at").alias("t"), F.lit(0).alias("kind"), F.col("events").alias("w")).unionByName(deadlines)
    counted = materialize(prefix_aggregate(timeline, [F.col("t"), F.col("kind")],
                                           F.floor(F.col("t") / TIME_BUCKET_MS).cast("long"),
                                           [Running("crossed", "sum", F.col("w"))], keys=["key"]).where("kind = 1"))

    # an event of a crossing visit is in the count of that visit's reports, and so in the largest such count from then on
    reports = (visits.where("not open").select("key", F.col("deadline").alias("t"), "events", F.lit(None).cast("long").alias("crossed"))
               .unionByName(counted.select("key", "t", F.lit(0).cast("long").alias("events"), "crossed")))
    summed = prefix_aggregate(reports, ["t"], F.floor(F.col("t") / (period_ms * PERIODS_PER_BUCKET)).cast("long"),
                              [Running("inside", "sum", F.col("events")), Running("across", "max", F.col("crossed"))], keys=["key"])
    return summed.select(F.col("key").alias(key), F.col("t").alias("report_ts"),
                         (F.col("inside") + F.coalesce("crossed", "across", F.lit(0))).alias("view_count"))
