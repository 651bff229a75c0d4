"""Processing-time timers per row.

For every arriving row the job emits an ``arrival`` record at once and a
``timer`` record when the wall clock has moved ``delay_ms`` past the row's
arrival.  Timers wait in blocks of neighbouring rows: a block keeps its pending
deadlines in state and one processing-time time-out, always set to the earliest
of them; the micro-batch that sees the time-out emits every due timer and re-arms
the time-out.  A key with very many rows has them in many blocks, so that no task
holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = "key string, seq long, kind string, scheduled_ms long, fired_ms long"
STATE_SCHEMA = "keys array<string>, seqs array<long>, deadlines array<long>"
BLOCK_ROWS = 100_000   # row numbers of a block
KEY_GROUPS = 16       # blocks that share these numbers, by key


def _records(rows: pd.DataFrame, kind: str, scheduled, now: int) -> pd.DataFrame:
    return pd.DataFrame({"key": rows["key"], "seq": rows["seq"], "kind": kind, "scheduled_ms": scheduled, "fired_ms": now})


def _timer_fn(delay_ms: int):
    def run(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        pending = [pd.DataFrame(dict(zip(("key", "seq", "deadline"), map(list, state.get))))] if state.exists else []
        if not state.hasTimedOut:
            for rows in batches:
                yield _records(rows, "arrival", now, now)
                pending.append(rows[["key", "seq"]].assign(deadline=now + delay_ms))
        timers = pd.concat(pending, ignore_index=True)
        due = timers["deadline"] <= now
        yield _records(timers[due], "timer", timers["deadline"][due], now)
        timers = timers[~due]
        if len(timers):
            state.update(tuple(timers[name].tolist() for name in ("key", "seq", "deadline")))
            state.setTimeoutDuration(max(1, int(timers["deadline"].min()) - now))
        else:
            state.remove()
    return run


def processing_timers(stream: DataFrame, key: str, seq: str, delay_ms: int = 5_000) -> DataFrame:
    """Arrival and wall-clock timer records per row of a stream (append output); ``seq`` numbers the rows."""
    rows = stream.select(stream[key].cast("string").alias("key"), stream[seq].cast("long").alias("seq"))
    blocks = (rows.withColumn("block", F.floor(F.col("seq") / BLOCK_ROWS).cast("long"))
              .withColumn("part", F.pmod(F.xxhash64("key"), F.lit(KEY_GROUPS))))
    return (blocks.groupBy("block", "part")
            .applyInPandasWithState(_timer_fn(delay_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.ProcessingTimeTimeout))
