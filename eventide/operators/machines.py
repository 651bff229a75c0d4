"""State machines over each key's events, driven by a table of transitions.

A key's ordered events are cut into chunks.  What a chunk does to every possible
state is one small map, and the maps of a key's chunks, taken in order, give the state
in which each chunk starts; the chunks are then played side by side.  A key with a
third of all events is thus spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import positions
from eventide.session import materialize

CHUNK_EVENTS = 256
MOST_TRANSITIONS = 10_000   # transition tables are parameters and become part of the plan
TRANSITIONS = "state string, event_type string, next_state string"


def transition_table(spark: SparkSession, transitions: Mapping[tuple[str, str | None], str]) -> DataFrame:
    """``{(state, event_type): next_state}`` as a table; an event type of None stands for all that the state does not list."""
    return spark.createDataFrame([(*key, after) for key, after in transitions.items()], TRANSITIONS)


def _lookup(pairs: dict[str, str], key: Column) -> Column:
    if not pairs:
        return F.lit(None).cast("string")
    return F.try_element_at(F.create_map(*(F.lit(text) for pair in pairs.items() for text in pair)), key)


def run_machine(events: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], bucket: Column, event: str,
                transitions: DataFrame, start: str) -> DataFrame:
    """``events`` with ``pos`` (1, 2, ... in each key), ``state_before`` and ``state_after``.

    Every key starts in state ``start``.  An event that the table lists for the current
    state moves to its next state; any other leaves the state as it is and has
    ``state_after`` NULL.  ``bucket`` must not decrease in the order of ``order_by``, and
    key columns must not be NULL.
    """
    rules = transitions.limit(MOST_TRANSITIONS + 1).collect()
    if len(rules) > MOST_TRANSITIONS:
        raise ValueError(f"a transition table may have at most {MOST_TRANSITIONS} rows")
    listed = {f"{r.state}\0{r.event_type}": r.next_state for r in rules if r.event_type is not None}
    others = {r.state: r.next_state for r in rules if r.event_type is None}
    states = sorted({start, *(r.state for r in rules), *(r.next_state for r in rules)})

    def following(state: Column, row: Column) -> Column:
        return F.coalesce(_lookup(listed, F.concat(state, F.lit("\0"), row[event])), _lookup(others, state))

    payload = [c for c in events.columns if c not in keys]
    chunk = F.floor((F.col("pos") - 1) / CHUNK_EVENTS).cast("long").alias("_chunk")
    chunks = materialize(positions(events, keys, order_by, bucket)
                         .groupBy(*keys, chunk).agg(F.sort_array(F.collect_list(F.struct("pos", *payload))).alias("_rows")))

    # Only keys with several chunks need to know where the later ones start.
    long = chunks.where("_chunk > 0").select(*keys).distinct()
    end = lambda state: F.aggregate("_rows", state, lambda now, row: F.coalesce(following(now, row), now))
    ends = chunks.join(long, list(keys), "left_semi").select(*keys, "_chunk", F.array(*(end(F.lit(s)) for s in states)).alias("_ends"))

    def walk(group: pd.DataFrame) -> pd.DataFrame:
        group, state, entries = group.sort_values("_chunk"), start, []
        for after in group["_ends"]:
            entries.append(state)
            state = after[states.index(state)]
        return group.drop(columns="_ends").assign(_entry=entries)

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chunks.select(*keys).schema)
    entries = ends.groupBy(*keys).applyInPandas(walk, f"{types}, _chunk bigint, _entry string")

    first = F.struct(F.coalesce("_entry", F.lit(start)).alias("state"), F.array().cast("array<struct<before:string,after:string>>").alias("steps"))

    def play(done: Column, row: Column) -> Column:
        after = following(done["state"], row)
        step = F.struct(done["state"].alias("before"), after.alias("after"))
        return F.struct(F.coalesce(after, done["state"]).alias("state"), F.concat(done["steps"], F.array(step)).alias("steps"))

    played = (chunks.join(entries, [*keys, "_chunk"], "left")
              .select(*keys, F.explode(F.arrays_zip("_rows", F.aggregate("_rows", first, play)["steps"].alias("_steps"))).alias("_event")))
    return played.select(*keys, *(F.col(f"_event._rows.{c}").alias(c) for c in ("pos", *payload)),
                         F.col("_event._steps.before").alias("state_before"), F.col("_event._steps.after").alias("state_after"))


def audit(events: DataFrame, key: str, event: str, time: str) -> DataFrame:
    """Final state and forbidden events of each key, from the result of :func:`run_machine`."""
    forbidden = F.col("state_after").isNull()
    first = F.min(F.when(forbidden, F.struct("pos", event, time)))
    return (events.groupBy(key)
            .agg(F.max_by(F.coalesce("state_after", "state_before"), "pos").alias("final_state"), F.count("*").alias("event_count"),
                 F.count_if(forbidden).alias("violation_count"), first.alias("_first"))
            .select(key, "final_state", "event_count", "violation_count", F.col(f"_first.{event}").alias("first_violation_type"),
                    F.col(f"_first.{time}").alias("first_violation_ts")))
