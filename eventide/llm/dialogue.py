"""Repair of conversations whose turns were lost, emptied, repeated or given the wrong role.

A sound conversation has an optional system turn, then user and assistant turns in
pairs; an empty one is sound too.  Edits keep, re-role or delete a turn or insert an
empty one, and an audit is the string of their initials in order.  The cheapest edits
are found by divide and conquer: cost vectors over the four states "nothing yet",
"after system", "after user" and "after assistant" run forward from the first turn and
backward from the last and meet in the middle.  There the cheapest crossing is chosen,
of equal ones that with the ASCII-least audit, and each half is solved likewise, so
memory grows with the number of turns alone.

Long conversations are cut into pieces that any task can take.  A piece is summed up by
its costs from each state to each other; the same meeting over pieces gives the states
at their edges, and the pieces are then solved side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import store

BLANKS = " \t\n\x0b\x0c\r"
PIECE_TURNS = 4096   # a conversation with more turns is solved in several pieces
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEVER = float("inf")
NEXT_ROLE = (USER, USER, ASSISTANT, USER)   # what an inserted or re-roled turn becomes after each state
TAILS = ("", "II", "I", "")                 # turns to insert after the last one
DELETE_COST, CHANGE_COST = 3, 2
# A turn's code is its role's initial (s, u, a or another) plus 4 times its fault.  A truncated turn that stays costs 1.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
LEGAL_PAIRS = ("su", "ua", "au")


class Step:
    """Costs from state to state over one turn or piece, and how the audits from one state to the others compare."""

    def __init__(self, costs: list[list[float]], order: list[list[int]]):
        self.costs, self.order = costs, order


def turn_edits(code: int) -> dict[tuple[int, int], tuple[float, str]]:
    """Cheapest edits of one turn, with turns inserted before it, by the states before and after."""
    fault, role = divmod(code, 4)
    best: dict[tuple[int, int], tuple[float, str]] = {}
    for before in STATES:
        state = before
        for inserted in range(3):
            options = [(state, DELETE_COST, "D")]
            if fault in (SOUND, TRUNCATED):
                options.append((NEXT_ROLE[state], CHANGE_COST + fault, "R"))
                if role + 1 == NEXT_ROLE[state] or role + 1 == SYSTEM and state == START:
                    options.append((role + 1, fault, "K"))
            for after, cost, letter in options:
                found = (CHANGE_COST * inserted + cost, "I" * inserted + letter)
                best[before, after] = min(best.get((before, after), (NEVER, "")), found)
            state = NEXT_ROLE[state]
    return best


EDITS = [turn_edits(code) for code in range(16)]
TURN_STEPS = [Step([[edits.get((p, q), (NEVER, ""))[0] for q in STATES] for p in STATES],
                   [[sorted(w for (a, _), (_, w) in edits.items() if a == p).index(edits[p, q][1]) if (p, q) in edits else 4 for q in STATES]
                    for p in STATES]) for edits in EDITS]


@lru_cache(1 << 16)
def advance(costs: tuple, order: tuple, step: Step) -> tuple[float, tuple, tuple]:
    """Forward costs and the order of their audits after one more step; the least cost is taken out and returned first.

    Audits that end in different states after the same turns are never equal and none
    starts with another, so their order holds whatever follows.
    """
    best = [min((costs[p] + step.costs[p][q], order[p], step.order[p][q]) for p in STATES) for q in STATES]
    ranked = sorted((b[1:] for b in best if b[0] < NEVER))
    least = min(b[0] for b in best)
    return least, tuple(b[0] - least for b in best), tuple(ranked.index(b[1:]) if b[0] < NEVER else 4 for b in best)


@lru_cache(1 << 16)
def retreat(costs: tuple, step: Step) -> tuple:
    """Backward costs before a step, less their least, from those after it."""
    found = [min(step.costs[p][q] + costs[q] for q in STATES) for p in STATES]
    return tuple(c - min(found) for c in found)


def only(state: int) -> tuple:
    return tuple(0.0 if q == state else NEVER for q in STATES)


def forward(steps: list[Step], state: int) -> tuple[float, tuple, tuple]:
    total, costs, order = 0.0, only(state), (0, 0, 0, 0)
    for step in steps:
        least, costs, order = advance(costs, order, step)
        total += least
    return total, costs, order


def crossings(steps: list[Step], state: int, end: tuple) -> list[int]:
    """The states after each step on the cheapest way from ``state``, with the costs ``end`` after the last step."""
    found, parts = [], [(0, len(steps), state, end)]
    while parts:
        start, stop, state, end = parts.pop()
        if state is None:
            state = found[-1]
        middle = (start + stop + 1) // 2
        _, before, order = forward(steps[start:middle], state)
        after = end
        for step in reversed(steps[middle:stop]):
            after = retreat(after, step)
        crossing = min(STATES, key=lambda q: (before[q] + after[q], order[q]))
        if middle < stop:
            parts.append((middle, stop, None, end))   # starts where the first half ends
        if middle - start > 1:
            parts.append((start, middle, state, only(crossing)))
        else:
            found.append(crossing)
    return found


TAIL_COSTS = tuple(float(CHANGE_COST * len(t)) for t in TAILS)


def audit_of(codes: bytes, state: int = START, end: int | None = None) -> str:
    """The audit of a whole conversation, or of a piece of one between two states."""
    if not codes:
        return ""
    states = [state, *crossings([TURN_STEPS[c] for c in codes], state, TAIL_COSTS if end is None else only(end))]
    words = [EDITS[c][p, q][1] for c, p, q in zip(codes, states, states[1:])]
    return "".join(words) + (TAILS[states[-1]] if end is None else "")


short_audit = lru_cache(1 << 17)(audit_of)


def audit_cost(codes: bytes, audit: str) -> int:
    """What an audit of turns costs; inserted turns have no code."""
    cost, at = 0, 0
    for letter in audit:
        cost += {"D": DELETE_COST, "K": 0}.get(letter, CHANGE_COST)
        if letter != "I":
            cost += letter != "D" and codes[at] // 4 == TRUNCATED
            at += 1
    return cost


def same_turn_order(text: Column) -> list[Column]:
    """Sorts turns that share number and role: by their texts' first characters, then by digest."""
    return [F.substring(text, 1, 32), F.xxhash64(text), F.xxhash64(F.lit("again"), text)]


def turn_codes(turns: DataFrame) -> DataFrame:
    """``turns`` to ``(conv_id, turn, role, lead, key1, key2, code, copies)``, one row for all copies of a turn.

    Every copy but the first in a conversation is a duplicate, whatever its number.
    """
    lead, key1, key2 = same_turn_order(F.col("text"))
    trimmed = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(trimmed == "", BLANK).when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    rows = (turns.select("conv_id", "turn", "role", lead.alias("lead"), key1.alias("key1"), key2.alias("key2"), fault.alias("fault"))
            .groupBy("conv_id", "turn", "role", "lead", "key1", "key2", "fault").agg(F.count("*").alias("copies")))
    same = ["conv_id", "role", "key1", "key2"]
    first = rows.groupBy(*(F.col(c).alias(f"same_{c}") for c in same)).agg(F.min(F.struct("turn")).alias("first"))
    initial = F.array_position(F.array(*map(F.lit, "sua")), F.substring("role", 1, 1)).cast("int")
    is_first = F.col("turn").eqNullSafe(F.col("first.turn"))
    return (rows.join(first, [F.col(c).eqNullSafe(F.col(f"same_{c}")) for c in same])
            .select("conv_id", "turn", "role", "lead", "key1", "key2", "copies",
                    (F.when(initial == 0, 3).otherwise(initial - 1)
                     + 4 * F.when((F.col("fault") == BLANK) | is_first, F.col("fault")).otherwise(DUPLICATE)).alias("code")))


def illegal_pairs(codes: np.ndarray) -> int:
    """Neighbours whose roles may not follow each other."""
    roles = codes % 4
    pairs = roles[:-1] * 4 + roles[1:]
    return int(pairs.size - np.isin(pairs, [4 * "sua".index(a) + "sua".index(b) for a, b in LEGAL_PAIRS]).sum())


PIECE = ("conv_id bigint, at bigint, codes binary, low bigint, high bigint, numbers bigint, blank bigint, duplicate bigint, truncated bigint, "
         "illegal bigint, audit string, costs array<double>, orders array<int>")


def piece_row(conv_id: int | None, at: int, codes: bytes, turns: list[int | None], whole: bool) -> dict:
    """A piece with its audit if it is a whole conversation, or else with its costs between all states."""
    values, numbers = np.frombuffer(codes, np.uint8), [t for t in turns if t is not None]
    faults = np.bincount(values // 4, minlength=4)
    row = {"conv_id": conv_id, "at": at, "codes": codes, "low": numbers[0] if numbers else None, "high": numbers[-1] if numbers else None,
           "numbers": len(set(numbers)), "blank": int(faults[BLANK]), "duplicate": int(faults[DUPLICATE]), "truncated": int(faults[TRUNCATED]),
           "illegal": illegal_pairs(values)}
    if whole:
        return row | {"audit": short_audit(codes) if len(codes) < 50 else audit_of(codes)}
    steps = [TURN_STEPS[c] for c in codes]
    ways = [forward(steps, state) for state in STATES]
    return row | {"costs": [total + c for total, costs, _ in ways for c in costs], "orders": [o for *_, order in ways for o in order]}


def cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns to pieces.  Conversations at the edges of a task's share may go on in another."""
    schema = pa.schema([("conv_id", pa.int64()), ("at", pa.int64()), ("codes", pa.binary()),
                        *((n, pa.int64()) for n in ("low", "high", "numbers", "blank", "duplicate", "truncated", "illegal")),
                        ("audit", pa.string()), ("costs", pa.list_(pa.float64())), ("orders", pa.list_(pa.int32()))])
    at, out, first = TaskContext.get().partitionId() << 40, [], True
    conv_id, codes, turns, whole = None, bytearray(), [], False

    def close(whole: bool) -> None:
        nonlocal at
        if codes:
            out.append(piece_row(conv_id, at, bytes(codes), turns, whole))
            at += 1
            codes.clear()
            turns.clear()

    for batch in batches:
        for row in zip(*(batch[name].to_pylist() for name in ("conv_id", "turn", "code", "copies"))):
            if row[0] != conv_id or first:
                close(whole)
                conv_id, whole, first = row[0], not first, False
            copies = row[3]
            while copies:
                # The first copy has the row's own code, all others are duplicates (or blank like it).
                code = row[2] if copies == row[3] or row[2] // 4 == BLANK else row[2] % 4 + 4 * DUPLICATE
                alike = 1 if copies == row[3] else min(copies, PIECE_TURNS - len(codes))
                codes.extend(bytes([code]) * alike)
                turns.append(row[1])
                copies -= alike
                if len(codes) >= PIECE_TURNS:
                    whole = False
                    close(False)
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    close(False)
    yield pa.RecordBatch.from_pylist(out, schema)


def meet(pieces: pd.DataFrame) -> pd.DataFrame:
    """The states at the edges of one conversation's pieces, and what the edges add to its counts."""
    pieces = pieces.sort_values("at", ignore_index=True)
    steps = [Step(np.reshape(c, (4, 4)).tolist(), np.reshape(o, (4, 4)).tolist()) for c, o in zip(pieces["costs"], pieces["orders"])]
    states = crossings(steps, START, TAIL_COSTS)
    pieces["state"], pieces["end"] = [START, *states[:-1]], states
    pieces["last"] = pieces.index == len(pieces) - 1
    pieces["edge"] = [0, *(illegal_pairs(np.array([a, b])) for a, b in zip(pieces["last_code"], pieces["first_code"][1:]))]
    pieces["shared"] = (pieces["low"] == pieces["high"].ffill().shift()).astype(int)
    return pieces[["conv_id", "at", "state", "end", "last", "edge", "shared"]]


def piece_audit(codes: bytes, state: int, end: int, last: bool) -> str:
    return audit_of(codes, state, end) + (TAILS[end] if last else "")


def audits(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` to one row per conversation: its counts, the cost of its cheapest repair and the audit.

    Turns are taken by number, those without one first, and turns that share a number
    by role and text.  ``gaps`` counts the numbers missing between the smallest and the
    largest; ``blank``, ``duplicate`` and ``truncated`` count each turn by its first
    fault; ``illegal`` counts neighbours whose roles may not follow each other.
    NULL roles and texts count as empty, and turns without a ``conv_id`` as one conversation.
    """
    order = ["conv_id", "turn", "role", "lead", "key1", "key2"]
    codes = turn_codes(turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))))
    pieces = store(codes.repartitionByRange(*order).sortWithinPartitions(*order)
                   .select("conv_id", "turn", "code", "copies").mapInArrow(cut_pieces, PIECE), "conversation-pieces")
    parts = pieces.where("audit is null")
    byte = lambda at: F.conv(F.hex(F.substring("codes", at, 1)), 16, 10).cast("int")
    edges = store(parts.select("conv_id", "at", "costs", "orders", "low", "high", byte(1).alias("first_code"), byte(-1).alias("last_code"))
                  .groupBy("conv_id").applyInPandas(meet, "conv_id bigint, at bigint, state int, end int, last boolean, edge bigint, shared bigint"),
                  "conversation-edges")
    counts = ["low", "high", "numbers", "blank", "duplicate", "truncated", "illegal"]
    solved = parts.join(edges.drop("conv_id"), "at").withColumns({
        "numbers": F.col("numbers") - F.col("shared"), "illegal": F.col("illegal") + F.col("edge"),
        "audit": F.udf(piece_audit, "string", useArrow=True)("codes", "state", "end", "last")})
    columns = ["at", "conv_id", "codes", "audit", *counts]
    solved = solved.select(columns).union(pieces.where("audit is not null").select(columns))
    cost = F.udf(audit_cost, "bigint", useArrow=True)
    total = lambda name: F.sum(name).alias(name)
    return (solved.withColumn("cost", cost("codes", "audit")).groupBy("conv_id")
            .agg(F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
                 *map(total, ("blank", "duplicate", "truncated", "illegal", "cost")),
                 F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "audit"))), lambda p: p["audit"]), "").alias("audit")))


def edited(rows: Iterator[tuple]) -> Iterator[tuple[int | None, Iterator[tuple[str, str]]]]:
    """Sorted ``(conv_id, audit, role, text)`` rows, the audit's first, to each conversation's repaired turns."""
    def repaired(audit: str, turns: Iterator[tuple]) -> Iterator[tuple[str, str]]:
        state = START
        for letter in audit:
            _, _, role, text = next(turns) if letter != "I" else (None, None, "", "")
            if letter == "D":
                continue
            state = 1 + "sua".index(role[0]) if letter == "K" else NEXT_ROLE[state]
            yield (role if letter == "K" else ("user", "assistant")[state - USER]), text

    for conv_id, turns in groupby(rows, key=lambda r: r[0]):
        yield conv_id, repaired(next(turns)[1], turns)


def digest(turns: Iterator[tuple[str, str]]) -> str:
    """SHA-256 of ``role:text`` lines, taken in one by one."""
    made = hashlib.sha256()
    for at, (role, text) in enumerate(turns):
        made.update(f"{chr(10) if at else ''}{role}:{text}".encode("utf-8", "replace"))
    return made.hexdigest()


def with_audits(turns: DataFrame, found: DataFrame, run: Callable, schema: str) -> DataFrame:
    """Streams each conversation's audit and then its turns, in order, through ``run``; no conversation is held in memory."""
    texts = turns.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn",
                         *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    heads = found.select("conv_id", "audit", *(F.lit(None).cast(t).alias(c) for c, t in (("turn", "bigint"), ("role", "string"), ("text", "string"))))
    order = ["conv_id", F.col("audit").isNull(), "turn", "role", *same_turn_order(F.col("text"))]

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        return run(edited(rows))

    return (heads.union(texts).repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "audit", "role", "text").mapInArrow(stream, schema))


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``(conv_id, turn, role, text)`` with turns numbered from 0."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    run = lambda found: in_batches(((i, at, *turn) for i, kept in found for at, turn in enumerate(kept)), schema)
    return with_audits(turns, store(audits(turns), "audits"), run, "conv_id bigint, turn bigint, role string, text string")


def repair(turns: DataFrame) -> DataFrame:
    """:func:`audits` with ``repaired_sha256``, the digest of each repaired conversation's ``role:text`` lines."""
    found = store(audits(turns), "audits")
    schema = pa.schema([("of", pa.int64()), ("repaired_sha256", pa.string())])
    digests = with_audits(turns, found, lambda all_: in_batches(((i, digest(kept)) for i, kept in all_), schema), "of bigint, repaired_sha256 string")
    return found.join(digests, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
