import hashlib
import random
import re
from itertools import product

import pytest

from eventide.llm import dialogue

# Made-up chat turns: sound, cut short, blank, with roles that fit and that do not.
ROLES = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
TEXTS = ["Good day.", "And then?", "cut off", "cut off ", " \t", "", None, "é 😀!", "Good day. ", "so. \n"]


def faults(turns: list[tuple]) -> list[str]:
    seen, found = set(), []
    for role, text in turns:
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    return found


def brute_repair(turns: list[tuple]) -> tuple[int, str, str]:
    """Tries every edit of every turn with up to two turns inserted anywhere."""
    best = None
    options = [[w for w in ("D", "K", "Ru", "Ra") if w == "D" or fault not in ("blank", "duplicate")] for fault in faults(turns)]
    inserts = ["", "Iu", "Ia", "IuIa", "IaIu"]
    for edits in product(*options):
        for added in product(inserts, repeat=len(turns) + 1):
            if sum(map(len, added)) > 4:
                continue
            kept, audit, cost = [], "", 0
            for i in range(len(turns) + 1):
                for letter, role in re.findall("(I)(.)", added[i]):
                    kept, audit, cost = [*kept, ("user" if role == "u" else "assistant", "")], audit + "I", cost + 2
                if i < len(turns):
                    edit, fault = edits[i], faults(turns)[i]
                    audit += edit[0]
                    cost += {"D": 3, "K": 0, "R": 2}[edit[0]] + (fault == "truncated" and edit != "D")
                    if edit != "D":
                        kept = [*kept, (turns[i][0] if edit == "K" else "user" if edit == "Ru" else "assistant", turns[i][1])]
            if all(r for r, _ in kept) and re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in kept)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, "\n".join(f"{r}:{t}" for r, t in kept)
    return best


def expected(turns: list[tuple]) -> dict:
    order = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns))
    rows, numbers = [(r, x) for *_, r, x in order], [t for known, t, *_ in order if known]
    found = faults(rows)
    cost, audit, text = brute_repair(rows)
    return {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            **{name: found.count(name) for name in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
            "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256(text.encode()).hexdigest()}


@pytest.fixture(scope="module")
def conversations():
    pick = random.Random(3)
    made = {i: [(pick.choice([*range(6), None]), pick.choice(ROLES), pick.choice(TEXTS)) for _ in range(pick.randint(1, 4))] for i in range(250)}
    return made | {None: [(0, "user", "Hi."), (0, "user", "Hi.")], 1000: [(None, "system", "Hi."), (2, "system", "Ho.")]}


@pytest.mark.parametrize("piece", [4096, 2])
def test_equals_brute_force(spark, conversations, monkeypatch, piece):
    monkeypatch.setattr(dialogue, "PIECE_TURNS", piece)
    rows = [(i, *turn, "codes", 1) for i, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string, copies int")
    got = {r.conv_id: r.asDict() for r in dialogue.repair(turns).collect()}
    assert len(got) == len(conversations)
    for i, turns_ in conversations.items():
        assert got[i] == {"conv_id": i, **expected(turns_)}, turns_
    assert dialogue.repair(turns.limit(0)).count() == 0


def plain_audit(codes: bytes) -> tuple[int, str]:
    """One table over all turns and states, from the last turn back; its memory grows with turns times audit length."""
    rest = [(dialogue.TAIL_COSTS[q], dialogue.TAILS[q]) for q in range(4)]
    for code in reversed(codes):
        rest = [min((cost + rest[q][0], word + rest[q][1]) for (p, q), (cost, word) in dialogue.EDITS[code].items() if p == at) for at in range(4)]
    return rest[0]


def test_long_conversations():
    pick = random.Random(5)
    for size in (1, 2, 3, 50, 777):
        codes = bytes(pick.choices(range(16), k=size))
        cost, audit = plain_audit(codes)
        assert dialogue.audit_of(codes) == audit and dialogue.audit_cost(codes, audit) == cost


def test_a_conversation_over_many_tasks(spark):
    """One conversation has nearly all turns; its pieces are solved apart and give the same audit."""
    pick = random.Random(9)
    turns = [(t, pick.choice(ROLES[:6]), f"{t if pick.random() < 0.9 else ''}{pick.choice(['.', ''])}") for t in range(30_000) if t % 100]
    df = spark.createDataFrame([(1, *t) for t in turns] + [(2, 0, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in dialogue.repair(df).collect()}
    kinds = {"": 0, "truncated": 1, "blank": 2, "duplicate": 3}
    codes = bytes((("sua".find(r[0]) % 4) + 4 * kinds[f]) for (_, r, _), f in zip(turns, faults([t[1:] for t in turns])))
    audit = dialogue.audit_of(codes)
    assert (found[1].audit, found[1].cost, found[1].gaps) == (audit, dialogue.audit_cost(codes, audit), 299)
    kept = dialogue.repaired_turns(df)
    roles = "".join(r.role[0] for r in kept.where("conv_id = 1").orderBy("turn").collect())
    assert re.fullmatch("s?(ua)+", roles) and [r.role for r in kept.where("conv_id = 2").orderBy("turn").collect()] == ["user", "assistant"]
