"""All addresses and numbers here are made up."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest

from eventide.llm import pii, queries
from tests.llm.rows import ODD, documents

LINES = ["a@b.com_c@d.com", "x@y z.w@e-f.org.", "@a.b", "..@..", "mail jane.doe@example.com, now", "1.2.3.4.5.6.7.8", "256.1.1.1 0255.001.2.3", "é 10.0.0.1😀",
         "4111 1111 1111 1111 or 4111-1111-1111-1112", "4111111111111111222", "+1 (017) 555-7713 and +49 30 5550147x", "+1 2", "+1+1+1234567890", "5" * 30, "",
         "4111  1111 1111 1111", "+12345678901234567", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5", "９9.1.1.1", "a@b", "a@b.c.d-e@f.g"]


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """The patterns as they are stated, each run over the whole text."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, valid) in enumerate(rules) for m in re.finditer(pattern, text) if valid(m))


def test_usual_spans_equal_the_patterns():
    for a, b in product(LINES, repeat=2):
        text = f"{a} {b}"
        assert pii.usual_spans(text) == plain_spans(text)
    assert pii.usual_spans("w" * 200_000 + "1" * 200_000) == []


# Lines that the field has not seen.
UNSEEN = ["please phone {phone:555-010-2233} now", "or write to {email:bob at example dot org} ok", "{email:bob.smith [at] test [dot] com}",
          "my number is {phone:(044) 555 0199}", "call {phone:0151/55501234} at noon", "we saw {ip:203[.]0[.]113[.]9} again",
          "it was charged to {card:4111.1111.1111.1111}", "mail {email:carla (at) firma (dot) de} instead", "the 14 at 10 dot", "since 1999 about 2000 people",
          "room 12 at 10:45 on 2026-04-05", "prices 10.50 12.75 14.20 16.80 today", "release 10.4.12 of 7 june 2025", "paragraph 12.1 and table 3",
          "parcel 00340434161094021501 arrived", "in 5 of 12 cases at 3 sites", "between 10 000 and 12 500 visitors", "just words and no number at all"]


def test_the_field_on_unseen_lines():
    right = 0
    texts = [re.sub(r"\{\w+:([^}]*)\}", r"\1", line) for line in UNSEEN]
    for line, text, found in zip(UNSEEN, texts, pii.further_spans(pii.trained_field(), texts, [pii.usual_spans(t) for t in texts])):
        right += [(pii.KINDS[k], text[a:b]) for a, k, b in found] == re.findall(r"\{(\w+):([^}]*)\}", line)
    assert right >= 0.9 * len(UNSEEN)


def test_decoding_equals_brute_force():
    """The best of all allowed state sequences, for short lines that are decoded together."""
    field = pii.trained_field()
    lines = [["call", "0151/555"], ["x", "dot", "10"], ["7"]]
    for words, states in zip(lines, field.decode(lines)):
        here, moves = field.scores(field.features(words)[None])
        score = lambda way: here[0, range(len(way)), way].sum() + sum(moves[p, q] for p, q in zip(way, way[1:]))
        assert np.isclose(score(tuple(states)), max(map(score, product(range(pii.STATES), repeat=len(words)))))


def test_long_texts_and_context():
    """A span is found alike wherever it stands, also among very many numbers."""
    text = "please phone 555-010-2233 now"
    for before in ("word " * 30_000, "12 " * 30_000 + "and so on " * 3):
        (found,) = pii.further_spans(pii.trained_field(), [before + text], [[]])
        assert [(before + text)[a:b] for a, k, b in found if a >= len(before)] == ["555-010-2233"]


def test_addresses_are_found_without_digits_or_signs_nearby():
    """Nothing but the words themselves tells of an address: every word of a text is read."""
    text = "and so on " * 50 + "ask jane.doe at example.com for the key or j.doe [at] mail.example.com " + "and so on " * 50
    (found,) = pii.further_spans(pii.trained_field(), [text], [[]])
    assert [text[a:b] for a, _, b in found] == ["jane.doe at example.com", "j.doe [at] mail.example.com"]


def test_words_score_as_their_features_do():
    """Lines of unlike length, decoded together, against the scores of their features; some words share a shape with a learnt one."""
    field = pii.trained_field()
    for line in ["x a y", "Call, the (030) 5550-1477!", "w" * 100 + " 10.0.0.1"]:
        words = line.split()
        plain = field.scores(field.features([w[a:b] for w in words for a, b in [pii.trimmed(w, 0, len(w))]])[None])[0][0]
        plain[0, 2::2] -= pii.IMPOSSIBLE
        parts = [field.word_scores(field.known_as(w)) for w in words]
        for at in range(len(words)):
            total = parts[at][0] + sum(parts[at + near][k] for k, near in enumerate(pii.NEAR, 1) if 0 <= at + near < len(words))
            assert np.allclose(total, plain[at], atol=1e-5)


@pytest.mark.parametrize("made_up", [True, False])
def test_query(spark, tiny_dir, tmp_path, made_up):
    folder = str(tmp_path) if made_up else tiny_dir
    if made_up:
        documents(spark, [*ODD, *((100 + i, t, "a") for i, t in enumerate([*LINES, *UNSEEN]))]).write.parquet(f"{folder}/documents.parquet")
    texts = sorted((str(r.doc_id), r.text or "") for r in queries.table(spark, folder, "documents").collect())
    got = queries.personal_data(spark, folder).collect()
    line = lambda spans: ",".join(f"{pii.KINDS[k]}:{a}:{b}" for a, k, b in spans)
    want = [(i, *(sum(s[1] == k for s in plain_spans(t)) for k in range(4)), hashlib.sha256(line(plain_spans(t)).encode()).hexdigest()) for i, t in texts]
    assert sorted((str(r.doc_id), r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in got) == sorted(want)
    plain = {i: line(plain_spans(t)) for i, t in texts if i != "8"}
    assert all(set(plain[str(r.doc_id)].split(",")) - {""} <= set(r.spans.split(",")) for r in got if r.doc_id != 8)
