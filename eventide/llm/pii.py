"""Personal data in texts: e-mail and IP addresses, payment card and phone numbers.

Patterns find what is written in the usual way.  A linear-chain conditional random
field adds what is not: addresses with a written-out "at" and "dot", phone numbers
without a country code, numbers with other separators.  Its features are the shapes
of a word and its neighbours, so it learns from a small table of labelled lines.
It reads every word of a text, and texts of like length are decoded side by side.
What the field finds must still hold what its kind needs, such as a card
number's check digit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from eventide.llm.words import WORD

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_NUMBER = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
LETTER = re.compile(r"[^\W\d_]")


def passes_luhn(digits: str) -> bool:
    """Whether a number's last digit is its check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def is_card(digits: str) -> bool:
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def is_ip_part(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap, found from their @ signs so that long words cost no more than short ones."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def usual_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of everything written in the usual way, in that order."""
    found = [(a, EMAIL, b) for a, b in emails(text)]
    if DIGIT.search(text):
        found += [(m.start(), IP, m.end()) for m in IP_NUMBER.finditer(text) if all(map(is_ip_part, m.groups()))]
        found += [(m.start(), CARD, m.end()) for m in CARD_NUMBER.finditer(text) if m.end() - m.start() > 13 and is_card(re.sub("[ -]", "", m[0]))]
        if "+" in text:
            found += [(m.start(), PHONE, m.end()) for m in PHONE_NUMBER.finditer(text) if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found)


# Made-up lines to learn from; what stands in braces is personal data.
LABELLED = """
call me on {phone:555-014-7788} after six
our office number is {phone:(030) 5550 1477} on weekdays
phone: {phone:030 555 014 77}
fax {phone:030/55501477} or by letter
ask {phone:0221/5550147} on friday
tel. {phone:0171 5550147} in the evening
mobile {phone:0171-555-01477} please
ring {phone:(212) 555-0147} and ask for me
text {phone:212.555.0147} any time
you can reach her at {phone:555 014 7788} today
his number {phone:001 212 555 0147} has changed
dial {phone:00 49 30 5550147} from abroad
{phone:(017) 555-0147} is the number of the shop
whatsapp {phone:212 555 0147} thanks
the hotline {phone:800-555-0147} is free
write to {email:jane.doe at example dot com} about it
mail {email:jane (at) example (dot) com} for details
{email:office (at) house (dot) org} is watched at night
then try {email:paul (at) post (dot) net} too
contact {email:jane [at] example [dot] org} with questions
reach me: {email:j.doe [at] mail.example.com} or call
her address is {email:jane_doe(at)example.org} at work
send it to {email:info at shop.example dot net} today
{email:max at example dot de} will answer you
email {email:max dot muster at example dot de} soon
ask {email:jane.doe at example.com} for the key
address {email:jane @ example.com} with a blank
or {email:max.muster @ example.org} if she is out
server {ip:10 . 20 . 30 . 40} did not answer
blocked {ip:192[.]0[.]2[.]15} at the wall
ping {ip:10[.]0[.]0[.]1} first
seen at {ip:172[.]16[.]254[.]3} twice
the host {ip:192-0-2-15} sent it
from {ip:192 dot 0 dot 2 dot 15} last night
login from {ip:198[.]51[.]100[.]7} was refused
card {card:4000.0012.3456.7899} was charged
paid with {card:4000/0012/3456/7899} on monday
my visa {card:4000_0012_3456_7899} has expired
number {card:4000.0012.3456.7899} exp 12/29
charge {card:4000  0012  3456  7899} please
in 2024 we sold 1,200 units at 19.99 each
the meeting is on 12.03.2026 at 10:30 in room 204
version 2.14.3 of the tool fixes 17 bugs
see section 4.2.1 on page 118 of the manual
order 2026-000-1234 was shipped on 2026-03-02
invoice no. 20260302-0017 is due in 30 days
the flat has 3 rooms and 84 m2 for 1.250 euros
isbn 978-3-16-148410-0 is out of print
it rose from 1 200 000 to 1 450 000 in 10 years
between 1914 and 1918 some 100 000 people left
chapter 12 verse 7 to 11
the score was 3-2 after 90 minutes
population 83 200 000 in 2023
part number 4711-0815-99 fits both
id 9f86d081884c7d65 of commit 1a2b3c4
token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce" in the log
it costs 15 000 000 000 a year
flight lh 400 leaves at 13:05 from gate b42
add 250 g flour 3 eggs and 100 ml milk
he was born on 4 july 1976 in austin
width 1920 height 1080 depth 24
from 1990-01-01 to 1999-12-31 and later
case 12-345 of 2019 was closed
10 20 30 40 50 60 and so on
the series 1 2 3 5 8 13 21 goes on
licensed under cc by 4.0 and gpl version 3.
3.14159 26535 89793 are digits of pi
tracking 1234 5678 9012 3456 7890 12 is late
the dot at the end of the line
meet at the dot on the map
follow @example for more news
we were at example street 5
the sum of 100.50 and 200.75 is 301.25
coordinates 52.5200 13.4050 north of here
timestamp 1772409600000 in the file
on 02/03/2026 we met at 9 am
error 404 at line 128 column 7
"""

WORDS = re.compile(WORD)
EDGES = "\"'<>*#$%&|:;,!?=.`~^\\"
STATES = 1 + 2 * len(KINDS)   # outside, then the first word and the further words of each kind
SLOTS = 21             # features of a word and its neighbours
IMPOSSIBLE = -1e9
TRAINING_STEPS = 250
PENALTY = 0.03         # on squared weights
PADDED_WORDS = 200_000   # words that are decoded side by side
KEPT_SHAPES = 1 << 14  # shapes whose scores are kept from one text to the next
UNLEARNT = "ß"         # a letter that no learnt word has
NEAR = (-2, -1, 1, 2)  # neighbours that a word sees


def shape(word: str) -> str:
    """A word with all letters and digits made equal; other characters stay."""
    word = word.lower()
    return "a" * len(word) if word.isalpha() else DIGIT.sub("9", LETTER.sub("a", word))


def word_features(word: str) -> tuple[str, ...]:
    """What the field sees of a word: its shape in full, its outline and, for short plain words, the word itself."""
    full = shape(word)
    outline = re.sub(r"(.)\1+", r"\1", full)
    return (full if len(full) < 20 else "long", "outline " + outline[:20], f"{min(full.count('9'), 20)} digits", "signs " + "".join(sorted(set(full))),
            "word " + (word.lower() if len(full) < 10 and "9" not in full else ""))


def trimmed(text: str, start: int, stop: int) -> tuple[int, int]:
    """A word's range without punctuation at its edges."""
    word = text[start:stop]
    left = len(word) - len(word.lstrip(EDGES))
    return (start + left, start + len(word.rstrip(EDGES))) if left < len(word) else (start, stop)


class ShapeField:
    """The conditional random field: weights of features by state, and of states by the one before."""

    def __init__(self, lines: list[tuple[list[str], list[int]]], steps: int = TRAINING_STEPS):
        """Fits words and their states; starts from zero and uses all lines at each step, so that reruns agree."""
        self.names: dict[str, int] = {}
        self.kept: dict[str, np.ndarray] = {}
        ids = [self.features(words, learn=True) for words, _ in lines]
        self.weights, self.moves = np.zeros((len(self.names) + 1, STATES)), np.zeros((STATES, STATES))
        self.allowed = np.array([[q % 2 == 1 or q == 0 or p in (q, q - 1) for q in range(STATES)] for p in range(STATES)])
        x, mask = self.pad(ids)
        y = np.zeros(mask.shape, np.int64)
        for row, (_, states) in enumerate(lines):
            y[row, :len(states)] = states
        gold, gold_moves = np.eye(STATES)[y] * mask[..., None], np.zeros_like(self.moves)
        np.add.at(gold_moves, (y[:, :-1][mask[:, 1:]], y[:, 1:][mask[:, 1:]]), 1)
        means, squares = [0.0, 0.0], [0.0, 0.0]
        for step in range(1, steps + 1):
            share, share_moves = self.marginals(x, mask)
            slope = np.zeros_like(self.weights)
            np.add.at(slope, x, (gold - share)[:, :, None, :])
            slopes = (slope - PENALTY * self.weights, gold_moves - share_moves - PENALTY * self.moves)
            for k, (values, g) in enumerate(zip((self.weights, self.moves), slopes)):
                means[k], squares[k] = 0.9 * means[k] + 0.1 * g, 0.99 * squares[k] + 0.01 * g * g
                values += 0.1 * means[k] / (1 - 0.9 ** step) / (np.sqrt(squares[k] / (1 - 0.99 ** step)) + 1e-8)
            self.weights[0] = 0

    def features(self, words: list[str], learn: bool = False) -> np.ndarray:
        """Feature numbers of each word and its neighbours; 0 stands for none or unknown."""
        seen = [word_features(w) for w in words]
        found = np.zeros((len(words), SLOTS), np.int64)
        for at in range(len(words)):
            names = [*seen[at]]
            for near in NEAR:
                if 0 <= at + near < len(words):
                    names += [f"{near} {n}" for n in seen[at + near][1:]]
            for slot, name in enumerate(names[:SLOTS]):
                found[at, slot] = self.names.setdefault(name, len(self.names) + 1) if learn else self.names.get(name, 0)
        return found

    @staticmethod
    def pad(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        mask = np.arange(max(map(len, ids))) < np.array([len(i) for i in ids])[:, None]
        x = np.zeros((*mask.shape, SLOTS), np.int64)
        x[mask] = np.concatenate(ids)
        return x, mask

    def scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of the states at each word and of moves between them; the first word may not continue anything."""
        here = sum(self.weights[x[:, :, slot]] for slot in range(SLOTS))
        here[:, 0, 2::2] += IMPOSSIBLE
        return here, np.where(self.allowed, self.moves, IMPOSSIBLE)

    def marginals(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected states of each word and expected moves, by the forward and backward sums."""
        here, moves = self.scores(x)
        total = lambda v, axis: np.logaddexp.reduce(v, axis=axis)
        ahead, back = [here[:, 0]], [np.zeros_like(here[:, 0])]
        for t in range(1, here.shape[1]):
            ahead.append(np.where(mask[:, t, None], total(ahead[-1][:, :, None] + moves, 1) + here[:, t], ahead[-1]))
        for t in range(here.shape[1] - 1, 0, -1):
            back.append(np.where(mask[:, t, None], total(moves + (here[:, t] + back[-1])[:, None, :], 2), back[-1]))
        back.reverse()
        norm = total(ahead[-1], 1)
        share = np.exp(np.stack(ahead, 1) + np.stack(back, 1) - norm[:, None, None]) * mask[..., None]
        pairs = np.zeros_like(self.moves)
        for t in range(1, here.shape[1]):
            both = ahead[t - 1][:, :, None] + moves + (here[:, t] + back[t])[:, None, :] - norm[:, None, None]
            pairs += np.exp(both[mask[:, t]]).sum(axis=0)
        return share, pairs

    def known_as(self, word: str) -> str:
        """All that the field knows of a word: the word itself if it was learnt, else its shape."""
        start, stop = trimmed(word, 0, len(word))
        word = word[start:stop]
        return low if len(word) < 10 and f"word {(low := word.lower())}" in self.names else shape(word).replace("a", UNLEARNT)

    def word_scores(self, word: str) -> np.ndarray:
        """What a word adds to the scores of the states at its own place, then at the places that see it as each of ``NEAR``."""
        found = self.kept.get(word)
        if found is None:
            own = word_features(word)
            seen = [own, *([f"{near} {name}" for name in own[1:]] for near in NEAR)]
            found = np.stack([self.weights[[self.names.get(name, 0) for name in names]].sum(axis=0) for names in seen])
            if len(self.kept) >= KEPT_SHAPES:
                self.kept.clear()
            self.kept[word] = found
        return found

    def decode(self, lines: list[list[str]]) -> list[np.ndarray]:
        """The likeliest states of each line of words, by Viterbi's rule over all lines at once."""
        order = sorted(range(len(lines)), key=lambda n: -len(lines[n]))
        sizes = np.array([len(lines[n]) for n in order])
        known = {word: self.known_as(word) for word in set().union(*lines)}
        rows = {name: row for row, name in enumerate(dict.fromkeys(known.values()), 1)}
        number = {word: rows[name] for word, name in known.items()}
        scores = np.stack([np.zeros((1 + len(NEAR), STATES)), *map(self.word_scores, rows)], axis=1)
        # One row for each place in the lines, with two empty places before and after.
        words = np.zeros((sizes[0] + 4, len(lines)), np.int32)
        for column, n in enumerate(order):
            words[2:2 + len(lines[n]), column] = np.fromiter(map(number.__getitem__, lines[n]), np.int32, len(lines[n]))
        here = sum(scores[k][words[2 + near:2 + near + sizes[0]]] for k, near in enumerate((0, *NEAR)))
        best = np.ascontiguousarray(here.transpose(0, 2, 1))
        best[0, 2::2] += IMPOSSIBLE
        moves = np.where(self.allowed, self.moves, IMPOSSIBLE)
        open_lines = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")   # lines that reach each place
        for t in range(1, sizes[0]):
            n = open_lines[t]
            best[t, :, :n] += (best[t - 1, :, None, :n] + moves[:, :, None]).max(axis=0)
        states = np.zeros((sizes[0], len(lines)), np.int64)
        now = best[sizes - 1, :, np.arange(len(lines))].argmax(axis=1)
        for t in range(sizes[0] - 1, -1, -1):
            n = open_lines[t]
            states[t, :n] = now[:n]
            if t:
                now[:n] = (best[t - 1, :, :n] + moves[:, now[:n]]).argmax(axis=0)
        found = dict(zip(order, (states[:size, column] for column, size in enumerate(sizes))))
        return [found[n] for n in range(len(lines))]


def labelled_words(line: str) -> tuple[list[str], list[int]]:
    """A line with marked personal data to its words and their states."""
    words, states = [], []
    for kind, marked, plain in re.findall(r"\{(\w+):([^}]*)\}|([^{]+)", line):
        text = marked or plain
        for at, word in enumerate(WORDS.finditer(text)):
            a, b = trimmed(text, *word.span())
            words.append(text[a:b])
            states.append(1 + 2 * KINDS.index(kind) + (at > 0) if kind else 0)
    return words, states


@lru_cache(1)
def trained_field() -> ShapeField:
    """The field that the labelled lines give; fitted once in each process."""
    return ShapeField([labelled_words(line) for line in LABELLED.strip().split("\n")])


AT = re.compile(r"\s*(?:[\[({]\s*at\s*[\])}]|\bat\b|@)\s*", re.I)
DOT = re.compile(r"\s*(?:[\[({]\s*(?:dot|\.)\s*[\])}]|\bdot\b)\s*", re.I)
NUMBER_SIGNS = re.compile(r"[0-9 ()./_+-]*")


def holds(kind: int, text: str) -> bool:
    """Whether a found text has all that its kind needs."""
    if kind == EMAIL:
        written = DOT.sub(".", AT.sub("@", text))
        return [*emails(written)] == [(0, len(written))]
    if kind == IP:
        parts = re.split(r"\s*[.-]\s*", DOT.sub(".", text))
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and is_ip_part(p) for p in parts)
    digits = "".join(DIGIT.findall(text))
    return NUMBER_SIGNS.fullmatch(text) is not None and (is_card(digits) if kind == CARD else 10 <= len(digits) <= 15)


def further_spans(field: ShapeField, texts: list[str], known: list[list[tuple[int, int, int]]]) -> list[list[tuple[int, int, int]]]:
    """What the field finds in each text beside the ``known`` spans."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    lines = [(n, words) for n, text in enumerate(texts) if (words := WORDS.findall(text))]
    lines.sort(key=lambda line: len(line[1]))
    while lines:
        # Texts of like length are decoded together; very long ones on their own.
        part = lines[-max(1, PADDED_WORDS // len(lines[-1][1])):]
        del lines[-len(part):]
        for (n, _), states in zip(part, field.decode([words for _, words in part])):
            firsts = np.flatnonzero(states % 2)
            if not firsts.size:
                continue
            text, places = texts[n], [word.span() for word in WORDS.finditer(texts[n])]
            usual = np.array([(a, b) for a, _, b in known[n]]).reshape(-1, 2)
            for first in firsts.tolist():
                last = first
                while last + 1 < states.size and states[last + 1] == states[first] + 1:
                    last += 1
                kind, start, stop = int(states[first]) // 2, trimmed(text, *places[first])[0], trimmed(text, *places[last])[1]
                if not ((usual[:, 0] < stop) & (usual[:, 1] > start)).any() and holds(kind, text[start:stop]):
                    found[n].append((start, kind, stop))
    return found


SPANS = "array<struct<start: bigint, kind: int, stop: bigint, usual: boolean>>"


def personal_data(text: Column) -> Column:
    """All personal data of a text in order, as ``(start, kind, stop, usual)`` in code points.

    ``kind`` is a place in ``KINDS``; ``usual`` tells whether a pattern found it or the
    random field.  Patterns of different kinds may overlap; the field adds only what no
    pattern touches.  NULL, empty and blank texts hold none.
    """
    field = trained_field()   # small, and sent to the tasks
    schema = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("stop", pa.int64()), ("usual", pa.bool_())]))

    @arrow_udf(SPANS)
    def run(column: pa.Array) -> pa.Array:
        rows = []
        for at in range(0, len(column), 500):
            texts = [t or "" for t in column[at:at + 500].to_pylist()]
            usual = [usual_spans(t) for t in texts]
            for found, more in zip(usual, further_spans(field, texts, usual)):
                rows.append([dict(zip(("start", "kind", "stop", "usual"), span)) for span in sorted([(*s, True) for s in found] + [(*s, False) for s in more])])
        return pa.array(rows, schema)

    return run(text)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")
