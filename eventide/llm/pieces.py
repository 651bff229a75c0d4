"""SentencePiece byte-pair encoding and decoding in vectorised merge rounds.

Spaces become ``▁`` and start words; no piece reaches over a word's start, so
words are encoded on their own and repeated ones looked up.  All new words of a
batch lie in one flat array of symbols.  Each round finds every word's pair with
the best rank and merges it, in all words at once, leftmost first; words without
a known pair leave the array, until none is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")
KNOWN_WORDS = 700_000   # encoded words a worker remembers before it starts afresh
UNRANKED = np.iinfo(np.int64).max


class PairTable:
    """Vectorised look-up of symbol pairs in an open-addressed hash table."""

    def __init__(self, pairs: dict[int, tuple[int, int]]):
        bits = max(4, (4 * len(pairs)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys = np.full(1 << bits, -1, np.int64)
        self.ranks = np.full(1 << bits, UNRANKED)
        self.ids = np.zeros(1 << bits, np.int64)
        for key, slot in zip(pairs, self._slots(np.array(list(pairs), np.int64)).tolist()):
            while self.keys[slot] != -1:
                slot = (slot + 1) % self.keys.size
            self.keys[slot] = key
            self.ranks[slot], self.ids[slot] = pairs[key]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of each key; UNRANKED where it is not in the table."""
        slots = self._slots(keys)
        there = self.keys[slots]
        lost = np.flatnonzero((there != keys) & (there != -1))
        while lost.size:
            slots[lost] = (slots[lost] + 1) % self.keys.size
            there = self.keys[slots[lost]]
            lost = lost[(there != keys[lost]) & (there != -1)]
        return self.ranks[slots], self.ids[slots]


class PieceCodec:
    """Encodes and decodes like the library does with the same byte-pair model."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in range(size)]
        self.byte_ids = np.array([self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("the model has pieces that reach over the start of a word")
        # Symbols are piece ids; characters that only occur inside pieces get numbers after them.
        symbols = dict(ids)
        for char in sorted({c for p in ids for c in p}):
            symbols.setdefault(char, len(symbols) + size)
        self.base = max([size, *symbols.values()]) + 1
        scores = sorted({self.library.get_score(i) for i in ids.values()}, reverse=True)
        rank_of_score = {s: r for r, s in enumerate(scores)}
        rank = {p: rank_of_score[self.library.get_score(i)] for p, i in ids.items()}
        pairs = {}
        self.whole_runs = np.ones(len(scores), bool)   # merging one pair never makes a better one with its product
        neighbours = set()
        for piece in ids:
            neighbours.update(zip(piece, piece[1:]))
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in symbols and right in symbols:
                    pairs[symbols[left] * self.base + symbols[right]] = (rank[piece], ids[piece])
                for part in (left, right):
                    if part in rank and rank[part] >= rank[piece]:
                        self.whole_runs[rank[part]] = False
        self.pairs = PairTable(pairs)
        chars = sorted(s for s in symbols if len(s) == 1)
        self.chars = np.array([ord(c) for c in chars], np.int64)
        self.char_symbols = np.array([symbols[c] for c in chars], np.int64)
        self.joined = np.array(sorted(ord(a) << 32 | ord(b) for a, b in neighbours), np.int64)
        self.size = size
        self.decoded = [b"" if self.library.is_control(i) else bytes([int(p[3:5], 16)]) if self.library.is_byte(i)
                        else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.known: dict[str, bytes] = {}

    def _rank(self, symbols: np.ndarray, segment: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of the symbols at ``at`` with their right neighbours in the same segment."""
        after = np.minimum(at + 1, symbols.size - 1)
        left, right = symbols[at], symbols[after]
        joint = (segment[at] == segment[after]) & (after > at) & (left >= 0) & (right >= 0)
        return self.pairs.find(np.where(joint, left * self.base + right, -1))

    def _merge(self, words: list[str]) -> list[bytes]:
        """Piece ids (little-endian, 32 bits) of each non-empty word, by merge rounds over all of them."""
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        found = np.minimum(np.searchsorted(self.chars, points), self.chars.size - 1)
        symbols = np.where(self.chars[found] == points, self.char_symbols[found], -1 - points)
        # A segment ends with its word, or earlier where no piece has the two characters side by side.
        together = points[:-1] << 32 | points[1:]
        near = np.minimum(np.searchsorted(self.joined, together), self.joined.size - 1)
        apart = (word[1:] != word[:-1]) | (self.joined[near] != together)
        segment = np.concatenate([[0], np.cumsum(apart)])
        place = np.arange(points.size)
        done_place, done_symbols = [], []
        rank, merged = self._rank(symbols, segment, place)
        while symbols.size:
            starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
            lengths = np.diff(np.append(starts, symbols.size))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            over = best == UNRANKED
            done_place.append(place[over])
            done_symbols.append(symbols[over])
            chosen = np.flatnonzero((rank == best) & ~over)
            # Of overlapping pairs every other one merges, from the left; where the product could form a better pair, only the first.
            fresh = np.concatenate([[True], np.diff(chosen) != 1]) if chosen.size else np.zeros(0, bool)
            run_start = np.maximum.accumulate(np.where(fresh, np.arange(chosen.size), 0))
            first = np.concatenate([[True], segment[chosen][1:] != segment[chosen][:-1]]) if chosen.size else fresh
            chosen = chosen[((np.arange(chosen.size) - run_start) % 2 == 0) & (first | self.whole_runs[best[chosen]])]
            symbols[chosen] = merged[chosen]
            keep = ~over
            keep[chosen + 1] = False
            moved = np.cumsum(keep) - 1
            symbols, segment, place, rank, merged = (x[keep] for x in (symbols, segment, place, rank, merged))
            beside = np.zeros(symbols.size, bool)
            beside[moved[chosen]] = beside[np.maximum(moved[chosen] - 1, 0)] = True
            changed = np.flatnonzero(beside)
            rank[changed], merged[changed] = self._rank(symbols, segment, changed)
        place, symbols = np.concatenate(done_place), np.concatenate(done_symbols)
        order = np.argsort(place, kind="stable")
        return self._ids(symbols[order], word[place[order]], len(words))

    def _ids(self, symbols: np.ndarray, word: np.ndarray, words: int) -> list[bytes]:
        """Splits final symbols by word; characters without a piece become their UTF-8 bytes' pieces."""
        unknown = np.flatnonzero((symbols < 0) | (symbols >= self.size))
        if unknown.size:
            chars = {int(s): -1 - int(s) if s < 0 else int(self.chars[self.char_symbols == s][0]) for s in np.unique(symbols[unknown])}
            spelled = {s: self.byte_ids[list(chr(c).encode("utf-8", "replace"))] for s, c in chars.items()}
            extra = [spelled[s] for s in symbols[unknown].tolist()]
            times = np.ones(symbols.size, np.int64)
            times[unknown] = [len(e) for e in extra]
            spread, word = np.repeat(symbols, times), np.repeat(word, times)
            spread[np.repeat(np.isin(np.arange(symbols.size), unknown), times)] = np.concatenate(extra)
            symbols = spread
        ids = symbols.astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(word, minlength=words))
        return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def encode_batch(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, with begin and end ids; NULL counts as empty."""
        split = [WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list({w for words in split for w in words if w not in self.known})
        for at in range(0, len(new), 50_000):
            part = new[at:at + 50_000]
            self.known.update(zip(part, self._merge(part)))
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        return [np.frombuffer(b"".join([begin, *map(self.known.__getitem__, words), end]), "<u4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; control ids give nothing, and the space put before the first word is dropped."""
        try:
            text = b"".join(map(self.decoded.__getitem__, ids.tolist())).decode()
        except UnicodeDecodeError:   # byte pieces that form no character
            return self.library.decode(ids.tolist())
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, built once per worker process."""
    return PieceCodec(model_file)


def encode_texts(docs: DataFrame, model_file: str, result, schema: str) -> DataFrame:
    """Encodes every ``docs(doc_id, text)`` row and returns ``result``'s columns for it.

    ``result(ids, codec)`` gets the ids with begin and end and returns a dict of the
    columns that ``schema`` declares besides ``doc_id``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [result(ids, own) for ids in own.encode_batch(part["text"].to_pylist())]
                columns = pa.Table.from_pandas(pd.DataFrame(rows), preserve_index=False)
                yield from columns.add_column(0, "doc_id", part["doc_id"]).to_batches()

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, {schema}")
