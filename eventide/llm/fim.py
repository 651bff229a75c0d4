"""Fill-in-the-middle documents with cuts at stated code points.

The UTF-8 bytes of a text are cut into chunks where a rolling hash over the last eight
bytes says so, so equal passages give equal chunks in whatever documents they stand.
A chunk's summary is the number of code points that start in it.  Bytes that continue
a code point of the chunk before do not count, so summaries add up over any chunks.
A worker remembers the summaries of chunks by their content, which makes look-ups exact.
Running totals of the summaries give a text's length and the chunk that holds a cut;
only that chunk is searched for the byte where the cut lies.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from eventide.llm.substrings import rolling_hash

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
CHUNK_BITS = 8             # a chunk starts at one of 2**8 positions on average
LONGEST_CHUNK = 1 << 14    # bytes without a cut of their own are cut at this length
KNOWN_BYTES = 64 << 20     # chunk content a worker remembers before it starts afresh
ROWS = 500                 # texts that are laid side by side
ARRANGED = "struct<n: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, output: string>"


def chunk_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the chunks of texts that lie side by side in ``data`` start; ``texts`` holds the texts' own starts."""
    block = 1 << 20
    marked = [texts, np.arange(0, data.size, LONGEST_CHUNK)]
    for at in range(0, data.size, block):
        before = min(at, 7)   # the hash covers eight bytes
        lowest = rolling_hash(data[at - before:at + block])[before:] >> np.uint64(64 - CHUNK_BITS) == 0
        marked.append(at + np.flatnonzero(lowest[1:] & ~lowest[:-1]) + 1)
    starts = np.unique(np.concatenate(marked))
    return starts[starts < data.size]


def starts_code_point(data: np.ndarray) -> np.ndarray:
    """Which bytes are the first of their code point."""
    return (data & 0xC0) != 0x80


class ChunkMemo:
    """Code points per chunk, remembered by content."""

    def __init__(self):
        self.counts: dict[bytes, int] = {}
        self.held = 0

    def count(self, chunk: bytes) -> int:
        found = self.counts.get(chunk)
        if found is None:
            if self.held > KNOWN_BYTES:
                self.__init__()
            found = self.counts[chunk] = int(np.count_nonzero(starts_code_point(np.frombuffer(chunk, np.uint8))))
            self.held += len(chunk) + 100
        return found


MEMO = ChunkMemo()


class CutTexts:
    """Texts side by side, with the running number of code points at every chunk."""

    def __init__(self, texts: list[bytes], memo: ChunkMemo):
        self.whole = b"".join(texts)
        self.data = np.frombuffer(self.whole, np.uint8)
        self.starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        self.chunks = np.append(chunk_starts(self.data, self.starts), self.data.size)
        edges = self.chunks.tolist()
        self.points = np.concatenate([[0], np.cumsum([memo.count(self.whole[a:b]) for a, b in zip(edges, edges[1:])])]).astype(np.int64)
        self.before = self.points[np.searchsorted(self.chunks, self.starts)]   # code points before each text

    def sizes(self) -> list[int]:
        return np.diff(self.before).tolist()

    def byte_at(self, text: int, point: int) -> int:
        """The byte of the whole where code point ``point`` of a text starts, or where the text ends."""
        wanted = int(self.before[text]) + point
        if wanted == self.before[text + 1]:
            return int(self.starts[text + 1])
        chunk = int(np.searchsorted(self.points, wanted, side="right")) - 1
        start, stop = self.chunks[chunk], self.chunks[chunk + 1]
        return int(start + np.flatnonzero(starts_code_point(self.data[start:stop]))[wanted - int(self.points[chunk])])


def draws(key: str) -> list[int]:
    """Four 32-bit numbers that depend on the key alone."""
    digest = hashlib.sha256(key.encode()).digest()
    return [int.from_bytes(digest[at:at + 4], "big") for at in range(0, 16, 4)]


def arrange_texts(texts: list[bytes], keys: list[str], plain_percent: int, suffix_first_percent: int, memo: ChunkMemo) -> list[dict]:
    """One ``ARRANGED`` row for each text; ``keys`` decide cuts and forms."""
    cut = CutTexts(texts, memo)
    rows = []
    for at, (text, key, n) in enumerate(zip(texts, keys, cut.sizes())):
        one, two, form, order = draws(key)
        if not text or PREFIX in text or SUFFIX in text or MIDDLE in text or form % 100 >= 100 - plain_percent:
            rows.append({"n": n, "form": "plain", "output": text})
            continue
        first, second = sorted((one % (n + 1), two % (n + 1)))
        a, b = (cut.byte_at(at, point) - int(cut.starts[at]) for point in (first, second))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if order % 100 < suffix_first_percent:
            form, parts = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
        else:
            form, parts = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
        rows.append({"n": n, "form": form, "prefix_chars": first, "middle_chars": second - first, "output": b"".join(parts)})
    return rows


def arrange(text: Column, key: Column, plain_percent: int = 10, suffix_first_percent: int = 20) -> Column:
    """A text with its middle moved to the end, as a struct of ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``n`` is the text's length in code points.  The key's hash draws two cuts, each
    equally likely at every code point and at the end, and the form: ``psm`` is
    ``<P>prefix<S>suffix<M>middle``, ``spm`` is ``<S>suffix<P>prefix<M>middle``, and
    ``plain`` the text as it is.  Texts that are NULL (taken as empty), empty or hold
    one of the markers are always plain.  Rows with equal keys get equal draws, and a
    NULL key counts as empty.
    """
    fields = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.binary())])

    @arrow_udf(ARRANGED.replace("output: string", "output: binary"))
    def run(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = []
        for at in range(0, len(texts), ROWS):
            rows += arrange_texts(texts[at:at + ROWS].to_pylist(), keys[at:at + ROWS].to_pylist(), plain_percent, suffix_first_percent, MEMO)
        return pa.array(rows, fields)

    arranged = run(F.coalesce(text, F.lit("")).cast("binary"), F.coalesce(key.cast("string"), F.lit("")))
    return arranged.cast(ARRANGED)


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`arrange` was given, from its output and form alone."""
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
