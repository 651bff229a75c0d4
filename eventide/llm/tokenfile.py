"""Token-id files with Elias-Fano encoded document boundaries.

A file holds the ids of its documents end to end, as 16-bit (or 32-bit) integers,
then three monotone sequences in Elias-Fano form: where each document ends, and
its id.  A sequence of n values below u takes about 2 + log2(u / n) bits a value,
and ``select`` finds any value without decoding the rest.  Files cover consecutive
ranges of ``doc_id``; together they hold the table in ascending order.

Layout: ids | ends | doc_ids | trailer (``TRAILER``: eight little-endian 64-bit integers).
"""

from __future__ import annotations

import json
import string
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.storage import open_for_read, open_for_write, shared_folder, store

MAGIC = 0x45464F4B454E31   # identifies the format and its version
TRAILER = "<8q"   # documents, leading NULL ids, smallest id, ids, bytes per id, bytes of ends, bytes of doc_ids, MAGIC
KNOWN_WORDS = 1_200_000   # encoded words a worker remembers before it starts afresh
BLOCK_BYTES = 16      # bytes of a boundary index that share one 32-bit count
READ_TOKENS = 1 << 22   # token ids read at a time


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space."""

    def __init__(self, low_bits: int, size: int, low: np.ndarray, high: np.ndarray):
        self.low_bits, self.size, self.low, self.high = low_bits, size, low, high
        # The directory of select: set bits before each block of bytes.
        ones = np.add.reduceat(np.bitwise_count(high), np.arange(0, high.size, BLOCK_BYTES), dtype=np.uint32) if high.size else np.zeros(0, np.uint32)
        self.before = np.cumsum(ones, dtype=np.uint32) - ones

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Splits each value: its low bits are packed, its high part is a gap in unary."""
        size = values.size
        top = int(values[-1]) if size else 0
        low_bits = max(0, (top // size).bit_length() - 1) if size else 0
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((top >> low_bits) + size, np.uint8)
        high[(values >> low_bits) + np.arange(size)] = 1
        return cls(low_bits, size, np.packbits(bits.astype(np.uint8), bitorder="little"), np.packbits(high, bitorder="little"))

    def select(self, index: np.ndarray) -> np.ndarray:
        """The values at the given positions."""
        block = np.searchsorted(self.before, index.astype(np.uint32), side="right") - 1
        bytes_ = self.high[np.minimum(block[:, None] * BLOCK_BYTES + np.arange(BLOCK_BYTES), self.high.size - 1)]
        bits = np.cumsum(np.unpackbits(bytes_, axis=1, bitorder="little"), axis=1, dtype=np.uint16)
        place = np.argmax(bits == (index - self.before[block] + 1)[:, None], axis=1)
        at = index[:, None] * self.low_bits + np.arange(self.low_bits)
        low = ((self.low[at >> 3].astype(np.int64) >> (at & 7)) & 1) << np.arange(self.low_bits)
        return ((8 * BLOCK_BYTES * block + place - index) << self.low_bits) | low.sum(1, dtype=np.int64)

    def to_bytes(self) -> bytes:
        return struct.pack("<3q", self.low_bits, self.size, self.low.size) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        low_bits, size, low = struct.unpack_from("<3q", data)
        body = np.frombuffer(data, np.uint8, offset=24)
        return cls(low_bits, size, body[:low], body[low:])


class WordTokenizer(dict):
    """A tokenizers-library model that never joins text across spaces.

    Maps a space-free word to its little-endian ids and remembers it.  Where the
    model lower-cases its input, or splits letters from the punctuation after them,
    forms of one word share their ids.
    """

    def __init__(self, file: str):
        super().__init__()
        self.library = Tokenizer.from_file(file)
        self.code, self.width = ("H", 2) if self.library.get_vocab_size() <= 1 << 16 else ("I", 4)
        settings = json.loads(self.library.to_str())
        self.lowers = "Lowercase" in json.dumps(settings["normalizer"])
        self.joins_blanks = json.dumps({"Regex": r"\s+"}) in json.dumps(settings["normalizer"])   # a line break is like a space
        # The rule that cuts runs of letters from runs of other characters.
        self.splits = r"[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+" in json.dumps(settings["pre_tokenizer"])

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(string.punctuation)
        if self.splits and letters != word and letters.isalpha():
            ids = self[letters] + self[word[len(letters):]]
        elif self.lowers and "<" not in word and word.isascii() and (lower := word.lower()) != word:
            ids = self[lower]
        else:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        return array(self.code, self.library.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, without special tokens added; NULL counts as empty."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        text = text or ""
        if self.joins_blanks:
            text = text.replace("\n", " ")
        if self.lowers and "<" not in text and text.isascii():   # the marks of special tokens keep their case
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split(" ")))


@lru_cache(maxsize=2)
def tokenizer(file: str) -> WordTokenizer:
    """The tokenizer of a file, built once per worker process."""
    return WordTokenizer(file)


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encodes ``docs(doc_id, text)`` into files in ascending ``doc_id`` order.

    Returns the stored list of files ``(part, path, tokens, first_token)``.  Every
    task attempt writes a file of its own and only files in the list count, so a
    repeated or lost task leaves no trace.  NULL ids come first, rows with equal ids
    follow each other by their text's hash, and NULL texts are just ``end_id``.
    """
    folder = shared_folder(docs.sparkSession, "tokens")
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text").asc()]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, task = tokenizer(tokenizer_file), TaskContext.get()
        end = np.array([end_id], f"<u{own.width}").tobytes()
        path = f"{folder}/part-{task.partitionId():06d}-{task.taskAttemptId()}"
        lengths, doc_ids, nulls = [], [], 0
        with open_for_write(path) as out:
            for batch in batches:
                for text in batch["text"]:
                    ids = own.encode(text.as_py()) + end
                    out.write(ids)
                    lengths.append(len(ids) // own.width)
                nulls += batch["doc_id"].null_count
                doc_ids.append(batch["doc_id"].drop_null().to_numpy())
            if not lengths:
                return
            ids, ends = np.concatenate(doc_ids), np.cumsum(np.array(lengths, np.int64))
            least = int(ids[0]) if ids.size else 0
            sections = [EliasFano.encode(ends).to_bytes(), EliasFano.encode(ids - least).to_bytes()]
            out.write(b"".join(sections))
            out.write(struct.pack(TRAILER, len(lengths), nulls, least, int(ends[-1]), own.width, *map(len, sections), MAGIC))
        yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "path": [path], "tokens": [int(ends[-1])]})

    ranged = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    files = store(ranged.mapInArrow(write, "part long, path string, tokens long"), "token-files")
    # One row per file: the files' first positions are a running sum over their list.
    return files.selectExpr("*", "sum(tokens) over (order by part) - tokens as first_token")


def read_documents(path: str) -> Iterator[tuple[np.ndarray, np.ma.MaskedArray, np.ndarray, np.ndarray]]:
    """Blocks of a file's documents: positions of their first ids, ``doc_id`` s (NULLs masked), lengths, and the ids end to end."""
    with open_for_read(path) as file:
        size = file.size()
        file.seek(size - struct.calcsize(TRAILER))
        count, nulls, least, tokens, width, ends_size, ids_size, magic = struct.unpack(TRAILER, file.read(struct.calcsize(TRAILER)))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        file.seek(tokens * width)
        ends, doc_ids = EliasFano.from_bytes(file.read(ends_size)), EliasFano.from_bytes(file.read(ids_size))
        file.seek(0)
        at = start = 0
        while at < count:
            block = np.arange(at, min(count, at + 4096))
            stops = ends.select(block)
            fits = max(1, int(np.searchsorted(stops, start + READ_TOKENS, side="right")))
            block, stops = block[:fits], stops[:fits]
            starts = np.concatenate([[start], stops[:-1]])
            known = np.ma.masked_array(np.zeros(block.size, np.int64), mask=block < nulls)
            known[block >= nulls] = doc_ids.select(block[block >= nulls] - nulls) + least
            yield starts, known, stops - starts, np.frombuffer(file.read(int(stops[-1] - start) * width), f"<u{width}")
            at, start = at + block.size, int(stops[-1])


def read_boundaries(files: DataFrame) -> DataFrame:
    """Reads the files of :func:`write_tokens` back: ``(doc_id, start, n_tokens, ids_crc32)`` per document.

    ``start`` counts all ids before the document, over all files; the checksum is
    over its ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for starts, doc_ids, lengths, ids in read_documents(row["path"]):
                    wide, cuts = ids.astype("<u4"), np.cumsum(lengths)
                    sums = [zlib.crc32(wide[b - n:b]) for b, n in zip(cuts.tolist(), lengths.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids.data, mask=np.ma.getmaskarray(doc_ids)), pa.array(starts + row["first_token"]), pa.array(lengths), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("path", "first_token").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
