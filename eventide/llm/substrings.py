"""Substring deduplication by content-defined chunking.

A gear rolling hash runs over the bytes of a text and is read at the start of each
word.  A chunk starts where that hash is the smallest of ``WINDOW`` neighbouring
words, so the cuts depend on nearby text alone: a passage that appears in two
documents is cut in the same places, whatever stands before it, and no chunk is
longer than ``WINDOW`` words.  Compared by digest are stretches: the shortest runs
of consecutive chunks that hold ``MIN_WORDS`` words.  A stretch that a document with
a smaller id holds too, in one piece, is repeated, and the first document keeps it.
Phrases that are shorter may recur in any number of documents and stay.  Consecutive
stretches that the same document holds first form a repeated passage.
The partial chunks at a passage's two ends hold at most 17 words, so every passage
of over 50 words that two documents share is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import store

WINDOW = 8        # words among which one chunk starts
MIN_WORDS = 33    # words of whole chunks that one earlier document must hold in one piece
MOST_HOT = 1000   # at most this many stretches are hot enough to be split
SALTS = 64        # tasks that share the copies of a hot stretch
GEAR_STEPS = 3    # the rolling hash covers 2**3 bytes
BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
GEAR = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, 256, np.uint64)


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """Gear hash of the 8 bytes up to each position: h = (h << 1) + gear[byte], with older bytes left out."""
    h = GEAR[data]
    for step in range(GEAR_STEPS):
        back = 1 << step
        h[back:] = h[back:] + (h[:-back] << np.uint64(back)) if back < h.size else h[back:]
    return h


def chunk_cuts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where chunks start (and the end of the text), and the number of words in each chunk."""
    blank = BLANKS[data]
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    if not starts.size:
        return np.zeros(1, np.int64), np.zeros(0, np.int64)
    ends = np.minimum(starts + 7, data.size - 1)
    order = rolling_hash(data)[ends]
    if starts.size > WINDOW:
        lowest = np.lib.stride_tricks.sliding_window_view(order, WINDOW).argmin(axis=1)
        chosen = np.zeros(starts.size, bool)
        chosen[np.arange(lowest.size) + lowest] = True
        first = np.union1d([0], np.flatnonzero(chosen))
    else:
        first = np.zeros(1, np.int64)
    return np.append(starts[first], data.size), np.diff(np.append(first, starts.size))


def stretches(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First chunk of each stretch and the chunk after its last one, both ascending, from the number of words in each chunk.

    A stretch is the shortest run that holds ``min_words`` words from its first chunk
    on or up to its last one.  With both kinds, the stretches inside a shared passage
    reach its first and its last whole chunk.
    """
    before = np.concatenate([[0], np.cumsum(words)])
    first = np.flatnonzero(before + min_words <= before[-1])
    last = np.flatnonzero(before >= min_words)
    starts = np.concatenate([first, np.searchsorted(before, before[last] - min_words, side="right") - 1])
    stops = np.concatenate([np.searchsorted(before, before[first] + min_words), last])
    return np.divmod(np.unique(starts * before.size + stops), before.size)


def text_stretches(data: bytes, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop of each of a text's stretches in bytes, and the number of words before each chunk at their edges."""
    cuts, words = chunk_cuts(np.frombuffer(data, np.uint8))
    edges = np.stack(stretches(words, min_words))
    return *cuts[edges], np.concatenate([[0], np.cumsum(words)])[edges]


def stretch_digests(docs: DataFrame, min_words: int) -> DataFrame:
    """``docs(doc_id, text)`` to a row for each stretch: ``(doc_id, text_key, at, digest)``; ``at`` numbers a text's stretches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, digests, sizes = batch.slice(at, 500), [], []
                for text in part["text"]:
                    data = text.as_buffer() or b""
                    start, stop, _ = text_stretches(data, min_words)
                    view = memoryview(data)
                    digests += [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(start.tolist(), stop.tolist())]
                    sizes.append(start.size)
                rows = pa.array(np.repeat(np.arange(part.num_rows), sizes))
                places = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(rows), part["text_key"].take(rows), pa.array(places),
                                                  pa.array(np.array(digests, np.uint64).view(np.int64))], ["doc_id", "text_key", "at", "digest"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(run, "doc_id long, text_key long, at int, digest long")


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Runs of stretches that a document with a smaller id holds too: ``(doc_id, text_key, runs)``, one row per text that has any.

    ``runs`` is an array of ``(first, last, first_doc_id)``, the numbers of a run's first
    and last stretch and the first document that holds them.
    """
    last = F.lit((1 << 63) - 1)
    found = stretch_digests(docs.select(F.coalesce("doc_id", last).alias("doc_id"), "text"), min_words)
    # Counting per digest first leaves one row per repeated stretch.
    shared = store(found.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"), F.count("*").alias("copies"))
                   .where("first_doc_id < last").drop("last"), "shared-stretches")
    # Fewer than MOST_HOT digests can have more than that part of all copies; their rows are dealt to SALTS tasks each.
    total = shared.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    is_hot = F.col("copies") * MOST_HOT > total
    hot = shared.where(is_hot).select("digest", F.lit(SALTS).alias("salts"))
    salted = shared.select("digest", "first_doc_id", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))).alias("salt"))
    dealt = (found.join(F.broadcast(hot), "digest", "left")
             .withColumn("salt", F.pmod(F.xxhash64("doc_id", "at"), F.coalesce("salts", F.lit(1))).cast("int")).drop("salts"))
    repeats = dealt.join(salted, ["digest", "salt"]).where("doc_id > first_doc_id").select("doc_id", "text_key", "first_doc_id", "at")
    order = Window.partitionBy("doc_id", "text_key", "first_doc_id").orderBy("at")
    runs = (repeats.distinct().withColumn("run", F.col("at") - F.row_number().over(order)).groupBy("doc_id", "text_key", "first_doc_id", "run")
            .agg(F.min("at").alias("first"), F.max("at").alias("last")))
    return (runs.groupBy(F.nullif("doc_id", last).alias("doc_id"), "text_key")
            .agg(F.collect_list(F.struct("first", "last", "first_doc_id")).alias("runs")))


PASSAGES = "array<struct<start: int, stop: int, words: int, first_doc_id: bigint>>"


def passages(text: Column, runs: Column, min_words: int) -> Column:
    """The runs of a text as passages in its bytes, in ascending order; NULL where there are no runs."""
    schema = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("words", pa.int32()), ("first_doc_id", pa.int64())]))

    @F.arrow_udf(PASSAGES)
    def run(texts: pa.Array, all_runs: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, all_runs.to_pylist()):
            if not found:
                rows.append(None)
                continue
            start, stop, words = text_stretches(text.as_buffer(), min_words)
            spans = []
            for r in found:
                first, last = r["first"], r["last"]
                spans.append((int(start[first]), int(stop[first:last + 1].max()), int(words[1, first:last + 1].max() - words[0, first]), r["first_doc_id"]))
            rows.append([dict(zip(("start", "stop", "words", "first_doc_id"), span)) for span in sorted(spans)])
        return pa.array(rows, schema)

    # Texts without runs stay where they are.
    return run(F.when(runs.isNotNull(), text), runs)


def with_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """``docs`` as ``doc``, with ``spans``: the passages that an earlier document holds (NULL if none)."""
    runs = repeated_runs(docs, min_words)
    whole = docs.select(F.struct("*").alias("doc"))
    # The few runs are hashed, so that the texts need no sorting.
    joined = whole.join(runs.hint("shuffle_hash"), F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("doc.text") == F.col("text_key")), "left")
    return joined.select("doc", passages(F.col("doc.text"), F.col("runs"), min_words).alias("spans"))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``docs(doc_id, text)`` that a document with a smaller id holds too.

    Returns ``(doc_id, start, stop, words, first_doc_id)``: the passage's bytes in the
    text and the first document that holds them.  Passages with different first
    documents may overlap.
    Rows with equal ids, exact repeats among them, count as one document and do not
    repeat each other; documents without an id come last.  NULL, empty and blank
    texts hold no passage.
    """
    return with_passages(docs.select("doc_id", "text"), min_words).select("doc.doc_id", F.explode("spans").alias("span")).select("doc_id", "span.*")


def without(text: Column, spans: Column) -> Column:
    """The text less the byte ranges in ``spans``, an array of ``(start, stop)`` in ascending order."""
    data = text.cast("binary")
    size = F.octet_length(data)
    part = lambda a, b: F.substring(data, a + 1, F.greatest(b - a, F.lit(0)))
    before = F.transform(spans, lambda s, k: part(F.when(k == 0, 0).otherwise(F.get(spans, k - 1)["stop"]), s["start"]))
    rest = part(F.element_at(spans, -1)["stop"], size)
    return F.aggregate(F.concat(before, F.array(rest)), F.lit(b""), lambda a, b: F.concat(a, b)).cast("string")


def drop_repeats(docs: DataFrame, min_words: int = MIN_WORDS, ranges: str | None = None) -> DataFrame:
    """``docs`` with every repeated passage cut out of all but its first document; columns stay as they are.

    ``ranges`` names a further column for what was cut: an array of ``(start, stop,
    words, first_doc_id)`` in the bytes of the text as it was, empty if it is whole.
    """
    found = with_passages(docs, min_words)
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(without(F.col("doc.text"), F.col("spans")))
    cut = found.select(F.col("doc").withField("text", text).alias("doc"), F.coalesce("spans", F.array()).alias("spans"))
    return cut.select("doc.*", *([F.col("spans").alias(ranges)] if ranges else []))
