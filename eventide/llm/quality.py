"""Quality rules: base counts per document and a hashed n-gram likelihood test.

Every word, every pair of neighbouring words and every word's last characters are
hashed into buckets.  Two multinomials over the buckets are counted, one on trusted
documents and one on all documents, and a document scores the mean log-likelihood
ratio between the two: once over its words and pairs, once over its word endings.
Text of the trusted kind scores around zero or above in both.  Foreign words and
orders of words lower the first score; marks after words lower the second, even
where few documents have them.
Everything runs in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import store
from eventide.llm.words import WORD
from eventide.operators.broadcast import broadcast_if_small

SYMBOLS = r"[#*$%&|<>]"
BLANK = r"[\x20\x09-\x0D]"
ENDING = 2                   # characters of a word's ending
ENDING_BUCKETS = 1 << 13
WORD_BUCKETS = 1 << 16       # for words and pairs, after those for endings
TRUSTED_BROADCAST = 1_000_000   # trusted ids that are broadcast; more meet the documents in a shuffle join
PSEUDO_COUNT = 5             # target n-grams, spread like the corpus, that every bucket starts with
THRESHOLD = -1.0             # mean log-likelihood ratio per word ending below which a document is rejected
WORD_THRESHOLD = -0.1        # the same per word and pair; most are rare and have ratios near 0
PARTS = 4                    # parts of the trusted documents; each is scored by counts of the others
LOW_SHARE = 0.01             # trusted documents that may score lower than the point from which thresholds are set
SCORE_DIGITS = 4             # decimal places of the scores that set the thresholds
ROOM = 0.5                   # room below that point, as a part of its distance from the median
POSITION_BITS = 20           # windows of a text with fewer than 2**20 words are sorted as packed integers


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(windows: Column) -> Column:
    """Number of words that lie in a window found at least twice; ``windows`` holds a hash per three-word window."""
    def starts(ordered: Column, bucket, at) -> Column:
        alike = lambda x, k: F.coalesce((bucket(x) == bucket(F.get(ordered, k)))
                                        & (F.get(windows, at(x)) == F.get(windows, at(F.get(ordered, k)))), F.lit(False))
        return F.transform(F.filter(ordered, lambda x, k: alike(x, k + 1) | alike(x, k - 1)), at)

    def covered(first: Column) -> Column:
        return F.size(F.array_distinct(F.concat(first, F.transform(first, lambda at: at + 1), F.transform(first, lambda at: at + 2))))

    low = (1 << POSITION_BITS) - 1
    packed = F.sort_array(F.transform(windows, lambda h, k: h.bitwiseAND(F.lit(~low)).bitwiseOR(k.cast("long"))))
    pairs = F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("at"))))
    short = let(packed, lambda s: starts(s, lambda x: F.shiftright(x, POSITION_BITS), lambda x: x.bitwiseAND(F.lit(low)).cast("int")))
    long = let(pairs, lambda s: starts(s, lambda x: x["h"], lambda x: x["at"]))
    repeated = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(repeated, let(F.when(F.size(windows) <= low, short).otherwise(long), covered)).otherwise(0)


def duplicate_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(WORD)))
    return F.coalesce(let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))), F.lit(0))


def ending_bucket(word: Column) -> Column:
    """The bucket of a word's ending."""
    return F.pmod(F.xxhash64(F.right(word, F.lit(ENDING))), F.lit(ENDING_BUCKETS)).cast("int")


def word_bucket(word_hash: Column) -> Column:
    """The bucket of a word, by its hash."""
    return (F.pmod(word_hash, F.lit(WORD_BUCKETS)) + ENDING_BUCKETS).cast("int")


def pair_bucket(word_hash: Column, next_hash: Column) -> Column:
    """The bucket of two neighbouring words, by their hashes."""
    return word_bucket(F.xxhash64(word_hash, next_hash))


def likelihood_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with log of target over corpus probability for each bucket.

    The corpus counts cover every document, the target counts of ``ratios`` every
    document named in ``trusted(doc_id, part)``.  ``without`` holds an array for each
    part, whose target counts leave out that part's documents.  A bucket never seen,
    and every bucket without any target document, has ratio 0.
    """
    marked = docs.select("doc_id", "text").join(broadcast_if_small(trusted, TRUSTED_BROADCAST), "doc_id", "left")
    words = marked.select("part", F.array_remove(F.split("text", BLANK), "").alias("word"))
    pairs = words.select("part", F.explode(F.arrays_zip("word", F.slice("word", 2, F.size("word")).alias("next"))).alias("pair"))
    hashes = pairs.select("part", "pair.word", F.xxhash64("pair.word").alias("hash"), F.when(F.col("pair.next").isNotNull(), F.xxhash64("pair.next")).alias("next"))
    buckets = F.array(ending_bucket(F.col("word")), word_bucket(F.col("hash")), F.when(F.col("next").isNotNull(), pair_bucket(F.col("hash"), F.col("next"))))
    parts = [f"part{k}" for k in range(PARTS)]
    counts = (hashes.select("part", F.explode(buckets).alias("bucket")).where("bucket is not null")
              .groupBy("bucket").agg(F.count("*").alias("corpus"), *(F.count_if(F.col("part") == k).alias(name) for k, name in enumerate(parts))))
    unseen = docs.sparkSession.range(ENDING_BUCKETS + WORD_BUCKETS).select(F.col("id").cast("int").alias("bucket"), *(F.lit(0).cast("long").alias(name) for name in ("corpus", *parts)))
    every = (counts.unionByName(unseen).groupBy("bucket").agg(*(F.sum(name).alias(name) for name in ("corpus", *parts)))
             .withColumn("target", sum(map(F.col, parts), F.lit(0))))
    names = ("corpus", "target", *parts)
    totals = every.agg(*(F.sum(name).alias(f"all_{name}") for name in names), F.sort_array(F.collect_list(F.struct("bucket", *names))).alias("seen"))

    def ratios(target) -> Column:
        share = target(lambda name: F.col(f"all_{name}")) / F.nullif(F.col("all_corpus"), F.lit(0))
        ratio = lambda x: F.log((target(lambda name: x[name]) + PSEUDO_COUNT) / (x["corpus"] * share + PSEUDO_COUNT))
        return F.transform("seen", lambda x: F.coalesce(ratio(x), F.lit(0.0)).cast("float"))

    without = F.array(*(ratios(lambda count, name=name: count("target") - count(name)) for name in parts))
    return totals.select(ratios(lambda count: count("target")).alias("ratios"), without.alias("without"))


def measured(docs: DataFrame, ratios: Column) -> DataFrame:
    """Base counts and both scores for every document, which comes as ``doc``."""
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    pieces = docs.select(F.struct("*").alias("doc")).select("doc", F.split(text, BLANK).alias("pieces"))
    words = pieces.select("doc", F.array_remove("pieces", "").alias("words"), (F.length(text) - F.size("pieces") + 1).cast("long").alias("word_chars"))
    hashed = words.select("doc", "words", "word_chars", F.size("words").cast("long").alias("n_words"),
                          F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"), ratios.alias("ratios"))
    window = lambda h, at: F.xxhash64(h, F.get("hashes", at + 1), F.get("hashes", at + 2))
    windows = F.transform(F.slice("hashes", 1, F.greatest(F.size("hashes") - 2, F.lit(0))), window)
    total = lambda values, bucket: F.aggregate(values, F.lit(0.0), lambda s, x: s + F.get("ratios", bucket(x)))
    pairs = F.transform(F.slice("hashes", 1, F.greatest(F.size("hashes") - 1, F.lit(0))), lambda h, at: pair_bucket(h, F.get("hashes", at + 1)))
    mean = lambda sum_of_ratios, n: F.when(F.col("n_words") > 0, sum_of_ratios / n).otherwise(0.0)
    counts = F.struct(
        "n_words", "word_chars", (F.size(F.split(text, SYMBOLS)) - 1).cast("long").alias("n_symbols"),
        duplicate_lines(text).cast("long").alias("n_dup_lines"),
        let(windows, repeated_words).cast("long").alias("n_repeat_words"),
        mean(total("words", ending_bucket), F.col("n_words")).alias("score"),
        mean(total("hashes", word_bucket) + total(pairs, lambda bucket: bucket), 2 * F.col("n_words") - 1).alias("word_score"))
    # A generator is a barrier: a later filter on the verdict would otherwise be pushed down with copies of
    # the word arrays inside the functions that walk them, and take quadratic time.
    found = hashed.select("doc", F.explode(F.array(counts)).alias("counts")).select("doc", "counts.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.withColumn("base_failed", failed)


def least_scores(docs: DataFrame, trusted: DataFrame, without: Column) -> DataFrame:
    """One row: how low the scores of trusted documents go, with some room below.

    Every document in ``trusted(doc_id, part)`` is scored by the ratios that leave out its part.
    """
    known = docs.select("doc_id", "text").join(broadcast_if_small(trusted, TRUSTED_BROADCAST), "doc_id")
    scores = measured(known, F.get(without, F.col("doc.part"))).where("not base_failed")
    # Percentiles keep each distinct value; rounded scores have few, however many the documents are.
    at = lambda name, share: F.percentile(F.round(name, SCORE_DIGITS), F.lit(share))
    room = lambda name: (at(name, LOW_SHARE) - ROOM * (at(name, 0.5) - at(name, LOW_SHARE))).alias(name)
    return scores.agg(room("score"), room("word_score"))


def judge(docs: DataFrame, trusted_ids: DataFrame, threshold: float = THRESHOLD, word_threshold: float = WORD_THRESHOLD) -> DataFrame:
    """Base counts and verdict for every document.

    The result has the column ``doc`` (the whole input row) and ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``score`` (of the endings), ``word_score`` and ``kept``.  A
    document fails the base rules with fewer than 50 words or with over half of its
    words in repeated three-word windows; the others are kept if their scores reach
    ``threshold`` and ``word_threshold``.  All trusted documents are counted, and each is
    also scored by counts that leave it out; where these scores go lower, as in small
    collections or rare languages, so do the thresholds.  NULL, empty and blank texts
    have no words and fail.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).cast("int").alias("part")
    trusted = trusted_ids.select("doc_id").where("doc_id is not null").distinct().select("doc_id", part)
    counted = store(likelihood_ratios(docs, trusted), "ratios")
    ratios = counted.select("ratios").scalar()
    least = store(least_scores(docs, trusted, counted.select("without").scalar()), "least-scores")
    reaches = lambda name, limit: F.col(name) >= F.least(F.lit(limit), least.select(name).scalar())
    return measured(docs, ratios).withColumn("kept", ~F.col("base_failed") & reaches("score", threshold) & reaches("word_score", word_threshold))
