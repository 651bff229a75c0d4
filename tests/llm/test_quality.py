import re
from collections import Counter

from pyspark.sql import functions as F

from eventide.llm import quality
from tests.llm.rows import ODD, documents, prose


def plain_counts(text):
    text = text or ""
    word = r"[^\x20\x09-\x0D]+"
    words = re.findall(word, text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(word, line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_counts_and_verdicts(spark):
    good = [(100 + i, prose(i, 120), "a") for i in range(40)]
    junk = [(200 + i, " ".join(w + "%%%" for w in prose(i + 50, 90).split()), "a") for i in range(5)]
    repeats = [(300, "a b c\nd\n\na b c\nd a b c x y", "a"), (301, "one two " * 60, "a"), (302, "a a a a b", "a")]
    docs = documents(spark, [*ODD, *good, *junk, *repeats])
    trusted = spark.createDataFrame([(100 + i,) for i in range(0, 40, 2)] + [(None,), (100,)], "doc_id long")
    rows = quality.judge(docs, trusted).select("doc.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain_counts(row.text), row.doc_id
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        if row.doc_id is not None and 100 <= row.doc_id < 300:
            assert row.kept == (row.doc_id < 200)


def test_junk_with_normal_word_endings_is_rejected(spark):
    """Made-up spam whose words end like those of good texts, and good words in an order that no good text has."""
    good = [(i, prose(i, 120), "a") for i in range(100)]
    spam = [(200 + i, " ".join("$" + w for w in prose(i + 500, 120).split()), "a") for i in range(30)]
    mixed = [(300 + i, " ".join(f"inre anon {w}" for w in prose(i + 600, 150).split() if len(w) > 5), "a") for i in range(30)]
    trusted = spark.createDataFrame([(i,) for i in range(0, 100, 2)], "doc_id long")
    rows = quality.judge(documents(spark, [*good, *spam, *mixed]), trusted).select("doc.doc_id", "base_failed", "score", "word_score", "kept").collect()
    assert {r.doc_id for r in rows if r.kept} == set(range(100)), sorted((r.word_score, r.doc_id) for r in rows)
    assert not any(r.base_failed for r in rows)


def test_rare_languages_of_small_collections_are_kept(spark):
    """Made-up texts of a second language, few of them trusted, judged on documents that nobody labelled."""
    other = lambda seed: prose(seed, 120).translate(str.maketrans("therona", "gümkuzö"))
    docs = [(i, other(i) if i % 8 == 0 else prose(i, 120), "a") for i in range(240)]
    junk = [(300 + i, " ".join(w + "###" for w in (other if i % 2 else lambda n: prose(n, 120))(i + 400).split()), "a") for i in range(10)]
    trusted = spark.createDataFrame([(i,) for i in range(240) if i % 3 == 0], "doc_id long")
    rows = quality.judge(documents(spark, [*docs, *junk]), trusted).select("doc.doc_id", "kept").collect()
    unseen = {r.doc_id: r.kept for r in rows if r.doc_id % 3 and r.doc_id < 300}
    assert sum(unseen.values()) >= 0.99 * len(unseen) and not any(r.kept for r in rows if r.doc_id >= 300)


def test_no_documents_and_no_trusted_ones(spark):
    docs = documents(spark, [(1, prose(1, 100), "a")])
    nobody = spark.createDataFrame([], "doc_id long")
    assert quality.judge(docs, nobody).first().kept
    assert quality.judge(docs.limit(0), nobody).count() == 0


def test_long_texts_are_counted_like_short_ones(spark, monkeypatch):
    monkeypatch.setattr(quality, "POSITION_BITS", 4)
    text = prose(3, 60) + " " + prose(3, 30)
    row = quality.judge(documents(spark, [(1, text, "a")]), spark.createDataFrame([], "doc_id long")).first()
    assert row.n_repeat_words == plain_counts(text)[4] > 0


def test_filters_stay_above_the_word_arrays(spark):
    docs = documents(spark, [(1, prose(1, 40_000), "a")])
    kept = quality.judge(docs, spark.createDataFrame([], "doc_id long")).where("kept")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64" not in plan[:plan.index("Generate")]
    assert kept.count() == 1


def test_every_trusted_document_sets_the_thresholds(spark):
    """Each trusted document is counted, and scored by counts without its own part; nobody is left out of either."""
    docs = documents(spark, [(i, prose(i, 80), "a") for i in range(2_400)])
    trusted = spark.range(2_400).selectExpr("id as doc_id", "int(id % 4) as part")
    row = quality.likelihood_ratios(docs, trusted).first()
    assert max(map(abs, row.ratios)) < 1e-6 and len(row.without) == quality.PARTS
    assert all(max(map(abs, part)) > 1e-3 for part in row.without)
    # Only the documents of one part have low scores, however many the others are.
    level = lambda low: F.array(*(F.array_repeat(F.lit(v), len(row.ratios)) for v in (low, 0.0, 0.0, 0.0)))
    least = quality.least_scores(docs, trusted, level(-3.0)).first()
    assert least.score < -3 and least.word_score < -3
