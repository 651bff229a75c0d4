import hashlib

import pytest
from pyspark.sql import functions as F

from eventide.llm import fim, queries
from tests.llm.rows import ODD, documents, prose


def plain_version(doc_id, text: str) -> tuple:
    """The same rules over Python's own code points, without chunks."""
    digest, n = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest(), len(text)
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


# Made-up texts: characters of one to four bytes, marks that look like markers, runs without a natural cut.
TEXTS = [prose(1, 3000), "é😀ｗ" * 7000, "a" * 40_000, "́" * 9, "x<P>y", "a<M", "<<S", "P><S", "\n", "\x00b"]


def test_equals_the_plain_version(spark):
    rows = [*ODD, *((100 + i, t, "a") for i, t in enumerate(TEXTS * 30))]
    docs = documents(spark, rows)
    key = F.concat(F.lit("1:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    made = docs.select("doc_id", "text", fim.arrange(F.col("text"), key).alias("made"))
    got = made.select("doc_id", "text", "made.*", fim.restore(F.col("made.output"), F.col("made.form")).alias("restored")).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(r.doc_id, r.text or "")
        assert r.restored == (r.text or "")
    assert docs.limit(0).select(fim.arrange(F.col("text"), F.col("doc_id"))).count() == 0


def test_memo_starts_afresh(monkeypatch):
    monkeypatch.setattr(fim, "KNOWN_BYTES", 2000)
    memo, texts = fim.ChunkMemo(), [t.encode() for t in TEXTS]
    for _ in range(3):
        assert fim.CutTexts(texts, memo).sizes() == [len(t) for t in TEXTS]
    assert memo.held < 2000 + fim.LONGEST_CHUNK + 100


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query(spark, data_root, scale):
    got = queries.fill_in_middle(spark, f"{data_root}/{scale}").collect()
    texts = {r.doc_id: r.text or "" for r in queries.table(spark, f"{data_root}/{scale}", "documents").collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert {r.doc_id for r in got} == set(texts)
    if len(got) == len(texts):
        for r in got:
            assert (r.n, r.form, r.prefix_chars, r.middle_chars) == plain_version(r.doc_id, texts[r.doc_id])[:4]
            assert (r.output_sha256, r.restored_sha256) == (sha(plain_version(r.doc_id, texts[r.doc_id])[4]), sha(texts[r.doc_id]))
