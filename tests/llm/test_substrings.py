from pyspark.sql import functions as F

from eventide.llm import queries, substrings
from tests.llm.rows import ODD, documents, prose


def test_every_shared_passage_is_found(spark):
    """Passages of 51 words in fresh surroundings, one that only 20 words share, and clean documents."""
    rows = []
    for i in range(150):
        passage = prose(10_000 + i, 51)
        rows += [(1000 + i, f"{prose(i, 30 + i)} {passage} {prose(i + 500, 40)}", "a"),
                 (2000 + i, f"{prose(i + 1000, 7 + i)}\n{passage}\n{prose(i + 1500, 60)}", "a"),
                 (3000 + i, f"{prose(i + 2000, 80)} {' '.join(passage.split()[:20])} {prose(i + 2500, 80)}", "a")]
    docs = documents(spark, [*ODD, *rows])
    found = substrings.repeated_passages(docs).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(2000 + i, 1000 + i) for i in range(150)}
    texts = {i: t.encode() for i, t, _ in rows}
    assert all(33 <= r.words <= 60 and r.words == len(texts[r.doc_id][r.start:r.stop].split()) for r in found)

    cut = substrings.drop_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    new = {r.doc_id: r.text for r in cut.where("doc_id >= 1000").collect()}
    for i in range(150):
        assert new[1000 + i].encode() == texts[1000 + i] and new[3000 + i].encode() == texts[3000 + i]
        assert len(new[2000 + i].split()) <= 67 + i + 18
    odd = cut.where("doc_id < 1000 or doc_id is null").select("doc_id", "text")
    assert sorted(map(tuple, odd.collect()), key=str) == sorted(((i, t) for i, t, _ in ODD), key=str)


def test_phrases_of_several_documents_stay(spark):
    """Earlier documents hold 30 words each of a text, which together cover it; none holds enough of it in one piece."""
    words = prose(20_000, 120).split()
    rows = [(i, f"{prose(21_000 + i, 60)} {' '.join(words[i:i + 30])} {prose(22_000 + i, 60)}", "a") for i in range(0, 95, 5)]
    docs = documents(spark, [*rows, (100, " ".join(words), "a")])
    assert {(r.doc_id, r.text) for r in substrings.drop_repeats(docs).collect()} == {(r.doc_id, r.text) for r in docs.collect()}


def test_passages_stand_in_their_first_document(spark):
    """Two documents' texts side by side are two passages, each held by one of them in one piece."""
    texts = {1: prose(1, 90), 2: prose(2, 90), 3: f"{prose(1, 90)} {prose(2, 90)}"}
    found = substrings.repeated_passages(documents(spark, [(i, t, "a") for i, t in texts.items()])).collect()
    assert sorted((r.doc_id, r.first_doc_id) for r in found) == [(3, 1), (3, 2)]
    assert all(texts[3].encode()[r.start:r.stop].strip() in texts[r.first_doc_id].encode() for r in found)


def test_exact_copies_leave_one(spark):
    text = "é " + prose(1, 300)
    docs = documents(spark, [(3, text, "a"), (1, text, "a"), (1, text, "a"), (None, text, "a")])
    cut = {(r.doc_id, len((r.text or "").split())) for r in substrings.drop_repeats(docs).collect()}
    assert (1, 301) in cut and all(words < 20 for doc_id, words in cut if doc_id != 1)
    assert substrings.drop_repeats(docs.limit(0)).count() == 0


def test_all_texts_come_with_their_ranges(spark, tmp_path):
    passage = prose(5, 60)
    texts = {1: f"{prose(6, 40)} {passage}", 2: f"é {prose(7, 40)} {passage} {prose(8, 40)}", 3: None, 4: "short"}
    documents(spark, [(i, t, "a") for i, t in texts.items()]).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.repeated_passages(spark, str(tmp_path)).collect()}
    assert {i: r.text for i, r in got.items() if i != 2} == {i: t for i, t in texts.items() if i != 2}
    assert [len(got[i].repeats) for i in texts] == [0, 1, 0, 0]
    (cut,), data = got[2].repeats, texts[2].encode()
    assert cut.first_doc_id == 1 and data[cut.start:cut.stop].decode().strip() in passage
    assert got[2].text.encode() == data[:cut.start] + data[cut.stop:]


def test_cutting_ranges(spark):
    spans = F.array(*(F.struct(F.lit(a).alias("start"), F.lit(b).alias("stop")) for a, b in [(0, 2), (3, 5), (8, 9)]))
    assert spark.range(1).select(substrings.without(F.lit("abcdefghi"), spans)).first()[0] == "cfgh"
