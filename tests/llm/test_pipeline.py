import corpus_pipeline
from eventide.llm import pieces, queries
from tests.llm.rows import prose


def test_stages_on_a_small_corpus(spark, tmp_path):
    passage = prose(999, 60)
    texts = {i: prose(i, 200) for i in range(60)}
    texts[7] = texts[6]
    texts[9] = f"{prose(70, 90)} {passage} {prose(71, 90)}"
    texts[11] = f"{prose(72, 90)} {passage} {prose(73, 90)}"
    texts[13] = " ".join(w + "###" for w in texts[13].split())
    texts[15] = "too short"
    texts[16] = None
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 3) if i != 15], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns
        ids.append({r.doc_id for r in kept.collect()})
    assert ids[0] == set(range(60)) - {13, 15, 16}
    assert ids[1] == ids[2] == ids[0] - {7}
    assert ids[3] <= ids[2]
    codec = pieces.codec(queries.tokenizer_file("piece_bpe_32k.model"))
    encoded = sorted((r.doc_id, r.ids) for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert encoded == sorted((r.doc_id, codec.encode_batch([r.text])[0].tolist()) for r in kept.collect())
