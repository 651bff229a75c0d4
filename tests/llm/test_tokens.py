"""Token ids against the tokenizer libraries, and files against what went into them."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventide.llm import pieces, queries, tokenfile
from tests.llm.rows import ODD, documents, prose

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"]), max_size=40), max_size=5))
def test_pieces_equal_the_library(texts):
    codec = pieces.codec(PIECES)
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for text, ids in zip(texts, codec.encode_batch(texts)):
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert codec.decode(ids) == library.decode(ids.tolist())


@settings(max_examples=500, deadline=None)
@given(st.text(st.one_of(st.sampled_from("aBcÉİßΣ \n,.'s<|>%&_-\u0301"), st.characters(exclude_categories=["Cs"])), max_size=30))
def test_word_ids_equal_the_library(text):
    own = tokenfile.tokenizer(WORDS)
    assert own.lowers and own.splits
    assert np.frombuffer(own.encode(text), "<u2").tolist() == own.library.encode(text, add_special_tokens=False).ids


def test_marks_of_special_tokens_keep_their_case():
    own = tokenfile.tokenizer(WORDS)
    for text in ["<|endoftext|>", "<|ENDOFTEXT|>", "A <|EndOfText|>\nB", "a\n\nb \n c"]:
        assert np.frombuffer(own.encode(text), "<u2").tolist() == own.library.encode(text, add_special_tokens=False).ids


def test_pieces_of_long_and_repetitive_words():
    codec = pieces.codec(PIECES)
    pick = random.Random(5)
    texts = ["a" * 9999, "ab" * 4000, " " * 500 + "x", "=-" * 777, "".join(pick.choice("thean") for _ in range(20_000)), prose(1, 2000)]
    for text, ids in zip(texts, codec.encode_batch(texts)):
        assert ids.tolist() == codec.library.encode(text, add_bos=True, add_eos=True)


def test_piece_digests_on_odd_rows(spark):
    docs = documents(spark, ODD)
    got = queries.piece_digests(docs).collect()
    codec = pieces.codec(PIECES)
    want = [(i, *queries.piece_digest(codec.encode_batch([t])[0], codec).values()) for i, t, _ in ODD]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert queries.piece_digests(docs.limit(0)).count() == 0


@given(st.lists(st.integers(0, 1 << 40), max_size=300))
def test_elias_fano_round_trip(values):
    values = np.array(sorted(values), np.int64)
    stored = tokenfile.EliasFano.from_bytes(tokenfile.EliasFano.encode(values).to_bytes())
    assert stored.select(np.arange(values.size)).tolist() == values.tolist()
    if values.size:
        assert stored.select(np.array([values.size - 1, 0])).tolist() == [values[-1], values[0]]


def test_boundaries_take_little_space():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 1000, 10_000))
    assert len(tokenfile.EliasFano.encode(ends).to_bytes()) < 10_000 * 12 / 8


def test_token_files_read_back(spark):
    docs = documents(spark, [*ODD, *((1000 - i, prose(i, i), "a") for i in range(300)), (-5, "<|endoftext|> it's", "a")])
    rows = tokenfile.read_boundaries(tokenfile.write_tokens(docs, WORDS, 2)).collect()
    library = Tokenizer.from_file(WORDS)
    want, start = [], 0
    found = sorted(rows, key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i))
    for row in found:
        assert row.start == start
        start += row.n_tokens
    for doc in docs.collect():
        ids = np.array([*library.encode(doc.text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc.doc_id, ids.size, zlib.crc32(ids.tobytes())))
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows), key=str) == sorted(want, key=str)
    assert tokenfile.read_boundaries(tokenfile.write_tokens(docs.limit(0), WORDS, 2)).count() == 0


def test_other_files_are_refused(tmp_path):
    path = tmp_path / "other"
    path.write_bytes(b"x" * 100)
    with pytest.raises(ValueError, match="not a token file"):
        next(tokenfile.read_documents(str(path)))
