"""SentencePiece encoding and decoding, against the library."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st

from scamsieve.llm import pieces

LONG = "word " * 40_000


@pytest.fixture(scope="module")
def codecs():
    model = pieces.read_model()
    return model, pieces.Codec(model), sentencepiece.SentencePieceProcessor(model_proto=model)


@settings(max_examples=500, deadline=None)
@given(text=st.text(alphabet="etaionst, ▁\n\t\0é漢ﬁ🙂<s>01", max_size=60) | st.text(max_size=40))
def test_ids_equal_the_library(codecs, text):
    _, codec, library = codecs
    ids = codec.encode([text])[0]
    assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)
    assert codec.decode(ids) == text.replace("▁", " ").encode()


@settings(max_examples=500, deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=12))
@example(ids=[35])  # the byte of a blank
@example(ids=[1, 35, 35, 300])
@example(ids=[197, 1, 131])  # the two bytes of a character, apart
def test_any_ids_decode_as_in_the_library(codecs, ids):
    _, codec, library = codecs
    assert codec.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids).encode()


def test_documents(spark, codecs):
    model, _, library = codecs
    texts = [None, "", "a" * 3000 + " " * 3000 + "<s> b", LONG, "twice", "twice"]
    rows = spark.createDataFrame([(i, t, "made up", 0) for i, t in enumerate(texts)], "doc_id long, text string, ids string, n_tokens int")
    got = pieces.with_piece_digests(rows, model).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert pieces.with_piece_digests(rows.limit(0), model).count() == 0


def test_other_models_are_refused():
    with pytest.raises(Exception):
        pieces.Codec(b"made up for the test: not a model")
