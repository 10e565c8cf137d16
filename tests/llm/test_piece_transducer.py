"""Piece ids against the SentencePiece library, and exact round trips."""

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from veritab.llm.piece_transducer import MODEL, compile_model, with_decoded, with_pieces


@pytest.fixture(scope="module")
def model():
    return compile_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


PARTS = ["a", "b", "e", " ", "  ", "\n", "the", "▁", "é", "日本", "😀", "1", "\t", "tion", "ing", "\x00", "'s", ".", " un", "ll"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=16).map("".join) | st.text(max_size=30))
def test_ids_equal_the_library(model, library, text):
    ids = model.encode(text)
    assert ids.tolist() == library.encode(text)
    assert model.decode(ids) == text.replace("▁", " ")


def test_whole_documents(spark, model, library, sf0001):
    documents = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    rows = with_decoded(with_pieces(documents, model), model).collect()
    assert len(rows) == documents.count()
    assert all(r.pieces == library.encode(r.text) and r.decoded == r.text for r in rows)
    assert with_pieces(documents, model, decoded=True).collect() == rows


def test_odd_rows(spark, model):
    rows = [(1, None, "x"), (1, "", None), (None, "ab " * 100_000, None), (4, "a" * 300_000, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    got = with_decoded(with_pieces(df, model), model).collect()
    assert [(r.doc_id, r.decoded) for r in got] == [(i, text) for i, text, _ in rows]
    assert got[0].pieces is None and got[1].pieces == []
    assert with_pieces(df.limit(0), model).count() == 0
