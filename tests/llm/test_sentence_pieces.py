"""Token ids and decoded texts equal what the SentencePiece library gives for whole texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from aftershock.llm import sentence_pieces
from aftershock.llm.sentence_pieces import TextDecoder, TextEncoder, ValueTable, decode_texts, encode_texts, read_model


@pytest.fixture(scope="module")
def model():
    return read_model()


@pytest.fixture(scope="module")
def library(model):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def test_random_texts(model, library):
    rng = random.Random(3)
    parts = [*"ab  \n\t▁é日\x00😀", "the ", "   ", "<s>", "</s>", "́", "ﬁ", "　", "don't", "x" * 9]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(5000)] + ["", " ", "  ", "▁"]
    ids = TextEncoder(model).encode(pa.array(texts, pa.large_string()))
    expected = library.encode(texts, add_bos=True, add_eos=True)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids.to_pylist()] == expected
    assert TextDecoder(model).decode(ids).to_pylist() == library.decode(expected)


def test_any_ids_decode(model, library):
    rng = random.Random(4)
    ids = [[rng.randrange(library.get_piece_size()) for _ in range(rng.randrange(9))] for _ in range(5000)]
    column = pa.array([np.array(i, "<u4").tobytes() for i in ids], pa.large_binary())
    assert TextDecoder(model).decode(column).to_pylist() == library.decode(ids)


def test_table_starts_anew_without_changing_results(model, monkeypatch):
    texts = pa.array([f"word{i} again {i % 7}" for i in range(500)], pa.large_string())
    whole = TextEncoder(model).encode(texts)
    small = TextEncoder(model)
    small.table = ValueTable(small._segment, limit=1000)
    assert pa.concat_arrays([small.encode(texts.slice(i, 50)) for i in range(0, 500, 50)]).equals(whole)


def test_rows(spark, model, library):
    texts = [None, "", " ", "a  b ", "long " * 60_000, " " * 300_000, "x" * 300_000, "same", "same"]
    docs = spark.createDataFrame([(i // 2, t, "t") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    rows = decode_texts(encode_texts(docs, model), model).collect()
    got = sorted((r.doc_id, bytes(r.token_ids), r.text) for r in rows)
    ids = library.encode([t or "" for t in texts], add_bos=True, add_eos=True)
    assert got == sorted((i // 2, np.array(x, "<u4").tobytes(), library.decode(x)) for i, x in enumerate(ids))
    assert decode_texts(encode_texts(docs.limit(0), model), model).count() == 0
    bare = encode_texts(docs.where("text = ''"), model, ends=False).first()
    assert bytes(bare.token_ids) == b""


def test_refuses_pieces_across_words(model, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "MARKER", "e")  # many pieces hold an e behind other letters
    with pytest.raises(ValueError, match="reach from one word"):
        sentence_pieces.load_processor(model)
