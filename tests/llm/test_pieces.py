"""Merge-type pieces against the sentencepiece library.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from erp_marts.llm import pieces


@pytest.fixture(scope="module")
def model():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=pieces.default_model_path())


@pytest.fixture(scope="module")
def codec():
    return pieces.Codec(pieces.read_vocabulary(pieces.default_model_path()))


def texts() -> list[str]:
    rng = random.Random(3)
    letters = "  \n\t▁abcdeéèthing.,0123日本語🙂​�ﬁ"
    odd = ["", " ", "\x00", "▁x", "a▁b", "<s>hi</s>", "<0x41>", "a" * 3000, " " * 3000, "日本a" * 2000]
    return (odd + [" " * k + "a" + " " * k for k in range(1, 40)] + ["thethe" * k for k in range(1, 30)]
            + ["".join(rng.choice(letters) for _ in range(rng.randint(0, 50))) for _ in range(3000)])


def test_ids_and_texts_equal_the_library(codec, model):
    for text, ids in zip(texts(), codec.encode(texts()), strict=True):
        found = np.frombuffer(ids, "<u4").tolist()
        assert found == model.encode(text, add_bos=True, add_eos=True)
        assert codec.decode(found).decode() == model.decode(found)


def test_any_ids_decode_like_the_library(codec, model):
    rng = random.Random(4)
    for _ in range(3000):
        ids = [rng.randrange(32000) if rng.random() < 0.5 else rng.randrange(3, 259) for _ in range(rng.randint(0, 9))]
        assert codec.decode(ids).decode(errors="replace") == model.decode(ids)


def test_frames(spark, model):
    rows = [(i, text, "x") for i, text in enumerate([None, "", "One two.", "One two.", "  tabs\tand\nlines "])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = pieces.encode(docs)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {
        i: model.encode(text or "", add_bos=True, add_eos=True) for i, text, _ in rows}
    assert {r.doc_id: r.text for r in pieces.decode(encoded).collect()} == {i: text or "" for i, text, _ in rows}
    digests = {r.doc_id: r for r in pieces.round_trip(docs).collect()}
    assert digests[2].decoded_sha256 == hashlib.sha256(b"One two.").hexdigest()
    assert digests[0].n_tokens == 2
    assert pieces.round_trip(docs.limit(0)).collect() == []
