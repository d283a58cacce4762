"""Piece ids against the sentencepiece library."""

from __future__ import annotations

import hashlib
import itertools
import random
import time
from array import array

import pytest
from sentencepiece import SentencePieceProcessor

from creditlake.llm import pieces

# Made-up texts with characters that encoders treat in special ways.
ODD_TEXTS = [
    None, "", " ", "  ", "\n\t ", "a  b   ", "▁x ▁", "<s>a</s><unk>", "<0x0A>", "é é ﬁ", "\x00a\r\n", "日本語 ２３ ½", "👩‍👩‍👧 😀", "a​b", "ab" * 2000, " " * 999,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=pieces.model_bytes(None))


def test_encoding_equals_the_library(spark, library):
    rng = random.Random(5)
    letters = "aeioustrn'sdm .,<|>Σé́\n\t\xa0 0１½😀ß▁日"
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(500)] + ["same"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as ids", "2 as decoded")
    rows = {row.doc_id: row for row in pieces.encoding_digests(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = [*library.encode(text or ""), 2]
        assert rows[i].n_tokens == len(ids), text
        assert rows[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), text
        assert rows[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest(), text


def test_texts_come_back(spark):
    texts = ["Zwei  Wörter, one tab\there. 😀", "", " x"]
    docs = spark.createDataFrame([(text, i) for i, text in enumerate(texts)], "text string, `odd name` int")
    encoded = pieces.encode(docs)
    assert encoded.columns == ["odd name", "ids"]
    assert [row.text for row in pieces.decode(encoded).orderBy("`odd name`").collect()] == texts
    assert pieces.encode(docs.limit(0)).count() == 0


def test_a_very_long_word_takes_seconds(library):
    word = "ab" * 100_000
    start = time.perf_counter()
    ids = pieces.PieceEncoder(pieces.model_bytes(None)).merge("▁" + word)
    assert time.perf_counter() - start < 30 and library.decode(ids) == word


def test_both_agendas_agree():
    encoder, rng = pieces.PieceEncoder(pieces.model_bytes(None)), random.Random(3)
    for length in [1, 2, *range(60, 70), 500]:
        word = "".join(rng.choices("▁aeionrstéß日", k=length))
        assert encoder._merge_short(word) == encoder._merge_long(word)


def test_words_merged_together_have_the_ids_of_each():
    encoder, rng = pieces.PieceEncoder(pieces.model_bytes(None)), random.Random(4)
    # Made-up words; some of their characters have no piece of their own.
    words = ["▁" + "".join(rng.choices("aeionrstthé.,$\n0日😀", [9] * 10 + [1] * 8, k=k)) for k in (0, 1, 2, 3, 8, 15, 63, 64) for _ in range(200)]
    words += ["▁" + word for word in words]
    assert encoder.merge_all(words) == [array("i", encoder.merge(word)).tobytes() for word in words]


def test_new_words_are_not_merged_one_by_one(monkeypatch):
    encoder = pieces.PieceEncoder(pieces.model_bytes(None))
    words = ["".join(letters) for letters in itertools.product("aeinrst", repeat=5)]
    alone = []
    monkeypatch.setattr(encoder, "merge", lambda word: alone.append(word))
    encoder.encode([" ".join(words)])
    assert not alone


def test_a_difference_from_the_library_stops_the_job(monkeypatch):
    encoder = pieces.PieceEncoder(pieces.model_bytes(None))
    monkeypatch.setattr(encoder, "merge", lambda word: [0])
    with pytest.raises(ValueError, match="in the library"):
        encoder.encode(["word"])
