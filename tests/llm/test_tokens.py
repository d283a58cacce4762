"""Token ids: our encoder and the stored files against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from creditlake.llm import bpe, token_files

# Made-up texts with characters that encoders treat in special ways.
ODD_TEXTS = [
    None, "", " \n\t", "a<|endoftext|>b <|startoftext|>C", "ΣΑΣ ΟΔΟΣ İstanbul", "x\x1cy\x1d z\x85w\xa0q",
    "é ́a", "don't we'll I'M x's", "日本語 ２３ ½ ²", "a​b᠎c", "👩‍👩‍👧 😀", "hand, end. ... a.,",
    "a" * 3000, "ab" * 500 + " " + "é" * 700, "the the the",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    letters = "aeioustrn'sdm .,<|>Σσςé́\n\t\x1c\x85 0１½😀ß İ"
    return ODD_TEXTS + ["".join(rng.choices(letters, k=rng.randrange(50))) for _ in range(300)]


def test_encoding_equals_the_library(spark, library, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in bpe.encoding_digests(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert rows[i].n_tokens == len(ids), text
        assert rows[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), text
        assert rows[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest(), text


def test_very_long_words_equal_the_library(library):
    rng = random.Random(2)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = bpe.Encoder(file.read())
    for text in ("".join(rng.choices("etaoinshrdlu", k=200_000)), "a" * 65_537, "!" * 4097, "é" * 3001 + "x"):
        ids = np.frombuffer(encoder.encode([text])[0], "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids


def test_encode_keeps_other_columns_and_replaces_clashing_ones(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 7)], "doc_id long, text string, `odd name` string, ids int")
    encoded = bpe.encode(docs)
    assert encoded.columns == ["doc_id", "odd name", "ids"]
    assert bpe.decode(encoded).first().text == "a</w> b</w>"
    assert bpe.encode(docs.limit(0)).count() == 0


def test_token_files_read_back_in_document_order(spark, library, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    order = random.Random(1).sample(range(len(texts)), len(texts))
    docs = spark.createDataFrame([(i, texts[i], 1) for i in order], "doc_id long, text string, shard int")
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs.repartition(3), path)
    rows = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    start, places = 0, []
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        places += [(i, k) for k, x in enumerate(ids) if x == 2]
    assert sorted(map(tuple, token_files.find_token(spark, path, 2).collect())) == places


def test_token_files_of_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "none")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path)
    assert token_files.read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("length", [0, 1, 64, 511, 512, 1500])
def test_wavelet_matrix_against_the_plain_sequence(length):
    values = np.random.default_rng(length).integers(0, 11, length).astype(np.uint16)
    matrix = token_files.WaveletMatrix.build(values, 4)
    matrix = token_files.WaveletMatrix.load(length, 4, matrix.planes.tobytes(), matrix.ones.tobytes())
    assert matrix.values().tolist() == values.tolist()
    assert [matrix.access(i) for i in range(0, length, 7)] == values[::7].tolist()
    for value in (0, 3, 10, 15, 16):
        assert matrix.positions(value).tolist() == np.flatnonzero(values == value).tolist()
        assert matrix.count(value, length // 2) == int((values[: length // 2] == value).sum())
