"""Repeated strings against a plain search of every string of every text."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from creditlake.llm import repeats


def plain(texts: list[str | None], length: int) -> list[tuple[int, int, int, bytes]]:
    data = [(text or "").encode() for text in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("length, letters", [(8, "ab"), (30, "abcdefgh é"), (50, "abcdefghijklmnop日 ")])
def test_against_every_string(spark, monkeypatch, length, letters):
    monkeypatch.setattr(repeats, "_LEAF", 64)
    rng = random.Random(length)
    some = lambda n: "".join(rng.choices(letters, k=n))
    passages = [some(rng.randrange(length // 2, 4 * length)) for _ in range(12)]
    texts = [None, "", "a" * 5 * length, some(length - 1)]
    for _ in range(120):
        text = "".join(rng.choice([some(rng.randrange(60)), rng.choice(passages)]) for _ in range(rng.randrange(1, 7)))
        texts.append(text)
        if rng.random() < 0.3:  # a near copy
            at = rng.randrange(len(text) + 1)
            texts.append(text[:at] + some(1) + text[at:])
    texts += texts[-3:] + [passages[0]] * 30
    ids = [i // 2 for i in range(len(texts))]  # every id twice
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").selectExpr("*", "1 as id", "'x' as place")
    found = [tuple(row) for row in repeats.without_repeats(docs.repartition(5), length).collect()]
    wanted = [(i, *row) for i, row in zip(ids, plain(texts, length))]
    assert sum(row[2] for row in wanted) > 1000
    assert Counter((*r[:4], bytes(r[4])) for r in found) == Counter(wanted)


def test_passages_of_51_to_80_words(spark):
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n))
    passages = [words(n) for n in range(51, 81)]
    texts = [f"{words(20)} {passage} {words(20)}" for passage in passages for _ in range(3)]
    found = repeats.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = [tuple(row)[1:] for row in found.orderBy("doc_id").collect()]
    assert rows == plain(texts, repeats.LENGTH)
    # Passages are found by their bytes: shorter ones stay, whatever their number of words.
    assert [row[1] > 0 for row in rows[::3]] == [len(passage) + 2 >= repeats.LENGTH for passage in passages]


def test_one_text_and_no_texts(spark):
    docs = spark.createDataFrame([(None, "x" * 401)], "doc_id int, text string")
    assert tuple(repeats.without_repeats(docs).first()) == (None, 401, 401, 1, b"")
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_multikey_quicksort():
    tokens = np.random.default_rng(1).integers(0, 40, (3, 30_000))
    order = repeats.multikey_quicksort(tokens)
    assert sorted(order.tolist()) == list(range(30_000))
    assert (tokens[:, order] == tokens[:, np.lexsort(tokens[::-1])]).all()
