"""Phrases against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from creditlake.llm import collocations as module


def plain(rows, least, listed):
    counts, totals = {}, Counter()
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            found.update(" ".join(words[i : i + size]) for size in range(1, 6) for i in range(len(words) - size + 1))
    out = set()
    for lang, found in counts.items():
        scored = []
        for phrase, a in found.items():
            words = phrase.split(" ")
            if a < least or len(words) < 2:
                continue
            if any(n >= a and f" {phrase} " in f" {longer} " for longer, n in found.items() if longer != phrase):
                continue
            cuts = []
            for k in range(1, len(words)):
                left, right = found[" ".join(words[:k])], found[" ".join(words[k:])]
                cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            scored.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:listed], start=1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["the", "The", "a", "É", "é", "of", "New", "York", "x\x1cy", "\xa0", "Zürich", "(b)"]
    rows = []
    for _ in range(300):
        parts = rng.choices([*words, "new york city hall", "once upon a time,", "a a a a a a", ".", "\n", "\t", "rare" + str(rng.random())], k=rng.randrange(40))
        rows.append((" ".join(parts), rng.choice(["en", "de", None])))
    return rows + [(None, "en"), ("", None), ("one", "fr"), ("same words " * 40, "fr"), ("\x00 \x00", "fr")] + [rows[0]] * 9


@pytest.mark.parametrize("shards, table_bits, chunk", [(1, 24, 10**6), (3, 24, 200), (4, 3, 50)])
def test_phrases_against_a_plain_count(spark, monkeypatch, rows, shards, table_bits, chunk):
    monkeypatch.setattr(module, "_TABLE_BITS", table_bits)
    monkeypatch.setattr(module, "_CHUNK", chunk)
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as n", "2 as total").repartition(3)
    found = module.collocations(docs, least=12, listed=40, shards=shards)
    assert {tuple(row) for row in found.collect()} == plain(rows, 12, 40)


def test_scores_beyond_64_bits(spark):
    big = spark.createDataFrame([(10**12, 10**14, 10**12 + 1, 10**13)], "a long, total long, l long, r long")
    assert big.select(module._score().alias("score")).first().score == 1000 * 10**12 * 10**14 // ((10**12 + 1) * 10**13)


def test_no_frequent_phrases(spark):
    docs = spark.createDataFrame([("a b", "en")], "text string, lang string")
    assert module.collocations(docs).count() == 0
    assert module.collocations(docs.limit(0)).count() == 0
