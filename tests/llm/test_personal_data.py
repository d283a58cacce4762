"""Personal data: fixed patterns against plain regular expressions, and the labelers' verdicts.

All addresses, numbers and names here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np

from creditlake.llm import personal_data as pii


def plain(text):
    """The same patterns as ordinary regular expressions."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return {kind: [m.span() for m in re.finditer(p, text) if ok(m[0])] for kind, (p, ok) in rules.items()}


def test_fixed_patterns():
    rng = random.Random(1)
    pieces = ["a", "b.", "@", "@", ".c", "1", "25", "255", "256", "0001", ".", ".", " ", "-", "+", "+1", "(", ")", "4111111111111111", "é", "%", "\n", "5"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(20_000)]
    texts += ["a@b.c%d@e.f", "a@b@c.d", "1.2.3.4.5.6.7.8.9", "+1 (269) 555-3296 4524132264652876", "x" * 200_000, "1" * 200_000]
    for text in texts[:-2]:
        assert pii.well_formed(text) == plain(text), text
    assert not any(map(any, (pii.well_formed(t).values() for t in texts[-2:])))


def test_labelers_find_what_the_patterns_miss(spark):
    rng = random.Random(2)
    number = lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    clean = [f"chapter {i} has {rng.randrange(10**5)} words in 2.{i} parts" for i in range(100)]
    joined = [f"call {number()} 4524132264652876 today" for _ in range(40)]
    texts = [None, "", *clean, *joined, *(f"é call {number()}" for _ in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as spans", "2 as found")
    classifier = pii.learn(docs)
    rows = {r.doc_id: r for r in pii.find(docs, classifier).collect()}
    assert len(rows) == len(texts)
    assert all(rows[i].spans == "" for i in range(102))
    for i in range(102, 142):
        start = texts[i].index("+")
        assert f"phone:{start}:{start + 17}" in rows[i].spans.split(",") and rows[i].n_phone == 0
    assert all(rows[i].spans == rows[i].base == f"phone:7:{len(texts[i])}" for i in range(142, len(texts)))
    kept = pii.without_personal_data(docs)
    assert kept.columns == docs.columns
    by_id = {r.doc_id: r.text for r in kept.collect()}
    assert by_id[0] is None and by_id[150] == "é call <phone>" and by_id[5] == texts[5]
    assert "555-" not in "".join(filter(None, by_id.values()))
    assert pii.find(docs.limit(0), pii.learn(docs.limit(0))).count() == 0


def test_reliabilities_recover_hidden_labels():
    rng = np.random.default_rng(3)
    truth = rng.random(20_000) < 0.3
    right = np.array([0.95, 0.9, 0.6, 0.85, 0.8])
    votes = np.where(rng.random((20_000, 5)) < right, 1, -1) * np.where(truth, 1, -1)[:, None]
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    assert ((pii.reliabilities(patterns, counts)[which.ravel()] > 0.5) == truth).mean() > 0.95
