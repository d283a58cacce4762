"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlake.llm import negatives as module


def plain(rows, positives=5, negatives=10):
    vectors = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, v, label in rows}
    out = set()
    for anchor, (label, vector) in vectors.items():
        if anchor % 10:
            continue
        scores = {i: sum(a * b for a, b in zip(vector, other)) for i, (_, other) in vectors.items() if len(other) == len(vector)}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if vectors[i][0] == label and i != anchor][:positives]:
            fits = [i for i in ranked if vectors[i][0] != label and 30 * scores[positive] <= 100 * scores[i] <= 90 * scores[positive]]
            out |= {(anchor, positive, k, i, scores[positive], scores[i]) for k, i in enumerate(fits[:negatives], start=1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 20))
    rows = []
    for i in range(500):
        vector = centres[rng.integers(6)] + rng.standard_normal(20) * rng.choice([0.0, 0.3, 1.0])
        rows.append((i, np.round(vector, int(rng.integers(4))).tolist(), int(rng.integers(4))))
    return rows + [(500, [0.0] * 20, 1), (510, [1.0, 2.0], 1), (511, [1.0, 2.5], 1), (512, [0.5, 1.0], 2), (520, [1.0], 9)]


@pytest.mark.parametrize("cells", [1 << 22, 1000])
def test_against_all_pairs(spark, monkeypatch, rows, cells):
    monkeypatch.setattr(module, "_CELLS", cells)
    odd = [(600, None, 1), (610, [], 1), (620, [float("nan")] * 20, 1), (630, [None] * 20, 1), (640, [float("inf")] * 20, 1), (650, [1.0] * 20, None), (None, [1.0] * 20, 1)]
    data = spark.createDataFrame(rows + odd + rows[:30], "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as id", "2 as anchor", "3 as vector")
    found = module.hard_negatives(data, F.col("vec_id") % 10 == 0)
    expected = plain(rows)
    assert len(expected) > 500 and {tuple(row) for row in found.collect()} == expected
    assert module.hard_negatives(data.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_most_vectors_are_dropped_early():
    rng = np.random.default_rng(1)
    vectors = np.floor(256 * rng.standard_normal((5000, 64)) / np.arange(1, 65)).astype(np.int64)
    seen = []

    def keep(lower, upper):
        seen.append(len(lower))
        return module.closest(5)(lower, upper)

    rows, scores = module.VerticalBlock(vectors).scores(vectors[0], np.arange(5000), keep)
    assert sorted(scores)[-5:] == sorted(vectors @ vectors[0])[-5:]
    assert seen[0] == 5000 and seen[2] < 500


def test_scores_beyond_64_bits_are_refused():
    with pytest.raises(OverflowError):
        module.VerticalBlock(np.full((2, 4), 1 << 40)).scores(np.full(4, 1 << 40), np.arange(2), module.closest(1))
