"""Groups of near-identical vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from creditlake.llm import vectors as module
from creditlake.llm.vectors import near_identical


@pytest.mark.parametrize("slice_size", [4096, 3])
def test_links_against_all_pairs(spark, monkeypatch, slice_size):
    monkeypatch.setattr(module, "_SLICE", slice_size)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 32))
    rows = []
    for i in range(600):
        centre = centres[rng.integers(40)]
        noise = 0.2 * rng.standard_normal(32) * (i % 3 > 0)
        rows.append(((centre + noise) * rng.uniform(0.1, 9), int(rng.integers(3))))
    rows += [(rows[0][0], rows[0][1])] * 30 + [(rows[0][0], None), (np.zeros(32), 1), (np.zeros(32), 1)]
    data = [(i, v.tolist(), label) for i, (v, label) in enumerate(rows)]
    n = len(data)
    data += [(n, None, 1), (n + 1, [], 1), (n + 2, [float("nan")] * 32, 1), (n + 3, [None] * 32, 1), (n + 4, [1.0, 2.0], 1), (n + 5, [2.0, 4.0], 1)]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as id", "2 as copies")
    found = {r.vec_id: r for r in near_identical(vectors).collect()}
    assert len(found) == len(data)
    unit = np.array([v for v, _ in rows]) / np.maximum(np.linalg.norm([v for v, _ in rows], axis=1), 1e-9)[:, None]
    labels = np.array([-1 if label is None else label for _, label in rows])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(near, False)
    component = np.arange(n)
    for _ in range(n):
        lower = np.minimum(component, np.where(near, component, n).min(axis=1))
        if (lower == component).all():
            break
        component = lower
    assert [found[i].n_links for i in range(n)] == near.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(n)] == component.tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert [found[n + k].n_links for k in range(6)] == [0, 0, 0, 0, 1, 1]
    assert near_identical(vectors.limit(0)).count() == 0


def test_passes_find_close_pairs_of_a_large_clustered_label():
    """Pairs just above the limit, among vectors that all lie close together."""
    rng = np.random.default_rng(1)
    count, pairs = 20_000, 2_000

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    vectors = unit(0.84 * unit(rng.standard_normal((1, 64))) + 0.55 * unit(rng.standard_normal((count, 64))))
    first = vectors[:pairs]
    other = rng.standard_normal((pairs, 64))
    other = unit(other - (other * first).sum(axis=1, keepdims=True) * first)
    cosine = rng.uniform(0.93, 0.96, (pairs, 1))
    vectors[pairs : 2 * pairs] = cosine * first + np.sqrt(1 - cosine**2) * other
    found = np.zeros(pairs, bool)
    for turn in range(int(module.passes_for(np.array([count]))[0])):
        place = np.argsort(np.argsort(module.sort_keys(vectors, turn)))
        found |= abs(place[:pairs] - place[pairs : 2 * pairs]) <= module.WINDOW
    assert found.mean() >= 0.98


def test_short_forms_lose_no_close_pair():
    rng = np.random.default_rng(2)
    unit = rng.standard_normal((12, 48))[rng.integers(0, 12, 300)] + 0.27 * rng.standard_normal((300, 48))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    left, right, certain = module.close_pairs(*module.short_forms(unit), 0.93, 300)
    cosine = unit @ unit.T
    kept = (certain == 1) | (cosine[left, right] >= 0.93)
    true = np.argwhere(np.triu(cosine >= 0.93, 1))

    def groups(a, b):
        root = np.arange(300)
        low, high = module.spanning_links(300, a, b)
        root[high] = low
        return root.tolist()

    assert len(true) > 300 and groups(left[kept], right[kept]) == groups(true[:, 0], true[:, 1])
