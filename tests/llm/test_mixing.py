"""Source targets and the documents taken for them."""

from __future__ import annotations

import random

import pytest

from creditlake.llm import mixing


def shares(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    """Targets by repeated sharing of what is over the caps."""
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > most * sizes[s]}
        if not over:
            return full | {s: level * weight[s] for s in free}
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]
        free -= over
    return full


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["b", "a", "a", "a", "Z", "é", None])) for i in range(1500)]
    rows += [(2000, None, "a"), (2001, "", "empty"), (2002, "one", "tiny"), (2003, "a\x0bb\xa0c\x1cd", "b")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_targets_and_taken_words(spark, docs):
    rows = mixing.mixture(docs).collect()
    source = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    assert len(rows) == len(source)
    sizes, taken, target, largest = {}, {}, {}, {}
    for r in rows:
        s = source[r.doc_id]
        sizes[s] = sizes.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r.taken
        largest[s] = max(largest.get(s, 0), r["size"])
        target[s] = r.target
        assert r.taken in [k * r["size"] for k in range(4)]
    assert all(r.source_size == sizes[source[r.doc_id]] for r in rows)
    assert next(r["size"] for r in rows if r.doc_id == 2003) == 2
    for s, wanted in shares(sizes).items():
        assert target[s] == pytest.approx(wanted)
        assert 0 <= wanted - taken[s] + 1e-6 <= largest[s] + 1e-6, s
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mixture(docs.repartition(7)).collect()))


def test_mix_repeats_rows_and_keeps_columns(spark, docs):
    wide = docs.withColumnRenamed("source", "src").selectExpr("*", "src as source", "1 as size", "2 as copies", "3 as _copy0")
    often = {r.doc_id: r.copies for r in mixing.mixture(docs).collect()}
    mixed = mixing.mix(wide)
    assert mixed.columns == wide.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {k: n for k, n in often.items() if n}
    assert mixing.mixture(docs.limit(0)).count() == 0


def test_mixing_moves_no_texts(spark, tmp_path):
    rows = [(i, "some words here", "a" if i % 3 else None, 1) for i in range(30)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, copies int").write.parquet(str(tmp_path / "docs"))
    mixed = mixing.mix(spark.read.parquet(str(tmp_path / "docs")))
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    assert mixed.columns == ["doc_id", "text", "source", "copies"] and mixed.count() > 0
