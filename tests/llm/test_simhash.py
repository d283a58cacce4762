"""Fingerprints and groups of near-duplicates against plain loops over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from creditlake.llm import simhash
from creditlake.llm.components import components


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(nodes: list, links: list) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("text", [None, "", " \n", "One", "ÀB Two", "a b c d", "x\xa0y Z\x0b\x1cq " * 400])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_groups_against_all_pairs(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    texts = [None, "", "one", "One"]
    for _ in range(60):
        base = rng.choices(words, k=rng.choice([5, 80, 200]))
        for _ in range(rng.choice([1, 1, 3, 8])):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").selectExpr("*", "1 as fingerprint", "2 as component")
    rows = simhash.near_duplicates(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in zip(ids, texts)}
    links = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    wanted = plain_components(ids, links)
    assert len(set(wanted.values())) < len(set(texts))
    assert {r.doc_id: r.component_id for r in rows} == wanted
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(wanted.values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("large, bits", [(1 << 16, 3), (20, 3), (20, 0), (5, 6)])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, large, bits):
    """Also where many fingerprints share a part of their bits and are dealt out again."""
    monkeypatch.setattr(simhash, "_LARGE", large)
    rng = random.Random(6)
    values = {rng.getrandbits(48) << 16 | 0xABCD for _ in range(150)} | {rng.getrandbits(64) for _ in range(50)}
    for value in list(values):
        for bit in rng.sample(range(64), rng.randrange(8)):
            value ^= 1 << bit
            values.add(value)
    signed = [(v - 2**64 if v >> 63 else v,) for v in values]
    found = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), bits).collect()
    links = [(r.left % 2**64, r.right % 2**64) for r in found]
    wanted = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= bits]
    assert plain_components(values, links) == plain_components(values, wanted)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "quite another text"), (2, "A b c d"), (None, "a b c D"), (None, "no id here"), (None, "no id here"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "9 as version", "8 as first")
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert sorted(found, key=str) == sorted([(1, "a b c d"), (1, "quite another text"), (None, "no id here"), (3, None)], key=str)


def test_tree_finds_every_pair():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**63, 1500).astype("<u8")
    values[700:] = values[:800] ^ (np.uint64(1) << rng.integers(0, 60, 800).astype("<u8")) ^ np.uint64(5)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    wanted = {(a, b) for a, b in zip(*np.nonzero(near)) if a < b}
    found = set()
    for a, b in simhash._tree_pairs(values, np.arange(1500), 3):
        found |= {(min(x), max(x)) for x in zip(a.tolist(), b.tolist())}
    assert found == wanted


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(0, 60) if i % 20] + [(100, k) for k in range(101, 140)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)] + [(7, 7), (500, 501), (501, 500)]
    rows = components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    nodes = sorted({n for a, b in links if a != b for n in (a, b)})
    assert {r.node: r.component for r in rows} == plain_components(nodes, links)
    assert len(rows) == len(nodes)
