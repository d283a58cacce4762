"""Listed rules against a plain loop, and mined rules on made-up addresses."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creditlake.llm.url_rules import CONFIDENCE, RULES, SUPPORT, address_parts, host, judge, path

ODD = [
    None, "", "example.net/en/", "http://", "HTTP://A.Example.NET/en/x", "http://net", "http://net/", "http://fishnet/",
    "http://example.net/EN/", "//x://example.com/de/?a://b", "http://example.com/de", "http://example.org/fr/#top",
    "http://example.net?x=/en/", "http://É.org/fr/a\nb?c", "http://notexample.com/de/1", "http://example.net:80/en/",
]


def plain(url):
    match = re.search("://", url or "")
    host, path = re.match(r"([^/?#]*)([^?#]*)", url[match.end() :]).groups() if match else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for rule, verdict in RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_listed_and_mined_rules(spark):
    urls = ODD + [f"https://a.example.net/{lang}/{i}" for i in range(60) for lang in ("en", "es")]
    urls += ["https://b.example.com/es/5", "https://b.example.com/en/5", "https://b.example.com/es/5"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' as host", "1 as parts")
    rows = {r.page_id: r for r in judge(pages).collect()}
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = plain(url)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule), url
        assert rows[i].verdict == verdict if verdict else rows[i].verdict in ("block", "allow")
    assert [rows[len(urls) - k].verdict for k in (3, 2, 1)] == ["block", "allow", "block"]


def test_no_pages_and_no_decided_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.example/x"), (2, None)], "page_id long, url string")
    assert {r.verdict for r in judge(pages).collect()} == {"allow"}
    assert judge(pages.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_mined_verdicts_against_all_rules(spark, data_root, name):
    pages = spark.read.parquet(f"{data_root}/{name}/pages.parquet")
    split = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    parts = {row.page_id: frozenset(row.parts) for row in split.select("page_id", address_parts(F.col("url")).alias("parts")).collect()}
    rows = judge(pages).collect()
    listed = dict(RULES)
    counts = Counter()
    decided = [(parts[row.page_id], listed[row.rule]) for row in rows if row.rule]
    for found, verdict in decided:
        for size in range(1, len(found) + 1):
            for chosen in map(frozenset, itertools.combinations(found, size)):
                counts[chosen] += 1
                counts[chosen, verdict] += 1
    rules = []
    for key, n in counts.items():
        if isinstance(key, tuple) and n >= SUPPORT * len(decided) and n >= CONFIDENCE * counts[key[0]]:
            rules.append((n / counts[key[0]], n, key[1], key[0]))
    rules.sort(key=lambda rule: rule[:3], reverse=True)
    for row in rows:
        expected = listed.get(row.rule) or next((verdict for *_, verdict, needed in rules if needed <= parts[row.page_id]), "allow")
        assert row.verdict == expected, row


def test_digits_are_shown_as_zero_however_far_on(spark):
    url = "https://h1.example.com/2024/" + "x" * 200 + "77.html?p2=1"
    row = spark.createDataFrame([(url,)], "url string").select("url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    found = row.select(address_parts(F.col("url")).alias("parts")).first().parts
    assert {"host2:h0", "path0:0", "path1:" + "x" * 200 + "0", "query:p0"} <= set(found)
