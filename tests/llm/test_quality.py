"""Quality counts against plain loops, and verdicts on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creditlake.llm import quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_counts_and_verdicts(spark):
    rng = random.Random(1)
    common = ["the", "of", "and", "to", "in", "a", "is", "it"]
    rare = ["".join(rng.choices("aeinorst", k=8)) for _ in range(3000)]
    prose = lambda: " ".join(rng.choice(common if rng.random() < 0.5 else rare) for _ in range(200)).capitalize()
    table = " ".join(x for word in rng.sample(rare, 200) for x in (word, "|"))
    noise = " ".join(word + "###&&&" for word in rng.sample(rare, 200))
    texts = [None, "", " \t\x0b", "a b", "a a a a a", "x y z\n\nx y z\n x y z", "é\xa0ü 日本 😀#*$%&|<>\x1cq", "a b c " * 40, "w\n" * 60]
    texts += ["".join(rng.choices("ab \n#", k=rng.randrange(90))) for _ in range(60)]
    texts += [prose() for _ in range(150)] + [table, noise]
    langs = [None if i % 5 == 0 and i < 50 else "xx" for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(range(len(texts)), texts, langs)), "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in quality.judge(docs.withColumn("words", F.lit(1))).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert tuple(rows[i])[1:7] == plain(text), text
        assert not (rows[i].kept and rows[i].base_failed)
    assert all(rows[i].kept for i in range(len(texts) - 152, len(texts) - 2))
    assert not rows[len(texts) - 2].kept and not rows[len(texts) - 1].kept
    assert quality.judge(docs.limit(0)).count() == 0


def test_divergence(spark):
    row = spark.sql("select array(1D, 0D, 3D) a, array(2D, 2D, 0D) b, array(0D, 0D, 0D) c")
    p, q = [0.25, 0, 0.75], [0.5, 0.5, 0]
    m = [(x + y) / 2 for x, y in zip(p, q)]
    kl = lambda x: sum(a * math.log2(a / b) for a, b in zip(x, m) if a)
    got = row.select(quality.divergence(F.col("a"), F.col("b")), quality.divergence(F.col("a"), F.col("a")), quality.divergence(F.col("a"), F.col("c"))).first()
    assert got[0] == pytest.approx(math.sqrt((kl(p) + kl(q)) / 2)) and got[1] == 0 and got[2] is None
