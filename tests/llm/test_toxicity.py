"""Abusive language: the automaton against plain edit distance, and held-out accuracy."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from creditlake.llm import toxicity
from creditlake.llm.tables import read_table


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def test_automaton_against_edit_distance():
    rng = random.Random(1)
    terms = ["".join(rng.choices("abc", k=rng.randrange(2, 8))) for _ in range(25)]
    automaton = toxicity.TermAutomaton(terms)
    for _ in range(4000):
        word = "".join(rng.choices("abcd", k=rng.randrange(0, 9)))
        edits = [d for t in terms if (d := distance(word, t)) == 0 or d == 1 and len(t) >= 5]
        assert automaton.match(word) == min(edits, default=None), word


def test_quotation_is_told_from_abuse():
    detector = toxicity.Detector(["blockhead"], [0.0] * 5)  # a harmless stand-in for an insult
    exact, misspelt, quoted, _ = detector.features("you blockhead , you blokhead!")
    assert exact == misspelt > quoted == 0
    assert detector.features('he wrote blockhead and "a blockhead" again')[2] > 0
    assert detector.features(None) == detector.features(" \n") == (0.0, 0.0, 0.0, 0.0)


def test_held_out_accuracy_and_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = toxicity.toxicity_job(spark, folder)
    labels = read_table(spark, folder, "labels").filter("toxic is not null")
    rows = scored.join(labels, "doc_id").filter("held_out").collect()
    assert len(rows) > 500 and sum(r.predicted == r.toxic for r in rows) >= 0.98 * len(rows)
    odd = toxicity.toxicity_job(spark, os.path.join(data_root, "odd")).collect()
    assert len(odd) == read_table(spark, os.path.join(data_root, "odd"), "documents").count()
    assert all(0 <= r.score <= 1 for r in odd)


INSULTS = ["blockhead", "numskull", "dunderhead", "nitwit", "dimwit"]


def made_up_documents(spark, clean, toxic):
    """Documents and labels made up for the test: mild insults among random words, and single ones in some clean documents."""
    rng = random.Random(3)
    fillers = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(400)]
    rows = []
    for i in range(clean + toxic):
        hits = rng.choice([1, 4, 4]) if i < toxic else int(rng.random() < 0.05)
        words = rng.sample(fillers, 15) + rng.sample(INSULTS, hits)
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(i < toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return table.select("doc_id", "text"), table.select("doc_id", "toxic"), fillers


def test_bounded_training_keeps_the_scores(spark):
    docs, labels, fillers = made_up_documents(spark, 12_000, 1_000)
    whole, bounded = toxicity.learn(docs, labels), toxicity.learn(docs, labels, rows=600)
    for hits in range(5):
        text = " ".join(fillers[:15] + INSULTS[:hits])
        assert abs(whole.score(text) - bounded.score(text)) < 0.1, (hits, whole.score(text), bounded.score(text))


def test_misspelt_insults_are_caught_and_ordinary_words_are_not(spark):
    docs, labels, fillers = made_up_documents(spark, 1_500, 300)
    # "litwit" is made up for the test: an ordinary word, one letter from an insult.
    docs = docs.withColumn("text", F.when(F.col("doc_id") % 4 == 0, F.concat("text", F.lit(" litwit"))).otherwise(F.col("text")))
    detector = toxicity.learn(docs, labels)
    assert detector.score(" ".join(fillers[:15] + ["blockhed", "numskul", "dunderhaed", "dunderhed", "nitwiit"])) >= 0.5
    assert detector.score(" ".join(fillers[:15] + ["litwit"] * 5)) < 0.5


def test_every_telling_term_is_kept(spark):
    """Terms are chosen by how telling they are, however many there are."""
    rng = random.Random(4)
    insults = ["".join(rng.choices("bcdfghjkl", k=9)) for _ in range(700)]
    rows = [(i, " ".join(rng.sample(insults, 200)) if i < 100 else "plain words " + "".join(rng.choices("aeiou", k=9)), int(i < 100)) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    detector = toxicity.learn(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert set(insults) <= set(detector.terms)


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b", 0, 5), (2, None, 1, 6)], "doc_id long, text string, toxic int, _id int")
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int")
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 2
    assert toxicity.without_toxic(docs.limit(0), labels).count() == 0
