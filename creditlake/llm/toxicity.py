"""Scoring abusive language, misspelt words included.

Abusive terms are learned from labelled documents and kept as a trie.  A
Levenshtein automaton that allows one edit runs along the trie, so a word is
read once and either leads to a term, perhaps misspelt, or dies within a few
letters.  Every hit is then read in its context: inside quotation marks or
behind a word of reporting it counts as quoted.  A logistic model weighs the
kinds of hits.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.tables import read_table, stored

# The model learns from at most this many labelled documents of each class, chosen by a hash.
TRAINING_ROWS = 10_000
# A term occurs in this share of the abusive training documents, and so rarely in others.
LEAST_SHARE, MOST_CLEAN_SHARE = 0.01, 0.05
# It occurs there this many standard deviations more often than chance would have it.
LEAST_DEVIATIONS = 5
# Shorter terms are only found as they are written.
LEAST_LETTERS_FOR_EDITS = 5
# A word one edit from a term is a word of its own, not a misspelling, if this many clean training
# documents have it and it is not as rare there as a term has to be.
LEAST_ORDINARY = 3
# Words on either side of a hit that are searched for signs of quotation.
CONTEXT = 6

_MARKS = "\"'«»„“”‘’‹›"
# Words that introduce what somebody else said, in English, German, French and Spanish.
_REPORTING = frozenset(
    "said says wrote writes called quoted quote reported sagte sagt schrieb nannte zitierte dit écrit appelé cité dijo dice escribió llamó citó".split()
)
_EDGES = "".join(chr(i) for i in range(33, 127) if not chr(i).isalnum()) + _MARKS + "…–—¡¿"


class TermAutomaton:
    """Finds the terms within one edit of a word.

    A state is the set of trie nodes that the letters read so far can lead to,
    with the edits spent.  States and the steps between them are made when
    first needed and then looked up.
    """

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.length: list[int] = [0]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.length.append(0)
                node = self.children[node][letter]
            self.length[node] = len(term)
        self.states: dict[frozenset, int] = {}
        self.content: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.edits: list[int | None] = []
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        for node, spent in list(nodes.items()):  # a term's letter may be missing from the word
            if spent == 0:
                for child in self.children[node].values():
                    nodes.setdefault(child, 1)
        key = frozenset(nodes.items())
        if key not in self.states:
            self.states[key] = len(self.content)
            self.content.append(key)
            self.steps.append({})
            allowed = [spent for node, spent in nodes.items() if self.length[node] >= (LEAST_LETTERS_FOR_EDITS if spent else 1)]
            self.edits.append(min(allowed, default=None))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        nodes: dict[int, int] = {}

        def reach(node: int, spent: int) -> None:
            nodes[node] = min(spent, nodes.get(node, spent))

        for node, spent in self.content[state]:
            if letter in self.children[node]:
                reach(self.children[node][letter], spent)
            if spent == 0:
                reach(node, 1)  # a letter too many
                for child in self.children[node].values():  # another letter
                    reach(child, 1)
        self.steps[state][letter] = found = self._state(nodes)
        return found

    def match(self, word: str) -> int | None:
        """Edits between ``word`` and its closest term, 0 or 1, or None if there is none so close."""
        state, steps = self.start, self.steps
        for letter in word:
            following = steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if not self.content[state]:
                return None
        return self.edits[state]


@dataclass
class Detector:
    """The learned terms, the weights of the hits in a text, and ordinary words that only look like misspelt terms."""

    terms: Sequence[str]
    weights: Sequence[float] = ()
    ordinary: frozenset[str] = frozenset()
    automaton: TermAutomaton | None = field(default=None, repr=False)
    seen: set[str] = field(default_factory=set, repr=False)
    found: dict[str, int] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "weights": self.weights, "ordinary": self.ordinary, "automaton": None, "seen": set(), "found": {}}

    def edits(self, word: str) -> int | None:
        """Edits between ``word`` and its closest term, None if there is none so close or the word is ordinary."""
        self.automaton = self.automaton or TermAutomaton(self.terms)
        return None if word in self.ordinary else self.automaton.match(word)

    def features(self, text: str | None) -> tuple[float, ...]:
        """Logarithms of the exact, misspelt and quoted hits, and hits per word."""
        words = (text or "").lower().split()
        distinct = set(words)
        if new := distinct - self.seen:
            if len(self.seen) > 500_000:  # bounds the worker's memory
                self.seen, self.found, new = set(), {}, distinct
            self.seen |= new
            self.found.update((word, edits) for word in new if (edits := self.edits(word.strip(_EDGES))) is not None)
        if self.found.keys().isdisjoint(distinct):
            return 0.0, 0.0, 0.0, 0.0
        hits = [0, 0, 0]
        for i, word in enumerate(words):
            if (edits := self.found.get(word)) is not None:
                hits[2 if self.quoted(words, i) else edits] += 1
        return (*np.log1p(hits).tolist(), sum(hits[:2]) / len(words))

    @staticmethod
    def quoted(words: Sequence[str], i: int) -> bool:
        """Whether the words around a hit mark it as somebody else's."""
        before, after = words[max(0, i - CONTEXT) : i + 1], words[i : i + CONTEXT + 1]
        opened = any(word[0] in _MARKS for word in before)
        closed = any(word.rstrip(".,;:!?")[-1:] in _MARKS for word in after if word.rstrip(".,;:!?"))
        return opened and closed or any(word.strip(_EDGES) in _REPORTING for word in before[:-1])

    def score(self, text: str | None) -> float:
        """How likely a text is abusive, from 0 to 1."""
        return float(1 / (1 + np.exp(-np.dot(self.weights, (1.0, *self.features(text))))))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def logistic_weights(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, counts: np.ndarray | None = None) -> np.ndarray:
    """Weights (the first for the constant) of a logistic model, by Newton's method.

    ``counts`` says how many documents each row stands for, one if left out.
    """
    x = np.column_stack([np.ones(len(features)), features])
    counts = np.ones(len(x)) if counts is None else counts
    weights = np.zeros(x.shape[1])
    ridge = penalty * np.eye(x.shape[1]) * max(1, counts.sum())
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (labels - chance)) - ridge @ weights
        step = np.linalg.solve((x * (counts * chance * (1 - chance))[:, None]).T @ x + ridge, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def ordinary_words(detector: Detector, texts: DataFrame, toxic: int, clean: int) -> frozenset[str]:
    """Words one edit from a term that are common in clean documents.

    ``texts`` has toxic and tokens, the different words of a text; ``toxic`` and
    ``clean`` are its numbers of rows.
    """

    @F.pandas_udf("boolean")
    def misspelt(words: pd.Series) -> pd.Series:
        return words.map(lambda word: detector.edits(word) == 1).astype(bool)

    words = texts.select("toxic", F.explode("tokens").alias("word")).groupBy("word")
    counts = words.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    common = counts.filter((F.col("good") >= LEAST_ORDINARY) & (F.col("good") * toxic > MOST_CLEAN_SHARE * F.col("bad") * clean))
    return frozenset(row.word for row in common.filter(misspelt("word")).select("word").collect())


def learn(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Detector:
    """Learn terms and weights from labelled documents that aren't held out.

    ``labels`` has doc_id and toxic (0 or 1); of repeated labels the highest
    counts.  At most ``rows`` documents of each class are used, and stand for all
    labelled ones of their class, so scores keep to the true share of abuse.
    Without labelled documents the detector finds nothing and scores everything low.
    """
    usable = labels.filter("doc_id is not null and toxic is not null").filter(~held_out(F.col("doc_id")))
    known = usable.groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").alias("_toxic"))
    labelled = {row["_toxic"]: row["count"] for row in known.groupBy("_toxic").count().filter(F.col("_toxic").isin(0, 1)).collect()}
    chosen = [known.filter(F.col("_toxic") == label).orderBy(F.xxhash64("_id"), "_id").limit(rows) for label in (0, 1)]
    # Bounded by `rows`, so it fits into every task.
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))
    training = stored(docs.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("_id")).select("text", F.col("_toxic").alias("toxic")), "labelled-texts")
    lower = F.lower(F.coalesce("text", F.lit("")))
    tokens = F.transform(F.split(lower, r"(?U)\s+"), lambda word: F.btrim(word, F.lit(_EDGES)))
    listed = training.select("toxic", F.array_distinct(F.split(lower, r"[^\p{L}]+")).alias("words"), F.array_distinct(tokens).alias("tokens"))
    # Copies of one text would make all of its words look like terms, so texts that share the
    # three smallest hashes of their words count once.
    hashes = F.transform("words", lambda word: F.xxhash64(word))
    single = listed.withColumn("sketch", F.slice(F.array_sort(hashes), 1, 3)).dropDuplicates(["toxic", "sketch"])
    single = stored(single.select("toxic", "words", "tokens"), "labelled-words")
    words = single.select("toxic", F.explode("words").alias("word"))
    totals = single.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    toxic, clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    counts = words.filter(F.length("word") >= 3).groupBy("word").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all"))
    share, other = F.col("bad") / max(toxic, 1), (F.col("all") - F.col("bad")) / max(clean, 1)
    chance = F.col("all") * (toxic / max(toxic + clean, 1))
    telling = (F.col("bad") - chance) >= LEAST_DEVIATIONS * F.sqrt(chance)
    terms = counts.filter((share >= LEAST_SHARE) & (F.col("bad") >= 2) & (other <= MOST_CLEAN_SHARE * share) & telling)
    # Each is in a hundredth of the abusive texts, so their number is at most a hundred times the words of a text.
    detector = Detector([row.word for row in terms.orderBy("word").collect()])
    detector.ordinary = ordinary_words(detector, single, toxic, clean)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(detector.features)

    # A few numbers for each of at most 2 x `rows` documents, equal ones together.
    table = training.select("toxic", features("text").alias("x")).groupBy("toxic", "x").count().collect()
    if not table:
        detector.weights = [-10.0, 0, 0, 0, 0]
        return detector
    x, y = np.array([row.x for row in table]), np.array([row.toxic for row in table])
    # Labelled misspellings are too few for a weight of their own, so they weigh as much as exact hits.
    x = np.column_stack([x[:, 0] + x[:, 1], x[:, 2:]])
    stands_for = np.array([row["count"] * max(1, labelled[row.toxic] / rows) for row in table])
    weights = logistic_weights(x, y, 1e-5, stands_for)
    while (weights[1:] < 0).any():  # a hit never speaks for a text
        x = x * (weights[1:] >= 0)
        weights = logistic_weights(x, y, 1e-5, stands_for)
    detector.weights = weights[[0, 1, 1, 2, 3]].tolist()
    return detector


def score(detector: Detector, text: Column) -> Column:
    """The score of each text; null and empty texts are scored like harmless ones."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(detector.score)

    return scores(text)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a score below 0.5, with their columns; repeated rows stay."""
    return docs.filter(score(learn(docs, labels), F.col("text")) < 0.5)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all rows of the table ``documents``, learning from ``labels``.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.5).
    """
    docs = read_table(spark, folder, "documents")
    detector = learn(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(detector, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
