"""Finding personal data by patterns and by the vote of weak labelers.

Fixed patterns find well-formed e-mail addresses, IP addresses, payment cards
and phone numbers.  They miss others, such as a phone number that runs into
the number behind it.  A looser search proposes such spans, and labelers vote
on each: its form, its check digits, lists of known prefixes and domains, the
words around it and its edges.  No labeler is always right.  How reliable each
is follows, by expectation-maximisation, from how they agree over all
documents, and a classifier trained on the result decides about every span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.tables import read_table
from creditlake.llm.toxicity import logistic_weights

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

# Fixed patterns. An e-mail address is searched from its @ on, which keeps long runs of letters cheap.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looser patterns for the labelers to judge.
_LOOSE = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64}(?:@| ?[\[(]at[\])] ?)\w[\w-]{0,62}(?:(?:\.| ?[\[(]dot[\])] ?)\w[\w-]{0,62})+"),
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-][0-9]{2,4}){2,4}(?![0-9])"),
}
_NUMBER = re.compile("[0-9][^A-Za-z]{0,2}[0-9]")

# Gazetteer: common top-level domains, first digits of payment cards, and calling codes.
_DOMAINS = frozenset("com org net edu gov io info de fr es uk eu it nl ch at ca au jp br in cn ru pl se".split())
_CARD_STARTS = ("4", "51", "52", "53", "54", "55", "34", "37", "36", "38", "6011", "65", "35")
_CALLING_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "39", "4", "5", "6", "81", "82", "84", "86", "9")

# Words before a span that speak for its kind, and words that announce some other number.
_FOR = {
    "email": re.compile(r"\b(e-?mail|mail|contact|write|kontakt|correo|courriel)\b", re.I),
    "ip": re.compile(r"\b(ip|host|server|address|adresse|from|client)\b", re.I),
    "card": re.compile(r"\b(card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta|pay\w*)\b", re.I),
    "phone": re.compile(r"\b(phone|tel\w*|call|mobile|cell|fax|telefon|appelez|móvil|contact)\b", re.I),
}
_AGAINST = re.compile(r"\b(version|order|invoice|isbn|serial|id|sku|token|chapter|section|page|no|nr|number)\b[ .:#=\"]*$", re.I)
_LABELERS = 5


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join([c for c in text if "0" <= c <= "9"])


def _addresses(text: str) -> Iterator[Span]:
    end = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            end = match.end()
            yield start, end


def well_formed(text: str) -> dict[str, list[Span]]:
    """Spans of the fixed patterns by kind, leftmost first and without overlaps.

    A match that fails its check (parts up to 255, the check digit, the number
    of digits) is dropped whole.
    """
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    if "@" in text:
        found["email"] = list(_addresses(text))
    if not _NUMBER.search(text):
        return found
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found["ip"].append(match.span())
    for match in _CARD.finditer(text):
        if 13 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits):
            found["card"].append(match.span())
    if "+" in text:
        found["phone"] = [match.span() for match in _PHONE.finditer(text) if 9 <= len(_digits(match[0])) <= 15]
    return found


def votes(kind: str, text: str, start: int, end: int) -> tuple[int, ...]:
    """Votes of the labelers on a span: 1 for personal data, -1 against it, 0 without opinion."""
    span, before = text[start:end], text[max(0, start - 40) : start]
    digits = _digits(span)
    if kind == "email":
        form, check = "@" in span, span.isascii()
        known = span.rpartition(".")[2].lower() in _DOMAINS
    elif kind == "ip":
        parts = [int(part) for part in span.split(".")]
        form, check, known = all(str(p) == q for p, q in zip(parts, span.split("."))), max(parts) <= 255, parts[0] not in (0, 255)
    elif kind == "card":
        form, check, known = len(digits) in (15, 16), passes_luhn(digits), digits.startswith(_CARD_STARTS)
    else:
        form, check = "+" in span or "(" in span, 9 <= len(digits) <= 15
        known = span.startswith("+") and digits.startswith(_CALLING_CODES)
    context = 1 if _FOR[kind].search(before) else -1 if _AGAINST.search(before) else 0
    joined = text[start - 1 : start] + text[end : end + 1]
    edges = -1 if any(c.isalnum() or c in "_/=-\"" for c in joined) else 1
    return tuple(1 if x else -1 for x in (form, check, known)) + (context, edges)


def proposed(text: str, fixed: dict[str, list[Span]]) -> Iterator[tuple[str, int, int, tuple[int, ...]]]:
    """Spans (kind, start, end, votes) of the looser patterns that touch no fixed one."""
    taken = sorted(span for spans in fixed.values() for span in spans)
    starts = np.array([start for start, _ in taken])
    numbers = _NUMBER.search(text)
    for kind, pattern in _LOOSE.items():
        if not (numbers if kind != "email" else "@" in text or "(at)" in text or "[at]" in text):
            continue
        for match in pattern.finditer(text):
            start, end = match.span()
            # Spans of different kinds may overlap, so all that begin before the end are looked at, latest first.
            i = int(np.searchsorted(starts, end))
            if not any(stop > start for _, stop in taken[max(0, i - len(KINDS)) : i]):
                yield kind, start, end, votes(kind, text, start, end)


@dataclass(frozen=True)
class SpanClassifier:
    """Decides about a proposed span from its votes; ``accepted`` holds the patterns it accepts."""

    accepted: frozenset[str]

    def find(self, text: str | None) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
        """The well-formed spans, and all spans, by kind and start."""
        fixed = well_formed(text or "")
        both = {kind: list(spans) for kind, spans in fixed.items()}
        for kind, start, end, vote in proposed(text or "", fixed):
            if pattern_name(kind, vote) in self.accepted:
                both[kind].append((start, end))
        return fixed, {kind: sorted(spans) for kind, spans in both.items()}


def pattern_name(kind: str, vote: tuple[int, ...]) -> str:
    return kind + ":" + "".join("-0+"[v + 1] for v in vote)


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Chance that each vote pattern marks personal data, by expectation-maximisation.

    ``patterns`` has a row of votes per pattern, ``counts`` how often it occurs.
    Every labeler has an own chance of each vote on spans that are, and on
    spans that aren't, personal data; these and the share of such spans are
    estimated in turn with the chances of the patterns, starting from a majority vote.
    """
    chance = np.clip(0.5 + patterns.sum(axis=1) / (2 * patterns.shape[1]), 0.05, 0.95)
    cast = np.stack([patterns == vote for vote in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(rounds):
        logs = []
        for weight in (counts * chance, counts * (1 - chance)):
            # One vote of each sort is added, so that nothing is impossible.
            tally = np.einsum("p,plv->lv", weight, cast) + 1
            likely = np.einsum("plv,lv->p", cast, np.log(tally / tally.sum(axis=1, keepdims=True)))
            logs.append(likely + np.log((weight.sum() + 1) / (counts.sum() + 2)))
        chance, before = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50))), chance
        if np.abs(chance - before).max() < 1e-9:
            break
    return chance


def learn(docs: DataFrame, column: str = "text") -> SpanClassifier:
    """Train the classifier on the votes over all texts of ``docs``.

    Only counts of the vote patterns reach the driver: at most 243 for each kind.
    """

    @F.pandas_udf("array<string>")
    def patterns(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [pattern_name(kind, vote) for kind, _, _, vote in proposed(text, well_formed(text))] if text else [])

    counted = docs.select(F.explode(patterns(F.col(column))).alias("pattern")).groupBy("pattern").count().collect()
    accepted = set()
    for kind in KINDS:
        rows = sorted((row.pattern, row["count"]) for row in counted if row.pattern.startswith(kind + ":"))
        if rows:
            x = np.array([["-0+".index(v) - 1 for v in name.partition(":")[2]] for name, _ in rows])
            weight = np.array([count for _, count in rows], dtype=float)
            chance = reliabilities(x, weight)
            # Each pattern teaches by its share and its chance; equal shares of 1,000 keep the fit stable.
            times = np.maximum(1, np.round(1000 * weight / weight.sum())).astype(int)
            weights = logistic_weights(np.repeat(x, times, axis=0), np.repeat(chance, times))
            sure = x @ weights[1:] + weights[0] > 0
            # A span whose check fails, or with more votes against it than for it, is never personal data.
            accepted |= {name for (name, _), yes, vote in zip(rows, sure, x) if yes and vote[1] > 0 and vote.sum() > 0}
    return SpanClassifier(frozenset(accepted))


def _listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in spans[kind])


def find(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """doc_id, counts of well-formed spans, and both lists of spans for each row of ``docs``.

    ``base`` and ``spans`` list kind:start:end in code points, by kind and then
    start, joined by commas; ``base`` has the well-formed ones, ``spans`` all.
    Null and empty texts have none; repeated rows stay; other columns are left out.
    """
    counts = [f"n_{kind}" for kind in KINDS]

    @F.pandas_udf(", ".join(f"{name} long" for name in counts) + ", base string, spans string")
    def search(texts: pd.Series) -> pd.DataFrame:
        found = [classifier.find(text) for text in texts]
        rows = [(*(len(fixed[kind]) for kind in KINDS), _listed(fixed), _listed(both)) for fixed, both in found]
        return pd.DataFrame(rows, columns=[*counts, "base", "spans"])

    return docs.select("doc_id", search(F.col("text")).alias("found")).select("doc_id", "found.*")


def masked(text: Column, classifier: SpanClassifier) -> Column:
    """The text with each span replaced by its kind in angle brackets; null stays null."""

    def mask(value: str | None) -> str | None:
        if not value:
            return value
        spans = sorted((start, end, kind) for kind, found in classifier.find(value)[1].items() for start, end in found)
        parts, done = [], 0
        for start, end, kind in spans:
            if start >= done:
                parts += [value[done:start], f"<{kind}>"]
            done = max(done, end)
        return "".join([*parts, value[done:]])

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(mask)

    return run(text)


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``; all rows and columns stay."""
    return docs.withColumn("text", masked(F.col("text"), learn(docs)))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all rows of the table ``documents``, the base spans as a digest."""
    docs = read_table(spark, folder, "documents")
    found = find(docs, learn(docs))
    return found.select("doc_id", *(f"n_{kind}" for kind in KINDS), F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")
