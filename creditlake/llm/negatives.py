"""Hard negatives for contrastive training: similar vectors with another label.

For each anchor the closest vectors of its own label are its positives.  Hard
negatives are the closest vectors of other labels that are less similar than a
positive by a margin, but not so dissimilar that they teach nothing.

Anchors and vectors are dealt into blocks, and a task compares one block of each.
It reads the vectors by dimension, those first that weigh most in the anchor.
What the unread dimensions can still add lies between two bounds, so after
every few dimensions the vectors that can no longer be chosen are dropped.  The
few that are left have exact scores by the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.llm.tables import stored

# Components are multiplied by this and rounded down, which makes scores exact integers.
SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# A hard negative has a score between these percentages of the positive's.
LOWEST, HIGHEST = 30, 90
# A block holds about this many components.
_CELLS = 1 << 22
# Candidates are looked through after so many dimensions.
_STRIDE = 8

Keep = Callable[[np.ndarray, np.ndarray], np.ndarray]


class VerticalBlock:
    """Vectors stored by dimension, with the least and greatest component of each."""

    def __init__(self, vectors: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T)
        self.least, self.most = self.columns.min(axis=1), self.columns.max(axis=1)

    def scores(self, anchor: np.ndarray, rows: np.ndarray, keep: Keep) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that ``keep`` never drops, and their exact scores.

        ``keep`` is given the lowest and highest score that each row can still
        reach and says which rows may still be chosen.
        """
        largest = np.maximum(np.abs(self.least.astype(float)), np.abs(self.most.astype(float)))
        if np.abs(anchor.astype(float)) @ largest >= 2.0**62:
            raise OverflowError("these vectors are too long for exact scores")
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.least, anchor * self.most])[:, order]
        unread = np.zeros((2, len(anchor) + 1), np.int64)
        unread[0, :-1] = np.cumsum(ends.min(axis=0)[::-1])[::-1]
        unread[1, :-1] = np.cumsum(ends.max(axis=0)[::-1])[::-1]
        found = np.zeros(len(rows), np.int64)
        for start in range(0, len(order), _STRIDE):
            for dimension in order[start : start + _STRIDE]:
                found += anchor[dimension] * self.columns[dimension][rows]
            lower, upper = unread[:, min(start + _STRIDE, len(order))]
            alive = keep(found + lower, found + upper)
            rows, found = rows[alive], found[alive]
        return rows, found


def _kth(values: np.ndarray, k: int) -> int | None:
    """The k-th largest value, if there are as many."""
    return int(np.partition(values, -k)[-k]) if len(values) >= k else None


def closest(k: int) -> Keep:
    """Keeps rows that can still be among the ``k`` best; ties stay."""

    def keep(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        worst = _kth(lower, k)
        return np.ones(len(upper), bool) if worst is None else upper >= worst

    return keep


def closest_within(windows: Sequence[tuple[int, int]], k: int) -> Keep:
    """Keeps rows that can still be among the ``k`` best of any window of scores, ends included."""

    def keep(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        alive = np.zeros(len(upper), bool)
        for low, high in windows:
            worst = _kth(lower[(lower >= low) & (upper <= high)], k)
            alive |= (lower <= high) & (upper >= (low if worst is None else worst))
        return alive

    return keep


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best scores, ties by the smaller id."""
    return np.lexsort([ids, -scores])[:k]


def score_window(positive: int, lowest: int, highest: int) -> tuple[int, int]:
    """Scores from ``lowest`` to ``highest`` percent of ``positive``; empty for negative ones."""
    return -(-lowest * positive // 100), highest * positive // 100


def _compare(vectors: DataFrame, anchors: DataFrame, search, schema: str) -> DataFrame:
    """Apply ``search`` to each anchor and each block of vectors of the same length.

    ``search`` takes the block, its ids and labels and the anchor's row, and
    gives rows of ``schema``.
    """
    sizes = [df.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first() for df in (vectors, anchors)]
    blocks = [max(1, -(-(rows * (size or 1)) // _CELLS)) for rows, size in sizes]
    dealt = []
    for side, (df, own, others) in enumerate(((vectors, *blocks), (anchors, *blocks[::-1]))):
        number = F.pmod(F.xxhash64("id", F.lit("block")), F.lit(own)).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        names = ("_vectors", "_anchors") if side == 0 else ("_anchors", "_vectors")
        # Both sides come from one table, so the columns need names of their own to be told apart.
        columns = [F.col(name).alias(name) for name in df.columns]
        dealt.append(df.select(*columns, F.size("vector").alias("_size"), number.alias(names[0]), other.alias(names[1])).groupBy("_size", "_vectors", "_anchors"))
    names = [field.split()[0] for field in schema.split(", ")]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(left):
            matrix = left["vector"].combine_chunks().flatten().to_numpy().reshape(len(left), -1)
            block, ids, labels = VerticalBlock(matrix), left["id"].to_numpy(), left["label"].to_numpy()
            for anchor in right.to_pylist():
                found += search(block, ids, labels, anchor)
        columns = list(zip(*found)) or [()] * len(names)
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})

    return dealt[0].cogroup(dealt[1]).applyInArrow(run, schema)


def _ranked(found: DataFrame, groups: Sequence[str], row: str, score: str, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc(score), row))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on
    them.  Scores are inner products of components in steps of 1/256; ties go to
    the smaller vec_id.  Each anchor has up to ``positives`` positives, and each of
    them up to ``negatives`` negatives.

    Rows without an id, a label or a vector, and vectors with null or non-finite
    components, take no part.  Of rows with one vec_id, the smallest label and
    vector counts.  Vectors of different lengths aren't compared.  Other columns
    are ignored, and an empty table gives no rows.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite)
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    rows = vectors.filter(usable).select("vec_id", F.col("label").cast("long").alias("label"), steps.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    one = F.min(F.struct("label", "vector", "anchor"))
    rows = stored(rows.groupBy(F.col("vec_id").cast("long").alias("id")).agg(one.alias("row")).select("id", "row.*"), "integer-vectors")
    anchors = rows.filter("anchor").drop("anchor")
    rows = rows.drop("anchor")

    def same_label(block: VerticalBlock, ids: np.ndarray, labels: np.ndarray, anchor: dict) -> Iterator[tuple]:
        others = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
        at, scores = block.scores(np.array(anchor["vector"]), others, closest(positives))
        for i in _first(scores, ids[at], positives):
            yield anchor["id"], ids[at[i]], scores[i]

    found = _compare(rows, anchors, same_label, "anchor_id long, positive_id long, positive_score long")
    chosen = stored(_ranked(found, ["anchor_id"], "positive_id", "positive_score", positives).drop("rank"), "positives")

    def other_label(block: VerticalBlock, ids: np.ndarray, labels: np.ndarray, anchor: dict) -> Iterator[tuple]:
        windows = [score_window(positive["positive_score"], lowest, highest) for positive in anchor["positives"]]
        at, scores = block.scores(np.array(anchor["vector"]), np.flatnonzero(labels != anchor["label"]), closest_within(windows, negatives))
        for positive, (low, high) in zip(anchor["positives"], windows):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            for i in inside[_first(scores[inside], ids[at[inside]], negatives)]:
                yield anchor["id"], positive["positive_id"], positive["positive_score"], ids[at[i]], scores[i]

    listed = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = anchors.join(listed, "id")
    found = _compare(rows, asked, other_label, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = _ranked(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
