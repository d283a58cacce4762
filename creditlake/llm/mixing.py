"""Mixing sources to target weights.

Every source gets a share of all words by its weight, and documents are taken
until the share is met: some not at all, some once, some up to three times.
Which documents get one copy more than others is decided by a hash of their
id, so the choice is spread evenly and a rerun makes the same one.

No document is sorted.  Words are summed by source and range of hash values;
from these sums follows the range in which the budget runs out.  Only that
range is split again, until it is too narrow to matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
# Hash values have 48 bits; each pass splits a range of them into 4,096.
_PASSES, _BITS = 4, 12


def word_count(text: Column) -> Column:
    """Number of runs between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Words wanted from each source: source, source_size, target.

    Sources in code-point order, null last, take the weights in turn.  Their
    targets share the words of all sources by weight, but none exceeds ``most``
    times its own; what is over goes to the others by weight.  One row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    cap = F.col("source_size").cast("double") * most
    weighed = sources.withColumn("weight", weight.cast("double")).withColumn("cap", cap)
    # Sources reach their cap in the order of cap per weight. The level is the words per weight
    # that are left for a source and those after it once all before it are full.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - full) / rest
    levels = weighed.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    final = F.first(fits, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size", F.least("cap", F.coalesce(final * F.col("weight"), "cap")).alias("target"))


def spread(doc_id: str) -> Column:
    """The hash of a document's id that its source's threshold is held against."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - _PASSES * _BITS)


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """How often each source's documents are taken, from ``sizes`` (source, size, hash).

    All are taken as often as the target allows (``_whole``); the rest of the
    target goes to documents whose hash lies below ``_threshold``.  One row for
    each source (``_source``).
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.select(
        F.col("source").alias("_source"),
        whole.cast("int").alias("_whole"),
        (F.col("target") - whole * F.col("source_size")).alias("_budget"),
        F.lit(0).cast("long").alias("_threshold"),
    )
    same = F.col("source").eqNullSafe(F.col("_source"))
    for step in range(1, _PASSES + 1):
        shift = (_PASSES - step) * _BITS
        part = F.shiftright("hash", shift)
        edge = F.shiftright("_threshold", shift + _BITS) if step > 1 else F.lit(0)
        inside = sizes.join(budgets, same & (F.shiftright("hash", shift + _BITS) == edge))
        sums = inside.groupBy("_source", "_whole", "_budget", part.alias("_part")).agg(F.sum("size").alias("_words"))
        running = F.sum("_words").over(Window.partitionBy("_source").orderBy("_part"))
        fits = F.col("_upto") <= F.col("_budget")
        found = (
            sums.withColumn("_upto", running)
            .groupBy(F.col("_source").alias("_name"))
            .agg(
                F.max(F.when(fits, F.col("_upto"))).alias("_used"),
                F.coalesce(F.min(F.when(~fits, F.col("_part"))), F.max("_part") + 1).alias("_edge"),
            )
        )
        # A source whose documents all fit has nothing in the range beyond them and keeps its threshold.
        budgets = stored(
            budgets.join(found, F.col("_source").eqNullSafe(F.col("_name")) & F.col("_edge").isNotNull(), "left").select(
                "_source",
                "_whole",
                (F.col("_budget") - F.coalesce("_used", F.lit(0))).alias("_budget"),
                F.coalesce(F.shiftleft("_edge", shift), "_threshold").alias("_threshold"),
            ),
            "mix-budgets",
        )
    return budgets


def copies(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add ``copies``, how often each document is taken, to ``sizes`` (source, hash), given :func:`thresholds`."""
    extra = (F.col("hash") < F.col("_threshold")).cast("int")
    taken = sizes.join(budgets, F.col("source").eqNullSafe(F.col("_source")), "left")
    return taken.withColumn("copies", F.coalesce(F.col("_whole") + extra, F.lit(0))).drop(*budgets.columns)


def measured(docs: DataFrame, weights: Sequence[int]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The size and hash of each document, and the targets and thresholds of the sources."""
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), spread("doc_id").alias("hash")), "mix-sizes")
    targets = stored(source_targets(sizes, weights), "mix-targets")
    return sizes, targets, thresholds(sizes, targets)


def mixture(docs: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """How much of each document the mixture takes.

    Returns doc_id, size, source_size, target (of its source), taken (words,
    repeats counted) and copies, one row per row of ``docs``.  Null texts have
    size 0; rows without a source form a source of their own; repeated doc_ids
    are taken equally often.  An empty table gives no rows.
    """
    sizes, targets, budgets = measured(docs, weights)
    wanted = targets.withColumnRenamed("source", "_source")
    chosen = copies(sizes, budgets).join(wanted, F.col("source").eqNullSafe(F.col("_source")))
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mix(docs: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """The rows of ``docs`` as often as the mixture takes them, with their columns.

    Each row is held against the threshold of its source where it is, so texts
    are neither moved nor sorted.  Rows that share a doc_id and a source are each
    taken equally often.
    """
    _, _, budgets = measured(docs, weights)
    renamed = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"), "source", spread("doc_id").alias("hash"))
    turns = copies(renamed, budgets).filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies")))
    return turns.select(*(F.col("row").getField(name).alias(name) for name in docs.columns))


def mixture_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture of all rows of the table ``documents``."""
    chosen = mixture(read_table(spark, folder, "documents"))
    return chosen.select("doc_id", "size", "source_size", "target", "taken")
