"""Order-dependent operators: keep-first deduplication and per-group fills.

Spark rows have no order, so every operator here takes the columns that
define one (for credit records: source rank, then line number).

Skew: one key may hold a large share of all rows.  ``dedup_keep_first``
removes the later rows of such keys before it shuffles anything else, so what
reaches one task stays small.  The group fills run after deduplication, when a
customer holds at most one row per month spelling, so a window partitioned by
customer stays small.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.functions import parse_number


def dedup_keep_first(
    df: DataFrame,
    keys: Sequence[str],
    position: str | Column,
    together: Sequence[str] | None = None,
    partitions: int | None = None,
    frequent: int = 10_000,
) -> DataFrame:
    """Keep the whole row with the smallest ``position`` for every ``keys`` tuple.

    ``position`` is an integral column or expression, unique per row, that
    orders the rows; null key values are equal to each other.  Whole rows are shuffled once, by
    ``together`` (some of ``keys``, by default all), so later steps that group
    by these columns need no further shuffle.  ``partitions`` sets their number.

    Keys with more than ``frequent`` rows would crowd one task.  An aggregate
    over (keys, position), combined in every map task, finds them and their
    first rows, and their other rows are dropped before the shuffle.  There
    is at most one such key for every ``frequent`` rows, few enough to broadcast.
    """
    position = F.col(position) if isinstance(position, str) else position
    names = {key: f"_key{i}" for i, key in enumerate(keys)}
    counted = df.groupBy(*(F.col(key).alias(name) for key, name in names.items())).agg(
        F.min(position).alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    crowded = F.broadcast(counted.filter(F.col("_rows") > frequent).drop("_rows"))
    same = reduce(and_, (F.col(key).eqNullSafe(F.col(name)) for key, name in names.items()))
    candidates = df.join(crowded, same, "left").filter(F.col("_first").isNull() | (F.col("_first") == position))
    place = [F.col(c) for c in together or keys]
    placed = candidates.select(*df.columns).repartition(*([partitions] if partitions else []), *place)
    order = F.rank().over(Window.partitionBy(*keys).orderBy(position))
    return placed.withColumn("_order", order).filter("_order = 1").drop("_order")


def packed_position(major: str, minor: str, minor_bits: int = 44) -> Column:
    """One ``bigint`` ordering rows by ``major`` and then ``minor``.

    ``major`` takes the upper bits and ``minor`` the lower ``minor_bits``;
    a value out of range fails the query rather than breaking the order.
    """
    limit = 1 << minor_bits
    major_limit = 1 << (63 - minor_bits)
    ok = F.col(minor).between(0, limit - 1) & F.col(major).between(0, major_limit - 1)
    packed = F.shiftleft(F.col(major).cast("long"), minor_bits) + F.col(minor).cast("long")
    return F.when(ok, packed).otherwise(
        F.raise_error(F.lit(f"row position out of range: {major} < 2^{63 - minor_bits}, {minor} < 2^{minor_bits}"))
    )


def group_window(key: str, order: Sequence[str]) -> Window:
    """Whole-group frame: every row of the key's group, ordered by ``order``."""
    return (
        Window.partitionBy(key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def first_known(value: Column, key: str, order: Sequence[str]) -> Column:
    """``value`` where present, else the first non-null ``value`` of the group.

    The donor may come from a later row as well as an earlier one.  Rows whose
    key is null are never filled, so they cannot fill one another.
    """
    donor = F.first(value, ignorenulls=True).over(group_window(key, order))
    return F.coalesce(value, F.when(F.col(key).isNotNull(), donor))


def fill_from_group(
    df: DataFrame, key: str, cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Fill nulls of each column with the first known value of the key's group.

    All columns share one window, so Spark evaluates them in one pass.
    """
    return df.withColumns({c: first_known(F.col(c), key, order) for c in cols})


def repair_numeric_from_group(
    df: DataFrame,
    key: str,
    col: str,
    order: Sequence[str],
    flag: str | None = None,
) -> DataFrame:
    """Parse a text column, then fill it from the group's first parsed value.

    Parsing first means malformed values are repaired as well as missing
    ones.  With ``flag`` set, a boolean column of that name marks the rows
    whose value came from another row.
    """
    parsed = parse_number(F.col(col))
    out = {col: first_known(parsed, key, order)}
    if flag is not None:
        out = {"_parsed": parsed, **out}
        df = df.withColumns(out)
        return df.withColumn(flag, F.col("_parsed").isNull() & F.col(col).isNotNull()).drop(
            "_parsed"
        )
    return df.withColumns(out)
