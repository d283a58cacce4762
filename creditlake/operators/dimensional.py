"""Dimension, fact and star-join building blocks.

Attribute dimensions are keyed by a content hash, so a fact row can compute
its dimension key from its own attributes without a lookup join.  Joins
against the dimensions are many-to-one; the reporting helpers aggregate the
fact per key first, so the join sees one row per key instead of every fact row
and a key shared by many facts cannot skew it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.functions import surrogate_key


def content_key(df: DataFrame, attrs: Sequence[str], skip_nulls: bool = False) -> Column:
    """Content key of ``attrs`` (in that order), typed from ``df``'s schema."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return surrogate_key([(F.col(a), types[a]) for a in attrs], skip_nulls=skip_nulls)


def attribute_dimension(
    df: DataFrame, attrs: Sequence[str], key_name: str, skip_nulls: bool = False
) -> DataFrame:
    """One row per distinct attribute tuple (nulls equal), led by its content key."""
    distinct = df.select(*attrs).distinct()
    return distinct.select(content_key(distinct, attrs, skip_nulls).alias(key_name), *attrs)


def star_join(
    fact: DataFrame,
    dims: Sequence[tuple[DataFrame, str, Sequence[str]]],
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Attach dimension attributes to every fact row, many to one.

    ``dims`` lists ``(dimension, key, attributes)``.  Left joins keep every
    fact row; a key without a dimension row gives null attributes.  Keys named
    in ``null_safe`` also match null to null.  Dimension keys must be unique
    or fact rows repeat.  Adaptive execution picks broadcast or sort-merge by
    the measured size of each dimension and splits skewed fact partitions.
    """
    out = fact
    for i, (dim, key, attrs) in enumerate(dims):
        alias = f"_d{i}"
        d = dim.select(F.col(key).alias(alias), *attrs)
        if key in null_safe:
            cond = out[key].eqNullSafe(d[alias])
        else:
            cond = out[key] == d[alias]
        out = out.join(d, cond, "left").drop(alias)
    return out


def per_key(
    fact: DataFrame, key: str, groups: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Pre-aggregate fact rows per (groups, key) before a dimension join."""
    return fact.groupBy(*groups, key).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )


def with_dimension(
    partial: DataFrame, dim: DataFrame, key: str, attrs: Sequence[str]
) -> DataFrame:
    """Left-join dimension attributes onto per-key partial aggregates."""
    return star_join(partial, [(dim, key, attrs)])
