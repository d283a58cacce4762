"""Row-wise cleaning operators.

Each operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own column expressions, so a chain of them compiles into a single
projection inside whole-stage code generation and never shuffles.  They take
column names as arguments; the credit-specific choice of columns and the
order of the rules live in :mod:`creditlake.plans.silver`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from creditlake.functions import (
    NA_TOKENS,
    null_if_missing,
    parse_number,
)


def text_columns(df: DataFrame, cols: Iterable[str] | None = None) -> list[str]:
    """Names of the string columns of ``df`` (restricted to ``cols`` if given)."""
    wanted = None if cols is None else set(cols)
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, StringType) and (wanted is None or f.name in wanted)
    ]


def require_columns(df: DataFrame, cols: Iterable[str], what: str = "input") -> DataFrame:
    """Fail loudly when any of ``cols`` is missing from ``df``."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df


def missing_to_null(
    df: DataFrame, cols: Iterable[str] | None = None, tokens: Sequence[str] = NA_TOKENS
) -> DataFrame:
    """Both rules above in one projection: tokens and blank cells become null."""
    return df.withColumns({c: null_if_missing(F.col(c), tokens) for c in text_columns(df, cols)})


def add_null_column(df: DataFrame, name: str, dtype: str = "string") -> DataFrame:
    """Add (or overwrite) an all-null column of the given type."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def sentinel_to_null(df: DataFrame, col: str, token: str) -> DataFrame:
    """Null the cells of ``col`` that equal ``token`` exactly."""
    return df.withColumn(col, F.when(F.col(col) != F.lit(token), F.col(col)))


def fill_zero(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Fill null text cells with ``'0'`` before parsing.

    Filling the text rather than the parsed number keeps the distinction the
    cleaning rules need: a missing cell becomes 0, a malformed one stays
    malformed and parses to null.
    """
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("0")) for c in cols})


def negative_to_null(df: DataFrame, col: str) -> DataFrame:
    """Null negative values of a numeric column; zero and the row are kept."""
    return df.withColumn(col, F.when(F.col(col) >= 0, F.col(col)))


def replace_value(df: DataFrame, col: str, old: str, new: str) -> DataFrame:
    """Replace whole cells equal to ``old`` with ``new``; no substring matching."""
    return df.withColumn(
        col, F.when(F.col(col) == F.lit(old), F.lit(new)).otherwise(F.col(col))
    )


def coerce_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse text columns as doubles; malformed or missing text becomes null."""
    return df.withColumns({c: parse_number(F.col(c)) for c in cols})


def filter_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Keep rows whose ``col`` lies in ``[lo, hi]``; null values are dropped."""
    return df.filter(F.col(col).between(lo, hi))


def fill_label(df: DataFrame, col: str, label: str) -> DataFrame:
    """Replace null values of ``col`` with a constant label."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(label)))


def fill_derived(df: DataFrame, col: str, expr: Column) -> DataFrame:
    """Replace null values of ``col`` with a value computed from the same row."""
    return df.withColumn(col, F.coalesce(F.col(col), expr))


def drop_sensitive(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop sensitive columns, failing when one of them is absent.

    Spark's ``drop`` silently ignores unknown names, so a renamed column would
    otherwise slip through to the published layers.
    """
    cols = list(cols)
    require_columns(df, cols, "data to be de-identified")
    return df.drop(*cols)


def stringify_text(
    df: DataFrame,
    cols: Iterable[str],
    grouped: Iterable[str] = (),
    key: str | None = None,
    grouped_token: str = "None",
    token: str = "nan",
) -> DataFrame:
    """Store null text as literal words, as files written by pandas did.

    Columns in ``grouped`` were filled per ``key`` group: where the key is
    present and no donor existed, the null is written ``grouped_token``.  Every
    other null is written ``token``.  The decision uses the key as it was
    before it is itself replaced.
    """
    grouped = set(grouped)
    has_key = F.col(key).isNotNull() if key is not None else F.lit(False)
    out = {}
    for c in cols:
        if c in grouped:
            fill = F.when(has_key, F.lit(grouped_token)).otherwise(F.lit(token))
        else:
            fill = F.lit(token)
        out[c] = F.coalesce(F.col(c), fill)
    return df.withColumns(out)


def union_sources(
    frames: Sequence[tuple[str, DataFrame]],
    source_col: str = "source",
    rank_col: str = "source_rank",
) -> DataFrame:
    """Stack sources by column name, in the given order, keeping duplicates.

    Each row is tagged with its source name and the source's rank in
    ``frames``; together with a position inside the source the rank gives the
    stacking order that later "keep the first" rules follow.  Columns missing
    from a source are filled with nulls.
    """
    out = None
    for rank, (name, df) in enumerate(frames):
        tagged = df.withColumns({source_col: F.lit(name), rank_col: F.lit(rank)})
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("union_sources needs at least one source")
    return out
