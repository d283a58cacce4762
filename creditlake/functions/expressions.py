"""Built-in Spark column expressions used throughout the pipeline.

All of these compile to JVM expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# Cell values that a CSV reader treats as missing, besides the empty cell.
# These are the default missing-value markers of the pandas CSV reader, with
# which the credit files have been read.  Matching is whole-cell and
# case-sensitive.
NA_TOKENS: tuple[str, ...] = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters that make a cell blank: the Unicode White_Space set plus the
# information separators U+001C to U+001F (which Python also counts as white
# space).  Spelled out so that Java and RE2 regex engines agree.
BLANK_CHARACTERS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
BLANK_PATTERN = rf"^[{BLANK_CHARACTERS}]*\z"

# A plain decimal number with optional space padding, sign and exponent.
# Anything else ('23_', '1_000', '1,000', '7d', 'inf', 'NaN', '0x10', tab
# padding) is malformed.  ``\z`` rather than ``$`` so that a trailing newline
# does not slip through.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"

# English month names in calendar order; position + 1 is the month number.
MONTH_NAMES: tuple[str, ...] = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Separator between attributes of a content key, and the text that stands
# for a null attribute in the default key formula.
KEY_SEPARATOR = "||"
NULL_KEY_PART = "<null>"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_na_token(c: str | Column, tokens: Sequence[str] = NA_TOKENS) -> Column:
    """True when the cell is the empty string or exactly one of ``tokens``."""
    c = _col(c)
    return c.isin(["", *tokens])


def is_blank(c: str | Column) -> Column:
    """True when the cell is empty or holds only white space."""
    return _col(c).rlike(BLANK_PATTERN)


def null_if_missing(c: str | Column, tokens: Sequence[str] = NA_TOKENS) -> Column:
    """The cell, or null when it is a missing-value token or blank."""
    c = _col(c)
    return F.when(~(is_na_token(c, tokens) | is_blank(c)), c)


def is_number(c: str | Column) -> Column:
    """True when the text is a well-formed number (see ``NUMBER_PATTERN``)."""
    return _col(c).rlike(NUMBER_PATTERN)


def parse_number(c: str | Column) -> Column:
    """Parse text as a double; malformed or missing text gives null.

    Spark's own cast accepts suffixes such as ``1d`` and ``NaN``, so the strict
    pattern guards it.  The result type never depends on the data.
    """
    c = _col(c)
    return F.when(is_number(c), F.trim(c).try_cast("double")).cast("double")


def month_number(c: str | Column) -> Column:
    """Month number 1-12 for an English month name, case ignored, else null.

    Only the bare name counts: ``'march'`` is 3 but ``'March '`` is null.
    """
    lowered = F.lower(_col(c))
    expr = None
    for i, name in enumerate(MONTH_NAMES, start=1):
        cond = lowered == F.lit(name.lower())
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def key_text(c: str | Column, dtype: DataType) -> Column:
    """Text form of one key attribute.

    Doubles use Java's shortest round-trip form ('4.0', '11.27', '1.0E7');
    negative zero is written '0.0' so that equal values give equal text.
    """
    c = _col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(c == 0, F.lit("0.0")).otherwise(c.cast("string"))
    if isinstance(dtype, StringType):
        return c
    return c.cast("string")


def surrogate_key(
    parts: Sequence[tuple[str | Column, DataType]], skip_nulls: bool = False
) -> Column:
    """Lower-case hex MD5 of the attributes joined by ``KEY_SEPARATOR``.

    By default a null attribute is written ``NULL_KEY_PART`` so that tuples
    that differ only in where a null sits get different keys.  With
    ``skip_nulls`` a null attribute and its separator are left out, which is
    the legacy formula; distinct tuples can then share a key.
    """
    texts = [key_text(c, t) for c, t in parts]
    if not skip_nulls:
        texts = [F.coalesce(t, F.lit(NULL_KEY_PART)) for t in texts]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *texts))
