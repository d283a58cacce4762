"""Several text columns carried through a shuffle as one.

A row stores every text with its place, its length and padding, which packs
badly.  Joined into one text, the same cells take less room.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Control characters that texts hardly ever hold; where one does, it is escaped.
_END, _ESCAPE = "\x1f", "\x1e"
_NULL = f"{_ESCAPE}n"
_ESCAPED = ((_ESCAPE, f"{_ESCAPE}e"), (_END, f"{_ESCAPE}s"))


def packed_text(cols: Sequence[str]) -> Column:
    """The cells of some text columns as one text, which :func:`unpack_text` takes apart again."""
    cells = []
    for c in cols:
        cell = F.col(c)
        for plain, escaped in _ESCAPED:
            cell = F.replace(cell, F.lit(plain), F.lit(escaped))
        cells.append(F.coalesce(cell, F.lit(_NULL)))
    return F.concat_ws(_END, *cells)


def unpack_text(df: DataFrame, packed: str, cols: Sequence[str]) -> DataFrame:
    """Replace the column ``packed``, made by :func:`packed_text`, with the text columns that it holds."""
    out = {}
    for i, c in enumerate(cols, start=1):
        part = F.split_part(F.col(packed), F.lit(_END), F.lit(i))
        cell = part
        for plain, escaped in reversed(_ESCAPED):
            cell = F.replace(cell, F.lit(escaped), F.lit(plain))
        out[c] = F.when(part != _NULL, cell)
    return df.withColumns(out).drop(packed)
