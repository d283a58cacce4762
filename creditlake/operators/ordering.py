"""Global row positions without funnelling the data through one task.

A window with no partition would rank every row in a single task.  Instead
the rows are range-partitioned and sorted by the order columns, each row gets
its index inside its partition, and partition offsets come from one count per
partition.  The table of offsets has one row per partition, so broadcasting it
is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake.scratch import scratch_root

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the record number inside the partition in the lower 33 bits.
_RECORD_BITS = 33


def with_position(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Add the 1-based rank of each row in ``order`` (which must be unique).

    The sorted rows are checkpointed to the session's checkpoint folder so that
    the per-partition counts and the final numbering see the same partitions,
    and so that a lost executor recomputes from stable files.
    """
    scratch_root(df.sparkSession)
    ids = (
        df.orderBy(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_row_id", _RECORD_BITS)
    offsets = (
        ids.groupBy(part.alias("_part"))
        .count()
        .withColumn(
            "_offset",
            F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    )
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _RECORD_BITS) - 1))
    return (
        ids.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_part", "_offset", "_row_id")
    )
