"""Near-identical embeddings, found by sorting instead of comparing all pairs.

Each pass hashes every vector to a string of bits, the sides of random planes
it lies on, and sorts the vectors by it.  Close vectors share their first bits
with high probability and end up next to each other, so each vector is
compared with a window of its successors.  Every pass draws other planes and
finds pairs that others miss; the more vectors a label has, the more passes it
gets, so that large labels are searched as thoroughly as small ones.

What is sorted are ids and short forms of the vectors, a byte for each part.
The error of a short form is known, so most pairs are decided by it; only for
pairs too close to the limit are the vectors themselves fetched.  Links of all
passes are joined to groups, and within a group each vector's links are counted
exactly.

Equal vectors are compared once, as one, and counted as many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.components import components, spanning_links
from creditlake.llm.tables import read_table, stored

LEAST_COSINE = 0.93
# Each vector is compared with at least this many successors.
WINDOW = 256
# A label of n vectors gets PASSES * (n / WINDOW) ** GROWTH passes, or one if it fits into a window.
# The share of pairs that a pass finds falls with this power of n where all vectors lie close together.
PASSES, GROWTH = 4, 0.36
# Sorted vectors of a label are not spread over several tasks in smaller pieces than about this many.
_PIECE = 16 * WINDOW
# Members of a group are compared in slices of about this many, two slices at a time.
_SLICE = 4096


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of unit length; all vectors of a call have one length."""
    values = np.asarray(column.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def passes_for(members: np.ndarray, passes: float = PASSES, window: int = WINDOW) -> np.ndarray:
    """How many times labels with this many vectors are sorted."""
    return np.where(members <= window, 1, np.ceil(passes * (members / window) ** GROWTH)).astype(int)


def sort_keys(unit: np.ndarray, turn: int) -> np.ndarray:
    """The sides of 63 random planes that each vector lies on, the first plane as the highest bit."""
    planes = np.random.default_rng([turn, unit.shape[1]]).standard_normal((unit.shape[1], 63))
    return ((unit @ planes > 0).astype(np.int64) << np.arange(62, -1, -1)).sum(axis=1)


def short_forms(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector with a byte for each part, and how far its direction is from the true one."""
    short = np.rint(unit * (127 / np.abs(unit).max(axis=1, keepdims=True))).astype(np.int8)
    back = short / np.linalg.norm(short.astype(np.float64), axis=1, keepdims=True)
    return short, np.linalg.norm(unit - back, axis=1)


def close_pairs(short: np.ndarray, error: np.ndarray, least: float, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (left, right) of sorted vectors that may be close, and whether that is certain.

    Certain pairs are replaced by fewer ones that connect the same vectors, and
    uncertain ones between connected vectors are left out.
    """
    unit = short.astype(np.float32)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    error = error + 1e-5  # and that of single precision
    found = []
    for start in range(0, len(unit), window):
        block, rest = unit[start : start + window], unit[start : start + 2 * window]
        cosine = block @ rest.T
        a, b = np.nonzero(cosine >= least - 2 * error[start : start + 2 * window].max())
        a, b = a[a < b], b[a < b]
        margin = error[start + a] + error[start + b]
        sure, maybe = cosine[a, b] >= least + margin, np.abs(cosine[a, b] - least) < margin
        found.append(_needed(len(rest), a[sure], b[sure], a[maybe], b[maybe]) + np.array([[start], [start], [0]]))
    left, right, certain = np.concatenate(found, axis=1)
    sure = certain == 1
    return tuple(_needed(len(unit), left[sure], right[sure], left[~sure], right[~sure]))


def _needed(count: int, left: np.ndarray, right: np.ndarray, maybe_left: np.ndarray, maybe_right: np.ndarray) -> np.ndarray:
    """Rows left, right and certain (0 or 1) of the pairs that can matter for the groups of ``count`` items."""
    low, high = spanning_links(count, left, right)
    root = np.arange(count)
    root[high] = low
    apart = root[maybe_left] != root[maybe_right]
    certain = np.repeat([1, 0], [len(low), apart.sum()])
    return np.array([np.r_[low, maybe_left[apart]], np.r_[high, maybe_right[apart]], certain], dtype=np.int64)


def sorted_links(distinct: DataFrame, least: float, passes: float, window: int) -> DataFrame:
    """Pairs (left, right, certain) of ids of ``distinct`` (id, label, embedding) that connect close vectors."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                unit = _matrix(part.column("embedding"))
                short, error = short_forms(unit)
                members = part.column("members").to_numpy()
                turns = passes_for(members, passes, window)
                bits = np.ceil(np.log2(np.maximum(members / _PIECE, 1))).astype(np.int64)
                for turn in range(turns.max()):
                    rows = np.flatnonzero(turns > turn)
                    keys = sort_keys(unit[rows], turn)
                    ends = pa.py_buffer(np.arange(0, (len(rows) + 1) * size, size, dtype=np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(rows), turn, np.int32)),
                            part.column("label").take(pa.array(rows)),
                            part.column("size").take(pa.array(rows)),
                            pa.array(keys >> (63 - bits[rows])),
                            pa.array(keys),
                            part.column("id").take(pa.array(rows)),
                            pa.Array.from_buffers(pa.binary(), len(rows), [None, ends, pa.py_buffer(short[rows].tobytes())]),
                            pa.array(error[rows]),
                        ],
                        names=["turn", "label", "size", "piece", "key", "id", "short", "error"],
                    )

    kinds = dict(distinct.dtypes)
    sized = distinct.select("id", "label", "embedding", F.size("embedding").alias("size"))
    members = sized.groupBy("label", "size").agg(F.count(F.lit(1)).alias("members"))
    schema = f"turn int, label {kinds['label']}, size int, piece long, key long, id {kinds['id']}, short binary, error double"
    keyed = sized.join(members, ["label", "size"]).mapInArrow(hashed, schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: pa.Table | None = None
        for batch in batches:
            # The end of one batch is compared with the start of the next.
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([last, table]).combine_chunks() if last is not None else table
            last = table.slice(max(0, len(table) - window))
            groups = table.select(["turn", "label", "size"]).to_pandas()
            changes = np.flatnonzero((groups[1:].to_numpy() != groups[:-1].to_numpy()).any(axis=1)) + 1
            for start, end in zip([0, *changes], [*changes, len(table)]):
                group = table.slice(start, end - start)
                short = np.frombuffer(b"".join(group["short"].to_pylist()), np.int8).reshape(len(group), -1)
                left, right, certain = close_pairs(short, group["error"].to_numpy(), least, window)
                if len(left):
                    ids = group["id"].combine_chunks()
                    ends = [ids.take(pa.array(left)), ids.take(pa.array(right))]
                    yield pa.RecordBatch.from_arrays([*ends, pa.array(certain == 1)], names=["left", "right", "certain"])

    # Tasks take whole pieces, so that small labels are sorted as one however many tasks there are.
    dealt = keyed.repartitionByRange("turn", "label", "size", "piece").sortWithinPartitions("turn", "label", "size", "key", "id")
    return dealt.mapInArrow(compare, f"left {kinds['id']}, right {kinds['id']}, certain boolean")


def confirmed(pairs: DataFrame, distinct: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs`` (left, right) whose vectors are close, by their full parts."""

    @F.pandas_udf("boolean")
    def close(left: pd.Series, right: pd.Series) -> pd.Series:
        units = ((_matrix(pa.array([a])), _matrix(pa.array([b]))) for a, b in zip(left, right))
        return pd.Series([bool((a @ b.T)[0, 0] >= least) for a, b in units], dtype=bool)

    first = distinct.select(F.col("id").alias("left"), F.col("embedding").alias("a"))
    second = distinct.select(F.col("id").alias("right"), F.col("embedding").alias("b"))
    return pairs.join(first, "left").join(second, "right").filter(close("a", "b")).select("left", "right")


def count_links(grouped: DataFrame, least: float) -> DataFrame:
    """id and n_near, the vectors within reach of each (itself and equal ones included).

    ``grouped`` has id, component, embedding and copies, one row per different
    vector.  A group is cut into slices, and each task compares two of them, so
    a group of any size fits.
    """
    slices = grouped.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / _SLICE).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("id"), F.col("slices")).cast("int")
    dealt = grouped.join(slices, "component").filter("slices > 0").withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))

    def count(block: pd.DataFrame) -> pd.DataFrame:
        unit = np.array(block["embedding"].tolist(), dtype=np.float64)
        unit /= np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        own, copies = block["own"].to_numpy(), block["copies"].to_numpy()
        left, right = np.flatnonzero(own == block["low"]), np.flatnonzero(own == block["high"])
        apart = block["low"].iloc[0] != block["high"].iloc[0]
        near = np.zeros(len(block), np.int64)
        for start in range(0, len(left), 256):
            rows = left[start : start + 256]
            close = unit[rows] @ unit[right].T >= least
            near[rows] += close @ copies[right]
            if apart:
                near[right] += copies[rows] @ close
        return pd.DataFrame({"id": block["id"].to_numpy(), "n_near": near})

    low, high = F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    keys = ["component", "low", "high"]
    # Dealt by component alone, as they are by now, all slices of a group would go to one task.
    blocks = dealt.select("component", low, high, "own", "id", "embedding", "copies").repartition(*keys)
    counted = blocks.groupBy(*keys).applyInPandas(count, f"id {dict(grouped.dtypes)['id']}, n_near long")
    return counted.groupBy("id").agg(F.sum("n_near").alias("n_near"))


def near_identical(vectors: DataFrame, least: float = LEAST_COSINE, passes: float = PASSES, window: int = WINDOW) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label link at a cosine of ``least`` or more; all links found
    are real, and ``n_links`` counts every vector of the group within reach.
    ``component_id`` is the smallest vec_id that links lead to, its own
    included; ``kept`` marks that row.  Null labels, null, empty and zero
    vectors and those with null or non-finite parts link with nothing.  Other
    columns are left out; an empty table gives no rows.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("embedding"))
    sound = rows.filter(usable & F.col("vec_id").isNotNull())
    distinct = sound.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct, "vectors")
    links = stored(sorted_links(distinct, least, passes, window), "vector-links")
    doubtful = links.filter("not certain").select("left", "right").distinct()
    groups = components(links.filter("certain").select("left", "right").unionByName(confirmed(doubtful, distinct, least)))
    grouped = stored(distinct.join(groups, F.col("id") == F.col("node")).select("id", "component", "embedding", "copies"), "vector-groups")
    near = count_links(grouped, least).join(grouped.select("id", "component"), "id")
    named = distinct.join(near, "id", "left").select(
        F.col("label").alias("_label"),
        F.col("embedding").alias("_embedding"),
        (F.coalesce("n_near", "copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    found = rows.join(named, (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")), "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def near_identical_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-identical rows of the table ``embeddings``."""
    return near_identical(read_table(spark, folder, "embeddings"))
