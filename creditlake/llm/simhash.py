"""Near-duplicate documents by the Hamming distance of their fingerprints.

A fingerprint has 64 bits; texts that share most of their shingles share most
bits.  To find all pairs within a few bits, fingerprints are first dealt out
by their distance from vantage points on a part of the bits: if two differ in
at most three bits, then in one of four parts they don't differ at all, so
they are at distance zero from the same vantage point there.  Large shards are
dealt out once more in the same way, by other parts of the bits, so that no task
gets them whole.  A shard is then searched with a vantage-point tree.  It splits the shard
by distance from one of its members; by the triangle inequality, partners lie
on the same side or within three bits of the border, so fingerprints near the
border go to both sides.  Every shard reports links that connect its groups,
never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.llm.components import components, spanning_links
from creditlake.llm.tables import read_table, stored

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
# A shard of at most this many fingerprints is compared directly.
_LEAF = 256
# A shard of more than this many is dealt out again.
_LARGE = 1 << 16


def fingerprint(text: str | None, length: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; 0 without words.

    Words lie between ASCII white space; A-Z are lower-cased.  A bit is 1 if it
    is set in over half of the hashes of all runs of ``length`` words.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[min(length, len(words)) - 1 :].tolist())]
    values = np.array(hashes, dtype="<u8")
    # Eight counters share a word: bit k of every byte is summed at once, up to 255 hashes at a time.
    counts = np.zeros((8, 8), np.int64)
    for bit in range(8):
        lanes = values >> np.uint64(bit) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255))
        counts[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits((2 * counts > len(values)).reshape(-1), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, version (a hash of the text) and fingerprint (a long with the same 64 bits) of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), length) for text in batch.column(1)], "<u8")
            columns = [batch.column(0), batch.column(2), pa.array(found.view("<i8"))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "version", "fingerprint"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("version", T.LongType()), T.StructField("fingerprint", T.LongType())])
    return docs.select("doc_id", "text", F.xxhash64("text").alias("version")).mapInArrow(run, schema)


def _tree_pairs(values: np.ndarray, members: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of ``members`` (places in ``values``) within ``bits`` bits, each at least once."""
    waiting = [members]
    while waiting:
        members = waiting.pop()
        if len(members) > _LEAF:
            distance = np.bitwise_count(values[members] ^ values[members[len(members) // 2]])
            border = int(np.median(distance))
            near, far = members[distance <= border + bits], members[distance > border]
            if len(near) <= 0.9 * len(members) and len(far):
                waiting += [near, far]
                continue
        for start in range(0, len(members), _LEAF):  # blocks of rows against the rows from there on
            block, rest = members[start : start + _LEAF], members[start:]
            a, b = np.nonzero(np.bitwise_count(values[block][:, None] ^ values[rest][None, :]) <= bits)
            yield block[a[a < b]], rest[b[a < b]]


def fingerprint_links(found: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """Links (left, right) that connect all different fingerprints within ``bits`` bits.

    ``found`` has one column of distinct longs, ``fingerprint``.
    """
    parts = bits + 1
    width = -(-64 // parts)

    def points(masks: list[int], *within: str) -> Column:
        """One shard for each mask: what a fingerprint has there, hashed.  A collision only costs comparisons."""
        signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
        return F.explode(F.array(*(F.xxhash64(*within, F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(signed))))

    # Neighbouring bits first, then every so many-th bit, which cuts across them.
    runs = [sum(1 << bit for bit in range(part * width, min(64, part * width + width))) for part in range(parts)]
    combs = [sum(1 << bit for bit in range(part, 64, parts)) for part in range(parts)]
    first = found.select("fingerprint", points(runs).alias("shard"))
    large = first.groupBy("shard").count().filter(F.col("count") > _LARGE).select("shard")
    again = first.join(large, "shard", "left_semi").select("fingerprint", points(combs, "shard").alias("shard"))
    dealt = first.join(large, "shard", "left_anti").select("fingerprint", "shard").unionByName(again)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt_here = list(batches)
        if not dealt_here:
            return
        table = pa.Table.from_batches(dealt_here)
        values = table["fingerprint"].to_numpy().view("<u8")
        keys = table["shard"].to_numpy()
        order = np.argsort(keys, kind="stable")
        values, keys = values[order], keys[order]
        left, right = [], []
        sizes = np.diff(np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]))
        small = np.repeat(sizes <= 16, sizes)
        for step in range(1, 16):  # small shards: each member against the next ones, all shards at once
            a = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
            a = a[np.bitwise_count(values[a] ^ values[a + step]) <= bits]
            left.append(a)
            right.append(a + step)
        ends = np.cumsum(sizes)
        for end, size in zip(ends[sizes > 16].tolist(), sizes[sizes > 16].tolist()):
            for a, b in _tree_pairs(values[end - size : end], np.arange(size), bits):
                a, b = spanning_links(size, a, b)
                left.append(a + end - size)
                right.append(b + end - size)
        left, right = spanning_links(len(values), np.concatenate(left), np.concatenate(right))
        ends_of = [pa.array(values[side].view("<i8")) for side in (left, right)]
        yield pa.RecordBatch.from_arrays(ends_of, names=["left", "right"])

    return dealt.repartition("shard").mapInArrow(search, "left long, right long")


def _groups(docs: DataFrame, length: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprints of all rows, and the component of each different one with its smallest doc_id."""
    if not 0 <= bits <= 15:
        raise ValueError("the distance must be from 0 to 15 bits")
    prints = stored(fingerprints(docs, length), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    member = components(fingerprint_links(distinct.select("fingerprint"), bits))
    linked = distinct.join(member, F.col("fingerprint") == F.col("node"), "left")
    group = F.coalesce("component", "fingerprint")
    return prints, stored(linked.select("fingerprint", "first_id", group.alias("component")), "fingerprint-groups")


def near_duplicates(docs: DataFrame, length: int = SHINGLE_WORDS, bits: int = MOST_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id of each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links of at most ``bits``
    differing bits lead to, its own included.  Null and empty texts have
    fingerprint 0 and are linked like any other; repeated rows stay; rows
    without a doc_id count as documents but name no component; other columns
    are left out.  An empty table gives no rows.
    """
    prints, named = _groups(docs, length, bits)
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, length: int = SHINGLE_WORDS, bits: int = MOST_BITS) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, with its columns.

    It is the row with the smallest doc_id; a row without one stays only if its
    whole group has none.  Different texts that share a doc_id are judged apart,
    and of repeated rows one stays.
    """
    prints, named = _groups(docs, length, bits)
    texts = prints.groupBy("fingerprint", "doc_id", "version").agg(F.count(F.lit(1)).alias("rows"))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version", "rows")
    firsts = texts.groupBy("fingerprint").agg(F.min(row).alias("first"))
    firsts = firsts.join(named.select("fingerprint", "component"), "fingerprint").groupBy("component").agg(F.min("first").alias("first"))
    chosen = stored(firsts.select("first.*"), "kept-documents")

    def rows_of(wanted: DataFrame) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(wanted["doc_id"]) & (F.xxhash64(docs["text"]) == wanted["version"])
        return docs.join(wanted, same, "left_semi")

    # Only rows that occur several times are compared by their whole text.
    repeated = rows_of(chosen.filter("rows > 1")).dropDuplicates(["doc_id", "text"])
    return rows_of(chosen.filter("rows = 1")).unionByName(repeated)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates in the table ``documents``, fingerprints as 16 hex digits."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
