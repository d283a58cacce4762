"""Removing long byte strings that occur more than once in a collection.

This is a suffix array over the whole collection, kept small in three ways:

* Only suffixes at picked places are sorted.  Of any ``length`` bytes, the
  place is picked by the bytes themselves, so equal strings pick alike and
  each string is represented by exactly one suffix.
* A suffix is sorted by two tokens: a hash of the bytes that all strings of its
  place share, and one of all bytes that these strings cover.
* Suffixes that agree in both tokens are repeated whole.  Only where they agree
  in the first one alone, at the borders of repeated passages, are the strings
  themselves sorted, in the same way.

Sampled splitters deal the suffixes out in sorted order.  A task sorts its range
by multikey quicksort and compares neighbours.  The position belongs to the
order, so a passage found in a third of all documents spreads over many tasks;
what touches the border of a range is compared across it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.tables import read_table, stored

LENGTH = 400
# Places are picked by the hash of this many bytes.
_GRAM = 8
# Texts are read in chunks of about this many bytes, which fit into a processor's cache.
_CHUNK = 200_000
# Smaller parts are sorted directly.
_LEAF = 4096
# The start of the first string of a suffix is shifted by this; below it is the distance to the last start.
_SHIFT = 16

_SUFFIXES = "first long, second long, id long, version long, place long"


def _window(length: int) -> int:
    """Strings that start within this many bytes may share a suffix: a power of two, about a sixth of ``length``."""
    return 1 << max(0, (length // 6).bit_length() - 1)


def picked_suffixes(data: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes that represent all strings of ``length`` bytes inside the texts that make up ``data``.

    ``ends`` are the ends of the texts.  Returns the place of each suffix and
    the first and last start of its strings, which follow each other.
    """
    size, window = len(data), _window(length)
    padded = np.frombuffer(data + bytes(_GRAM + window), np.uint8)
    grams = np.ndarray((size + window,), "<u8", padded, 0, (1,))
    # The upper half holds a hash, the lower one the place, so the minimum is the leftmost smallest hash.
    least = grams * np.uint64(0x9E3779B97F4A7C15) & np.uint64(0xFFFFFFFF00000000) | np.arange(size + window, dtype=np.uint64)
    step = 1
    while step < window:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    starts = np.r_[0, ends[:-1]]
    long = ends - starts >= length
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts[long], 1)
    np.add.at(change, ends[long] - length + 1, -1)
    strings = np.flatnonzero(np.cumsum(change[:size]))
    place = (least[strings] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(place, prepend=-1))
    return place[new], strings[new], strings[np.r_[new[1:], len(strings)][: len(new)] - 1]


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Rows from and to, their texts as bytes in one piece, and where each text ends."""
    texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
    sizes = np.array([len(text) for text in texts], np.int64)
    chunk = np.cumsum(sizes) // _CHUNK
    borders = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(texts)]
    for start, end in zip(borders, borders[1:]):
        yield start, end, b"".join(texts[start:end]), np.cumsum(sizes[start:end])


def _suffixes(docs: DataFrame, length: int) -> DataFrame:
    """The two tokens of every picked suffix, with its text and place."""
    shared = length - _window(length) + 1
    digest = xxhash.xxh3_64_intdigest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, ends in _chunks(batch):
                places, firsts, lasts = picked_suffixes(data, ends, length)
                view = memoryview(data)
                first = [digest(view[a : a + shared]) for a in places.tolist()]
                second = [digest(view[a : b + length]) for a, b in zip(firsts.tolist(), lasts.tolist())]
                row = np.searchsorted(ends, firsts, side="right")
                where = (firsts - np.r_[0, ends][row]) << _SHIFT | lasts - firsts
                rows = pa.array(row + start)
                columns = [np.array(first, np.uint64).view(np.int64), np.array(second, np.uint64).view(np.int64)]
                columns += [batch.column("id").take(rows), batch.column("version").take(rows), where]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["first", "second", "id", "version", "place"])

    return docs.select("id", "version", "text").mapInArrow(run, _SUFFIXES)


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """The order of the columns of ``tokens`` by their first token, then the next, and so on.

    Each part is split in three by a pivot; only what equals it goes on to the next token.
    """
    order = np.arange(tokens.shape[1])
    waiting = [(0, len(order), 0)]
    while waiting:
        start, end, depth = waiting.pop()
        part = order[start:end]
        if depth == len(tokens) or len(part) < 2:
            continue
        if len(part) <= _LEAF:
            order[start:end] = part[np.lexsort(tokens[depth:, part][::-1])]
            continue
        values = tokens[depth, part]
        pivot = np.sort(values[:: len(values) // 64])[32]
        below, above = values < pivot, values > pivot
        order[start:end] = np.concatenate([part[below], part[~(below | above)], part[above]])
        low, high = start + int(below.sum()), end - int(above.sum())
        waiting += [(start, low, depth), (low, high, depth + 1), (high, end, depth)]
    return order


def compare_sorted(suffixes: DataFrame) -> DataFrame:
    """Sort suffixes over the cluster and compare neighbours.

    Adds ``whole``: another one has the same two tokens; and ``open``: the first
    of several equal ones whose first token others share, or may share across
    the border of a range.  Rows that are neither are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        tokens = np.stack([table["first"].to_numpy(), table["second"].to_numpy()])
        order = multikey_quicksort(tokens)
        differs = np.diff(tokens[:, order], axis=1) != 0
        new_first = np.r_[True, differs[0]]
        new = np.r_[True, differs.any(axis=0)]
        run_of, group_of = np.cumsum(new) - 1, np.cumsum(new_first) - 1
        whole = np.bincount(run_of)[run_of] > 1
        several = np.bincount(group_of, weights=new) > 1
        several[[0, -1]] = True
        asked = new & several[group_of]
        chosen = np.flatnonzero(whole | asked)
        found = table.take(pa.array(order[chosen])).append_column("whole", pa.array(whole[chosen]))
        yield from found.append_column("open", pa.array(asked[chosen])).combine_chunks().to_batches()

    dealt = suffixes.repartitionByRange("first", "second", "id", "place")
    return dealt.mapInArrow(run, f"{_SUFFIXES}, whole boolean, open boolean")


def _strings(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """Every string of the suffixes at ``places``, as a suffix of its own with a hash of 128 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            rows, starts, hashes = [], [], []
            for i, wanted in enumerate(batch.column("places").to_pylist()):
                text = memoryview(texts[i].as_py())
                found = [a for place in wanted for a in range(place >> _SHIFT, (place >> _SHIFT) + (place & (1 << _SHIFT) - 1) + 1)]
                starts += found
                rows += [i] * len(found)
                hashes += [xxhash.xxh3_128_digest(text[a : a + length]) for a in found]
            tokens = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
            at = pa.array(rows, pa.int64())
            columns = [pa.array(tokens[:, 0]), pa.array(tokens[:, 1]), batch.column("id").take(at), batch.column("version").take(at)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.array(starts, np.int64) << _SHIFT)], names=["first", "second", "id", "version", "place"])

    asked = places.groupBy("id", "version").agg(F.collect_set("place").alias("places"))
    return docs.join(asked, ["id", "version"]).select("id", "version", "text", "places").mapInArrow(run, _SUFFIXES)


def repeated_places(docs: DataFrame, length: int) -> DataFrame:
    """Where strings of ``length`` bytes start that also start elsewhere: id, version and place.

    ``docs`` has id, version and text; between them, id and version tell different texts apart.
    """
    docs = docs.filter(F.octet_length("text") >= length)
    suffixes = stored(compare_sorted(_suffixes(docs, length)).drop("first", "second"), "repeated-suffixes")
    strings = stored(compare_sorted(_strings(docs, suffixes.filter("open"), length)), "repeated-strings")
    # At most a few rows for each range: equal strings on both sides of a border.
    border = strings.filter("open").groupBy("first", "second").count().filter("count > 1")
    across = strings.filter("open and not whole").join(border, ["first", "second"])
    found = [rows.select("id", "version", "place") for rows in (suffixes.filter("whole"), strings.filter("whole"), across)]
    return found[0].unionByName(found[1]).unionByName(found[2])


def _merged(places: list[int] | None, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes that the strings at ``places`` cover."""
    spans: list[tuple[int, int]] = []
    for place in sorted(places or ()):
        start = place >> _SHIFT
        end = start + (place & (1 << _SHIFT) - 1) + length
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (binary) of each row of ``docs`` (doc_id, text).

    A byte is removed if it lies in a string of ``length`` bytes that also
    starts anywhere else, in the same text or another one.  ``n_spans`` counts
    the maximal runs removed, ``kept`` joins all other bytes.  Null texts count
    as empty; repeated rows repeat each other; other columns are left out; an
    empty table gives no rows.
    """
    if not _GRAM <= length < 6 << _SHIFT:
        raise ValueError(f"the length must be from {_GRAM} to {(6 << _SHIFT) - 1} bytes")
    text = F.coalesce("text", F.lit(""))
    # Rows of one id are told apart by their text; equal rows have equal results.
    rows = docs.select("doc_id", F.xxhash64("doc_id").alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    found = repeated_places(rows.drop("doc_id"), length).groupBy("id", "version").agg(F.collect_list("place").alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for data, places in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("places").to_pylist()):
                runs = _merged(places, length)
                edges = [0, *(edge for span in runs for edge in span), len(data)]
                kept.append(b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2])]))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                spans.append(len(runs))
            counts = [pa.array(x, pa.int64()) for x in (sizes, removed, spans)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(found, ["id", "version"], "left").select("doc_id", "text", "places")
    return joined.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all rows of the table ``documents``, as a digest."""
    found = without_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
