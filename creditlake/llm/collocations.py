"""Phrases whose words stand together more often than chance would have it.

Counting every phrase of up to five words would give nearly as many different
phrases as the texts have words.  Dynamic itemset counting leaves out those that
can't be frequent, without waiting for one length before starting the next:

* The texts are dealt into shards, which are scanned in turn, over and over.
* A phrase is counted once both phrases of one word less, its beginning and
  its end, have been found often enough.  Lengths interleave: common words make
  phrases after one shard, rare ones a whole cycle later.
* Every phrase is counted for exactly one cycle, so for all shards once.

Which phrases have been found often enough is known to the tasks from a table of
fixed size, indexed by hash.  Phrases that share a place in it are at worst
counted without need.  Counts are kept by the phrases themselves and are exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.llm.tables import new_folder, read_table, stored

LEAST, LONGEST, LISTED = 100, 5, 2000
SHARDS = 3
# Log2 of the number of places in the table of frequent phrases, one byte each.
_TABLE_BITS = 24
_NEVER = 255
# Texts are kept in chunks of about this many words with a list of different words each.
_CHUNK = 1_000_000
# Stands for the end of a piece; no UTF-8 text has this byte.
_END = b"\xff"
_STEPS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * _END)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_CHUNKS = "lang string, total long, words array<string>, codes binary, shard int"
_COUNTS = "lang string, size int, phrase string, start int, n long"


def _tokens(text: bytes, most: int) -> Iterator[list[bytes]]:
    """Lower-case words and ends of pieces, a part of the text at a time; parts end where pieces do."""
    text = text.translate(_STEPS)
    start = 0
    while start < len(text):
        end = text.find(_END, start + 8 * most)
        end = len(text) if end < 0 else end
        yield text[start:end].replace(_END, b" " + _END + b" ").split()
        start = end


def _numbered(shards: int, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns texts into chunks: the different words and, for each place, the number of its word (-1 for an end)."""

    def chunk(lang: str, tokens: list[bytes], shard: int) -> pa.RecordBatch:
        encoded = pa.array(tokens, pa.binary()).dictionary_encode()
        codes = encoded.indices.to_numpy().astype("<i4")
        codes[codes == encoded.dictionary.index(_END).as_py()] = -1
        words = pc.if_else(pc.equal(encoded.dictionary, _END), b"", encoded.dictionary).cast(pa.string())
        listed = pa.ListArray.from_arrays([0, len(words)], words)
        columns = [[lang], [int((codes >= 0).sum())], listed, pa.array([codes.tobytes()], pa.binary()), pa.array([shard], pa.int32())]
        return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names=["lang", "total", "words", "codes", "shard"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        waiting: dict[str, list[bytes]] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
                for tokens in _tokens(text.as_py(), most):
                    held = waiting.setdefault(lang, [])
                    held += tokens
                    held.append(_END)
                    if len(held) >= most:
                        yield chunk(lang, waiting.pop(lang), turn % shards)
                        turn += 1
        for lang, held in waiting.items():
            yield chunk(lang, held, turn % shards)
            turn += 1

    return run


def _word_keys(lang: str, words: list[str]) -> np.ndarray:
    seed = zlib.crc32(lang.encode())
    return np.array([xxhash.xxh3_64_intdigest(word, seed) for word in words], np.uint64)


def _places(keys: np.ndarray, size: int) -> np.ndarray:
    """Where phrases stand in a table of frequent phrases with ``size`` places, a power of two."""
    return ((keys * _FACTOR) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def count_active(
    lang: str, words: pa.Array, codes: np.ndarray, found_in: np.ndarray, step: int, shards: int, longest: int
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Count the phrases of one chunk that are in their cycle: size, phrases, first steps and counts.

    ``found_in`` gives the step in which a phrase was found to be frequent.  A
    phrase starts one step after the later of its two parts, which is the same
    in every chunk, and is counted for as many steps as there are shards.
    """
    inside = codes >= 0
    if step < shards:
        counts = np.bincount(codes[inside], minlength=len(words))
        used = np.flatnonzero(counts)
        yield 1, words.take(pa.array(used)), np.zeros(len(used), np.int32), counts[used]
    word_key = np.where(inside, _word_keys(lang, words.to_pylist())[codes], np.uint64(0)) if len(words) else np.zeros(0, np.uint64)
    key = word_key.copy()
    known = np.full(len(codes) + 1, _NEVER, np.uint8)
    known[:-1][inside] = found_in[_places(key[inside], len(found_in))]
    for size in range(2, longest + 1):
        at = np.flatnonzero((known[:-1] != _NEVER) & (known[1:] != _NEVER))
        start = np.maximum(known[at], known[at + 1]).astype(np.int32) + 1
        key[at] = key[at] * _FACTOR + word_key[at + size - 1]
        now = (start <= step) & (step < start + shards)
        _, first, counts = np.unique(key[at[now]], return_index=True, return_counts=True)
        chosen = at[now][first]
        if len(chosen):
            parts = [words.take(pa.array(codes[chosen + i])) for i in range(size)]
            yield size, pc.binary_join_element_wise(*parts, " "), start[now][first], counts
        # A phrase can't be found before it is counted, even if another one has its place in the table.
        following = np.full_like(known, _NEVER)
        found = found_in[_places(key[at], len(found_in))]
        following[at] = np.where(found == _NEVER, _NEVER, np.maximum(found, start))
        known = following


def phrase_counts(chunks: DataFrame, least: int = LEAST, longest: int = LONGEST, shards: int = SHARDS) -> DataFrame:
    """lang, size, phrase and n of every phrase that occurs ``least`` times or more."""
    table_size = 1 << _TABLE_BITS
    found_in = np.full(table_size, _NEVER, np.uint8)

    def scan(step: int, packed: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = np.frombuffer(zlib.decompress(packed), np.uint8)
            for batch in batches:
                for row in range(batch.num_rows):
                    words, codes = batch.column("words")[row].values, np.frombuffer(batch.column("codes")[row].as_py(), "<i4")
                    lang = batch.column("lang")[row].as_py()
                    for size, phrases, starts, counts in count_active(lang, words, codes, table, step, shards, longest):
                        same = [pa.repeat(lang, len(phrases)), pa.repeat(pa.scalar(size, pa.int32()), len(phrases))]
                        yield pa.RecordBatch.from_arrays([*same, phrases, pa.array(starts), pa.array(counts)], names=["lang", "size", "phrase", "start", "n"])

        return run

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(batch.num_rows, np.uint64)
            for i, (lang, phrase) in enumerate(zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist())):
                for word in _word_keys(lang, phrase.split(" ")):
                    keys[i : i + 1] = keys[i : i + 1] * _FACTOR + word
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(_places(keys, table_size)))], names=["place"])

    complete: list[DataFrame] = []
    running: DataFrame | None = None
    step = last = 0
    # Longer phrases can follow for a whole cycle after the last step in which any was found or started.
    while step <= last + shards:
        if step >= _NEVER:
            raise ValueError(f"{shards} shards need more than {_NEVER} steps; use fewer")
        counted = chunks.filter(F.col("shard") == step % shards).mapInArrow(scan(step, zlib.compress(found_in, 1)), _COUNTS)
        counted = counted if running is None else counted.unionByName(running)
        # Every step writes all phrases that are in their cycle, so they are packed tightly.
        folder = new_folder(chunks.sparkSession, "phrases")
        counted.groupBy("lang", "size", "phrase", "start").agg(F.sum("n").alias("n")).write.option("compression", "zstd").parquet(folder)
        totals = chunks.sparkSession.read.schema(_COUNTS).parquet(folder)
        # No more rows than the table has places.
        frequent = totals.filter((F.col("n") >= least) & (F.col("size") < longest)).select("lang", "phrase")
        reached = frequent.mapInArrow(places, "place long").distinct().toArrow().column("place").to_numpy()
        new = reached[found_in[reached] == _NEVER]
        found_in[new] = step
        started = totals.filter(F.col("size") < longest).agg(F.max("start")).first()[0] or 0
        last = step if len(new) else max(last, started)
        ends = F.col("start") + shards - 1
        running = totals.filter(ends > step)
        complete.append(totals.filter((ends == step) & (F.col("n") >= least)))
        step += 1
    found = complete[0]
    for others in complete[1:]:
        found = found.unionByName(others)
    return found.drop("start")


def _score() -> Column:
    """How many times more often the parts stand together than by chance, in thousandths; exact."""
    return F.expr("(1000 * cast(a as decimal(19, 0)) * cast(total as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, listed: int = LISTED, shards: int = SHARDS) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``docs`` has text and lang.  A phrase has 2 to ``longest`` words and occurs
    ``a`` times, at least ``least``.  It is cut where that gives the lowest
    score; ``l`` and ``r`` count its parts there, ``n`` all words of the language.
    Phrases that only ever occur inside a longer one are left out.

    Null texts have no words, and a null language is ``und``.  Repeated rows
    count as often as they occur; ties are ordered by a and phrase; other columns
    are ignored.  An empty table, or one without frequent phrases, gives no rows.
    """
    folder = new_folder(docs.sparkSession, "phrase-chunks")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    texts.mapInArrow(_numbered(shards, _CHUNK), _CHUNKS).write.option("compression", "zstd").partitionBy("shard").parquet(folder)
    chunks = docs.sparkSession.read.schema(_CHUNKS).parquet(folder)
    totals = chunks.groupBy("lang").agg(F.sum("total").alias("total"))
    frequent = stored(phrase_counts(chunks, least, longest, shards), "frequent-phrases")

    # Whatever holds a phrase as often as it occurs also does so with one word more on either side.
    beginning = F.expr("substring_index(phrase, ' ', size - 1)")
    end = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    longer = frequent.filter("size > 2").select("lang", "n", F.explode(F.array(beginning, end)).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    own = frequent.filter("size > 1").withColumnRenamed("n", "a").join(longer, ["lang", "phrase"], "left").filter("within is null or within < a")

    cuts = own.join(totals, "lang").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    for side, count in (("left", "l"), ("right", "r")):
        parts = frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
        cuts = cuts.join(parts, ["lang", side])
    lowest = F.min(F.struct(_score().alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a", "total").agg(lowest.alias("cut")).select("lang", "phrase", "a", F.col("total").alias("n"), "cut.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = scored.withColumn("rank", rank).filter(F.col("rank") <= listed)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language in the table ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
