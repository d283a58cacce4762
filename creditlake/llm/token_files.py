"""Token ids of a text collection, stored as wavelet matrices.

Documents are encoded with the ``tokenizers`` library, ordered by id and
written as shards.  A shard is a Parquet file of blocks; a block keeps the ids
of whole documents as a wavelet matrix: one plane of bits per binary digit,
where each plane is ordered by the digits above it, with running counts of its
ones.  From the planes alone any id can be read, counted or located, and the
whole sequence restored, so no second, plain copy of the ids is needed.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.llm.bpe import byte_letters
from creditlake.llm.tables import new_folder, read_table, vocabulary_text
from creditlake.llm.words import WordStore

END_ID = 2
# A block is closed once it holds this many ids, so a task keeps one block in memory.
BLOCK_IDS = 1 << 19
# Ones are counted up to every eighth 64-bit word of a plane.
_STEP = 8

_BLOCKS = (
    "shard int, block int, ids_before long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "n_bits int, planes binary, ones binary"
)


@dataclass
class WaveletMatrix:
    """A sequence of non-negative integers as bit planes, most significant first.

    ``planes`` has a row of 64-bit words per binary digit; ``ones`` holds, per
    plane, the number of set bits before every eighth word and in total.
    """

    length: int
    planes: np.ndarray
    ones: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray, n_bits: int) -> "WaveletMatrix":
        words = -(-len(values) // (64 * _STEP)) * _STEP
        planes = np.zeros((n_bits, words), "<u8")
        for plane, digit in zip(planes, reversed(range(n_bits))):
            bits = (values & values.dtype.type(1 << digit)) != 0
            packed = np.packbits(bits, bitorder="little")
            plane.view(np.uint8)[: len(packed)] = packed
            values = np.concatenate([np.compress(~bits, values), np.compress(bits, values)])
        counts = np.bitwise_count(planes).reshape(n_bits, -1, _STEP).sum(axis=2)
        ones = np.concatenate([np.zeros((n_bits, 1)), np.cumsum(counts, axis=1)], axis=1).astype("<u4")
        return cls(length=len(bits) if n_bits else 0, planes=planes, ones=ones)

    @classmethod
    def load(cls, length: int, n_bits: int, planes: bytes, ones: bytes) -> "WaveletMatrix":
        shape = (n_bits, -1)
        return cls(length, np.frombuffer(planes, "<u8").reshape(shape), np.frombuffer(ones, "<u4").reshape(shape))

    def _zeros(self, plane: int) -> int:
        return self.length - int(self.ones[plane, -1])

    def _rank(self, plane: int, end: int) -> int:
        """Set bits of a plane before position ``end``."""
        word, rest = divmod(end, 64)
        group = word // _STEP
        count = int(self.ones[plane, group]) + int(np.bitwise_count(self.planes[plane, group * _STEP : word]).sum())
        return count + (int(self.planes[plane, word]) & ((1 << rest) - 1)).bit_count() if rest else count

    def access(self, position: int) -> int:
        """The value at a position."""
        value = 0
        for plane in range(len(self.planes)):
            bit = int(self.planes[plane, position // 64]) >> (position % 64) & 1
            ones = self._rank(plane, position)
            position = self._zeros(plane) + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` lie below the last plane."""
        start, n_bits = 0, len(self.planes)
        if value < 0 or value >> n_bits:
            return 0, 0
        for plane in range(n_bits):
            low, high = self._rank(plane, start), self._rank(plane, end)
            if value >> (n_bits - 1 - plane) & 1:
                start, end = self._zeros(plane) + low, self._zeros(plane) + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value`` before ``end``, by default in all."""
        start, stop = self._range(value, self.length if end is None else end)
        return stop - start

    def positions(self, value: int) -> np.ndarray:
        """All positions of ``value``, ascending."""
        start, stop = self._range(value, self.length)
        found = np.arange(start, stop)
        for plane in reversed(range(len(self.planes) if len(found) else 0)):
            bits = self._bits(plane)
            one = bool(value >> (len(self.planes) - 1 - plane) & 1)
            found = np.flatnonzero(bits == one)[found - self._zeros(plane) * one]
        return found

    def _bits(self, plane: int) -> np.ndarray:
        return np.unpackbits(self.planes[plane].view(np.uint8), count=self.length, bitorder="little").astype(bool)

    def values(self) -> np.ndarray:
        """The whole sequence, restored plane by plane from the last to the first."""
        out = np.zeros(self.length, np.uint32)
        for digit, plane in enumerate(reversed(range(len(self.planes)))):
            bits, below = self._bits(plane), out
            below[self._zeros(plane) :] |= np.uint32(1 << digit)
            out = np.empty_like(below)
            out[np.concatenate([np.flatnonzero(~bits), np.flatnonzero(bits)])] = below
        return out


class LibraryEncoder:
    """Encodes words with the ``tokenizers`` library.

    A word of letters, perhaps with full stops or commas behind it, goes to
    the library's merge model directly; the library's full path takes the rest.
    """

    def __init__(self, text: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = dict(enumerate(byte_letters()))
        self.pieces: dict[str, bytes] = {}
        self.store = WordStore(self._encode_words)

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        if len(self.pieces) > self.store.limit:
            self.pieces = {}
        return [self._encode(word) for word in words]

    def _encode(self, word: str) -> bytes:
        body = word.rstrip(".,")
        if not body.lower().isalpha() or "Σ" in body or not unicodedata.is_normalized("NFC", body):
            return self._full(word)
        return self._letters(body.lower()) + (self._mark(word[len(body) :]) if len(body) < len(word) else b"")

    def _full(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _mark(self, marks: str) -> bytes:
        return self.pieces.get(marks) or self.pieces.setdefault(marks, self._full(marks))

    def _letters(self, word: str) -> bytes:
        found = self.pieces.get(word)
        if found is None:
            text = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            found = b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(text)])
            self.pieces[word] = found
        return found


_encoders: dict[int, LibraryEncoder] = {}


def _encoder(text: str) -> LibraryEncoder:
    """This worker's encoder; it keeps the words it has seen."""
    if hash(text) not in _encoders:
        _encoders.clear()
        _encoders[hash(text)] = LibraryEncoder(text)
    return _encoders[hash(text)]


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write the ids below ``path`` by ascending doc_id.

    Every document ends with ``end_id``; a null text holds nothing else.  A
    null doc_id comes first, repeated ids keep one entry per row, other columns
    are left out, and an empty table gives no blocks.
    """
    spec = vocabulary_text(vocabulary)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(spec).store.encode_texts
        end = np.array([end_id], "<u4").tobytes()
        n_bits = max(max(_encoder(spec).tokenizer.get_vocab_size(), end_id + 1) - 1, 1).bit_length()
        shard, number, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        found: list[bytes] = []
        held = 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(found), "<u4")
            matrix = WaveletMatrix.build(ids.astype(np.uint16) if n_bits <= 16 else ids, n_bits)
            row = {
                "shard": shard, "block": number, "ids_before": before, "n_ids": len(ids), "doc_ids": doc_ids,
                "lengths": [len(x) // 4 for x in found], "n_bits": n_bits,
                "planes": matrix.planes.tobytes(), "ones": matrix.ones.tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema=_arrow_blocks())

        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                for doc_id, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    doc_ids.append(doc_id)
                    found.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= BLOCK_IDS:
                        yield block()
                        number, before, held, doc_ids, found = number + 1, before + held, 0, [], []
        if found:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, _BLOCKS).write.parquet(path)


def _arrow_blocks() -> pa.Schema:
    longs = pa.list_(pa.int64())
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), longs, longs, pa.int32(), pa.binary(), pa.binary()]
    return pa.schema(list(zip([field.split()[0] for field in _BLOCKS.split(", ")], kinds)))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files below ``path``.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32, the checksum of its ids as 32-bit little-endian integers.
    """
    files = spark.read.schema(_BLOCKS).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                matrix = WaveletMatrix.load(row["n_ids"], row["n_bits"], row["planes"], row["ones"])
                ids = memoryview(matrix.values().astype("<u4")).cast("B")
                ends = np.cumsum([0, *row["lengths"]])
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(ends.tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(sums), row["shard"], np.int32)), pa.array(row["doc_ids"], pa.int64()),
                        pa.array(ends[:-1] + row["ids_before"]), pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64()),
                    ],
                    names=["shard", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    found = files.mapInArrow(documents, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    # One row per shard, so the running sum stays small.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    shards = shards.select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("offset"))
    return found.join(shards, "shard").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every place of ``token``: doc_id and position inside the document, from 0."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = WaveletMatrix.load(row["n_ids"], row["n_bits"], row["planes"], row["ones"])
                found = matrix.positions(token)
                starts = np.cumsum([0, *row["lengths"]])
                which = np.searchsorted(starts, found, side="right") - 1
                ids = pa.array(row["doc_ids"], pa.int64()).take(pa.array(which))
                yield pa.RecordBatch.from_arrays([ids, pa.array(found - starts[which])], names=["doc_id", "position"])

    return spark.read.schema(_BLOCKS).parquet(path).mapInArrow(places, "doc_id long, position long")


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table ``documents`` as token files and return what reads back."""
    path = new_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path)
    return read_token_files(spark, path)
