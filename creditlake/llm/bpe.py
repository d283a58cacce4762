"""Byte-pair encoding and decoding with a segment tree over pair ranks.

A word starts as single characters.  Every adjacent pair that the vocabulary
can merge has a rank.  A segment tree over these ranks holds at its root the
lowest rank, leftmost on ties: the next merge.  A merge changes the pair
itself and its two neighbours, so three leaves and their ancestors are
updated, in logarithmic time, until the root shows that nothing can merge.

Words are encoded together: words of similar length share one array with a
tree per row, so each step merges one pair in every unfinished word.  Words
with few others of their length, as very long ones are, get a tree each.  Spark
deals out the documents; a task encodes each word it has not seen before.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.llm.tables import read_table, vocabulary_text
from creditlake.llm.words import WordStore

_NONE = np.iinfo(np.int64).max
# Fewer words of similar length than this are merged one by one.
_TOGETHER = 16


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class Vocabulary:
    """Merge ranks, ids and added tokens read from a tokenizer's JSON text.

    Supports BPE over byte letters with a word-end suffix, lower-cased, whose
    split pattern keeps only its matches.  Other settings are refused.
    """

    def __init__(self, text: str):
        data = json.loads(text)
        model, (splitter, letters) = data["model"], data["pre_tokenizer"]["pretokenizers"]
        kinds = [step["type"] for step in data["normalizer"]["normalizers"]]
        if kinds != ["NFC", "Replace", "Lowercase"] or letters["type"] != "ByteLevel" or data["decoder"]:
            raise ValueError("this vocabulary needs other text steps than NFC, white space and lower case")
        ids: dict[str, int] = model["vocab"]
        self.pieces = regex.compile(splitter["pattern"]["Regex"])
        self.added = {token["content"]: token["id"] for token in data["added_tokens"]}
        self.added_pattern = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or "(?!)")
        self.names = {number: name for name, number in (ids | self.added).items()}
        suffix = model["end_of_word_suffix"] or ""
        byte_names = byte_letters()
        self.inner = np.array([ids[letter] for letter in byte_names])
        self.final = np.array([ids[letter + suffix] for letter in byte_names])
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        self.base = max(self.names) + 1
        keys = np.array([ids[a] * self.base + ids[b] for a, b in pairs], dtype=np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        self.rank_order = np.argsort(keys)
        self.keys = keys[self.rank_order]
        self.rank_of = dict(zip(keys.tolist(), range(len(keys))))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, or the largest integer where none exists."""
        wanted = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.rank_order[at], _NONE)

    def encode_pieces(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Ids, 32-bit little-endian, of each piece (lower-case UTF-8, one or more bytes)."""
        out = [b""] * len(pieces)
        lengths = np.array([len(piece) for piece in pieces])
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(int)
        for width in np.unique(widths):
            members = np.flatnonzero(widths == width)
            if len(members) < _TOGETHER:
                for i in members.tolist():
                    out[i] = self._merge_one(pieces[i], int(width))
                continue
            step = max(1, (1 << 20) // int(width))
            for start in range(0, len(members), step):
                chosen = members[start : start + step]
                symbols = self._merge_all([pieces[i] for i in chosen], lengths[chosen], int(width))
                alive = symbols >= 0
                ids = symbols[alive].astype("<u4").tobytes()
                ends = (4 * np.cumsum(alive.sum(axis=1))).tolist()
                for i, begin, end in zip(chosen.tolist(), [0, *ends], ends):
                    out[i] = ids[begin:end]
        return out

    def _merge_one(self, piece: bytes, width: int) -> bytes:
        """Ids of one piece, which is at most ``width`` bytes long."""
        letters = np.frombuffer(piece, np.uint8)
        first = np.r_[self.inner[letters[:-1]], self.final[letters[-1]]]
        ranks = self.ranks(first[:-1], first[1:])
        leaves = np.full(width, _NONE)
        leaves[: len(ranks)] = np.where(ranks == _NONE, _NONE, ranks * width + np.arange(len(ranks)))
        levels = [leaves]
        while len(levels[0]) > 1:
            levels.insert(0, np.minimum(levels[0][::2], levels[0][1::2]))
        tree = np.concatenate([[_NONE], *levels]).tolist()
        # A last symbol, too small to form a pair with any other, ends the piece.
        symbols = [*first.tolist(), -self.base * self.base]
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))

        def set_leaf(place: int, value: int) -> None:
            node = place + width
            tree[node] = value
            while node > 1:
                value = min(value, tree[node ^ 1])
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value

        while tree[1] != _NONE:
            rank, left = divmod(tree[1], width)
            right = after[left]
            symbols[left], symbols[right] = int(self.merged[rank]), -1
            after[left] = after[right]
            before[after[left]] = left
            set_leaf(right, _NONE)
            for place in (left, before[left]):
                if place >= 0:
                    rank = self.rank_of.get(symbols[place] * self.base + symbols[after[place]])
                    set_leaf(place, _NONE if rank is None else rank * width + place)
        return np.array([symbol for symbol in symbols if symbol >= 0], "<u4").tobytes()

    def _merge_all(self, pieces: list[bytes], lengths: np.ndarray, width: int) -> np.ndarray:
        """Symbols of each piece after all merges; merged-away places hold -1."""
        count = len(pieces)
        places = np.arange(width)
        rows = np.arange(count)
        inside = places < lengths[:, None]
        symbols = np.full((count, width + 1), -1, dtype=np.int64)
        letters = np.frombuffer(b"".join(pieces), np.uint8)
        symbols[:, :width][inside] = self.inner[letters]
        symbols[rows, lengths - 1] = self.final[letters[np.cumsum(lengths) - 1]]
        # Neighbours of each place; place `width` is an empty symbol that ends every row.
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (count, 1))
        before = np.tile(np.maximum(np.arange(-1, width), -1), (count, 1))
        tree = np.full((count, 2 * width), _NONE, dtype=np.int64)
        ranks = self.ranks(symbols[:, :width], symbols[:, 1:])
        tree[:, width:] = np.where(ranks == _NONE, _NONE, ranks * width + places)
        level = width
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level = half
        while len(rows := rows[tree[rows, 1] != _NONE]):
            rank, left = np.divmod(tree[rows, 1], width)
            right = after[rows, left]
            beyond = after[rows, right]
            symbols[rows, left] = self.merged[rank]
            symbols[rows, right] = -1
            after[rows, left] = beyond
            before[rows, beyond] = left
            previous = before[rows, left]
            first = previous < 0
            previous = np.where(first, left, previous)
            self._set_leaf(tree, rows, right, np.full(len(rows), _NONE), width)
            for place in (left, previous):
                rank = self.ranks(symbols[rows, place], symbols[rows, after[rows, place]])
                self._set_leaf(tree, rows, place, np.where(rank == _NONE, _NONE, rank * width + place), width)
        return symbols[:, :width]

    @staticmethod
    def _set_leaf(tree: np.ndarray, rows: np.ndarray, place: np.ndarray, value: np.ndarray, width: int) -> None:
        node = place + width
        tree[rows, node] = value
        while width > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            width >>= 1

    def split(self, word: str) -> list[bytes | int]:
        """Pieces of a word without white space: added tokens as ids, other text as bytes."""
        if word.isascii() and word.isalpha():
            return [word.lower().encode()]
        out: list[bytes | int] = []
        start = 0
        for match in self.added_pattern.finditer(word):
            out += self._plain(word[start : match.start()])
            out.append(self.added[match[0]])
            start = match.end()
        return out + self._plain(word[start:])

    def _plain(self, text: str) -> list[bytes]:
        text = unicodedata.normalize("NFC", text)
        # The capital sigma has a form for word ends, which lower-casing letter by letter ignores.
        text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        return [piece.encode() for piece in self.pieces.findall(text)]


class Encoder:
    """Encodes texts and decodes ids in one worker, keeping the ids of known words."""

    def __init__(self, text: str):
        self.vocabulary = Vocabulary(text)
        self.pieces: dict[bytes | int, bytes] = {}
        self.store = WordStore(self._encode_words)
        self.encode = self.store.encode_texts

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        if len(self.pieces) > self.store.limit:
            self.pieces = {}
        split = [self.vocabulary.split(word) for word in words]
        new = list({part: None for parts in split for part in parts if part not in self.pieces})
        text = [part for part in new if isinstance(part, bytes)]
        self.pieces.update((part, part.to_bytes(4, "little")) for part in new if isinstance(part, int))
        self.pieces.update(zip(text, self.vocabulary.encode_pieces(text)))
        pieces = self.pieces
        return [b"".join([pieces[part] for part in parts]) for parts in split]

    def decode(self, ids: np.ndarray) -> str:
        """The names of the tokens, joined by a space; ids outside the vocabulary are skipped."""
        names = self.vocabulary.names
        return " ".join([names[i] for i in ids.tolist() if i in names])


_encoders: dict[str, Encoder] = {}


def _encoder(text: str) -> Encoder:
    """This worker's encoder for a vocabulary; one is kept, with the words it knows."""
    key = hashlib.sha256(text.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(text)
    return _encoders[key]


def encode(docs: DataFrame, vocabulary: str | None = None, column: str = "text", decoded: str | None = None) -> DataFrame:
    """Replace ``column`` by ``ids``, the token ids of each text (array of int).

    ``vocabulary`` is the path of a tokenizer JSON file.  With ``decoded``, a
    column of that name holds the text that the ids decode to.  A null text
    has no ids.  Other columns and repeated rows are kept; a column already
    named ``ids`` or ``decoded`` is replaced.
    """
    spec = vocabulary_text(vocabulary)
    added = ["ids", *([decoded] if decoded else [])]
    kept = [field for field in docs.schema.fields if field.name not in {column, *added}]
    fields = [*kept, T.StructField("ids", T.ArrayType(T.IntegerType()))]
    schema = T.StructType([*fields, *([T.StructField(decoded, T.StringType())] if decoded else [])])
    names = [field.name for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = encoder.encode(part.column(column).to_pylist())
                ids = np.frombuffer(b"".join(found), "<i4")
                ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
                arrays = [part.column(name) for name in names] + [pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))]
                if decoded:
                    arrays.append(pa.array([encoder.decode(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.string()))
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.select(*(F.col(f"`{name}`") for name in names), F.col(column)).mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: str | None = None, column: str = "ids", into: str = "text") -> DataFrame:
    """Add the text ``into`` that the ids of ``column`` stand for; null ids give null."""
    spec = vocabulary_text(vocabulary)

    @F.pandas_udf(T.StringType())
    def text_of(ids):
        encoder = _encoder(spec)
        return ids.map(lambda x: None if x is None else encoder.decode(np.asarray(x)))

    return encoded.withColumn(into, text_of(F.col(column)))


def encoding_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text, one row per row of ``docs``.

    ``ids_sha256`` covers the decimal ids joined by a space, ``decoded_sha256``
    the decoded text.  An empty or null text has no tokens and empty strings.
    """
    encoded = encode(docs.select("doc_id", "text"), vocabulary, decoded="decoded")
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def encoding_job(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`encoding_digests` of the table ``documents``."""
    return encoding_digests(read_table(spark, folder, "documents"))
