"""SentencePiece encoding and decoding for vocabularies that merge pairs.

A text starts as single characters.  An agenda, ordered by score and then by
place, holds every pair of neighbours that the vocabulary knows as one piece.
The best pair is merged, and the pairs it makes with its new neighbours join
the agenda; pairs whose parts have since changed are passed over.

No piece goes on beyond the white space before a word, so each word is encoded
once and kept.  New words of equal length share one array with a row for each, so a
step merges the best pair of every unfinished word.  The words that are new in an Arrow batch are also encoded by
the sentencepiece library, and a difference stops the job.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from creditlake.llm.tables import read_table

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Words of up to this many characters need no heap.
_SHORT = 64
# Fewer words of one length than this are merged one by one.
_TOGETHER = 16
_NEVER = float("inf")
# A worker keeps the ids of at most about this many words.
_KEPT = 500_000


class PieceEncoder:
    """Encodes texts with a merge-type vocabulary whose texts are taken as they are."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        numbers = range(self.library.piece_size())
        special = {i for i in numbers if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        self.ids = {self.library.id_to_piece(i): i for i in numbers if i not in special}
        self.costs = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.end = self.library.eos_id()
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids) or not all(map(self.library.is_byte, self.bytes)):
            raise ValueError("this vocabulary has pieces across words, or none for single bytes")
        self.known: dict[str, bytes] = {}
        self._number()

    def _number(self) -> None:
        """Number the pieces by cost, so that the smallest number in an array of pairs is the next merge."""
        count = self.library.piece_size()
        cost = np.full(count, _NEVER)
        cost[list(self.ids.values())] = [self.costs[piece] for piece in self.ids]
        self.by_cost = np.argsort(cost).astype("<i4")
        number = np.argsort(self.by_cost).tolist()
        parts = [(self.ids.get(piece[:i]), self.ids.get(piece[i:]), made) for piece, made in self.ids.items() for i in range(1, len(piece))]
        pairs = sorted((number[a] * count + number[b], number[made]) for a, b, made in parts if a is not None and b is not None)
        # The last entry stands for pairs that make no piece.
        self.pairs = np.array([*(pair for pair, _ in pairs), count**2])
        self.made = np.array([*(made for _, made in pairs), count], np.int32)
        self.letters = np.full(0x110000, -1, np.int32)
        self.letters[:128] = [number[i] for i in self.bytes[:128]]  # unless they have a piece
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = number[i]
        # This needs a piece for every character that is part of others, and different costs for all
        # merges but those of white space alone, which may share one.
        merges = [cost for piece, cost in self.costs.items() if len(piece) > 1 and piece.strip(SPACE)]
        usable = len(set(merges)) == len(merges) and set().union(*self.ids) <= self.ids.keys()
        self.fewest = _TOGETHER if usable else _NEVER

    def merge(self, word: str) -> list[int]:
        """The ids of one word."""
        pieces = self._merge_short(word) if len(word) <= _SHORT else self._merge_long(word)
        ids = list(map(self.ids.get, pieces))
        if None in ids:  # characters that the vocabulary lacks are written as bytes
            listed = zip(ids, pieces)
            ids = [i for number, piece in listed for i in ([self.bytes[byte] for byte in piece.encode()] if number is None else [number])]
        return ids

    def merge_all(self, words: Sequence[str]) -> list[bytes]:
        """The ids of each word, 32-bit little-endian."""
        out = [b""] * len(words)
        lengths = np.array([len(word) for word in words])
        alone = []
        for length in np.unique(lengths).tolist():
            members = np.flatnonzero(lengths == length)
            if not 1 < length <= _SHORT or len(members) < self.fewest:
                alone += members.tolist()
                continue
            text = "".join([words[i] for i in members.tolist()])
            symbols = self.letters[np.frombuffer(text.encode("utf-32-le"), "<u4")].reshape(-1, length)
            spelt = (symbols >= 0).all(axis=1) & (symbols[:, 1] != self.letters[ord(SPACE)])
            alone += members[~spelt].tolist()
            merged = self._merge_rows(symbols[spelt])
            used = merged >= 0
            ids, ends = merged[used].tobytes(), (4 * np.cumsum(used.sum(axis=1))).tolist()
            for i, start, end in zip(members[spelt].tolist(), [0, *ends], ends):
                out[i] = ids[start:end]
        for i in alone:
            out[i] = array("i", self.merge(words[i])).tobytes()
        return out

    def _pieces_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of the piece that each pair makes, larger than all others if it makes none."""
        wanted = left * np.int64(len(self.by_cost)) + right
        at = np.searchsorted(self.pairs[:-1], wanted)
        return np.where(self.pairs[at] == wanted, self.made[at], self.made[-1])

    def _merge_rows(self, symbols: np.ndarray) -> np.ndarray:
        """The ids of each row of numbered pieces after all merges; -1 fills the places that become free at its end."""
        none, length = self.made[-1], symbols.shape[1]
        done = np.full(symbols.shape, -1, np.int32)
        rows, places = np.arange(len(symbols)), np.arange(length)
        # Pairs by the place of their left part; the last place has none.
        made = np.full(symbols.shape, none, np.int32)
        made[:, :-1] = self._pieces_of(symbols[:, :-1], symbols[:, 1:])
        for count in range(length, 0, -1):
            left = made.argmin(axis=1)  # the next merge
            piece = made[np.arange(len(rows)), left]
            ended = piece == none
            done[rows[ended], :count] = self.by_cost[symbols[ended]]
            going = ~ended
            rows, left, piece, symbols, made = rows[going], left[going], piece[going], symbols[going], made[going]
            if not len(rows):
                break
            # What follows the pair moves up by one place.
            behind = places[: count - 1] > left[:, None]
            symbols = np.where(behind, symbols[:, 1:], symbols[:, :-1])
            made = np.where(behind, made[:, 1:], made[:, :-1])
            every = np.arange(len(rows))
            symbols[every, left] = piece
            made[every, left] = none
            followed = np.flatnonzero(left < count - 2)
            made[followed, left[followed]] = self._pieces_of(piece[followed], symbols[followed, left[followed] + 1])
            later = np.flatnonzero(left)
            made[later, left[later] - 1] = self._pieces_of(symbols[later, left[later] - 1], piece[later])
        return done

    def _merge_short(self, word: str) -> list[str]:
        """Pieces of a word so short that a plain list of costs, by place, is the fastest agenda."""
        cost_of = self.costs.get
        pieces = list(word)
        agenda = [cost_of(pair, _NEVER) for pair in map(add, word, word[1:])]
        while agenda and (cost := min(agenda)) < _NEVER:
            left = agenda.index(cost)
            merged = pieces[left] = pieces[left] + pieces.pop(left + 1)
            del agenda[left]
            if left < len(agenda):
                agenda[left] = cost_of(merged + pieces[left + 1], _NEVER)
            if left:
                agenda[left - 1] = cost_of(pieces[left - 1] + merged, _NEVER)
        return pieces

    def _merge_long(self, word: str) -> list[str]:
        """Pieces of a word of any length, with a heap as the agenda."""
        costs = self.costs
        pieces = list(word)
        count = len(pieces)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        agenda = [(costs[pair], i, pair) for i, pair in enumerate(map(add, word, word[1:])) if pair in costs]
        heapify(agenda)
        while agenda:
            _, left, merged = heappop(agenda)
            right = after[left]
            if right == count or not pieces[left] or pieces[left] + pieces[right] != merged:
                continue
            pieces[left], pieces[right] = merged, ""
            beyond = after[left] = after[right]
            if beyond < count:
                before[beyond] = left
                if (pair := merged + pieces[beyond]) in costs:
                    heappush(agenda, (costs[pair], left, pair))
            if (previous := before[left]) >= 0 and (pair := pieces[previous] + merged) in costs:
                heappush(agenda, (costs[pair], previous, pair))
        return list(filter(None, pieces))

    def split(self, text: str) -> list[str]:
        """The words of a text, each with the white space before it."""
        if "  " in text or SPACE in text or text[0] == " ":
            return _WORDS.findall(SPACE + text.replace(" ", SPACE))
        return (SPACE + text.replace(" ", f" {SPACE}")).split(" ")

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each text with an end id, 32-bit little-endian; a null text counts as empty."""
        split = [self.split(text) if text else [] for text in texts]
        distinct = set().union(*split)
        if len(self.known) + len(distinct) > _KEPT:
            self.known = {}
        new = list(distinct - self.known.keys())
        found = self.merge_all(new)
        # The library puts the white space before the first word itself.
        for word, ours, theirs in zip(new, found, self.library.encode([word[1:] or SPACE for word in new], num_threads=1)):
            if ours != array("i", theirs).tobytes() and word != SPACE:
                raise ValueError(f"{word[:100]!r} has the ids {array('i', ours)[:100].tolist()}, but {theirs[:100]} in the library")
        self.known.update(zip(new, found))
        known, end = self.known, self.end.to_bytes(4, "little")
        return [b"".join([known[word] for word in words]) + end for words in split]

    def decode(self, ids: Sequence[list[int]]) -> list[str]:
        """The text that each list of ids stands for."""
        return self.library.decode(ids, num_threads=1) if ids else []


_encoders: dict[int, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """This worker's encoder for a vocabulary; one is kept, with the words it knows."""
    key = hash(model)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def model_bytes(path: str | None, name: str = "piece_bpe_32k.model") -> bytes:
    """The content of a model file; by default ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: str | None = None, column: str = "text", decoded: str | None = None) -> DataFrame:
    """Replace ``column`` by ``ids``, the piece ids of each text with an end id (array of int).

    ``model`` is the path of a sentencepiece model.  With ``decoded``, a column of
    that name holds the text that the ids decode to.  Null and empty texts have
    the end id alone.  Other columns and repeated rows are kept; a column already
    named ``ids`` or ``decoded`` is replaced.  An empty table gives no rows.
    """
    spec = model_bytes(model)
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
                ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))
                texts = [pa.array(encoder.decode([np.frombuffer(x, "<i4").tolist() for x in found]), pa.string())] if decoded else []
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in names), ids, *texts], names=schema.names)

    return docs.select(*(F.col(f"`{name}`") for name in names), F.col(column)).mapInArrow(run, schema)


def decode(encoded: DataFrame, model: str | None = None, column: str = "ids", into: str = "text") -> DataFrame:
    """Add the text ``into`` that the ids of ``column`` stand for; null ids give null."""
    spec = model_bytes(model)

    @F.pandas_udf(T.StringType())
    def text_of(ids):
        return ids.map(lambda x: None if x is None else _encoder(spec).decode([x.tolist()])[0])

    return encoded.withColumn(into, text_of(F.col(column)))


def encoding_digests(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Number of ids and digests of ids and decoded text, one row per row of ``docs``.

    ``ids_sha256`` covers the decimal ids joined by a space, ``decoded_sha256``
    the decoded text.
    """
    encoded = encode(docs.select("doc_id", "text"), model, decoded="decoded")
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
