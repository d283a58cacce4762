"""Encoding a text word by word, keeping the ids of words seen before.

Natural text repeats its words, so a worker encodes each word once and
assembles documents from the stored ids.  Both encoders of this package (the
library's and our own) share this; they differ in how new words are encoded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import regex

# str.split() also splits at these four separators, which are not white space in Unicode.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")

# New words are encoded together once this many have come up.
_TOGETHER = 30_000


def split_words(text: str) -> list[str]:
    """The runs of ``text`` between Unicode white space."""
    if _SEPARATORS.search(text):
        return [word for word in _SPACE.split(text) if word]
    return text.split()


class WordStore:
    """Ids of words as bytes, at most about ``limit`` of them; a full store starts anew.

    ``encode`` gives the 32-bit little-endian ids of each of several words.
    The limit bounds a worker's memory and has no effect on results.
    """

    def __init__(self, encode: Callable[[Sequence[str]], Iterable[bytes]], limit: int = 500_000):
        self.encode = encode
        self.limit = limit
        self.known: dict[str, bytes] = {}

    def encode_texts(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; a null text counts as empty.

        New words are encoded together, before the texts that wait for them.
        """
        out: list[bytes] = []
        waiting: list[list[str]] = []
        new: dict[str, None] = {}
        for text in texts:
            words = split_words(text) if text else []
            known = self.known
            new.update(dict.fromkeys([word for word in words if word not in known]))
            waiting.append(words)
            if len(new) >= _TOGETHER:
                out += self._assemble(waiting, new)
                waiting, new = [], {}
        return out + self._assemble(waiting, new)

    def _assemble(self, waiting: list[list[str]], new: dict[str, None]) -> list[bytes]:
        if new and len(self.known) + len(new) > self.limit:
            self.known = {}
            new = {word: None for words in waiting for word in words}
        self.known.update(zip(new, self.encode(list(new))))
        known = self.known
        return [b"".join([known[word] for word in words]) for words in waiting]
