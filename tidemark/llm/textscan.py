"""Vectorised scanning of whole Arrow text columns.

Words and lines of many documents are found and hashed at once on the column's
UTF-8 bytes, without making a Python string for any of them.  A word is a run of
characters other than the ASCII white space ``[\\x20\\x09-\\x0D]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.session import ship_by_value

#: Bytes of text scanned at once; a longer document is scanned alone.
RUN_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_ANY_BYTE = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_WORD_BYTE = np.where(SPACE, np.uint64(0), _ANY_BYTE)
_LINE_BYTE = np.where(np.arange(256) == 0x0A, np.uint64(0), _ANY_BYTE)
_powers = {b: np.ones(1, np.uint64) for b in (int(_BASE), int(_INVERSE))}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    known = _powers[int(base)]
    if len(known) < n:
        grown = np.full(max(n, RUN_BYTES), base, np.uint64)
        grown[0] = 1
        known = np.cumprod(grown, dtype=np.uint64)
        if n <= 2 * RUN_BYTES:
            _powers[int(base)] = known
    return known[:n]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values between neighbouring bounds."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[bounds])


@dataclass
class Run:
    """Some neighbouring documents of a column: their bytes and where each begins."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def is_word(self) -> np.ndarray:
        return ~SPACE[self.data]

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        inside = np.zeros(len(self.data) + 1, bool)  # whether the word at a byte goes on from the byte before
        inside[1:-1] = self.is_word[1:] & self.is_word[:-1]
        inside[self.bounds] = False
        return np.flatnonzero(self.is_word & ~inside[:-1]), np.flatnonzero(self.is_word & ~inside[1:]) + 1

    @property
    def starts(self) -> np.ndarray:
        """First byte of each word."""
        return self._edges[0]

    @property
    def ends(self) -> np.ndarray:
        """Byte after each word."""
        return self._edges[1]

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Index of each document's first word, and the number of words at the end."""
        return np.searchsorted(self.starts, self.bounds)

    @cached_property
    def word_doc(self) -> np.ndarray:
        """The document, counted from 0, that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.word_bounds))

    @cached_property
    def word_hash(self) -> np.ndarray:
        return self._hashed(_WORD_BYTE, self.starts)

    @cached_property
    def is_character(self) -> np.ndarray:
        """True at the first byte of each code point."""
        return (self.data & 0xC0) != 0x80

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points of each word."""
        before = np.concatenate(([0], np.cumsum(self.is_character, dtype=np.int64)))
        return before[self.ends] - before[self.starts]

    @cached_property
    def line_starts(self) -> np.ndarray:
        """First byte of each line of a document that has any text."""
        begins = np.zeros(len(self.data) + 1, bool)
        begins[1:] = self.data == 0x0A
        begins[self.bounds] = True
        return np.flatnonzero(begins[:-1])

    @cached_property
    def line_hash(self) -> np.ndarray:
        return self._hashed(_LINE_BYTE, self.line_starts)

    def _hashed(self, table: np.ndarray, starts: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.zeros(0, np.uint64)
        n = len(self.data)
        sums = np.add.reduceat(table[self.data] * _power(_BASE, n), starts)
        return mix(sums * _power(_INVERSE, n)[starts])

    def per_doc(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte, by document."""
        return _sums(flags, self.bounds)

    def words_per_doc(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per word, by document."""
        return _sums(values, self.word_bounds)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of n consecutive words within one document."""
        first = np.flatnonzero(self.word_doc[n - 1:] == self.word_doc[:len(self.word_doc) - n + 1]) \
            if len(self.word_doc) >= n else np.zeros(0, np.int64)
        if not len(first):
            return first, np.zeros(0, np.uint64)
        total = np.zeros(len(self.word_doc) - n + 1, np.uint64)
        for j in range(n):
            total = total * _BASE + self.word_hash[j:j + len(total)]
        return first, mix(total[first])


    @cached_property
    def _sums_before(self) -> tuple[np.ndarray, np.ndarray]:
        scale = _power(_BASE, len(self.word_hash))
        return tuple(np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * scale, dtype=np.uint64)))
                     for words in (self.word_hash, mix(self.word_hash + _BASE)))

    def passages(self, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two hashes of the words from each begin up to each end."""
        back = _power(_INVERSE, len(self.word_hash) + 1)[begins]
        return tuple(mix((before[ends] - before[begins]) * back + (ends - begins).astype(np.uint64))
                     for before in self._sums_before)


def within(docs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Keys that are equal where both the document and the hash are."""
    return mix(hashes + mix(docs.astype(np.uint64) + np.uint64(1)))


def seen_twice(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and all but one of each kind of them."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated, spare = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    spare[order[1:][same]] = True
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated, spare


def covered(first: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n words lie in a run of ``length`` words beginning at one of ``first``."""
    change = np.bincount(first, minlength=n + 1)[:n + 1] - np.bincount(first + length, minlength=n + 1)[:n + 1]
    return np.cumsum(change[:n]) > 0


def runs(texts: pa.Array | pa.ChunkedArray) -> Iterator[Run]:
    """The documents of a text column, some at a time.  A null text is an empty one."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if offsets[-1] else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + RUN_BYTES, "right")) - 1)
        yield Run(at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        at = end


ship_by_value(__name__)
