"""Words of UTF-8 text columns as flat numpy arrays.

Texts arrive in Arrow batches. Their bytes are scanned as one array, so words
are found and hashed without making a Python string for each of them. A word's
code is a 64-bit hash of its bytes; a row of words is hashed from its codes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once. A longer text is handled alone and whole.
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


# Bytes that separate words: ASCII white space, or everything in ASCII but a-z and 0-9.
SPACE = _byte_set((0x20, 0x20), (0x09, 0x0D))
NOT_ALPHANUMERIC = _byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
# Space and tab; punctuation and line ends that no phrase crosses.
BLANK = _byte_set((0x20, 0x20), (0x09, 0x09))
PHRASE_END = _byte_set((0x0A, 0x0D), *[(ord(c), ord(c)) for c in ".,;:!?"])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly (a bijection, so no two codes collide)."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the next call."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES // 2), base, np.uint64)
        steps[0] = 1
        known = _powers[int(base)] = np.cumprod(steps)
    return known[:n]


def run_codes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run ``items[start:end]`` of 64-bit items, from prefix sums."""
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * _powers_of(_BASE, len(items)), out=sums[1:])
    inverse = _powers_of(_INVERSE, len(items) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """Words in text order: their row, byte range in ``raw`` and hash; ``first[r]`` is row r's first word."""

    raw: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray


def split_words(texts: pa.Array, separators: np.ndarray = SPACE, lower: bool = False) -> Words:
    """Words of every text: runs of bytes outside ``separators``. A null text has none.

    With ``lower``, A-Z are lower-cased first; other letters stay as they are.
    """
    raw, offsets = utf8_bytes(texts)
    if lower:
        raw = _LOWER[raw]
    inside = ~separators[raw]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    edges = offsets[:-1][filled]
    begins[edges] = inside[edges]
    edges = offsets[1:][filled] - 1
    closes[edges] = inside[edges]
    return row_words(raw, offsets, np.flatnonzero(begins), np.flatnonzero(closes) + 1)


def row_words(raw: np.ndarray, offsets: np.ndarray, start: np.ndarray, end: np.ndarray) -> Words:
    """Words from ``start`` to ``end`` of texts that begin and end at ``offsets``."""
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(raw, row, start, end, run_codes(_BYTE_CODES[raw], start, end), first)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offsets where each begins and ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of all runs of ``length`` words that lie in one text."""
    n = len(words.code) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    begin = np.flatnonzero(words.row[:n] == words.row[length - 1:])
    return begin, run_codes(words.code, begin, begin + length)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text each. Memory is given back after each given batch."""
    for batch in batches:
        _, offsets = utf8_bytes(batch.column(column))
        begin = 0
        while begin < len(batch):
            end = int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1
            end = min(max(end, begin + 1), len(batch))
            yield batch.slice(begin, end - begin)
            begin = end
        give_back()


def give_back() -> None:
    """Return freed memory to the system.

    Arrow and the C library keep it for themselves otherwise. A worker lives on
    for later steps, and those of other workers and of the JVM need the room.
    """
    pa.default_memory_pool().release_unused()
    # Only glibc has this function, and only it needs it.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


class Known:
    """Numbers the distinct words met so far, found by their codes.

    Texts repeat most of their words, so per-word work need be done for new
    words only, and kept in arrays in order of these numbers.
    """

    def __init__(self) -> None:
        self.codes = np.zeros(0, np.uint64)
        self.numbers = np.zeros(0, np.int64)

    def add(self, words: Words) -> list[str]:
        """Number the words not met before; returns their texts in order of number."""
        distinct, sample = np.unique(words.code, return_index=True)
        at = np.searchsorted(self.codes, distinct)
        fresh = np.append(self.codes, 0)[at] != distinct
        fresh[at == len(self.codes)] = True
        self.codes = np.insert(self.codes, at[fresh], distinct[fresh])
        self.numbers = np.insert(self.numbers, at[fresh], np.arange(len(self.numbers), len(self.numbers) + fresh.sum()))
        raw = words.raw.tobytes()
        return [raw[a:b].decode() for a, b in zip(words.start[sample[fresh]].tolist(), words.end[sample[fresh]].tolist())]

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The numbers of words that have all been added."""
        return self.numbers[np.searchsorted(self.codes, codes)]
