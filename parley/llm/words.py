"""Words of many texts at once, as numpy arrays inside Spark tasks.

An Arrow batch of texts is one long byte buffer. The functions here find and hash
all words of such a buffer with whole-array operations, so that a task handles
tens of megabytes a second without a Python loop over words. Words are found on
UTF-8 bytes: every separator is an ASCII character, which never occurs inside the
encoding of another character.

Long batches are cut into slices of whole documents, which bounds memory by the
larger of ``SLICE_BYTES`` and the longest document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_PIECE = 1 << 15
_MASK = (1 << 64) - 1
_RADIX = 0x9E3779B97F4A7C15
_INVERSE = pow(_RADIX, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, _MASK, 256, dtype=np.uint64)
_BYTE_VALUES[0] = 0


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_RADIX, _PIECE)
_DOWN = _powers(_INVERSE, _PIECE)


def _folding(separators: list[int], lower: bool = True) -> np.ndarray:
    """Byte to byte: 0 for separators, a-z for A-Z, all others unchanged."""
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[65:91] += 32
    fold[[0, *separators]] = 0
    fold[0] = 0 if 0 in separators else 1
    return fold


_SPACES = [32, *range(9, 14)]
#: Words between white space, A-Z lower-cased; the same with case kept; runs of
#: ASCII letters, digits and non-ASCII characters; the same without digits.
SPACED = _folding(_SPACES)
SPACED_CASED = _folding(_SPACES, lower=False)
ALPHANUMERIC = _folding([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
LETTERS = _folding([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


@dataclass
class Words:
    """Words of a slice in order: 64-bit hash, byte range and row of each."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    folded: np.ndarray
    rows: int

    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole texts; a null text is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray, fold: np.ndarray) -> Words:
    """All words of the texts that ``offsets`` cut ``data`` into."""
    folded = fold[data]
    inside = folded != 0
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    upto_start, upto_end = np.zeros(len(start), np.uint64), np.zeros(len(end), np.uint64)
    pieces = len(data) // _PIECE + 1
    scale, unscale = _powers(pow(_RADIX, _PIECE, 1 << 64), pieces), _powers(pow(_INVERSE, _PIECE, 1 << 64), pieces)
    before = np.uint64(0)
    for piece, at in enumerate(range(0, len(data), _PIECE)):
        values = _BYTE_VALUES[folded[at : at + _PIECE]] * _UP[: min(_PIECE, len(data) - at)]
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=sums[1:])
        sums = sums * scale[piece] + before
        here = slice(*np.searchsorted(start, (at, at + _PIECE)))
        upto_start[here] = sums[start[here] - at]
        here = slice(*np.searchsorted(end, (at + 1, at + _PIECE + 1)))
        upto_end[here] = sums[end[here] - at]
        before = sums[-1]
    # dividing by the power of the word's position makes equal words equal anywhere
    hashes = (upto_end - upto_start) * _DOWN[start % _PIECE] * unscale[start // _PIECE]
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(mix(hashes), start, end, row, folded, len(offsets) - 1)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, index of the first word) of every run of ``n`` words within a text."""
    if len(words.hash) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = len(words.hash) - n + 1
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = total * np.uint64(_RADIX) + words.hash[k : k + size]
    first = np.flatnonzero(words.row[:size] == words.row[n - 1 :])
    return mix(total[first]), first


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct ``n``-word shingles of each text, sorted by both.

    A text of fewer words, but not none, has its whole sequence as its only shingle.
    """
    hashes, first = ngrams(words, n)
    rows = words.row[first]
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        begin = np.cumsum(counts) - counts
        whole = np.zeros(len(short), np.uint64)
        for k in range(n - 1):
            more = counts[short] > k
            whole[more] = whole[more] * np.uint64(_RADIX) + words.hash[begin[short[more]] + k]
        hashes = np.concatenate([hashes, mix(whole ^ np.uint64(_RADIX))])
        rows = np.concatenate([rows, short])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]
