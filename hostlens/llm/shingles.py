"""Hashes of words and word sequences for whole Arrow batches of texts.

Words are runs of characters other than the blank and the control characters 9 to 13,
with A-Z read as lower case.  Numpy hashes all words of a slice of texts at once, so no
Python code runs per word.  Slices hold about a million bytes, or one text if it is longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_U = np.uint64
_BASE, _INVERSE = _U(0x9E3779B97F4A7C15), _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTES = np.arange(256, dtype=np.uint64)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + _U(32), _BYTES)
_CODES = mixed(_LOWER + _BASE)
SPACED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
"""Bytes that belong to words when only blanks separate them."""
PLAIN = (_BYTES >= 128) | np.isin(_BYTES, list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
"""Bytes that belong to words when ASCII punctuation separates them too."""


class _Powers:
    """Powers of the hash base and of its inverse, grown as longer slices come."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


def word_hashes(texts: pa.Array, letters: np.ndarray = SPACED) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word hashes, bounds) for slices of ``texts``.

    Row ``first + i`` has the hashes ``[bounds[i]:bounds[i + 1]]``; a null has none.
    ``letters`` says which bytes belong to words.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, *_hash_slice(data[offsets[row]:offsets[end]],
                                offsets[row:end + 1] - offsets[row], letters)
        row = end


def _hash_slice(data: np.ndarray, offsets: np.ndarray,
                letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = letters[data]
    fresh = np.ones(len(data), bool)  # no word runs on from the byte before
    fresh[1:] = ~inside[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(inside & fresh)
    last = np.ones(len(data), bool)
    last[:-1] = ~inside[1:] | fresh[1:]
    ends = np.flatnonzero(inside & last) + 1
    up, down = _Powers.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``length`` consecutive words for each row, sorted, with their bounds.

    A row with fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = np.diff(bounds)
    shingles = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    out = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(shingles, out=out[1:])
    row = np.repeat(np.arange(len(counts)), shingles)
    at = np.arange(out[-1]) - out[row] + bounds[row]
    width = np.minimum(counts, length)[row]
    hashes = np.zeros(out[-1], np.uint64)
    for i in range(length):
        more = width > i
        hashes[more] = mixed(hashes[more] * _BASE + words[at[more] + i] + _U(i + 1))
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[first], np.searchsorted(row[first], np.arange(len(counts) + 1))
