"""Vectorised helpers over the UTF-8 bytes of many texts at once.

Arrow hands a column of texts over as one run of bytes and the bounds of each
text in it. The functions here work on such runs with numpy, a few megabytes at
a time, so that no Python code runs per character or per word.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer text is worked on alone, whole.
PIECE_BYTES = 1 << 21
BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Piece:
    """Some rows of a record batch with the bytes of their texts; text i is data[bounds[i]:bounds[i + 1]]."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @functools.cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut record batches so that the texts of a piece take at most `limit` bytes, or are one long text.

    A null text counts as an empty one.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        start = 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
            yield Piece(batch.slice(start, end - start), data[bounds[start]:bounds[end]],
                        bounds[start:end + 1] - bounds[start])
            start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


#: A random 64-bit value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2^64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    return tuple(np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b, np.uint64)]))
                 for b in (BASE, inverse))


class SpanHashes:
    """64-bit hashes of any spans of a run of bytes, each from two prefix sums: equal spans have equal hashes."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        size = 1 << (max(len(data), PIECE_BYTES) - 1).bit_length()
        self._power, self._inverse = _powers(size)
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * self._power[:len(data)], out=self._prefix[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.raw(starts, ends))

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Unscrambled hashes, which add up: that of a span, and that of the next one moved by the length of the first."""
        return (self._prefix[ends] - self._prefix[starts]) * self._inverse[starts]

    def moved(self, hashes: np.ndarray, by: np.ndarray) -> np.ndarray:
        return hashes * self._power[by]

    def every(self, length: int) -> np.ndarray:
        """The hash of the span of this length at each position where one fits."""
        n = len(self._prefix) - length
        return mix((self._prefix[length:] - self._prefix[:n]) * self._inverse[:n]) if n > 0 else np.zeros(0, np.uint64)


#: Bytes of words: ASCII letters and digits, and all bytes of other characters. Upper case counts as lower case.
WORD_BYTES = np.array([chr(b).isalnum() and b < 128 or b >= 128 for b in range(256)])
LOWER_VALUES = BYTE_VALUES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


@dataclass
class Words:
    """The words of a piece, in order: hash, start and end, and how many each text has before it."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def spans_where(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of True that do not cross a bound."""
    n = len(inside)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < n)]
    before[cuts], after[cuts - 1] = False, False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def words(piece: Piece, hashes: SpanHashes | None = None) -> Words:
    starts, ends = spans_where(WORD_BYTES[piece.data], piece.bounds)
    hashes = hashes or SpanHashes(piece.data, LOWER_VALUES)
    return Words(hashes.of(starts, ends), starts, ends, np.searchsorted(starts, piece.bounds))


def shingles(found: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, the index of each run's first word, and the bounds per text.

    A text of fewer words, but at least one, has a single shingle of all its words.
    """
    counts = np.diff(found.bounds)
    own = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(own)])
    first = np.arange(bounds[-1]) + np.repeat(found.bounds[:-1] - bounds[:-1], own)
    last = np.minimum(first + size, np.repeat(found.bounds[1:], own)) - 1
    out = np.zeros(len(first), np.uint64)
    for k in range(size):
        at = first + k
        out += np.where(at <= last, found.hashes[np.minimum(at, last)], 0) * np.uint64(2 * k + 3) ** np.uint64(9)
    return mix(out), first, bounds


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each two bounds, 0 where there are none."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), np.result_type(values, np.int64) if values.dtype.kind in "bui" else values.dtype)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values, bounds[:-1][full], axis=0, dtype=out.dtype)
    return out
