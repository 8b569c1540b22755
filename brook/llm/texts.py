"""Vectorised work on the bytes of many texts at once, for use inside Spark tasks.

A batch of texts is one array of UTF-8 bytes plus offsets. Words are found with byte masks and
hashed with prefix sums, so no Python string is made for them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

#: Hashes are polynomials modulo a Mersenne prime, in two bases.
_PRIME = np.uint64((1 << 31) - 1)
_BASES = 1_129_307_419, 1_871_263_157

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_ASCII = np.arange(256)
NOT_WHITE_SPACE = ~((_ASCII == 32) | ((_ASCII >= 9) & (_ASCII <= 13)))
LETTERS_AND_DIGITS = (_ASCII >= 128) | ((_ASCII >= 48) & (_ASCII <= 57)) | ((_ASCII >= 97) & (_ASCII <= 122))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each part hold ``max_bytes`` at most, or are one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(ends):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts (null: none) and the n + 1 offsets of the texts in them."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all runs of word bytes within texts, and the first word's index of each text."""
    inside = word_bytes[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges], after[edges - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (in place when possible)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo the prime."""
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        out[done : 2 * done] = out[: n - done][:done] * np.uint64(pow(base, done, int(_PRIME))) % _PRIME
        done *= 2
    return out


@lru_cache(2)
def _usual_powers(base: int) -> np.ndarray:
    return _powers(base, SLICE_BYTES + 1).astype(np.uint32)


class Polynomial:
    """Prefix sums of ``value * base**place``, from which the hash of any span follows.

    A span's sum is multiplied by ``base**(SLICE_BYTES - start)``, so equal spans have equal hashes
    wherever they lie.
    """

    def __init__(self, values: np.ndarray, base: int):
        self.n, self.base = len(values), base
        usual = self.n <= SLICE_BYTES
        powers = _usual_powers(base) if usual else _powers(base, self.n + 1)
        self.sums = np.zeros(self.n + 1, np.uint64)
        terms = np.multiply(values, powers[: self.n], dtype=np.uint64)
        if values.dtype != np.uint16 or not usual:  # sums of small values fit as they are
            terms %= _PRIME
        np.cumsum(terms, out=self.sums[1:])
        if usual:
            self.scale = powers[::-1]
        else:
            self.scale = _powers(pow(base, -1, int(_PRIME)), self.n + 1) * powers[SLICE_BYTES] % _PRIME

    def spans(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) % _PRIME * self.scale[: self.n + 1][starts] % _PRIME


class Hasher:
    """64-bit hashes of any spans of an array, each in constant time after one pass over it.

    Two polynomials modulo a prime tell spans apart that fool hashes modulo a power of two.
    """

    def __init__(self, values: np.ndarray):
        """``values`` are evenly spread 64-bit hashes, or bytes."""
        self.n = len(values)
        if values.dtype == np.uint8:
            parts = [values.astype(np.uint16) + np.uint16(1)] * 2
        else:
            parts = [(values >> np.uint64(shift)) & _PRIME for shift in (1, 32)]
        self.halves = [Polynomial(part, base) for part, base in zip(parts, _BASES, strict=True)]

    def _raw(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        high, low = (half.spans(starts, ends) for half in self.halves)
        return (high << np.uint64(31)) | low

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self._raw(starts, ends) ^ ((ends - starts).astype(np.uint64) << np.uint64(40)))

    def alike(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the spans of ``length`` from places ``a`` and ``b`` are equal."""
        return self._raw(a, a + length) == self._raw(b, b + length)

    def all_of_length(self, length: int) -> np.ndarray:
        """Hash of the span of ``length`` that starts at each place where one fits."""
        n = max(0, self.n - length + 1)
        return mix(self._raw(slice(0, n), slice(length, length + n)) ^ (np.uint64(length) << np.uint64(40)))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every run, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def merged_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of half-open spans as maximal runs (touching spans join)."""
    if len(starts) == 0:
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.r_[True, starts[1:] > reach[:-1]]
    return starts[new], reach[np.r_[np.flatnonzero(new)[1:] - 1, len(starts) - 1]]
