"""Whole batches of text as numpy arrays: words, windows and their hashes.

Arrow hands a task its texts as one UTF-8 buffer with offsets. The helpers here
find words and hash them with array operations over that buffer, a few
megabytes at a time, so the cost per byte is that of a scan. Word classes are
sets of bytes; every byte of a character beyond ASCII is in or out together.

Hashes are 64-bit polynomials of the bytes, mixed at the end. They only ever
select candidates or group equal strings whose number is far below 2**32.
"""

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

SPACES = (0x20, *range(0x09, 0x0E))
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[list(SPACES)] = False

#: Digits, lower-case letters and every character beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_RATIO = 0x9E3779B97F4A7C15
_RATIO_INVERSE = pow(_RATIO, -1, 1 << 64)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers whose every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_powers = {_RATIO: np.ones(1, dtype=np.uint64), _RATIO_INVERSE: np.ones(1, dtype=np.uint64)}


def _power(ratio: int, n: int) -> np.ndarray:
    """ratio**0 .. ratio**(n-1) modulo 2**64."""
    if len(_powers[ratio]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), ratio, dtype=np.uint64)
        steps[0] = 1
        _powers[ratio] = np.cumprod(steps, dtype=np.uint64)
    return _powers[ratio][:n]


class RangeHashes:
    """Hashes of any ranges of a sequence of 64-bit values, each in constant time."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _power(_RATIO, len(values)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = _power(_RATIO_INVERSE, len(self.sums))
        return mix64((self.sums[ends] - self.sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def release_memory() -> None:
    """Give freed memory back to the system: Python workers live on between tasks, and the C library would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def byte_hashes(data: np.ndarray) -> RangeHashes:
    return RangeHashes(_BYTE_VALUES[data])


@dataclass
class Slice:
    """Rows ``first`` .. ``last`` - 1 of a column: their bytes, and where each row starts (one more entry than rows)."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Slice]:
    """The column's rows in slices of about ``most`` bytes, at least one row each; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("" if not pa.types.is_binary(column.type) else b"").cast(pa.large_binary())
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, side="right")) - 1)
        last = min(last, len(column))
        yield Slice(first, last, raw[at[first] : at[last]], at[first : last + 1] - at[first])
        first = last
    release_memory()


@dataclass
class Words:
    """The words of a slice: byte ranges, and the first word of each row (one more entry than rows)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> Words:
    """Maximal runs of ``members`` bytes that lie within one row."""
    inside = members[data]
    here = np.append(inside, False)
    before = np.insert(inside, 0, False)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(here & (~before | cut))
    ends = np.flatnonzero(before & (~here | cut))
    return Words(starts, ends, np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, found: Words) -> np.ndarray:
    return byte_hashes(data).of(found.starts, found.ends)


def windows(found: Words, size: int) -> np.ndarray:
    """Index of every word at which ``size`` consecutive words of its row start."""
    left = np.repeat(found.first[1:], found.counts) - np.arange(len(found.starts))
    return np.flatnonzero(left >= size)
