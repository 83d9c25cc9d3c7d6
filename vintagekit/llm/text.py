"""Words and rolling hashes of whole Arrow columns of text, without loops over words.

A word is a run of bytes other than the ASCII white space ``\\x20 \\x09-\\x0D``.
All functions work on the UTF-8 bytes that Arrow already holds.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = (0x20, *range(0x09, 0x0E))
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SPACES)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {b: np.ones(1, dtype=np.uint64) for b in (_BASE, _INVERSE)}

#: Bytes of text handled at once; a longer single document is handled alone.
SLICE_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


class Words:
    """The words of some documents: byte ranges, and where each document's words begin.

    ``first[i]:first[i + 1]`` are the words of document ``i``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        inside = np.zeros(len(data) + 1, dtype=bool)
        inside[:-1] = _IS_WORD[data]
        begins = inside[:-1].copy()
        begins[1:] &= ~inside[:-2]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edges] = inside[edges]
        ends = inside[:-1] & ~inside[1:]
        ends[edges - 1] = inside[edges - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        return mix(_ranges(self.data.astype(np.uint64) + np.uint64(1), self.start, self.end))

    def room(self) -> np.ndarray:
        """For each word, how many words its document has from there on, itself included."""
        counts = np.diff(self.first)
        return np.repeat(self.first[1:], counts) - np.arange(len(self.start))


def _ranges(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of ``values[start:end]`` for many ranges, from one running sum."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=total[1:])
    return (total[end] - total[start]) * _power(_INVERSE, len(values) + 1)[start]


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` word hashes, by its first word."""
    start = np.arange(max(0, len(hashes) - width + 1))
    return mix(_ranges(hashes, start, start + width))


def sequence(hashes: np.ndarray) -> np.uint64:
    """Hash of a whole short sequence of words, unlike that of any fixed-width window."""
    return mix(_ranges(hashes, np.array([0]), np.array([len(hashes)])) + np.uint64(len(hashes)))[0]


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def _give_back() -> None:
    """Return freed memory to the system: workers outlive their tasks, and what one holds the others lack."""
    pa.default_memory_pool().release_unused()
    if _trim:  # glibc alone keeps so much
        _trim(0)


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: first row, row after the last, bytes, offsets.

    Null counts as empty text. Offsets count from the start of the run's bytes.
    """
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        yield row, last, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last
    _give_back()


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's bigint."""
    return x.view(np.int64)
