"""Word, line and shingle fingerprints of whole texts, computed over byte arrays.

A word is a run of characters other than space and the controls 9 to 13. All
bytes of a group of documents are handled in one pass of array operations; a
word or line gets a 64-bit fingerprint of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
GROUP_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> U(30))
    x = x * U(0xBF58476D1CE4E5B9)
    x ^= x >> U(27)
    x = x * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix((np.arange(256, dtype=U) + U(1)) * U(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, GROUP_BYTES + 1024)
        steps = np.full(size, U(base))
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        _powers[base] = known
    return known[:n]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def document_groups(offsets: np.ndarray, limit: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; a longer document makes a range of its own."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield lo, hi
        lo = hi


@dataclass
class Words:
    """Words of a group of documents: word ``i`` covers bytes ``starts[i]:ends[i]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of each document's first word; one more entry at the end
    sums: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit fingerprints of the byte ranges."""
        inverse = _powers_of(_INVERSE, len(self.data) + 1)
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts] + (ends - starts).astype(U))


def find_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    space = SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    inner = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[inner] = ~space[inner]
    stops = ~space
    stops[:-1] &= space[1:]
    stops[offsets[1:][offsets[:-1] < offsets[1:]] - 1] = ~space[offsets[1:][offsets[:-1] < offsets[1:]] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    sums = np.zeros(len(data) + 1, U)
    np.cumsum(_VALUES[fold_case][data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), sums)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each document's windows of ``size`` words, and offsets by document.

    A document with fewer words has its whole word sequence as its only
    shingle; one without words has none.
    """
    each = words.fingerprints(words.starts, words.ends)
    counts = words.counts
    number = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(number, out=offsets[1:])
    at = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - words.first[:-1], number)
    length = np.repeat(np.minimum(counts, size), number)
    out = mix(length.astype(U))
    for k in range(size):
        here = length > k
        out[here] = mix(out[here] * U(_BASE) + each[at[here] + k])
    return out, offsets
