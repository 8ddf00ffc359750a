"""Words, word keys and word windows of Arrow text columns, computed with numpy inside tasks.

A word is a run of bytes other than space and the control characters 9 to 13.  Its key is a
64-bit hash of its UTF-8 bytes, so windows of words can be compared without building strings.
Memory is bounded: batches are cut into slices of ``SLICE_BYTES``, and only a single longer
text makes a longer slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 19
# Bytes hashed at a time; a longer word is hashed on its own.
HASH_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C13)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_powers: list[np.ndarray] = []


def _power_tables() -> list[np.ndarray]:
    if not _powers:
        for base in (int(_BASE), pow(int(_BASE), -1, 1 << 64)):
            table = np.full(HASH_BYTES + 1, base, np.uint64)
            table[0] = 1
            _powers.append(np.cumprod(table, dtype=np.uint64))
    return _powers


def text_slices(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into slices of about ``SLICE_BYTES``; yields (first row, slice). Null is empty."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(column):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, side="right")))
        yield first, pc.fill_null(column.slice(first, last - first).cast(pa.large_string()), "")
        first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a ``large_string`` slice and the offsets of its rows in them."""
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


class WordTable:
    """All words of a slice in order: ``row``, byte ``start`` and ``end``, and 64-bit ``key``.

    ``bounds[i]:bounds[i + 1]`` are the words of row i.  With ``fold``, A-Z count as a-z.
    """

    def __init__(self, column: pa.Array, fold: bool = False):
        self.data, self.offsets = data, offsets = text_bytes(column)
        self.inside = inside = ~_SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        before = np.concatenate(([False], inside[:-1])) if len(data) else inside
        after = np.concatenate((inside[1:], [False])) if len(data) else inside
        self.start = np.flatnonzero(inside & (~before | cut[:-1]))
        self.end = np.flatnonzero(inside & (~after | cut[1:])) + 1
        self.bounds = np.searchsorted(self.start, offsets)
        self.row = np.repeat(np.arange(len(column)), np.diff(self.bounds))
        self.key = self._keys(_FOLDED if fold else _BYTE, fold)

    def _keys(self, table: np.ndarray, fold: bool) -> np.ndarray:
        power, inverse = _power_tables()
        keys = np.zeros(len(self.start), np.uint64)
        first = 0
        while first < len(keys):
            at = int(self.start[first])
            last = int(np.searchsorted(self.end, at + HASH_BYTES, side="right"))
            if last <= first:
                word = self.data[at:self.end[first]].tobytes()
                keys[first] = xxhash.xxh64_intdigest(word.lower() if fold else word)
                first += 1
                continue
            part = self.data[at:self.end[last - 1]]
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(table[part] * power[:len(part)], out=total[1:])
            start, end = self.start[first:last] - at, self.end[first:last] - at
            keys[first:last] = (total[end] - total[start]) * inverse[start]
            first = last
        return mix(keys)

    def windows(self, size: int, key: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First word and key of every window of ``size`` words that lies within one row."""
        key = self.key if key is None else key
        count = len(key) - size + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        joined = key[:count].copy()
        for k in range(1, size):
            joined *= _STEP
            joined += key[k:k + count]
        first = np.flatnonzero(self.row[:count] == self.row[size - 1:])
        return first, mix(joined[first])

    def shingle_sets(self, size: int) -> list[np.ndarray]:
        """Per row the sorted distinct keys of its windows; a shorter row is one window, an empty row none."""
        first, keys = self.windows(size)
        at = np.searchsorted(first, self.bounds)
        sets = []
        for i in range(len(self.bounds) - 1):
            lo, hi = self.bounds[i], self.bounds[i + 1]
            if hi - lo >= size or hi == lo:
                found = np.sort(keys[at[i]:at[i + 1]])
                if len(found) > 1:
                    found = found[np.concatenate(([True], found[1:] != found[:-1]))]
            else:
                found = np.array([xxhash.xxh64_intdigest(self.key[lo:hi].tobytes())], np.uint64)
            sets.append(found)
        return sets
