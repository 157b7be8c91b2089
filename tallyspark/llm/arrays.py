"""Vectorised work on the text column of Arrow batches.

Texts are read as one UTF-8 byte array per batch, so finding and hashing words costs a
few array operations for thousands of texts instead of a Python step for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer text is handled alone.
SLICE_BYTES = 1 << 21
_STEP = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xD6E8FEB86659FD93)
_POWERS: dict[str, np.ndarray] = {}

BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.ones(256, bool)
    for first, last in ranges:
        table[first:last + 1] = False
    return table


#: Bytes of words that end at ASCII white space: ``[^\x20\x09-\x0D]+``.
SPACED_WORD = _byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words of letters and digits: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`` once A-Z are lower-cased.
PLAIN_WORD = _byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
NOT_NEWLINE = _byte_set((0x0A, 0x0A))
#: Byte values under which A-Z and a-z count as equal.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[0x41:0x5B] = BYTE_VALUES[0x61:0x7B]


@dataclass
class Texts:
    """Rows ``first`` .. ``first + len - 1`` of a batch: UTF-8 bytes and row bounds."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def row(self, i: int) -> bytes:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes()


def texts_of(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in slices of about ``limit`` bytes. A null is an
    empty text. Every row is in exactly one slice."""
    column = column.fill_null("").cast(pa.large_string())
    _, ends, data = column.buffers()
    bounds = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    yield from slices(data, bounds, limit)


def slices(data: np.ndarray, bounds: np.ndarray, limit: int) -> Iterator[Texts]:
    """The texts between ``bounds`` in slices of about ``limit`` bytes; a longer text is alone."""
    at, n = 0, len(bounds) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield Texts(at, data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at])
        at = to


def spans(texts: Texts, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest runs of bytes for which ``inside`` holds: start, end and row of each. Runs
    end where a text ends."""
    mask = inside[texts.data]
    if not len(mask):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(len(mask) + 1, bool)
    cut[texts.bounds] = True
    before = np.concatenate(([False], mask[:-1])) & ~cut[:-1]
    starts = np.flatnonzero(mask & ~before)
    after = np.concatenate((mask[1:], [False])) & ~cut[1:]
    ends = np.flatnonzero(mask & ~after) + 1
    return starts, ends, np.searchsorted(texts.bounds, starts, "right") - 1


def _powers(name: str, base: int, n: int) -> np.ndarray:
    if name not in _POWERS or len(_POWERS[name]) < n:
        steps = np.full(max(n, _STEP), base, np.uint64)
        steps[0] = 1
        _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[name]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread hash values over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, from running polynomial sums over the data.
    Spans are in order and don't overlap."""
    out = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _STEP, "right")))
        low, high = int(starts[at]), int(ends[to - 1])
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * _powers("up", _BASE, high - low)[:high - low], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[e] - sums[s]) * _powers("down", pow(_BASE, -1, 1 << 64), high - low + 1)[s]
        at = to
    return mix(out + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of each window of ``n`` consecutive words of one text."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + hashes[i:i + count]
    at = np.flatnonzero(rows[:count] == rows[n - 1:])
    return mix(total[at]), at


def long_windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each window of ``n`` consecutive words, from running sums, so long windows cost no more."""
    size = len(hashes)
    if size < n:
        return np.zeros(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _powers("up", _BASE, size)[:size], dtype=np.uint64)))
    return mix((sums[n:] - sums[:-n]) * _powers("down", pow(_BASE, -1, 1 << 64), size + 1)[:size - n + 1])


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur more than once, and is it a later occurrence."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_copy, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    any_copy[order[1:]] = same
    later[order[1:]] = same
    any_copy[order[:-1]] |= same
    return any_copy, later


def in_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one row."""
    return mix(hashes + rows.astype(np.uint64) * np.uint64(_BASE))


def covered(at: np.ndarray, n: int, count: int) -> np.ndarray:
    """Which of ``count`` words lie in one of the windows of ``n`` words that start ``at``."""
    steps = np.zeros(count + 1, np.int64)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + n, -1)
    return np.cumsum(steps[:-1]) > 0


def per_row(rows: np.ndarray, count: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Number (or sum of whole-number weights) of items in each row."""
    if weights is None:
        return np.bincount(rows, minlength=count)
    return np.bincount(rows, weights, minlength=count).astype(np.int64)


def row_order(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The order by row and, within a row, by key."""
    order = np.argsort(keys)
    small = len(rows) == 0 or rows.max() < 1 << 16
    return order[np.argsort(rows[order].astype(np.uint16 if small else np.int64), kind="stable")]
