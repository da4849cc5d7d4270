"""Vectorised hashes of byte and word runs over many texts at once.

A batch of texts is one byte array with the offsets of its texts, as Arrow
stores them.  Runs are hashed from prefix sums: with an odd base every power
can be inverted modulo 2**64, so the hash of any run costs one subtraction
and one product, and equal runs hash alike wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _powers_for(base: int, count: int) -> np.ndarray:
    return _powers(base, 1 << max(16, int(count).bit_length()))


class RunHash:
    """Hashes of runs of a sequence of 64-bit values: ``RunHash(values, base)(start, end)``."""

    def __init__(self, values: np.ndarray, base: int):
        self._inverse = pow(base, -1, 1 << 64)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers_for(base, len(values))[: len(values)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        scale = _powers_for(self._inverse, len(self._sums))
        return mix((self._sums[end] - self._sums[start]) * scale[start])

    def windows(self, length: int) -> np.ndarray:
        """A value of every run of ``length`` values, by start; its high bits are good for ordering."""
        if len(self._sums) <= length:
            return np.zeros(0, np.uint64)
        values = self._sums[length:] - self._sums[:-length]
        values *= _powers_for(self._inverse, len(self._sums))[: len(values)]
        return values


def byte_hash(data: np.ndarray) -> RunHash:
    return RunHash(_BYTE_VALUES[data], BYTE_BASE)


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word of every text.

    ``separators`` flags the byte values that part words (256 booleans).
    ``offsets`` are the texts' limits in ``data``; a limit parts words too.
    """
    inside = np.zeros(len(data) + 2, np.bool_)
    inside[1:-1] = ~separators[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    limits = offsets[(offsets > 0) & (offsets < len(data))]
    starts[limits] = inside[limits + 1]
    ends[limits - 1] = inside[limits]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchored_runs(usable: np.ndarray, seeds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Winnowing: runs of consecutive windows that share their anchor.

    ``seeds`` holds the hash of the short run at every position; a window that
    starts at i chooses the smallest of ``width`` seeds from i on, the leftmost
    if tied, so windows with equal content choose alike.  ``usable`` flags the
    starts to use.  Returns first start, number of starts and anchor position
    of each run.
    """
    if len(seeds) < width:
        return (np.zeros(0, np.int64),) * 3
    low = np.uint64(0xFFFFFFFF)
    keyed = (seeds & ~low) | np.arange(len(seeds), dtype=np.uint64)
    chosen = sliding_minimum(keyed, width)
    usable = usable[: len(chosen)]
    change = np.ones(len(chosen) + 1, np.bool_)
    np.not_equal(chosen[1:], chosen[:-1], out=change[1:-1])
    change[1:-1] |= usable[1:] != usable[:-1]
    limits = np.flatnonzero(change)
    first = limits[:-1]
    kept = usable[first]
    return first[kept], np.diff(limits)[kept], (chosen[first] & low).astype(np.int64)[kept]


def whole_windows(offsets: np.ndarray, length: int) -> np.ndarray:
    """Flags the positions from which ``length`` values of one text follow."""
    usable = np.ones(int(offsets[-1]), np.bool_)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        usable[max(start, end - length + 1) : end] = False
    return usable


def text_chunks(texts: pa.Array, size: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow array of texts into groups of about ``size`` bytes.

    Yields the number of the first text, the bytes of the group and the texts'
    offsets in them.  Every text is whole; nulls are empty.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
