"""Words of many texts as one array of hashes, without a Python object per word.

A word is a maximal run of bytes other than space and the control characters tab to
carriage return. Folded words are lower case and end at ASCII punctuation as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cairn.llm.windows import mixed

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SIGNS = _SPACE.copy()
_SIGNS[[i for i in range(128) if not chr(i).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base % (1 << 64), np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class WordHasher:
    """Hashes every word of a byte array; keeps its tables of powers between calls."""

    def __init__(self, folded: bool = False):
        self.folded = folded
        self.between = _SIGNS if folded else _SPACE
        self.up = self.down = np.zeros(0, np.uint64)

    def __call__(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first byte, byte after the last, hash) of every word in ``data``."""
        if len(self.up) <= len(data):
            size = max(1 << 17, 2 * len(data))
            self.up = _powers(_BASE, size)
            self.down = _powers(pow(_BASE, -1, 1 << 64), size)
        edges = np.flatnonzero(np.diff(~self.between[data], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        symbols = (_LOWER[data] if self.folded else data).astype(np.uint64)
        symbols += np.uint64(1)
        symbols *= self.up[:len(data)]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(symbols, out=sums[1:])
        return starts, ends, mixed((sums[ends] - sums[starts]) * self.down[starts])


def byte_views(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a binary column without copying."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[
        column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return offsets, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def parted(column: pa.Array, row_groups, size: int):
    """Parts of a binary column: (first row, bytes with a space between rows, row starts).

    The space keeps the last word of a row apart from the first word of the next.
    """
    offsets, data = byte_views(column)
    for low, high in row_groups(offsets, size):
        starts = offsets[low:high + 1] - offsets[low] + np.arange(high - low + 1)
        part = np.full(int(starts[-1]), 0x20, np.uint8)
        inside = np.ones(len(part), bool)
        inside[starts[1:] - 1] = False
        part[inside] = data[offsets[low]:offsets[high]]
        yield low, part, starts
