"""Content-chosen anchors: how equal windows of two texts find each other.

To find windows of ``width`` symbols that occur twice, comparing every start position of a
corpus would shuffle one row per symbol. Instead every window names an *anchor*: the gram
(a few symbols inside it) with the smallest hash, the leftmost on a tie. Equal windows
hold equal grams in equal places, so they name equal anchors at equal distances, and it is
enough to bring together the runs of neighbouring windows that share an anchor. Runs cover
about half a window each, so rows shrink by that factor and nothing is missed.
"""

from __future__ import annotations

import numpy as np

PLACE_BITS = np.uint64(31)
PLACE_MASK = np.uint64((1 << 31) - 1)
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible multiply and shift mix)."""
    values = values * _ODD[0]
    values ^= values >> np.uint64(32)
    values *= _ODD[1]
    values ^= values >> np.uint64(29)
    return values


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of a left part followed by a right part, from the hashes of the parts."""
    return mixed(left * _ODD[1] + right)


def doubled(hashes: np.ndarray, length: int, target: int) -> np.ndarray:
    """Hashes of every ``target``-long gram from those of every ``length``-long one.

    ``target`` lies between ``length`` and twice ``length``; the two halves may overlap.
    """
    shift = target - length
    return joined(hashes[:len(hashes) - shift], hashes[shift:])


def owned_runs(grams: np.ndarray, per_window: int,
               valid: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: (anchor position, first window, windows).

    ``grams`` holds the hash of the gram at every position; a window starting at ``s``
    holds the grams ``s .. s + per_window - 1``. Windows where ``valid`` is false, such as
    those that cross from one text into the next, belong to no run.
    """
    windows = len(grams) - per_window + 1
    if windows <= 0:
        return (np.zeros(0, np.int64),) * 3
    keys = (grams & ~PLACE_MASK) | np.arange(len(grams), dtype=np.uint64)
    padded = np.full(-(-len(keys) // per_window) * per_window, np.iinfo(np.uint64).max)
    padded[:len(keys)] = keys
    blocks = padded.reshape(-1, per_window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:windows], ahead[per_window - 1:per_window - 1 + windows])
    anchor = np.where(valid[:windows], (least & PLACE_MASK).astype(np.int64), -1)
    first = np.flatnonzero(np.diff(anchor, prepend=-2))
    count = np.diff(first, append=windows)
    real = anchor[first] >= 0
    return anchor[first][real], first[real], count[real]


def whole_windows(starts: np.ndarray, ends: np.ndarray, width: int, size: int) -> np.ndarray:
    """True at every position where a window of ``width`` fits into its own text."""
    change = np.zeros(size + 1, np.int32)
    fits = ends - starts >= width
    np.add.at(change, starts[fits], 1)
    np.add.at(change, ends[fits] - width + 1, -1)
    return np.cumsum(change[:size]) > 0


def covered(first: np.ndarray, count: np.ndarray, width: int,
            size: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs (starts, ends) of positions that some of the given windows cover."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, first, 1)
    np.add.at(change, first + count - 1 + width, -1)
    inside = np.cumsum(change[:size]) > 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]


def row_groups(offsets: np.ndarray, size: int):
    """Split consecutive rows into (first row, last row + 1) of about ``size`` symbols."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(rows, max(row + 1, end))
        yield row, end
        row = end
