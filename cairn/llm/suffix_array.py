"""Suffix arrays by induced sorting, and permuted common prefixes, over integer arrays.

Suffixes are classified as smaller or larger than their right neighbour. The leftmost
smaller ones cut the text into short substrings; these are sorted by induction, named, and
the shorter text of names is sorted by the same function. From that order one pass to the
right and one to the left induce the order of all suffixes. An induction pass reads the
array front to back; here it moves in steps as long as nothing that a step places can land
inside the step itself, so each step is a few array operations.
"""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the suffix to its right."""
    rises = np.ones(len(text), bool)
    rises[:-1] = text[:-1] < text[1:]
    decided = np.ones(len(text), bool)
    decided[:-1] = text[:-1] != text[1:]
    places = np.flatnonzero(decided)
    return np.repeat(rises[places], np.diff(places, prepend=-1))


def _place_before(text, order, heads, wanted):
    """Read ``order`` front to back and place each entry's left neighbour.

    Neighbours for which ``wanted`` holds go to the next free place of their symbol, in
    reading order. ``heads`` holds the next free place per symbol. Empty places of ``order``
    hold -1; their neighbour, and that of position 0, are never wanted.
    """
    wanted = np.concatenate((wanted, (False, False)))
    at, size, stop = 0, 512, len(order)
    while at < stop:
        left = order[at:at + size] - 1
        done = len(left)
        use = wanted[left].nonzero()[0]
        if not len(use):
            at += done
            size *= 2
            continue
        left = left[use]
        symbols = text[left]
        places = heads[symbols]
        reach = int(places.min()) - at
        if reach < done:
            done = reach
            kept = int(use.searchsorted(reach))
            left, symbols, places = left[:kept], symbols[:kept], places[:kept]
            size = max(64, 2 * reach)
        else:
            size *= 2
        if len(left) == 1:
            order[places[0]] = left[0]
            heads[symbols[0]] += 1
        elif len(left):
            by_symbol = symbols.argsort(kind="stable")
            symbols = symbols[by_symbol]
            starts_run = np.ones(len(symbols), bool)
            np.not_equal(symbols[1:], symbols[:-1], out=starts_run[1:])
            first = starts_run.nonzero()[0]
            places = places[by_symbol] + np.arange(len(symbols))
            places -= first[starts_run.cumsum() - 1]
            order[places] = left[by_symbol]
            last = np.append(first[1:], len(symbols)) - 1
            heads[symbols[last]] = places[last] + 1
        at += done


def _induced(text, smaller, sizes, seeds):
    """The suffix order induced by ``seeds``, leftmost smaller suffixes in their order."""
    n = len(text)
    ends = np.cumsum(sizes)
    order = np.full(n, -1, np.int64)
    seeds = seeds[np.argsort(text[seeds], kind="stable")]
    symbols = text[seeds]
    counts = np.bincount(symbols, minlength=len(sizes))
    before = np.cumsum(counts) - counts
    order[ends[symbols] - counts[symbols] + np.arange(len(seeds)) - before[symbols]] = seeds
    _place_before(text, order, ends - sizes, ~smaller)
    # The second pass is the mirror image of the first: read backwards, fill from the end.
    order[(order >= 0) & smaller[order]] = -1
    order[0] = n - 1
    mirrored = order[::-1].copy()
    _place_before(text, mirrored, n - ends, smaller)
    return mirrored[::-1]


def _named(text, order, starts, is_start):
    """Names of the substrings between leftmost smaller suffixes, in order of their text."""
    in_order = order[is_start[order]]
    length = np.zeros(len(text), np.int64)
    length[starts] = np.diff(starts, append=len(text) - 1) + 1
    a, b = in_order[:-1], in_order[1:]
    same = length[a] == length[b]
    open_pairs = np.flatnonzero(same)
    offset = 0
    while len(open_pairs):
        equal = text[a[open_pairs] + offset] == text[b[open_pairs] + offset]
        same[open_pairs[~equal]] = False
        offset += 1
        open_pairs = open_pairs[equal]
        open_pairs = open_pairs[length[a[open_pairs]] > offset]
    names = np.zeros(len(text), np.int32)
    names[in_order] = np.concatenate(([0], np.cumsum(~same)))
    return names[starts]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order.

    ``text`` holds integers from 0; its last symbol must be 0 and occur nowhere else.
    """
    n = len(text)
    if n < 3:
        return np.arange(n)[::-1].copy()
    sizes = np.bincount(text)
    smaller = _smaller(text)
    is_start = np.zeros(n, bool)
    is_start[1:] = smaller[1:] & ~smaller[:-1]
    starts = np.flatnonzero(is_start)
    order = _induced(text, smaller, sizes, starts)
    names = _named(text, order, starts, is_start)
    if names.max() + 1 == len(names):
        by_name = np.argsort(names)
    else:
        by_name = suffix_array(names)
    return _induced(text, smaller, sizes, starts[by_name])


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each suffix's predecessor in the order, and the length of their common prefix.

    Both are indexed by text position. A prefix is at least as long as the one at the
    position before, less one, and exactly that where the symbols in front of the pair are
    equal; only the other positions compare text.
    """
    n = len(text)
    before = np.empty(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = order[0]
    here = np.arange(n)
    fresh = np.ones(n, bool)
    fresh[1:] = (before[1:] == 0) | (text[:-1] != text[before[1:] - 1])
    fresh[order[0]] = True
    after_first = order[0] + 1
    if after_first < n:
        fresh[after_first] = True
    length = np.zeros(n, np.int64)
    live = here[fresh & (here != order[0])]
    padded = np.concatenate((text, np.zeros(8, text.dtype)))
    step = 0
    while len(live):
        same = padded[live + step] == padded[before[live] + step]
        length[live[~same]] = step
        live = live[same]
        step += 1
    source = np.maximum.accumulate(np.where(fresh, here, 0))
    return before, length[source] - (here - source)
