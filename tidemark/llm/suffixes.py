"""Suffix sort of many short stretches of text, comparing them by prefix hashes.

The polynomial hash of any stretch comes from two prefix sums, so a binary
search over lengths finds how far two suffixes agree in a logarithmic number
of steps.  A bottom-up mergesort runs on these comparisons for all groups at
once.  In the end neighbours are compared byte by byte; should two different
stretches have shared a hash, the sort starts again with another base.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import count

import numpy as np

FIRST_BASE = 0x9E3779B97F4A7C15


@lru_cache(8)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def powers(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, ... size - 1 modulo 2 ** 64."""
    return _powers(base, 1 << max(size, 1 << 16).bit_length())[:size]


def prefix_hashes(data: np.ndarray, base: int = FIRST_BASE) -> tuple[np.ndarray, np.ndarray]:
    """Sums and scales: the hash of ``data[i:j]`` is ``(sums[j] - sums[i]) * scales[i]``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(base, len(data)), out=sums[1:])
    return sums, powers(pow(base, -1, 1 << 64), len(data) + 1)


class Suffixes:
    """``data[starts[i]:ends[i]]`` for all i; groups (equal, neighbouring numbers) are sorted apart."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray):
        self.data, self.starts, self.lengths = np.append(data, np.uint8(0)), starts, ends - starts
        opens = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])) if len(groups) else np.empty(0, np.int64)
        sizes = np.diff(np.append(opens, len(groups)))
        self.group_start, self.group_end = np.repeat(opens, sizes), np.repeat(opens + sizes, sizes)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many first bytes each suffix of ``a`` shares with that of ``b``, by their hashes."""
        low, high = np.zeros(len(a), np.int64), np.minimum(self.lengths[a], self.lengths[b])
        at_a, at_b = self.starts[a], self.starts[b]
        sum_a, sum_b, scale_a, scale_b = self.sums[at_a], self.sums[at_b], self.scales[at_a], self.scales[at_b]
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high + 1) >> 1
            same = (self.sums[at_a + middle] - sum_a) * scale_a == (self.sums[at_b + middle] - sum_b) * scale_b
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def _next(self, rows: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The byte after the first ``after`` ones; -1 at the end, so that a prefix goes first."""
        return np.where(after < self.lengths[rows], self.data[self.starts[rows] + after].astype(np.int64), -1)

    def _merge(self, order: np.ndarray, width: int) -> np.ndarray:
        """Merges neighbouring sorted runs of ``width`` suffixes: each finds its place in the other run."""
        slots = np.flatnonzero(self.group_end - self.group_start > width)
        begin, end = self.group_start[slots], self.group_end[slots]
        run = (slots - begin) // width
        low = np.minimum(begin + (run ^ 1) * width, end)
        high, first = np.minimum(low + width, end), low.copy()
        second = (run & 1).astype(bool)
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            own, other = order[slots[open_]], order[middle]
            shared = self.common(own, other)
            gap = self._next(other, shared) - self._next(own, shared)
            earlier = (gap < 0) | ((gap == 0) & second[open_])
            low[open_] = np.where(earlier, middle + 1, low[open_])
            high[open_] = np.where(earlier, high[open_], middle)
            open_ = open_[low[open_] < high[open_]]
        merged = order.copy()
        # the first run of a pair moves back by what precedes it in the second, and the other way round
        merged[slots - np.where(second, width, 0) + low - first] = order[slots]
        return merged

    def _verified(self, order: np.ndarray, shared: np.ndarray) -> bool:
        """Whether neighbours in ``order`` share exactly so many bytes and are in the right order."""
        a, b = order[:-1][shared[1:] >= 0], order[1:][shared[1:] >= 0]
        length = shared[1:][shared[1:] >= 0]
        if np.any(self._next(a, length) > self._next(b, length)) or np.any((self._next(a, length) == self._next(b, length)) & (self._next(a, length) >= 0)):
            return False
        owner = np.repeat(np.arange(len(a)), length)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(length) - length, length)
        return bool(np.array_equal(self.data[self.starts[a][owner] + within], self.data[self.starts[b][owner] + within]))

    def sort(self, first_base: int = FIRST_BASE) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in byte order within their groups, and what each shares with the one before (-1: a group's first)."""
        largest = int((self.group_end - self.group_start).max(initial=0))
        for base in count(first_base, 2):
            self.sums, self.scales = prefix_hashes(self.data[:-1], base)
            order, width = np.arange(len(self.starts)), 1
            while width < largest:
                order, width = self._merge(order, width), width * 2
            shared = np.full(len(order), -1, np.int64)
            inner = np.flatnonzero(self.group_start != np.arange(len(order)))
            shared[inner] = self.common(order[inner - 1], order[inner])
            if self._verified(order, shared):
                return order, shared
