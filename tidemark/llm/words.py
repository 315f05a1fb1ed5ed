"""Words of whole texts as arrays: hashes, positions and hashes of word windows.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  Texts are handled a slice at a
time, so a task's memory follows its longest text and not the size of its
Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_FOLD = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, ... size - 1 modulo 2 ** 64."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, 1 << 20), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * _FOLD
    values = (values ^ (values >> np.uint64(29))) * _FOLD
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """The words of a slice of texts, in reading order."""

    rows: slice
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and per text the bounds of its runs."""
        lengths = np.maximum(np.diff(self.bounds) - size + 1, 0)
        all_runs = window_hashes(self.hashes, size)
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        inside = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], lengths)
        return all_runs[inside], bounds


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring values, by doubling."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    found, covered, block, span, rest = None, 0, hashes, 1, size
    while rest:
        if rest & 1:
            part = block[covered : covered + count]
            found = part if found is None else mix(found * _FOLD + part)
            covered += span
        rest >>= 1
        if rest:
            block = mix(block[:-span] * _FOLD + block[span:])
            span *= 2
    return found


def slices(texts: pa.Array, fold_case: bool = False, slice_bytes: int = 1 << 20) -> Iterator[Words]:
    """The words of ``texts`` (NULL counts as empty), about ``slice_bytes`` of text at a time."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    binary = texts.fill_null("").cast(pa.large_binary())
    if not len(binary):
        return
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    raw = binary.buffers()[2]
    everything = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    first = 0
    while first < len(binary):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1)
        last = min(last, len(binary))
        yield _words(slice(first, last), everything[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], fold_case)
        first = last


def _words(rows: slice, data: np.ndarray, offsets: np.ndarray, fold_case: bool) -> Words:
    inside = ~SPACES[data]
    opens = np.empty(len(data) + 1, bool)
    opens[0] = opens[-1] = True
    np.logical_not(inside[:-1], out=opens[1:-1]) if len(data) else None
    opens[offsets] = True
    closes = np.empty(len(data) + 1, bool)
    closes[0] = closes[-1] = True
    np.logical_not(inside[1:], out=closes[1:-1]) if len(data) else None
    closes[offsets] = True
    starts = np.flatnonzero(inside & opens[:-1])
    ends = np.flatnonzero(inside & closes[1:]) + 1
    letters = (LOWER[data] if fold_case else data).astype(np.uint64)
    letters += np.uint64(1)
    letters *= _power_table(_BASE, len(data) + 1)[: len(data)]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])
    return Words(rows, hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)
