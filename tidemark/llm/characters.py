"""Hashed character n-grams of whole texts.

Texts are lower-cased and everything but letters counts as a space.  An n-gram
may begin or end with the space beside a word but never runs across one, so
features describe words, their beginnings and their endings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from tidemark.llm.words import mix


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def blocks(texts: pa.Array, most_chars: int = 1 << 19, most_rows: int = 256) -> Iterator[tuple[int, list[str]]]:
    """Row number and texts of short stretches of a column (NULL counts as empty)."""
    first, held, chars = 0, [], 0
    for row, value in enumerate(texts):
        text = value.as_py() or ""
        if held and (chars + len(text) > most_chars or len(held) == most_rows):
            yield first, held
            first, held, chars = row, [], 0
        held.append(text)
        chars += len(text)
    if held:
        yield first, held


class Characters:
    """The normalised characters of a block of texts, one space between words."""

    def __init__(self, texts: list[str]):
        lowered = [text.lower() for text in texts]
        codes = np.frombuffer(" ".join(["", *lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        is_letter = letters()[codes]
        keep = is_letter.copy()
        keep[0] = True
        keep[1:] |= is_letter[:-1]
        ends = np.cumsum([len(text) + 1 for text in lowered])
        rows = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(ends, prepend=0))
        self.rows = np.concatenate([[0], rows])[keep]
        self.codes = np.where(is_letter, codes, 32)[keep].astype(np.uint64)
        self.spaces = np.concatenate([[0], np.cumsum(self.codes == 32)])
        self.has_letter = np.bincount(self.rows, self.codes != 32, minlength=len(texts)) > 0

    def ngrams(self, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and feature number (below ``2 ** bits``) of every n-gram of one size."""
        count = len(self.codes) - size + 1
        if count <= 0:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        value = np.full(count, size, np.uint64)
        for place in range(size):
            value = value * np.uint64(0x100000001B3) + self.codes[place : place + count]
        inner = self.spaces[size - 1 : size - 1 + count] - self.spaces[1 : 1 + count] if size > 2 else np.zeros(count)
        whole = inner == 0
        if size <= 2:
            whole = self.codes[:count] != 32
        return self.rows[size - 1 :][whole], (mix(value[whole]) >> np.uint64(64 - bits)).astype(np.int64)
