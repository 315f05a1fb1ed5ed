"""Cutting of repeated strings against a search at every byte, and the suffix sort against plain sorting."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tidemark.llm import repeated_strings
from tidemark.llm.repeated_strings import cut_repeated_strings
from tidemark.llm.suffixes import Suffixes


@pytest.mark.parametrize("first_base", [1, 0x9E3779B97F4A7C15])
def test_suffixes_are_sorted_within_groups(first_base):
    """With base 1 stretches with the same letters share a hash, which only the check of the bytes finds."""
    draw = random.Random(2)
    words = [bytes(draw.choices(b"ab", k=draw.randint(0, 30))) for _ in range(400)] + [b"ab" * 40] * 5
    groups = np.sort(draw.choices([1, 2, 3, 9], k=len(words)))
    ends = np.cumsum([len(word) for word in words])
    data = np.frombuffer(b"".join(words), np.uint8)
    order, shared = Suffixes(data, np.append(0, ends[:-1]), ends, groups).sort(first_base)
    assert [(groups[i], words[i]) for i in order] == sorted(zip(groups, words))
    for before, after, common in zip(order, order[1:], shared[1:]):
        same = next((i for i, (x, y) in enumerate(zip(words[before], words[after])) if x != y), min(len(words[before]), len(words[after])))
        assert common == (same if groups[before] == groups[after] else -1)


def plain_cut(texts, size):
    held = [(text or "").encode() for text in texts]
    often = Counter(text[i : i + size] for text in held for i in range(len(text) - size + 1))
    for text in held:
        gone = [False] * len(text)
        for i in range(len(text) - size + 1):
            if often[text[i : i + size]] > 1:
                gone[i : i + size] = [True] * size
        kept = bytes(byte for byte, cut in zip(text, gone) if not cut)
        yield len(text), sum(gone), sum(a and not b for a, b in zip(gone, [*gone[1:], False])), sha256(kept).hexdigest(), kept.decode(errors="ignore")


@pytest.mark.parametrize(("size", "gathered", "stretch"), [(20, 50_000, 1 << 20), (20, 2, 50), (7, 3, 1 << 20), (200, 50_000, 1 << 20)])
def test_cut_equals_a_search_at_every_byte(spark, monkeypatch, size, gathered, stretch):
    monkeypatch.setattr(repeated_strings, "STRETCH_BYTES", stretch)
    monkeypatch.setattr(repeated_strings, "SORTED_PARTS", 30)
    draw = random.Random(size)
    words = [f"{a}{b}" for a in "ka lo mi nü te Ωm".split() for b in "ra so pi du fen".split()]
    shared = [" ".join(draw.choices(words, k=60)) for _ in range(4)]
    texts = [None, "", "a" * 500, "ab" * 150, "é" * 300, "x" * (size - 1), shared[0], shared[0]]
    for _ in range(120):
        own = [" ".join(draw.choices(words, k=draw.randint(0, 40))) for _ in range(2)]
        passage = draw.choice(shared).split()
        passage[draw.randrange(60)] = draw.choice(words)
        texts.append(own[0] + draw.choice(["", " ".join(passage), shared[1], shared[2][draw.randint(0, 90) :]]) + own[1])
    rows = [(i, text, "x", 3) for i, text in enumerate(texts)] + [(None, texts[-1], "x", 3), (5, texts[5], "x", 3), (6, texts[6], "x", 3)]
    given = spark.createDataFrame(rows, "doc_id long, text string, row string, n_removed int").repartition(5)
    want = [(row[0], row[1] if row[1] is None else cut[4], "x", *cut[:4]) for row, cut in zip(rows, plain_cut([row[1] for row in rows], size))]
    found = cut_repeated_strings(given, size=size, gathered_parts=gathered)
    assert found.columns == ["doc_id", "text", "row", "n_bytes", "n_removed", "kept_sha256", "spans"]
    got = [(row.doc_id, row.text, row.row, row.n_bytes, row.n_removed, len(row.spans), row.kept_sha256) for row in found.collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_no_texts_nothing_to_cut(spark):
    assert cut_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
