"""Distances between sources and their favoured terms against exact integer arithmetic."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tidemark.llm import source_divergence
from tidemark.llm.source_divergence import BILLION

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {code: code + 32 for code in range(65, 91)}


def plain_divergence(rows, top):
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(FOLD))
        sources[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = set()
    for lang, names in sources.items():
        kept = [term for term, often in documents[lang].items() if often >= 3]

        def shares(own):
            total = sum(own[t] for t in kept) + len(kept)
            return {t: 1 + BILLION * (own[t] + 1) // total for t in kept}

        whole = shares(sum((counts[lang, name] for name in names), Counter()))
        own = {name: shares(counts[lang, name]) for name in names}
        for name in names:
            pairs = [(-sum((own[name][t] - own[other][t]) ** 2 // own[other][t] for t in kept), other.encode()) for other in names - {name}]
            terms = [(-((own[name][t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if counts[lang, name][t] and own[name][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, name, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


@pytest.mark.parametrize(("cells", "held"), [(2_000_000, 300_000), (40, 5)])
def test_divergence_equals_exact_sums(spark, monkeypatch, cells, held):
    monkeypatch.setattr(source_divergence, "BLOCK_CELLS", cells)
    monkeypatch.setattr(source_divergence, "HELD_TERMS", held)
    draw = random.Random(3)
    words = [f"{a}{b}" for a in "ka Lo mi nü te Ωm".split() for b in "ra so PI du fen".split()]
    rows = [(" ".join(draw.choices(words, weights=range(1, 31), k=draw.randint(0, 60))), draw.choice(["xa", "xb", None]), draw.choice("pqrs")) for _ in range(150)]
    rows += [(None, "xa", "p"), ("", "xa", None), ("it's 3x É é_kara", "xa", "p"), ("one-off", "xc", "p"), (None, "xc", "q"), ("kara " * 9000, "xd", "p"), *[("kara", "xe", "p")] * 4]
    given = spark.createDataFrame([(*row, 1, 2) for row in rows], "text string, lang string, source string, value int, rank int").repartition(3)
    found = source_divergence.source_divergence(given, top_terms=7).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == plain_divergence(rows, 7)


def test_no_documents_no_divergence(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_shares_of_huge_counts_are_exact():
    import numpy as np

    counts, total = [0, 1, 10**12 - 1, 7 * 10**13], 10**14 + 7
    assert source_divergence._shares(np.array(counts), total).tolist() == [1 + BILLION * (c + 1) // total for c in counts]
