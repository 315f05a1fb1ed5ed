"""Proofs of a dataset manifest against a tree built in one piece."""

import random
from hashlib import sha256

import pytest

from tidemark.llm import manifest

FIELDS = ["doc_id", "source", "text"]


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(*fields):
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(nodes, fan):
    """The root, and for each node the joined siblings before and after it on each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            start = i // fan * fan
            path.append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + fan])))
        nodes, at = [digest("".join(nodes[i : i + fan])) for i in range(0, len(nodes), fan)], [i // fan for i in at]
    return nodes[0], paths


@pytest.mark.parametrize(("fan", "levels"), [(16, 3), (2, 2)])
def test_manifest_equals_a_tree_built_in_one_piece(spark, fan, levels):
    draw = random.Random(5)
    sources = [None, "", "é", "b", "B", *[f"s{i:02}" for i in range(20)]]
    rows = [(i, draw.choice(["a", "b", "B"]), f"Text {i}") for i in range(170)] + [(1000 + i, source, "One") for i, source in enumerate(sources)]
    rows += [(None, "a", "no id"), (2**62 + 1, "a", None), (5, "a", ""), (5, "a", ""), (2000, "b", "A long text " * 9000)]
    rows = [(*row, row[2].lower() if row[2] and row[0] and row[0] % 5 == 0 else row[2]) for row in rows]
    own: dict = {}
    for doc_id, source, text, received in rows:
        own.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, source, text), doc_id, leaf(doc_id, source, received)))
    names = sorted(own, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([row[2] for row in sorted(own[name])], fan) for name in names}
    root, above = tree([trees[name][0] for name in names], fan)
    want = []
    for name, upper in zip(names, above):
        for (_, _, digest_, doc_id, received), lower in zip(sorted(own[name]), trees[name][1]):
            folded = received
            for before, after in lower + upper:
                folded = digest(before + folded + after)
            want.append((name, doc_id, digest_, trees[name][0], root, digest("".join(b + a for b, a in lower + upper)), folded, folded == root, lower + upper))
    given = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, source string, text string, arrived string, root string").repartition(5)
    found = manifest.merkle_manifest(given, FIELDS, ["doc_id", "source", "arrived"], fan=fan, block_levels=levels).collect()
    assert sorted(map(str, want)) == sorted(str((*row[:-1], [tuple(step) for step in row.proof])) for row in found)
    assert {row.verified for row in found} == {True, False}
    assert all(manifest.fold(row.leaf, row.proof) == root for row in found[:20])


def test_empty_and_single_row_manifests(spark):
    schema = "doc_id long, source string, text string"
    assert merkle(spark.createDataFrame([], schema)) == []
    (only,) = merkle(spark.createDataFrame([(None, None, None)], schema))
    assert only.leaf == only.subroot == only.root == only.folded_root == leaf(None, None, None)
    assert (only.verified, only.proof, only.proof_sha256) == (True, [], digest(""))


def merkle(rows):
    return manifest.merkle_manifest(rows, FIELDS).collect()
