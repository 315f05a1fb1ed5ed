"""A manifest of a dataset: one digest for all of it, and for every row a proof that it belongs.

Rows become the leaves of one hash tree per source, and the sources' roots the
leaves of a tree above them.  Each ``FAN`` neighbouring nodes become their
common digest, until one is left.

No task ever sees a whole tree.  Trees are cut into superblocks, each
``BLOCK_LEVELS`` levels high, whose top digests form a much smaller tree, and
so on up to the root.  On the way back, a superblock's nodes are cogrouped
with the one row of outer nodes that its top needs to reach the root; the task
finishes the levels below, joins the proofs and folds each row's digest up to
the root.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import run_folder

FAN = 16
#: Levels that one task reduces: 4,096 nodes.
BLOCK_LEVELS = 3

_STEPS = "array<struct<before: string, after: string>>"
_INNER = f"tree string, at long, digest string, steps {_STEPS}, subroot string, root string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def fold(leaf: str, proof: list[tuple[str, str]]) -> str:
    """The root that a leaf leads to, given the joined siblings before and after it on each level."""
    for before, after in proof:
        leaf = digest(before + leaf + after)
    return leaf


def row_digest(fields: list[Column]) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text; NULL is a dash."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@dataclass(frozen=True)
class Superblocks:
    """How trees are cut into parts that one task can hold."""

    fan: int
    levels: int

    @property
    def nodes(self) -> int:
        return self.fan**self.levels

    def reduce(self, rows: pd.DataFrame) -> list[list[str]]:
        """The nodes of a superblock on each level, from the given ones to its top."""
        size, found = int(rows["size"].iloc[0]), [rows["digest"].tolist()]
        # only a tree that fits in one superblock ends at its first single node
        while len(found) <= self.levels and (size > self.nodes or len(found[-1]) > 1):
            found.append([digest("".join(found[-1][i : i + self.fan])) for i in range(0, len(found[-1]), self.fan)])
        return found

    def top(self, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        first, size = rows.iloc[0], int(rows["size"].iloc[0])
        return pd.DataFrame({"tree": [first["tree"]], "at": [first["at"] // self.nodes], "size": [-(-size // self.nodes)], "digest": self.reduce(rows)[-1]})

    def proofs(self, rows: pd.DataFrame, outer: pd.DataFrame) -> list[list[tuple[str, str]]]:
        """Siblings of every node (in order) on each level up to the root."""
        paths = [[(step["before"], step["after"]) for step in outer["steps"].iloc[0]]]
        for nodes in self.reduce(rows)[-2::-1]:
            siblings = []
            for start in range(0, len(nodes), self.fan):
                run = nodes[start : start + self.fan]
                siblings += [("".join(run[:i]), "".join(run[i + 1 :])) for i in range(len(run))]
            paths = [[own, *paths[i // self.fan]] for i, own in enumerate(siblings)]
        return paths

    def inner_nodes(self, rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        """The superblock's nodes with their way to the root."""
        rows = rows.sort_values("at")
        steps = [[{"before": before, "after": after} for before, after in path] for path in self.proofs(rows, outer)]
        return rows[["tree", "at", "digest"]].assign(steps=steps, subroot=outer["subroot"].iloc[0], root=outer["root"].iloc[0])

    def leaves(self, rows: pd.DataFrame, outer: pd.DataFrame, with_proofs: bool) -> pd.DataFrame:
        """The superblock's rows with their proofs, folded up to the root."""
        rows = rows.sort_values("at")
        paths = self.proofs(rows, outer)
        found = rows[["source", "id"]].assign(
            leaf=rows["digest"], subroot=outer["subroot"].iloc[0], root=outer["root"].iloc[0],
            proof_sha256=[digest("".join(before + after for before, after in path)) for path in paths],
            folded_root=[fold(leaf, path) for leaf, path in zip(rows["received"], paths)],
        )
        found["verified"] = found["folded_root"] == found["root"]
        return found.assign(proof=[[{"before": b, "after": a} for b, a in path] for path in paths]) if with_proofs else found

    def above(self, nodes: DataFrame, folder: str) -> list[DataFrame]:
        """The trees' levels of superblock tops, up to the one where every tree is a single node."""
        levels = []
        while True:
            blocks = nodes.select("tree", "at", "size", "digest").groupBy("tree", F.floor(F.col("at") / self.nodes))
            tops = blocks.applyInPandas(lambda rows: self.top(rows), "tree string, at long, size long, digest string")
            levels.append(_stored(tops, f"{folder}/level{len(levels) + 1}"))
            nodes = levels[-1]
            if nodes.where("size > 1").isEmpty():
                return levels

    def with_outer(self, nodes: DataFrame, outer: DataFrame, finish=None, schema: str = _INNER) -> DataFrame:
        """Each superblock's nodes, cogrouped with the outer nodes that its top needs to reach the root."""
        blocks = nodes.withColumn("block", F.floor(F.col("at") / self.nodes)).groupBy("tree", "block")
        outer = outer.withColumnRenamed("at", "block").groupBy("tree", "block")
        return blocks.cogroup(outer).applyInPandas(finish or (lambda rows, top: self.inner_nodes(rows, top)), schema)


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _placed(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with each one's place ``at`` in its ``tree`` and the tree's ``size``.

    All rows are sorted by ranges, so a large tree spreads over many tasks; the
    tasks' counts give the place at which each one's rows begin.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("row", F.monotonically_increasing_id())
    ordered = _stored(ordered, f"{folder}/rows").withColumn("part", F.shiftright("row", 33))
    parts = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    of_tree = Window.partitionBy("tree")
    earlier = of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(of_tree).alias("size"))
    return ordered.join(_stored(parts, f"{folder}/parts"), ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def merkle_manifest(
    docs: DataFrame, fields: list[str], received: list[str] | None = None, id_col: str = "doc_id", source_col: str = "source", with_proofs: bool = True,
    fan: int = FAN, block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """One row per row of ``docs`` with its ``leaf``, its source's ``subroot``, the ``root`` of all, and the proof.

    A leaf is the digest of ``fields``.  Within a source leaves go by
    ``id_col``, and sources go by name, NULL first.  ``proof`` lists, level by
    level up to the root, the joined siblings before and after the row's node;
    ``proof_sha256`` is the digest of all of them.  ``received`` names the
    columns that hold the same fields as they arrived elsewhere (default: the
    fields themselves): ``folded_root`` is where their digest leads with the
    original proof, and ``verified`` tells whether that is the root.

    Rows with one id go by their digests; equal rows are leaves of their own.
    Rows without an id come first.  An empty table gives an empty result.
    Columns that are not named take no part.
    """
    folder, blocks = run_folder(docs.sparkSession, "manifest"), Superblocks(fan, block_levels)
    leaf = row_digest([F.col(f"`{c}`") for c in fields])
    changed = [~F.col(f"`{a}`").eqNullSafe(F.col(f"`{b}`")) for a, b in zip(fields, received or fields) if a != b]
    arrived = F.when(F.greatest(*changed, F.lit(False)), row_digest([F.col(f"`{c}`") for c in received])) if changed else F.lit(None).cast("string")
    source = F.col(f"`{source_col}`").cast("string")
    # a leading mark keeps a source without a name apart from one with an empty name, and before it
    rows = docs.select(F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("tree"), source.alias("source"), F.col(f"`{id_col}`").alias("id"), leaf.alias("digest"), arrived.alias("received"))
    rows = _stored(rows, f"{folder}/digests").withColumn("received", F.coalesce("received", "digest"))
    leaves = _placed(rows, ["id", "digest"], f"{folder}/leaves")
    levels = blocks.above(leaves, f"{folder}/sources")

    # the sources' roots are the leaves of the tree above them
    named = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    subroots = _stored(_placed(named, ["name"], f"{folder}/subroots"), f"{folder}/all")
    above = blocks.above(subroots, f"{folder}/above")
    outer = above.pop().select("tree", "at", "digest", F.array().cast(_STEPS).alias("steps"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    while above:
        outer = blocks.with_outer(above.pop(), outer)
    outer = blocks.with_outer(subroots, outer).join(subroots.select("at", "name"), "at")
    outer = outer.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "digest", "steps", F.col("digest").alias("subroot"), "root")
    levels.pop()
    while levels:
        outer = blocks.with_outer(levels.pop(), outer)
    # pandas would turn whole numbers beside NULLs into inexact ones
    leaves = leaves.withColumn("id", F.col("id").cast("string"))
    schema = "source string, id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    schema += f", proof {_STEPS}" if with_proofs else ""
    found = blocks.with_outer(leaves, outer, lambda rows, top: blocks.leaves(rows, top, with_proofs), schema)
    return found.select("source", F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), *found.columns[2:])
