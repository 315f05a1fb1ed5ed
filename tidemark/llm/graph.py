"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b``; a link counts in both
    directions, NULL ends are ignored.  In each round every node takes the
    smallest label among its neighbours and then the label of that label, so
    the number of rounds grows with the logarithm of the longest chain.
    Minima combine before the shuffle, which keeps a node with very many links
    cheap.
    """
    ends = links.where("a is not null and b is not null and a <> b")
    both = cut_lineage(ends.select("a", "b").union(ends.select("b", "a")).distinct())
    labels = cut_lineage(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("component")).withColumnRenamed("a", "node"))
    total = _total(labels)
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "component")
        least = near.union(labels).groupBy("node").agg(F.min("component").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        labels = cut_lineage(
            least.join(jump, "component", "left").select("node", F.least("component", F.coalesce("further", "component")).alias("component"))
        )
        before, total = total, _total(labels)
        if total == before:
            return labels


def _total(labels: DataFrame):
    """Labels only ever shrink, so an unchanged sum means that none has changed."""
    return labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
