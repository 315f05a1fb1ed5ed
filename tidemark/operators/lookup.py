"""Dimension lookups that never multiply facts.

No join here asks for a broadcast: Spark decides by the size it knows or, in
adaptive execution, has measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_row_per_key(dim: DataFrame, key: str | list[str]) -> DataFrame:
    """Keep one row for every key so that a lookup can never multiply facts."""
    keys = [key] if isinstance(key, str) else list(key)
    return dim.dropDuplicates(keys)


def lookup(fact: DataFrame, dim: DataFrame, on: str | list[str]) -> DataFrame:
    """Left join ``fact`` to ``dim`` with exactly one output row per fact row."""
    return fact.join(one_row_per_key(dim, on), on=on, how="left")
