"""Top-n per group and global top-k.

Per-group filters on ``row_number``/``rank`` are planned by Spark as a
partial ``WindowGroupLimit`` before the shuffle, so every map task forwards
at most ``n`` rows per group and a hot group cannot flood one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank", ties: str = "row_number"
) -> DataFrame:
    """Keep the first ``n`` rows of every group of ``by`` in ``order``.

    ``ties="row_number"`` numbers rows 1..n (the order must be total for a
    stable result); ``ties="rank"`` keeps ties and leaves gaps, as SQL rank().
    """
    w = Window.partitionBy(*by).orderBy(*order)
    number = F.row_number() if ties == "row_number" else F.rank()
    return df.withColumn(rank_col, number.over(w)).where(F.col(rank_col) <= n).withColumn(rank_col, F.col(rank_col).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``k`` rows with a 1..k position.

    ``orderBy().limit()`` is a ``TakeOrderedAndProject``: each task keeps its
    own k best rows and only those reach the final merge; numbering then runs
    over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
