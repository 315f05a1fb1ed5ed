"""Order-dependent operators that stay parallel when one key is very hot.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task.  The operators here split each key into sub-ranges (``bucket``), do
the ordered work inside ``(key, bucket)`` and then stitch the sub-ranges with
a second, much smaller pass over one summary row per ``(key, bucket)``.
The bucket must be monotone in the order (every row of bucket ``b`` sorts
before every row of bucket ``b + 1``), for example the hour of a timestamp or
``seq div N`` of an arrival number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def adjacent_pairs(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    bucket: Column,
    names: tuple[str, str] = ("from_value", "to_value"),
) -> DataFrame:
    """Every pair of adjacent rows' ``value`` within each ``key`` in ``order``.

    ``order`` must decide ``value`` on ties (rows equal in ``order`` carry the
    same ``value``), which holds when ``value`` is part of ``order``.
    Returns ``(key, names[0], names[1])``, one row per adjacent pair.
    """
    src, dst = names
    rows = df.select(F.col(key), *[F.col(c) for c in order if c != value], F.col(value), bucket.alias("_b"))
    w = Window.partitionBy(key, "_b").orderBy(*order)
    stepped = rows.withColumn("_next", F.lead(F.col(value)).over(w)).withColumn(
        "_is_last", F.lead(F.lit(1)).over(w).isNull()
    )
    inner = stepped.where(~F.col("_is_last")).select(key, F.col(value).alias(src), F.col("_next").alias(dst))
    firsts = rows.groupBy(key, "_b").agg(F.min_by(F.col(value), F.struct(*order)).alias("_first"))
    following = firsts.withColumn("_next_first", F.lead("_first").over(Window.partitionBy(key).orderBy("_b")))
    lasts = stepped.where(F.col("_is_last")).select(key, "_b", F.col(value).alias(src))
    boundary = lasts.join(following.where(F.col("_next_first").isNotNull()), [key, "_b"]).select(
        key, src, F.col("_next_first").alias(dst)
    )
    return inner.unionByName(boundary)
