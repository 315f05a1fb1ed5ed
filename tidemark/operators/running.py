"""Running (prefix) aggregates per key in a given order, split over tasks.

``Window.partitionBy(key).orderBy(seq)`` puts every row of a key into one
task, so one hot key (a sensor with a third of the rows) would serialize the
job.  Here each key is cut into sub-ranges ``b = seq div bucket_rows``:

1. one summary row per ``(key, b)`` carries that sub-range's total;
2. an exclusive running aggregate over the summaries gives each sub-range
   the total of all earlier sub-ranges (one small row per sub-range);
3. that row is put before the sub-range's own rows, and an ordinary window
   inside each ``(key, b)`` runs on from it.

So the rows themselves are shuffled once and never joined.
This is exact for associative aggregates: count, sum, max, min, and max/min
of a struct (which gives "last non-NULL" and "best row so far").
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 1_000_000

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def running(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    specs: dict[str, tuple[str, Column]],
    bucket: Column | str,
    inclusive: bool = True,
) -> DataFrame:
    """Add one running column per ``specs`` entry ``name: (op, expr)``.

    ``op`` is ``sum``, ``max`` or ``min`` over ``expr`` (NULLs ignored, as in
    SQL aggregates).  The value covers the rows of the same ``key`` that come
    before the current row in ``order`` (and the row itself when
    ``inclusive``).  ``bucket`` must be monotone in ``order``; rows tied in
    ``order`` must fall into the same bucket.  It may also name a column of
    ``df``; the result is then dealt and sorted by ``key``, that column and
    ``order``, which a window over the same columns makes use of.  ``key`` may
    be empty for a global running value; the sub-ranges still run in parallel.
    """
    key = list(key)
    values = {name: f"_in_{name}" for name in specs}
    part = bucket if isinstance(bucket, str) else "_b"

    def over(window: WindowSpec) -> dict[str, Column]:
        return {name: _AGG[op](values[name]).over(window) for name, (op, _) in specs.items()}

    ranged = df if isinstance(bucket, str) else df.withColumn(part, bucket)
    valued = ranged.withColumns({values[name]: expr for name, (_, expr) in specs.items()})
    totals = valued.groupBy(*key, part).agg(*[_AGG[op](values[name]).alias(values[name]) for name, (op, _) in specs.items()])
    earlier = Window.partitionBy(*key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*key, part, F.lit(True).alias("_carried"), *[total.alias(values[name]) for name, total in over(earlier).items()])
    rows = valued.withColumn("_carried", F.lit(False)).unionByName(carried, allowMissingColumns=True)
    # a carried row has no values to order by, so it comes first, also before rows that have none either
    so_far = Window.partitionBy(*key, part).orderBy(*order, F.desc("_carried"))
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    return rows.withColumns(over(so_far)).where(~F.col("_carried")).drop(*({part} - set(df.columns)), "_carried", *values.values())


def seq_bucket(seq: str, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> Column:
    """Sub-range of an arrival number: at most ``bucket_rows`` rows each."""
    return F.floor(F.col(seq) / F.lit(bucket_rows))


def running_index(df: DataFrame, shard: str, order: str, bucket_rows: int = DEFAULT_BUCKET_ROWS, name: str = "index") -> DataFrame:
    """1-based running count of rows per explicit shard in ``order``: a
    restart-safe counter, since it is recomputed from the data."""
    out = running(df, [shard], [order], {name: ("sum", F.lit(1))}, seq_bucket(order, bucket_rows))
    return out.withColumn(name, F.col(name).cast("bigint"))
