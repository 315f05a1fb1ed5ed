"""Reusable streaming building blocks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def per_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, once: bool = True) -> StreamingQuery:
    """Run any table transform-and-write ``fn(batch, batch_id)`` on each
    micro-batch alone (no state between batches)."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fn)
    return (writer.trigger(availableNow=True) if once else writer).start()


def interval_join_stream(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    lower_s: int,
    upper_s: int,
    delay: str,
    how: str = "inner",
) -> DataFrame:
    """Stream-stream join with ``l.t + lower <= r.t <= l.t + upper``.  Both
    sides carry a watermark of ``delay``, so the state of either side is
    dropped once no future row can match it; with ``how="left"`` unmatched
    left rows are emitted when the watermark passes ``l.t + upper``."""
    lw = left.withWatermark(left_time, delay).alias("l")
    rw = right.withWatermark(right_time, delay).withColumnRenamed(key, "_rk").alias("r")
    cond = (
        (F.col(f"l.{key}") == F.col("r._rk"))
        & (F.col(f"r.{right_time}") >= F.col(f"l.{left_time}") + F.expr(f"INTERVAL {lower_s} SECONDS"))
        & (F.col(f"r.{right_time}") <= F.col(f"l.{left_time}") + F.expr(f"INTERVAL {upper_s} SECONDS"))
    )
    return lw.join(rw, cond, "left_outer" if how == "left" else "inner").drop("_rk")


def recent_counts(stream: DataFrame, key: str, arrival: str, size: str, step: str) -> DataFrame:
    """Counts per key over the arrivals of the last ``size``, every ``step``
    (windows on an arrival-time column; stamp it with
    ``current_timestamp()`` in live use).  Keys without arrivals in a window
    give no row."""
    return stream.groupBy(F.window(arrival, size, step).alias("w"), key).agg(F.count(F.lit(1)).alias("count"))
