"""Time-range joins expressed as equi-joins.

An interval condition alone (``l.t <= r.t <= l.t + span``) plans as a
nested-loop or a join on the key only, where one hot key becomes one huge
task.  Adding a time bucket to the equi-key keeps the join a hash or
sort-merge join and spreads a hot key over its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import run_folder


def _bucket(t: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(t) / F.lit(seconds * 1_000_000))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    lower_s: int,
    upper_s: int,
    how: str = "inner",
) -> DataFrame:
    """Pairs with equal ``key`` and ``l.t + lower <= r.t <= l.t + upper``
    (bounds inclusive, seconds).  ``how="left"`` keeps every left row once,
    with NULL right columns when it has no partner.

    Buckets are ``upper - lower`` seconds wide (at least 1).  Each right row
    is copied into the left buckets that can reach it, so every pair meets in
    exactly one bucket and left rows are never copied (which keeps the left
    outer form exact).
    """
    width = max(1, upper_s - lower_s)
    lb = _bucket(F.col(left_time), width)
    # left bucket b reaches right times in [b*w + lower, (b+1)*w + upper]
    r_first = F.floor((F.unix_micros(F.col(right_time)) / 1_000_000 - upper_s) / width)
    r_last = F.floor((F.unix_micros(F.col(right_time)) / 1_000_000 - lower_s) / width)
    r = right.withColumn("_rb", F.explode(F.sequence(r_first.cast("long"), r_last.cast("long")))).withColumnRenamed(
        key, "_rk"
    )
    l = left.withColumn("_lb", lb.cast("long"))
    cond = (
        (l[key] == r["_rk"])
        & (l["_lb"] == r["_rb"])
        & (r[right_time] >= l[left_time] + F.expr(f"INTERVAL {lower_s} SECONDS"))
        & (r[right_time] <= l[left_time] + F.expr(f"INTERVAL {upper_s} SECONDS"))
    )
    return l.join(r, cond, "left" if how == "left" else "inner").drop("_lb", "_rb", "_rk")


def window_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, seconds: int) -> DataFrame:
    """Pairs with equal ``key`` whose times fall in the same epoch-aligned
    tumbling window of ``seconds``; adds ``window_start``."""
    l = left.withColumn("window_start", F.timestamp_micros(_bucket(F.col(left_time), seconds).cast("long") * seconds * 1_000_000))
    r = right.withColumn("window_start", F.timestamp_micros(_bucket(F.col(right_time), seconds).cast("long") * seconds * 1_000_000))
    return l.join(r, [key, "window_start"])


def range_lookup(
    facts: DataFrame,
    ranges: DataFrame,
    time: Column,
    start: str,
    end: str,
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """As-of lookup: left join every fact to the range ``[start, end)`` (an
    ``end`` of NULL is open) that holds its ``time``; ranges must not
    overlap.

    Each range is copied into the time buckets it overlaps, so the join is an
    equi-join on the bucket plus the range test, never a nested loop over all
    ranges.  Open ranges are cut at the latest fact time (one aggregate).
    """
    secs = F.unix_micros(time) / 1_000_000
    f = facts.withColumn("_t", time).withColumn("_bk", F.floor(secs / bucket_seconds).cast("long"))
    latest = f.agg(F.max("_t")).first()[0]
    first_b = F.floor(F.unix_seconds(F.col(start)) / bucket_seconds).cast("long")
    stop = F.coalesce(F.unix_seconds(F.col(end)) - 1, F.unix_seconds(F.lit(latest).cast("timestamp")), F.unix_seconds(F.col(start)))
    last_b = F.floor(stop / bucket_seconds).cast("long")
    r = ranges.withColumn("_bk", F.explode(F.sequence(first_b, F.greatest(first_b, last_b))))
    cond = (f["_bk"] == r["_bk"]) & (f["_t"] >= r[start]) & (r[end].isNull() | (f["_t"] < r[end]))
    return f.join(r, cond, "left").drop("_t", "_bk")


def interval_join_with_late(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    lower_s: int,
    upper_s: int,
    arrival: str,
    delay_s: int,
    bucket_rows: int = 1_000_000,
    bucket: Column | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Interval join in arrival order with late side outputs.

    Both inputs carry an ``arrival`` number on one shared scale, or another
    column that sorts by arrival, with a ``bucket`` that rises with it (both
    under the name ``_a``).  When a row arrives, the watermark is the smaller of
    the two sides' largest event times seen so far (earlier arrivals) minus
    ``delay_s``, and there is none while either side is empty; a row whose event
    time is below it is late: it skips the join and is returned in its
    side's late output.  Returns (pairs of on-time rows, late left rows, late
    right rows).

    Both inputs are read and marked once, when this is called; the marked rows
    are stored below the shared folder, and all three results read them there.
    """
    from tidemark.operators.running import running, seq_bucket

    def arriving(rows: DataFrame, side: str, time: str) -> DataFrame:
        carried = F.struct(*[c for c in rows.columns if c != arrival])
        return rows.select(F.col(arrival).alias("_a"), (F.unix_micros(F.col(time)) / 1_000_000).alias(f"{side}_time"), carried.alias(side))

    rows = arriving(left, "_left", left_time).unionByName(arriving(right, "_right", right_time), allowMissingColumns=True)
    rows = rows.withColumn("_range", seq_bucket("_a", bucket_rows) if bucket is None else bucket)
    largest = {"_left_max": ("max", F.col("_left_time")), "_right_max": ("max", F.col("_right_time"))}
    seen = running(rows, [], ["_a"], largest, "_range", inclusive=False)
    mark = F.when(F.col("_left_max").isNotNull() & F.col("_right_max").isNotNull(), F.least("_left_max", "_right_max") - delay_s)
    # rows that arrive together have the watermark of the first of them
    together = Window.partitionBy("_range").orderBy("_a").rangeBetween(Window.currentRow, Window.currentRow)
    late = F.col("_a").isNotNull() & (F.coalesce("_left_time", "_right_time") < F.min(mark).over(together))
    marked = seen.select("_a", "_left", "_right", F.coalesce(late, F.lit(False)).alias("_late"))
    folder = run_folder(left.sparkSession, "interval_join")
    marked.write.parquet(folder)
    stored = left.sparkSession.read.schema(marked.schema).parquet(folder)

    def of(side: str, columns: list[str], late: bool) -> DataFrame:
        kept = stored.where(F.col(side).isNotNull() & (F.col("_late") == late))
        return kept.select(*[F.col("_a" if c == arrival else f"{side}.`{c}`").alias(c) for c in columns])

    on_time = of("_left", left.columns, False), of("_right", right.columns, False)
    pairs = interval_join(*on_time, key, left_time, right_time, lower_s, upper_s)
    return pairs, of("_left", left.columns, True), of("_right", right.columns, True)
