"""Water-level sensor analytics: keyed running state, event-time windows,
sessions, late data and alerts, in batch form over ``sensor_readings``.

Arrival order is the ``seq`` column; event time is ``ts`` (epoch seconds).
Running values use :func:`tidemark.operators.running.running`, which splits
each sensor into ``seq`` sub-ranges so one hot sensor is still processed by
many tasks.  The streaming forms in :mod:`tidemark.streaming` produce the
same rows when batches arrive in ``seq`` order.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import java_string_hash
from tidemark.functions.udfs import weighted_avg
from tidemark.operators.joins import range_lookup
from tidemark.operators.ranking import top_n_per_group
from tidemark.operators.running import DEFAULT_BUCKET_ROWS, running, seq_bucket
from tidemark.session import run_folder, use_utc
from tidemark.sources.tables import load_table

READING_COLUMNS = ["seq", "sensor_id", "ts", "vc"]
HOUR = 3600


def event_time(col: str = "ts"):
    return F.timestamp_seconds(F.col(col))


def ts_bucket(col: str = "ts", seconds: int = HOUR):
    """Event-time sub-range for ts-ordered running values."""
    return F.floor(F.col(col) / F.lit(seconds))


# ---------------------------------------------------------------- running state per sensor


def running_count_report(readings: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    out = running(readings, ["sensor_id"], ["seq"], {"running_count": ("sum", F.lit(1))}, seq_bucket("seq", bucket_rows))
    return out.select("seq", "sensor_id", F.col("running_count").cast("bigint").alias("running_count"))


def rolling_sum_report(readings: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    out = running(
        readings, ["sensor_id"], ["seq"], {"vc_sum": ("sum", F.col("vc").cast("bigint"))}, seq_bucket("seq", bucket_rows)
    )
    return out.select("seq", "sensor_id", "ts", F.coalesce("vc_sum", F.lit(0)).cast("bigint").alias("vc_sum"))


def first_readings(readings: DataFrame) -> DataFrame:
    """Each sensor's first reading (smallest seq): one row per sensor."""
    return readings.groupBy("sensor_id").agg(
        F.min("seq").alias("first_seq"), F.min_by("ts", "seq").alias("first_ts")
    )


def rolling_max_report(readings: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Running maximum; the other field (ts) stays that of the first reading."""
    out = running(readings, ["sensor_id"], ["seq"], {"vc_max": ("max", F.col("vc"))}, seq_bucket("seq", bucket_rows))
    firsts = first_readings(readings).select("sensor_id", "first_ts")
    return out.join(firsts, "sensor_id").select("seq", "sensor_id", "first_ts", "vc_max")


def rolling_max_row_report(readings: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The whole reading with the highest level so far; ties to the earliest."""
    best = F.when(
        F.col("vc").isNotNull(),
        F.struct(F.col("vc").alias("vc"), (-F.col("seq")).alias("neg_seq"), F.col("ts").alias("ts")),
    )
    out = running(readings, ["sensor_id"], ["seq"], {"best": ("max", best)}, seq_bucket("seq", bucket_rows))
    return out.select(
        "seq",
        "sensor_id",
        (-F.col("best.neg_seq")).alias("best_seq"),
        F.col("best.ts").alias("best_ts"),
        F.col("best.vc").alias("best_vc"),
    )


def rolling_average_report(readings: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    out = running(
        readings,
        ["sensor_id"],
        ["seq"],
        {"s": ("sum", F.col("vc").cast("bigint")), "n": ("sum", F.when(F.col("vc").isNotNull(), F.lit(1)))},
        seq_bucket("seq", bucket_rows),
    )
    return out.select(
        "seq", "sensor_id", F.when(F.col("n") > 0, F.col("s").cast("double") / F.col("n")).alias("avg_vc")
    )


def rolling_histogram_report(readings: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Running count of each (sensor, level) pair, reported for the arriving
    level; readings without a level are left out."""
    levels = readings.where(F.col("vc").isNotNull())
    out = running(levels, ["sensor_id", "vc"], ["seq"], {"value_count": ("sum", F.lit(1))}, seq_bucket("seq", bucket_rows))
    return out.select("seq", "sensor_id", "vc", F.col("value_count").cast("bigint").alias("value_count"))


def jump_alert_report(readings: DataFrame, limit: int = 10, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Readings whose level differs from the previous level by more than
    ``limit``; readings without a level are skipped and the first level is
    compared with 0."""
    levels = readings.where(F.col("vc").isNotNull())
    prev = F.struct(F.col("seq").alias("seq"), F.col("vc").alias("vc"))
    out = running(levels, ["sensor_id"], ["seq"], {"prev": ("max", prev)}, seq_bucket("seq", bucket_rows), inclusive=False)
    out = out.withColumn("previous_vc", F.coalesce(F.col("prev.vc"), F.lit(0)).cast("int"))
    return out.where(F.abs(F.col("vc") - F.col("previous_vc")) > limit).select(
        "seq", "sensor_id", "ts", "vc", "previous_vc"
    )


def _prior_tops(k: int):
    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_b")
        prior: list[int] = []
        out = []
        for top in pdf["top"]:
            out.append(list(prior))
            if top is not None:
                prior = sorted(prior + [int(v) for v in top], reverse=True)[:k]
        return pd.DataFrame({"sensor_id": pdf["sensor_id"].values, "_b": pdf["_b"].values, "_prior": out})

    return merge


def _scan_tops(k: int):
    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq")
        prior = pdf["_prior"].iloc[0]
        cur = [int(v) for v in prior] if prior is not None else []
        tops = []
        for vc in pdf["vc"]:
            if not pd.isna(vc):
                cur = sorted(cur + [int(vc)], reverse=True)[:k]
            tops.append(list(cur))
        return pd.DataFrame({"seq": pdf["seq"].values, "sensor_id": pdf["sensor_id"].values, "top_vc": tops})

    return scan


def rolling_top_report(readings: DataFrame, k: int = 3, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The ``k`` largest levels so far, descending, duplicates kept.

    There is no built-in running top-k, so each ``(sensor, sub-range)`` is
    scanned in ``seq`` order by a grouped pandas function holding a k-item
    list; the list carried in from earlier sub-ranges comes from a pass over
    one summary row per sub-range.  Work and memory stay linear.
    """
    staged = readings.select(*READING_COLUMNS).withColumn("_b", seq_bucket("seq", bucket_rows))
    best = top_n_per_group(staged.where(F.col("vc").isNotNull()), ["sensor_id", "_b"], [F.desc("vc")], k, rank_col="_r")
    tops = best.groupBy("sensor_id", "_b").agg(F.collect_list("vc").alias("top"))
    buckets = staged.select("sensor_id", "_b").distinct().join(tops, ["sensor_id", "_b"], "left")
    prior = buckets.groupBy("sensor_id").applyInPandas(
        _prior_tops(k), "sensor_id string, _b long, _prior array<int>"
    )
    return (
        staged.join(prior, ["sensor_id", "_b"])
        .groupBy("sensor_id", "_b")
        .applyInPandas(_scan_tops(k), "seq long, sensor_id string, top_vc array<int>")
    )


def sum_changelog_report(readings: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """An updating per-sensor level sum as ``+I`` / ``-U`` / ``+U`` rows."""
    out = running(
        readings,
        ["sensor_id"],
        ["seq"],
        {"n": ("sum", F.lit(1)), "s": ("sum", F.col("vc").cast("bigint"))},
        seq_bucket("seq", bucket_rows),
    )
    total = F.coalesce(F.col("s"), F.lit(0)).cast("bigint")
    step = F.coalesce(F.col("vc"), F.lit(0)).cast("bigint")
    change = F.when(
        F.col("n") == 1, F.array(F.struct(F.lit("+I").alias("op"), total.alias("vc_sum")))
    ).when(
        step != 0,
        F.array(
            F.struct(F.lit("-U").alias("op"), (total - step).alias("vc_sum")),
            F.struct(F.lit("+U").alias("op"), total.alias("vc_sum")),
        ),
    )
    return out.select("seq", "sensor_id", F.explode(change).alias("c")).select(
        "seq", F.col("c.op").alias("op"), "sensor_id", F.col("c.vc_sum").alias("vc_sum")
    )


def last_high_value_report(
    readings: DataFrame, ttl: int = 60, limit: int = 10, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """Emit the stored high level, then store the level if above ``limit``;
    the state expires when a reading comes more than ``ttl`` seconds (of
    reading time) after the previous access.  Every reading accesses the
    state, so an expiry happens exactly where the gap to the previous
    reading exceeds ``ttl``.  A reading thus leaves a high level, no level
    (after an expiry), or the state as it was, and the last reading that
    changed the state tells what the next one finds."""
    bucket = seq_bucket("seq", bucket_rows)
    prev = F.struct(F.col("seq").alias("seq"), F.col("ts").alias("ts"))
    stepped = running(readings, ["sensor_id"], ["seq"], {"prev": ("max", prev)}, bucket, inclusive=False)
    expired = F.coalesce(F.col("ts") - F.col("prev.ts") > ttl, F.lit(False))
    timed = stepped.select("seq", "sensor_id", "vc", expired.alias("expired"))
    high = F.col("vc") > limit
    left = F.when(high | F.col("expired"), F.struct(F.col("seq").alias("seq"), F.when(high, F.col("vc")).alias("vc")))
    stored = running(timed, ["sensor_id"], ["seq"], {"stored": ("max", left)}, bucket, inclusive=False)
    return stored.select("seq", "sensor_id", "vc", F.when(~F.col("expired"), F.col("stored.vc")).alias("stored_vc"))


def threshold_alert_report(readings: DataFrame, limit: int = 10) -> tuple[DataFrame, DataFrame]:
    """Every reading with a ``warning`` flag, and the warnings alone."""
    flagged = readings.select(*READING_COLUMNS, F.coalesce(F.col("vc") > limit, F.lit(False)).alias("warning"))
    return flagged, flagged.where("warning")


def rule_ranges(rules: DataFrame) -> DataFrame:
    """Rules as validity ranges ``[valid_from, valid_to)``; of rules sharing
    ``valid_from`` the largest ``rule_id`` wins.  ``valid_to`` is the next
    start: an exclusive running minimum in descending time order, computed
    over 30-day sub-ranges so no single task holds all rules."""
    latest = rules.groupBy("valid_from").agg(F.max_by("threshold", "rule_id").alias("threshold"))
    keyed = latest.withColumn("_neg", -F.unix_micros("valid_from"))
    month = 30 * 86_400 * 1_000_000
    ranged = running(
        keyed, [], ["_neg"], {"_next": ("min", F.unix_micros("valid_from"))}, F.floor(F.col("_neg") / F.lit(month)), inclusive=False
    )
    return ranged.select("valid_from", "threshold", F.timestamp_micros("_next").alias("valid_to"))


def alarm_episodes_report(readings: DataFrame, rules: DataFrame, bucket_seconds: int = HOUR) -> DataFrame:
    """Alarms from a sensor's first reading above the threshold in force to its
    next normal one, with the number of high readings and their peak.

    The number of normal readings so far is the same for all high readings of
    an alarm and for the normal one that ends it, so it tells alarms apart.  It
    is counted over ranges of time, so a busy sensor spreads over many tasks."""
    levels = readings.where("vc is not null").groupBy("sensor_id", "ts").agg(F.max_by("vc", "seq").alias("vc"))
    judged = range_lookup(levels, rule_ranges(rules), event_time(), "valid_from", "valid_to")
    judged = judged.select("sensor_id", "ts", "vc", (F.col("vc") > F.coalesce("threshold", F.lit(0))).alias("high"))
    normal = {"normal": ("sum", F.when(F.col("high"), 0).otherwise(1))}
    numbered = running(judged, ["sensor_id"], ["ts"], normal, ts_bucket("ts", bucket_seconds), inclusive=False)
    alarms = numbered.groupBy("sensor_id", F.coalesce("normal", F.lit(0)).alias("normal")).agg(
        F.min(F.when(F.col("high"), F.col("ts"))).alias("started"), F.min(F.when(~F.col("high"), F.col("ts"))).alias("ended"),
        F.count_if("high").alias("readings"), F.max(F.when(F.col("high"), F.col("vc"))).alias("peak"),
    )
    return alarms.where("readings > 0").drop("normal")


def dynamic_threshold_report(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Readings above the threshold in force at their event time (0 before
    the first rule): an as-of lookup against the rules' validity ranges,
    run as a day-bucketed equi-join."""
    joined = range_lookup(readings, rule_ranges(rules), event_time(), "valid_from", "valid_to")
    threshold = F.coalesce(F.col("threshold"), F.lit(0)).cast("int")
    return joined.where(F.col("vc") > threshold).select(*READING_COLUMNS, threshold.alias("threshold"))


def deadline_timer_report(
    readings: DataFrame, delay: int = 3, after: int = 5, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """Fire once per sensor when the watermark passes its deadline.

    Deadline = first reading's ts + ``after``; the watermark after a reading
    is the largest ts of all readings up to it minus ``delay``.  The watermark
    first exceeds a value X at the first reading whose own ts exceeds
    X + delay after the running maximum has stayed at or below it, i.e. at a
    "record" reading (a new running maximum).  Records rise in both seq and
    ts, so each sensor's firing is an as-of lookup among the records, done by
    an hourly bucket join plus the first record of any later hour.
    """
    bucket = seq_bucket("seq", bucket_rows)
    prev = running(readings, [], ["seq"], {"before": ("max", F.col("ts"))}, bucket, inclusive=False)
    with_max = prev.select(F.col("seq").alias("first_seq"), F.greatest("before", "ts").alias("runmax"))
    firsts = first_readings(readings)
    # looked up among the sensors, which are fewer than the running maxima of all readings
    deadlines = firsts.hint("shuffle_hash").join(with_max, "first_seq").select(
        "sensor_id", "first_seq", (F.col("first_ts") + after).alias("deadline_s"), "runmax"
    )
    fired_at_start = deadlines.where(F.col("runmax") - delay > F.col("deadline_s")).select(
        "sensor_id", "deadline_s", F.col("first_seq").alias("fired_seq")
    )
    pending = deadlines.where(F.col("runmax") - delay <= F.col("deadline_s")).select(
        "sensor_id", "deadline_s", (F.col("deadline_s") + delay).alias("x")
    )
    pending = pending.withColumn("_h", F.floor(F.col("x") / F.lit(HOUR)))
    records = prev.where(F.col("before").isNull() | (F.col("ts") > F.col("before"))).select(
        "seq", "ts", F.floor(F.col("ts") / F.lit(HOUR)).alias("_h")
    )
    in_hour = (
        pending.join(records, "_h")
        .where(F.col("ts") > F.col("x"))
        .groupBy("sensor_id")
        .agg(F.min("seq").alias("in_hour_seq"))
    )
    # first record of any later hour; the hours of pending deadlines are added
    # so that an hour without records still finds its successor
    hours = records.groupBy("_h").agg(F.min("seq").alias("first_seq")).unionByName(
        pending.select("_h", F.lit(None).cast("long").alias("first_seq"))
    )
    per_hour = hours.groupBy("_h").agg(F.min("first_seq").alias("first_seq")).withColumn("_neg_h", -F.col("_h"))
    later = running(
        per_hour, [], ["_neg_h"], {"next_seq": ("min", F.col("first_seq"))}, F.floor(F.col("_neg_h") / F.lit(720)), inclusive=False
    ).select("_h", "next_seq")
    resolved = (
        pending.join(in_hour, "sensor_id", "left")
        .join(later, "_h", "left")
        .select("sensor_id", "deadline_s", F.coalesce("in_hour_seq", "next_seq").alias("fired_seq"))
        .where(F.col("fired_seq").isNotNull())
    )
    return fired_at_start.unionByName(resolved).select(
        "sensor_id", F.timestamp_seconds("deadline_s").alias("deadline"), "fired_seq"
    )


def stream_dedup_report(readings: DataFrame) -> DataFrame:
    """First arrival of every (sensor, ts, level) reading; NULL levels match."""
    return readings.groupBy("sensor_id", "ts", "vc").agg(F.min("seq").alias("seq")).select(*READING_COLUMNS)


def latest_per_sensor(readings: DataFrame) -> DataFrame:
    """The reading with the largest seq per sensor (partial aggregation)."""
    best = readings.groupBy("sensor_id").agg(F.max_by(F.struct("seq", "ts", "vc"), "seq").alias("r"))
    return best.select("sensor_id", "r.seq", "r.ts", "r.vc")


def jvm_hash_report(readings: DataFrame) -> DataFrame:
    ids = readings.select("sensor_id").distinct()
    return ids.select("sensor_id", java_string_hash(F.col("sensor_id")).alias("hash"))


def top2_levels_report(readings: DataFrame, n: int = 2) -> DataFrame:
    """Per sensor the ``n`` largest positive levels (duplicates fill ranks)."""
    positive = readings.where(F.col("vc") > 0).select("sensor_id", "vc", "seq")
    ranked = top_n_per_group(positive, ["sensor_id"], [F.desc("vc"), F.asc("seq")], n)
    return ranked.select("sensor_id", "vc", "rank")


# ---------------------------------------------------------------- event-time windows


def tumbling_counts_report(readings: DataFrame, size: str = "10 seconds") -> DataFrame:
    w = F.window(event_time(), size)
    agg = readings.groupBy("sensor_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("vc").alias("vc_sum"), F.max("vc").alias("vc_max")
    )
    return agg.select(
        "sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings", "vc_sum", "vc_max"
    )


def sliding_sums_report(readings: DataFrame, size: str = "5 minutes", step: str = "3 minutes") -> DataFrame:
    w = F.window(event_time(), size, step)
    agg = readings.groupBy("sensor_id", w.alias("w")).agg(F.count(F.lit(1)).alias("readings"), F.sum("vc").alias("vc_sum"))
    return agg.select(
        "sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings", "vc_sum"
    )


def window_reduce_report(readings: DataFrame, size: str = "10 seconds") -> DataFrame:
    w = F.window(event_time(), size)
    agg = readings.groupBy("sensor_id", w.alias("w")).agg(F.max_by("ts", "seq").alias("last_ts"), F.sum("vc").alias("vc_sum"))
    return agg.select("sensor_id", F.col("w.start").alias("window_start"), "last_ts", "vc_sum")


def window_average_report(readings: DataFrame, size: str = "10 seconds") -> DataFrame:
    w = F.window(event_time(), size)
    agg = readings.groupBy("sensor_id", w.alias("w")).agg(F.count(F.lit(1)).alias("readings"), F.avg("vc").alias("avg_vc"))
    return agg.select(
        "sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings", "avg_vc"
    )


def window_contents_report(readings: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Bounds, count and every reading of each window.  The list is as large
    as the busiest window, which the window size bounds in time."""
    w = F.window(event_time(), size)
    agg = readings.groupBy("sensor_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.array_sort(F.collect_list(F.struct("seq", "ts", "vc"))).alias("rows"),
    )
    return agg.select(
        "sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings", "rows"
    )


def window_top_levels_report(readings: DataFrame, size: str = "10 seconds", step: str = "5 seconds", n: int = 2) -> DataFrame:
    w = F.window(event_time(), size, step)
    counts = readings.where(F.col("vc").isNotNull()).groupBy(w.alias("w"), "vc").agg(F.count(F.lit(1)).alias("occurrences"))
    counts = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "vc", "occurrences")
    ranked = top_n_per_group(counts, ["window_start"], [F.desc("occurrences"), F.asc("vc")], n)
    return ranked.select("window_start", "window_end", "vc", "occurrences", "rank")


def sessions_report(readings: DataFrame, gap: int = 5, bucket_seconds: int = HOUR) -> DataFrame:
    """Per-sensor event-time sessions closing after ``gap`` seconds without a
    reading.  A reading opens a new session when its ts is at or past the
    largest ``ts + gap`` of all earlier readings (in ts order)."""
    return _sessions(readings, F.lit(gap), bucket_seconds)


def dynamic_sessions_report(readings: DataFrame, bucket_seconds: int = HOUR) -> DataFrame:
    """Sessions where each reading sets its own gap: ``vc`` seconds when
    ``vc >= 1``, else 1 second."""
    gap = F.when(F.col("vc") >= 1, F.col("vc")).otherwise(F.lit(1))
    return _sessions(readings, gap, bucket_seconds)


def _sessions(readings: DataFrame, gap, bucket_seconds: int) -> DataFrame:
    spans = readings.select("sensor_id", "ts", "vc", "seq", (F.col("ts") + gap).cast("bigint").alias("_end"))
    bucket = F.floor(F.col("ts") / F.lit(bucket_seconds))
    ended = running(spans, ["sensor_id"], ["ts", "seq"], {"_prev_end": ("max", F.col("_end"))}, bucket, inclusive=False)
    starts = ended.withColumn(
        "_new", F.when(F.col("_prev_end").isNull() | (F.col("ts") >= F.col("_prev_end")), F.lit(1)).otherwise(F.lit(0))
    )
    numbered = running(starts, ["sensor_id"], ["ts", "seq"], {"_session": ("sum", F.col("_new"))}, bucket)
    agg = numbered.groupBy("sensor_id", "_session").agg(
        F.min("ts").alias("start_s"),
        F.max("_end").alias("end_s"),
        F.count(F.lit(1)).alias("readings"),
        F.sum("vc").alias("vc_sum"),
    )
    return agg.select(
        "sensor_id",
        F.timestamp_seconds("start_s").alias("session_start"),
        F.timestamp_seconds("end_s").alias("session_end"),
        "readings",
        "vc_sum",
    )


def count_window_report(readings: DataFrame, size: int = 5, step: int = 2, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Every ``step``-th arrival of a sensor fires a window over its last
    ``size`` arrivals.  Arrivals are numbered with a running count, and the
    window's first reading and level sum come from equi-joins on
    (sensor, number), so no task holds a whole sensor."""
    numbered = running(
        readings,
        ["sensor_id"],
        ["seq"],
        {"n": ("sum", F.lit(1)), "s": ("sum", F.col("vc").cast("bigint")), "c": ("sum", F.when(F.col("vc").isNotNull(), 1))},
        seq_bucket("seq", bucket_rows),
    ).select("sensor_id", "seq", "n", F.coalesce("s", F.lit(0)).alias("s"), F.coalesce("c", F.lit(0)).alias("c"))
    fire = numbered.where(F.col("n") % step == 0).withColumn("first_n", F.greatest(F.col("n") - (size - 1), F.lit(1)))
    starts = numbered.select(F.col("sensor_id"), F.col("n").alias("first_n"), F.col("seq").alias("first_seq"))
    before = numbered.select(
        F.col("sensor_id"), (F.col("n") + size).alias("n"), F.col("s").alias("s0"), F.col("c").alias("c0")
    )
    # both sides have as many rows as there are readings, so neither is to be broadcast
    joined = fire.join(starts.hint("merge"), ["sensor_id", "first_n"]).join(before.hint("merge"), ["sensor_id", "n"], "left")
    s0 = F.coalesce("s0", F.lit(0))
    c0 = F.coalesce("c0", F.lit(0))
    return joined.select(
        "sensor_id",
        F.col("seq").alias("fire_seq"),
        "first_seq",
        F.col("seq").alias("last_seq"),
        (F.col("n") - F.col("first_n") + 1).cast("int").alias("rows_in_window"),
        F.when(F.col("c") - c0 > 0, F.col("s") - s0).alias("vc_sum"),
    )


def lateness_marks(readings: DataFrame, size: int = 10, delay: int = 3, lateness: int = 2, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Tag every reading with its tumbling window and whether it came too
    late: the watermark a reading sees is the largest ts of all earlier
    arrivals minus ``delay``; it is too late when its window end plus
    ``lateness`` is at or below that mark."""
    prior = running(readings, [], ["seq"], {"_m": ("max", F.col("ts"))}, seq_bucket("seq", bucket_rows), inclusive=False)
    start = F.col("ts") - F.pmod(F.col("ts"), F.lit(size))
    return prior.withColumn("_start", start).withColumn(
        "late", F.coalesce(F.col("_start") + size + lateness <= F.col("_m") - delay, F.lit(False))
    )


def allowed_lateness_report(readings: DataFrame, size: int = 10, delay: int = 3, lateness: int = 2) -> tuple[DataFrame, DataFrame]:
    """Window counts over the accepted readings, and the late side output."""
    marked = lateness_marks(readings, size, delay, lateness)
    accepted = marked.where(~F.col("late")).groupBy("sensor_id", "_start").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("vc").alias("vc_sum")
    )
    counts = accepted.select(
        "sensor_id",
        F.timestamp_seconds("_start").alias("window_start"),
        F.timestamp_seconds(F.col("_start") + size).alias("window_end"),
        "readings",
        "vc_sum",
    )
    late = marked.where("late").select(*READING_COLUMNS, F.timestamp_seconds("_start").alias("window_start"))
    return counts, late


def time_weighted_report(readings: DataFrame, bucket_seconds: int = HOUR) -> DataFrame:
    """Mean level per sensor, each level weighted by the time until the
    sensor's next reading; of readings at one time the last arrival counts.
    A busy sensor is cut into ranges of time, and each range takes over the
    last level of the one before."""
    levels = readings.where("vc is not null").groupBy("sensor_id", "ts").agg(F.max_by("vc", "seq").alias("vc"))
    before = running(levels, ["sensor_id"], ["ts"], {"last": ("max", F.struct("ts", "vc"))}, ts_bucket("ts", bucket_seconds), inclusive=False)
    lasted = before.select("sensor_id", F.col("last.vc").alias("level"), (F.col("ts") - F.col("last.ts")).alias("seconds"))
    return lasted.groupBy("sensor_id").agg(F.coalesce(F.sum("seconds"), F.lit(0)).alias("seconds"), weighted_avg("level", "seconds").alias("weighted_level"))


# ---------------------------------------------------------------- entry points


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, tables_dir, "sensor_readings").select(*READING_COLUMNS)


def run_sensor_running_count(spark, tables_dir):
    return running_count_report(_readings(spark, tables_dir))


def run_sensor_time_weighted_level(spark, tables_dir):
    return time_weighted_report(_readings(spark, tables_dir))


def run_sensor_rolling_sum(spark, tables_dir):
    return rolling_sum_report(_readings(spark, tables_dir))


def run_sensor_rolling_max(spark, tables_dir):
    return rolling_max_report(_readings(spark, tables_dir))


def run_sensor_rolling_max_row(spark, tables_dir):
    return rolling_max_row_report(_readings(spark, tables_dir))


def run_sensor_rolling_average(spark, tables_dir):
    return rolling_average_report(_readings(spark, tables_dir))


def run_sensor_rolling_top3(spark, tables_dir):
    return rolling_top_report(_readings(spark, tables_dir))


def run_sensor_rolling_histogram(spark, tables_dir):
    return rolling_histogram_report(_readings(spark, tables_dir))


def run_sensor_jump_alert(spark, tables_dir):
    return jump_alert_report(_readings(spark, tables_dir))


def run_sensor_threshold_alert(spark, tables_dir):
    """All readings with their flag; the warnings are also written as a
    second output."""
    flagged, warnings = threshold_alert_report(_readings(spark, tables_dir))
    warnings.write.mode("overwrite").parquet(f"{run_folder(spark, 'sensor_threshold_alert')}/warnings")
    return flagged


def run_sensor_dynamic_threshold(spark, tables_dir):
    return dynamic_threshold_report(_readings(spark, tables_dir), load_table(spark, tables_dir, "threshold_rules"))


def run_sensor_alarm_episodes(spark, tables_dir):
    return alarm_episodes_report(_readings(spark, tables_dir), load_table(spark, tables_dir, "threshold_rules"))


def run_sensor_last_high_value(spark, tables_dir):
    return last_high_value_report(_readings(spark, tables_dir))


def run_sensor_deadline_timer(spark, tables_dir):
    return deadline_timer_report(_readings(spark, tables_dir))


def run_sensor_sum_changelog(spark, tables_dir):
    return sum_changelog_report(_readings(spark, tables_dir))


def run_sensor_stream_dedup_batch(spark, tables_dir):
    return stream_dedup_report(_readings(spark, tables_dir))


def run_sensor_jvm_hash(spark, tables_dir):
    return jvm_hash_report(_readings(spark, tables_dir))


def run_sensor_top2_levels(spark, tables_dir):
    return top2_levels_report(_readings(spark, tables_dir))


def run_sensor_tumbling_counts(spark, tables_dir):
    return tumbling_counts_report(_readings(spark, tables_dir))


def run_sensor_sliding_sums(spark, tables_dir):
    return sliding_sums_report(_readings(spark, tables_dir))


def run_sensor_sessions(spark, tables_dir):
    return sessions_report(_readings(spark, tables_dir))


def run_sensor_dynamic_sessions(spark, tables_dir):
    return dynamic_sessions_report(_readings(spark, tables_dir))


def run_sensor_count_window(spark, tables_dir):
    return count_window_report(_readings(spark, tables_dir))


def run_sensor_window_reduce(spark, tables_dir):
    return window_reduce_report(_readings(spark, tables_dir))


def run_sensor_window_average(spark, tables_dir):
    return window_average_report(_readings(spark, tables_dir))


def run_sensor_window_contents(spark, tables_dir):
    return window_contents_report(_readings(spark, tables_dir))


def run_sensor_window_top_levels(spark, tables_dir):
    return window_top_levels_report(_readings(spark, tables_dir))


def run_sensor_allowed_lateness(spark, tables_dir):
    """Window counts of accepted readings; the late readings are written as
    a second output next to them."""
    counts, late = allowed_lateness_report(_readings(spark, tables_dir))
    late.write.mode("overwrite").parquet(f"{run_folder(spark, 'sensor_allowed_lateness')}/late")
    return counts


def run_sensor_late_rows(spark, tables_dir):
    return allowed_lateness_report(_readings(spark, tables_dir))[1]


# ---------------------------------------------------------------- the same results as DuckDB SQL

_W = "PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

RUNNING_COUNT_SQL = f"""
SELECT seq, sensor_id, CAST(COUNT(*) OVER ({_W}) AS BIGINT) AS running_count FROM sensor_readings
"""

ROLLING_SUM_SQL = f"""
SELECT seq, sensor_id, ts, CAST(COALESCE(SUM(vc) OVER ({_W}), 0) AS BIGINT) AS vc_sum FROM sensor_readings
"""

ROLLING_MAX_SQL = f"""
SELECT seq, sensor_id,
       first_value(ts) OVER (PARTITION BY sensor_id ORDER BY seq) AS first_ts,
       MAX(vc) OVER ({_W}) AS vc_max
FROM sensor_readings
"""

ROLLING_MAX_ROW_SQL = f"""
WITH m AS (SELECT *, MAX(vc) OVER ({_W}) AS best_vc FROM sensor_readings),
b AS (
  SELECT m.seq, m.sensor_id, m.best_vc,
         (SELECT MIN(r.seq) FROM sensor_readings r
          WHERE r.sensor_id = m.sensor_id AND r.seq <= m.seq AND r.vc = m.best_vc) AS best_seq
  FROM m)
SELECT b.seq, b.sensor_id, b.best_seq, r.ts AS best_ts, b.best_vc
FROM b LEFT JOIN sensor_readings r ON r.seq = b.best_seq
"""

ROLLING_AVERAGE_SQL = f"""
SELECT seq, sensor_id, AVG(vc) OVER ({_W}) AS avg_vc FROM sensor_readings
"""

ROLLING_TOP3_SQL = f"""
SELECT seq, sensor_id,
       COALESCE(list_slice(list_reverse_sort(list(vc) FILTER (WHERE vc IS NOT NULL) OVER ({_W})), 1, 3),
                CAST([] AS INTEGER[])) AS top_vc
FROM sensor_readings
"""

ROLLING_HISTOGRAM_SQL = """
SELECT seq, sensor_id, vc,
       CAST(COUNT(*) OVER (PARTITION BY sensor_id, vc ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS value_count
FROM sensor_readings WHERE vc IS NOT NULL
"""

JUMP_ALERT_SQL = """
WITH p AS (
  SELECT *, CAST(lag(vc, 1, 0) OVER (PARTITION BY sensor_id ORDER BY seq) AS INTEGER) AS previous_vc
  FROM sensor_readings WHERE vc IS NOT NULL)
SELECT seq, sensor_id, ts, vc, previous_vc FROM p WHERE abs(vc - previous_vc) > 10
"""

THRESHOLD_ALERT_SQL = """
SELECT seq, sensor_id, ts, vc, COALESCE(vc > 10, false) AS warning FROM sensor_readings
"""

DYNAMIC_THRESHOLD_SQL = """
WITH rules AS (SELECT valid_from, arg_max(threshold, rule_id) AS threshold FROM threshold_rules GROUP BY 1),
j AS (
  SELECT r.*, COALESCE(t.threshold, 0) AS threshold
  FROM (SELECT *, make_timestamptz(ts * 1000000) AS t FROM sensor_readings) r
  ASOF LEFT JOIN rules t ON r.t >= t.valid_from)
SELECT seq, sensor_id, ts, vc, CAST(threshold AS INTEGER) AS threshold FROM j WHERE vc > threshold
"""

LAST_HIGH_VALUE_SQL = """
WITH g AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY seq) > 60 THEN 1 ELSE 0 END AS expired
  FROM sensor_readings),
s AS (SELECT *, SUM(expired) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS seg FROM g)
SELECT seq, sensor_id, vc,
       last_value(CASE WHEN vc > 10 THEN vc END IGNORE NULLS) OVER (
         PARTITION BY sensor_id, seg ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored_vc
FROM s
"""

DEADLINE_TIMER_SQL = """
WITH m AS (SELECT seq, MAX(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - 3 AS wm FROM sensor_readings),
f AS (SELECT sensor_id, MIN(seq) AS first_seq, arg_min(ts, seq) + 5 AS deadline FROM sensor_readings GROUP BY 1)
SELECT f.sensor_id, make_timestamp(f.deadline * 1000000) AS deadline, MIN(m.seq) AS fired_seq
FROM f JOIN m ON m.seq >= f.first_seq AND m.wm > f.deadline
GROUP BY f.sensor_id, f.deadline
"""

SUM_CHANGELOG_SQL = f"""
WITH s AS (
  SELECT seq, sensor_id, vc, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n,
         CAST(COALESCE(SUM(vc) OVER ({_W}), 0) AS BIGINT) AS total
  FROM sensor_readings)
SELECT seq, '+I' AS op, sensor_id, total AS vc_sum FROM s WHERE n = 1
UNION ALL SELECT seq, '-U', sensor_id, total - vc FROM s WHERE n > 1 AND vc IS NOT NULL AND vc <> 0
UNION ALL SELECT seq, '+U', sensor_id, total FROM s WHERE n > 1 AND vc IS NOT NULL AND vc <> 0
"""

STREAM_DEDUP_SQL = """
SELECT MIN(seq) AS seq, sensor_id, ts, vc FROM sensor_readings GROUP BY sensor_id, ts, vc
"""

LATEST_PER_SENSOR_SQL = """
SELECT r.sensor_id, r.seq, r.ts, r.vc
FROM sensor_readings r JOIN (SELECT sensor_id, MAX(seq) AS seq FROM sensor_readings GROUP BY 1) m USING (sensor_id, seq)
"""

TOP2_LEVELS_SQL = """
WITH r AS (SELECT sensor_id, vc, row_number() OVER (PARTITION BY sensor_id ORDER BY vc DESC) AS rk
           FROM sensor_readings WHERE vc > 0)
SELECT sensor_id, vc, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 2
"""

TUMBLING_COUNTS_SQL = """
SELECT sensor_id, make_timestamp((ts - ts % 10) * 1000000) AS window_start,
       make_timestamp((ts - ts % 10 + 10) * 1000000) AS window_end,
       CAST(COUNT(*) AS BIGINT) AS readings, CAST(SUM(vc) AS BIGINT) AS vc_sum, MAX(vc) AS vc_max
FROM sensor_readings GROUP BY sensor_id, ts - ts % 10
"""

SLIDING_SUMS_SQL = """
WITH w AS (
  SELECT r.*, (CAST(floor(ts / 180) AS BIGINT) - k) * 180 AS ws FROM sensor_readings r, range(0, 2) t(k))
SELECT sensor_id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 300) * 1000000) AS window_end,
       CAST(COUNT(*) AS BIGINT) AS readings, CAST(SUM(vc) AS BIGINT) AS vc_sum
FROM w WHERE ts >= ws AND ts < ws + 300 GROUP BY sensor_id, ws
"""

WINDOW_REDUCE_SQL = """
SELECT sensor_id, make_timestamp((ts - ts % 10) * 1000000) AS window_start, arg_max(ts, seq) AS last_ts,
       CAST(SUM(vc) AS BIGINT) AS vc_sum
FROM sensor_readings GROUP BY sensor_id, ts - ts % 10
"""

WINDOW_AVERAGE_SQL = """
SELECT sensor_id, make_timestamp((ts - ts % 10) * 1000000) AS window_start,
       make_timestamp((ts - ts % 10 + 10) * 1000000) AS window_end, CAST(COUNT(*) AS BIGINT) AS readings,
       AVG(vc) AS avg_vc
FROM sensor_readings GROUP BY sensor_id, ts - ts % 10
"""

WINDOW_CONTENTS_SQL = """
SELECT sensor_id, make_timestamp((ts - ts % 10) * 1000000) AS window_start,
       make_timestamp((ts - ts % 10 + 10) * 1000000) AS window_end, CAST(COUNT(*) AS BIGINT) AS readings,
       list({'seq': seq, 'ts': ts, 'vc': vc} ORDER BY seq) AS rows
FROM sensor_readings GROUP BY sensor_id, ts - ts % 10
"""

WINDOW_TOP_LEVELS_SQL = """
WITH w AS (
  SELECT r.vc, (CAST(floor(ts / 5) AS BIGINT) - k) * 5 AS ws, r.ts FROM sensor_readings r, range(0, 2) t(k)
  WHERE r.vc IS NOT NULL),
c AS (SELECT ws, vc, COUNT(*) AS occurrences FROM w WHERE ts >= ws AND ts < ws + 10 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY occurrences DESC, vc) AS rk FROM c)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end, vc,
       CAST(occurrences AS BIGINT) AS occurrences, CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 2
"""


def _sessions_sql(gap: str) -> str:
    return f"""
WITH g AS (SELECT *, ts + {gap} AS e FROM sensor_readings),
p AS (SELECT *, MAX(e) OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
      FROM g),
n AS (SELECT *, SUM(CASE WHEN pe IS NULL OR ts >= pe THEN 1 ELSE 0 END)
                  OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM p)
SELECT sensor_id, make_timestamp(MIN(ts) * 1000000) AS session_start, make_timestamp(MAX(e) * 1000000) AS session_end,
       CAST(COUNT(*) AS BIGINT) AS readings, CAST(SUM(vc) AS BIGINT) AS vc_sum
FROM n GROUP BY sensor_id, sid
"""


SESSIONS_SQL = _sessions_sql("5")
DYNAMIC_SESSIONS_SQL = _sessions_sql("CASE WHEN vc >= 1 THEN vc ELSE 1 END")

COUNT_WINDOW_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS rn,
         MIN(seq) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS first_seq,
         COUNT(*) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS cnt,
         SUM(vc) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s
  FROM sensor_readings)
SELECT sensor_id, seq AS fire_seq, first_seq, seq AS last_seq, CAST(cnt AS INTEGER) AS rows_in_window,
       CAST(s AS BIGINT) AS vc_sum
FROM n WHERE rn % 2 = 0
"""

_MARKED = """
WITH m AS (
  SELECT *, MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm,
         ts - ts % 10 AS ws
  FROM sensor_readings),
t AS (SELECT *, COALESCE(ws + 10 + 2 <= wm, false) AS late FROM m)
"""

ALLOWED_LATENESS_SQL = _MARKED + """
SELECT sensor_id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       CAST(COUNT(*) AS BIGINT) AS readings, CAST(SUM(vc) AS BIGINT) AS vc_sum
FROM t WHERE NOT late GROUP BY sensor_id, ws
"""

LATE_ROWS_SQL = _MARKED + """
SELECT seq, sensor_id, ts, vc, make_timestamp(ws * 1000000) AS window_start FROM t WHERE late
"""

READINGS_PER_SENSOR_SQL = """
SELECT sensor_id, CAST(COUNT(*) AS BIGINT) AS readings FROM sensor_readings GROUP BY 1
"""

HOURLY_FOLDERS_SQL = """
SELECT seq, sensor_id, ts, vc, strftime(make_timestamp(ts * 1000000), '%Y-%m-%d--%H') AS bucket FROM sensor_readings
"""

TIME_WEIGHTED_LEVEL_SQL = """
WITH r AS (SELECT sensor_id, ts, arg_max(vc, seq) AS vc FROM sensor_readings WHERE vc IS NOT NULL GROUP BY 1, 2),
n AS (SELECT *, COALESCE(LEAD(ts) OVER (PARTITION BY sensor_id ORDER BY ts) - ts, 0) AS lasted FROM r)
SELECT sensor_id, CAST(SUM(lasted) AS BIGINT) AS seconds, SUM(vc * lasted) / NULLIF(SUM(lasted), 0) AS weighted_level FROM n GROUP BY 1
"""

ALARM_EPISODES_SQL = """
WITH rules AS (SELECT valid_from, arg_max(threshold, rule_id) AS threshold FROM threshold_rules GROUP BY 1),
r AS (SELECT sensor_id, ts, arg_max(vc, seq) AS vc, make_timestamptz(ts * 1000000) AS t FROM sensor_readings WHERE vc IS NOT NULL GROUP BY 1, 2),
h AS (SELECT sensor_id, ts, vc, vc > COALESCE(threshold, 0) AS high FROM r ASOF LEFT JOIN rules ON r.t >= rules.valid_from),
b AS (SELECT *, high AND NOT COALESCE(LAG(high) OVER (PARTITION BY sensor_id ORDER BY ts), FALSE) AS begins,
             MIN(CASE WHEN NOT high THEN ts END) OVER (PARTITION BY sensor_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ended
      FROM h),
n AS (SELECT *, SUM(CAST(begins AS INTEGER)) OVER (PARTITION BY sensor_id ORDER BY ts) AS alarm FROM b)
SELECT sensor_id, MIN(ts) AS started, MIN(ended) AS ended, COUNT(*) AS readings, MAX(vc) AS peak FROM n WHERE high GROUP BY sensor_id, alarm
"""
