"""Keyed event-time timers with ``transformWithStateInPandas``."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

DEADLINE_SCHEMA = T.StructType(
    [T.StructField("sensor_id", T.StringType()), T.StructField("deadline", T.TimestampType())]
)


class DeadlineTimer(StatefulProcessor):
    """Register one timer per key at its first reading's time plus
    ``after_ms``; emit (key, deadline) once when the timer expires.  The
    deadline is kept in value state, so a key never fires twice."""

    def __init__(self, after_ms: int = 5000):
        self.after_ms = after_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.deadline = handle.getValueState("deadline", T.StructType([T.StructField("ms", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues):
        first = None
        for pdf in rows:
            if pdf.empty:
                continue
            best = pdf.loc[pdf["seq"].idxmin()]
            if first is None or best["seq"] < first["seq"]:
                first = best
        if first is not None and not self.deadline.exists():
            ms = int(first["ts"]) * 1000 + self.after_ms
            self.deadline.update((ms,))
            self.handle.registerTimer(ms)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        ms = expiredTimerInfo.getExpiryTimeInMs()
        yield pd.DataFrame({"sensor_id": [key[0]], "deadline": [pd.Timestamp(ms, unit="ms")]})

    def close(self) -> None:
        pass


def deadline_timer_stream(readings: DataFrame, delay: str = "3 seconds", after_ms: int = 5000) -> DataFrame:
    """Streaming form of the per-sensor deadline timer: event time is ``ts``
    (epoch seconds) with a watermark ``delay``.  Needs the RocksDB state
    store provider."""
    timed = readings.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", delay)
    return timed.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=DeadlineTimer(after_ms),
        outputStructType=DEADLINE_SCHEMA,
        outputMode="Append",
        timeMode="EventTime",
    )
