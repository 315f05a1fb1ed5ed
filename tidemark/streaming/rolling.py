"""Streaming form of the per-sensor running state.

One ``transformWithStateInPandas`` processor keeps, per sensor, the number of
readings, the level sum, the maximum level and the last non-NULL level.  In
each micro-batch a sensor's rows are sorted by ``seq`` and the running
values are computed with vectorized pandas operations seeded from the
state, so batches fed in ``seq`` order give exactly the batch reports'
rows (running count, rolling sum, rolling max, previous level for jump
alerts).  State lives in the RocksDB state store with the query's
checkpoint.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

ROLLING_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("vc", T.IntegerType()),
        T.StructField("running_count", T.LongType()),
        T.StructField("vc_sum", T.LongType()),
        T.StructField("vc_max", T.IntegerType()),
        T.StructField("previous_vc", T.IntegerType()),
    ]
)

_STATE = T.StructType(
    [
        T.StructField("n", T.LongType()),
        T.StructField("s", T.LongType()),
        T.StructField("m", T.IntegerType()),
        T.StructField("last", T.IntegerType()),
    ]
)


class RollingSensorState(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self.acc = handle.getValueState("acc", _STATE)

    def handleInputRows(self, key, rows, timerValues):
        parts = [p for p in rows if not p.empty]
        if not parts:
            return
        pdf = pd.concat(parts).sort_values("seq", kind="stable").reset_index(drop=True)
        n0, s0, m0, last0 = self.acc.get() if self.acc.exists() else (0, 0, None, None)
        vc = pdf["vc"].astype("Float64")
        count = n0 + np.arange(1, len(pdf) + 1, dtype="int64")
        total = s0 + vc.fillna(0).cumsum().astype("int64")
        # cummax leaves NA on NULL levels: carry the maximum forward
        running_max = vc.cummax(skipna=True).ffill()
        if m0 is not None:
            running_max = running_max.fillna(m0).clip(lower=m0)
        seen = vc.ffill()
        previous = seen.shift(1)
        if last0 is not None:
            previous = previous.fillna(last0)
        out = pd.DataFrame(
            {
                "seq": pdf["seq"].astype("int64"),
                "sensor_id": key[0],
                "ts": pdf["ts"].astype("int64"),
                "vc": pdf["vc"].astype("Int32"),
                "running_count": count,
                "vc_sum": total.to_numpy(dtype="int64"),
                "vc_max": running_max.astype("Float64").round().astype("Int32"),
                "previous_vc": previous.astype("Float64").round().astype("Int32"),
            }
        )
        last_max = out["vc_max"].iloc[-1]
        last_seen = seen.iloc[-1]
        self.acc.update(
            (
                int(count[-1]),
                int(out["vc_sum"].iloc[-1]),
                None if pd.isna(last_max) else int(last_max),
                None if pd.isna(last_seen) else int(last_seen),
            )
        )
        yield out

    def close(self) -> None:
        pass


def rolling_stream(readings: DataFrame) -> DataFrame:
    """Running count, level sum, maximum and previous non-NULL level per
    sensor, one row per reading, for a stream fed in ``seq`` order."""
    return readings.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=RollingSensorState(),
        outputStructType=ROLLING_SCHEMA,
        outputMode="Append",
        timeMode="None",
    )


def jump_alerts(rolling: DataFrame, limit: int = 10) -> DataFrame:
    """Jump alerts from the rolling rows (readings without a level skipped,
    the first level compared with 0)."""
    prev = F.coalesce(F.col("previous_vc"), F.lit(0))
    return rolling.where(F.col("vc").isNotNull() & (F.abs(F.col("vc") - prev) > limit)).select(
        "seq", "sensor_id", "ts", "vc", prev.alias("previous_vc")
    )
