"""De-duplication of a stream that remembers no more than its watermark allows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.running import running, seq_bucket
from tidemark.streaming.jobs import READING_SCHEMA, latest_snapshot, versioned_upsert

READING = ["sensor_id", "ts", "vc"]
MARKED_SCHEMA = T.StructType([*READING_SCHEMA.fields, T.StructField("late", T.BooleanType())])
REMEMBERED_SCHEMA = T.StructType([field for field in READING_SCHEMA.fields if field.name in READING])


def dedup_within_watermark_stream(readings: DataFrame, checkpoint: str, folder: str, delay: int = 3) -> StreamingQuery:
    """Drop re-sent readings, forgetting each one once the watermark has passed its time.

    The watermark that a reading sees is the largest time of all readings
    before it (by ``seq``) less ``delay`` seconds.  A reading below it can't
    be compared any more and is passed on as ``late``.  The watermark is worked
    out for every reading, not for every batch, so the result does not depend
    on where batches end.  Batches have to come in the order of ``seq``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        known = latest_snapshot(batch.sparkSession, f"{folder}/remembered", REMEMBERED_SCHEMA, batch_id)
        # the reading with the largest time is never late and always remembered
        top = F.lit(known.agg(F.max("ts")).first()[0]).cast("long")
        seen = running(batch, [], ["seq"], {"before": ("max", F.col("ts"))}, seq_bucket("seq"), inclusive=False)
        marked = seen.withColumn("late", F.coalesce(F.col("ts") < F.greatest("before", top) - delay, F.lit(False))).drop("before").persist()
        try:
            mark = F.greatest(F.lit(marked.agg(F.max("ts")).first()[0]).cast("long"), top) - delay
            timely = marked.where("not late").select("seq", *READING).unionByName(known.withColumn("seq", F.lit(None).cast("long")))
            firsts = timely.groupBy(*READING).agg(F.min("seq").alias("seq"), F.max(F.col("seq").isNull()).alias("old"))
            passed = firsts.where("not old").select("seq", *READING, F.lit(False).alias("late")).unionByName(marked.where("late"))
            versioned_upsert(passed, batch_id, f"{folder}/readings")
            versioned_upsert(firsts.where(F.col("ts") >= mark).select(*READING), batch_id, f"{folder}/remembered")
        finally:
            marked.unpersist()

    return readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()


def read_marked_readings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MARKED_SCHEMA).parquet(f"{folder}/readings").select(*MARKED_SCHEMA.fieldNames())


DEDUP_WITHIN_WATERMARK_SQL = """
WITH marked AS (
  SELECT seq, sensor_id, ts, vc,
         COALESCE(ts < MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3, FALSE) AS late
  FROM sensor_readings)
SELECT seq, sensor_id, ts, vc, late FROM marked WHERE late
UNION ALL
SELECT MIN(seq), sensor_id, ts, vc, FALSE FROM marked WHERE NOT late GROUP BY sensor_id, ts, vc
"""
