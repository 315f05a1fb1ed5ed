"""A live board of a site's pages that is renewed as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.logs import ACCESS_LOG_PARSE_SQL
from tidemark.sources.logs import parse_access_log
from tidemark.streaming.jobs import latest_snapshot, versioned_upsert

BOARD_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("requests", T.LongType()),
        T.StructField("request_share", T.DoubleType()),
        T.StructField("client_errors", T.LongType()),
        T.StructField("server_errors", T.LongType()),
        T.StructField("bytes", T.LongType()),
    ]
)


def site_health_stream(lines: DataFrame, checkpoint: str, folder: str, every: str = "3 seconds") -> StreamingQuery:
    """Requests, errors and bytes of every page, updated on a timer until the query is stopped.

    A new line changes the shares of all pages, so each update stores the
    whole board, and readers see one update or the next, never a mixture.
    Counts live in the state store and go on after a restart.
    """
    status = F.col("status")
    counted = parse_access_log(lines)[0].groupBy("path").agg(
        F.count("*").alias("requests"), F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status.between(500, 599)).alias("server_errors"), F.sum("bytes").alias("bytes"),
    )

    def renew(board: DataFrame, batch_id: int) -> None:
        share = F.col("requests") / F.sum("requests").over(Window.partitionBy())
        versioned_upsert(board.withColumn("request_share", share).select(*BOARD_SCHEMA.fieldNames()), batch_id, folder)

    stream = counted.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return stream.foreachBatch(renew).trigger(processingTime=every).start()


def stop_when_idle(query: StreamingQuery) -> None:
    """Let a timed query take all that has arrived, then stop it between two updates."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def read_site_health(spark: SparkSession, folder: str) -> DataFrame:
    """The board as of the last update."""
    return latest_snapshot(spark, folder, BOARD_SCHEMA)


SITE_HEALTH_SQL = f"""
WITH p AS ({ACCESS_LOG_PARSE_SQL})
SELECT path, COUNT(*) AS requests, COUNT(*) / SUM(COUNT(*)) OVER () AS request_share,
       COUNT(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       COUNT(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors, CAST(SUM(bytes) AS BIGINT) AS bytes
FROM p GROUP BY path
"""
