"""Records of a partitioned log in the envelope form.

The envelope is the column set a topic read produces: ``topic, partition,
offset, timestamp, timestampType, key, value``.  Records can come from a
broker (``format("kafka")``, needs the connector on the classpath) or from
landed envelope files; both give the same DataFrame, so every decoder here
works on either, batch or stream.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import path_exists

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

HEADERS_TYPE = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))
#: The envelope of a read with headers.
HEADED_SCHEMA = T.StructType([*ENVELOPE_SCHEMA.fields, T.StructField("headers", HEADERS_TYPE)])

INTEGER_TEXT = r"^[+-]?[0-9]+$"

AD_CLICK_FIELDS = ["event_ms", "area", "city", "user_id", "ad_id"]

ORDER_JSON_SCHEMA = T.StructType(
    [
        T.StructField("orderId", T.LongType()),
        T.StructField("orderName", T.StringType()),
        T.StructField("orderTime", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("_corrupt", T.StringType()),
    ]
)
ORDER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def matches_topic(pattern: str) -> Column:
    """Whether a record's whole topic name matches the regular expression ``pattern``."""
    return F.col("topic").rlike(f"^(?:{pattern})\\z")


def broker_options(
    servers: str, topics: str | None = None, pattern: str | None = None, starting: str = "earliest", since: datetime | None = None, headers: bool = False
) -> dict[str, str]:
    """Options of a broker read: ``topics`` (comma separated) or all that match ``pattern``, from ``starting``
    (offsets) or, in each partition, from the first record at or after the time ``since``."""
    if (topics is None) == (pattern is None):
        raise ValueError("name either topics or a pattern")
    options = {"kafka.bootstrap.servers": servers, "includeHeaders": str(headers).lower()}
    options |= {"subscribe": topics} if topics is not None else {"subscribePattern": pattern}
    if since is None:
        return options | {"startingOffsets": starting}
    # a partition without such a record is followed from its end on
    return options | {"startingTimestamp": str(round(since.timestamp() * 1000)), "startingOffsetsByTimestampStrategy": "latest"}


def read_topic(
    spark: SparkSession,
    topics: str,
    servers: str | None = None,
    landed_path: str | None = None,
    starting: str = "earliest",
    ending: str = "latest",
) -> DataFrame:
    """Bounded read of ``topics`` (comma separated) from a broker or from
    landed envelope files.  Offsets are the broker's JSON offset specs."""
    if servers:
        return spark.read.format("kafka").options(**broker_options(servers, topics, starting=starting), endingOffsets=ending).load()
    wanted = [t.strip() for t in topics.split(",")]
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(landed_path).where(F.col("topic").isin(wanted))


def landed_once(records: DataFrame, topic: str | None = None) -> DataFrame:
    """One row per record: (topic, partition, offset) identifies a record, and
    records landed twice are exact copies, so one copy is kept."""
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return records.dropDuplicates(["topic", "partition", "offset"])


def value_text() -> Column:
    return F.col("value").cast("string")


def decode_ad_clicks(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``"<epoch ms> <area> <city> <user> <ad>"`` values into typed clicks.

    A value must split on single spaces into exactly five non-empty fields
    with integer milliseconds and ad id; anything else, a NULL value
    included, goes to the quarantine with its envelope.
    """
    parts = F.split(value_text(), " ")
    fields = [F.get(parts, i) for i in range(5)]
    valid = (
        F.col("value").isNotNull()
        & (F.size(parts) == 5)
        & F.forall(parts, lambda x: x != "")
        & fields[0].rlike(INTEGER_TEXT)
        & fields[4].rlike(INTEGER_TEXT)
        & fields[0].try_cast("bigint").isNotNull()
        & fields[4].try_cast("int").isNotNull()
    )
    tagged = records.withColumn("_ok", F.coalesce(valid, F.lit(False)))
    clicks = tagged.where("_ok").select(
        "partition",
        "offset",
        F.timestamp_millis(fields[0].try_cast("bigint")).alias("event_time"),
        fields[1].alias("area"),
        fields[2].alias("city"),
        fields[3].alias("user_id"),
        fields[4].try_cast("int").alias("ad_id"),
        F.col("timestamp").alias("broker_time"),
    )
    quarantine = tagged.where(~F.col("_ok")).drop("_ok")
    return clicks, quarantine


def decode_orders(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode JSON order values; unknown keys are ignored.

    A value that is not a JSON object with an integer ``orderId`` goes to the
    quarantine with its envelope.  ``order_time`` is NULL when missing or
    unparsable, so such a row carries no event time.
    """
    doc = F.from_json(value_text(), ORDER_JSON_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})
    tagged = records.withColumn("_doc", doc).withColumn(
        "_ok",
        F.coalesce(
            F.col("value").isNotNull() & F.col("_doc._corrupt").isNull() & F.col("_doc.orderId").isNotNull(),
            F.lit(False),
        ),
    )
    orders = tagged.where("_ok").select(
        "partition",
        "offset",
        F.col("_doc.orderId").alias("order_id"),
        F.col("_doc.orderName").alias("order_name"),
        F.try_to_timestamp(F.col("_doc.orderTime"), F.lit(ORDER_TIME_FORMAT)).alias("order_time"),
        F.col("_doc.userId").alias("user_id"),
        F.col("_doc.amount").try_cast("decimal(10,2)").alias("amount"),
        F.col("timestamp").alias("broker_time"),
    )
    quarantine = tagged.where(~F.col("_ok")).drop("_doc", "_ok")
    return orders, quarantine


def write_topic(records: DataFrame, topic: str, servers: str | None = None, landed_path: str | None = None) -> None:
    """Write ``key``/``value`` records (text or binary), with their ``headers`` if they have that column, to
    ``topic``: through the broker connector when ``servers`` is given, else as landed envelope files with the
    same columns a topic read returns.  Landed records get offsets above those already in ``landed_path`` and
    the time of writing."""
    headers = ["headers"] if "headers" in records.columns else []
    pairs = records.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), *headers)
    if servers:
        pairs.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
        return
    spark, last = records.sparkSession, None
    if path_exists(spark, landed_path):
        last = spark.read.schema(ENVELOPE_SCHEMA).parquet(landed_path).agg(F.max("offset")).first()[0]
    offset = F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1)
    columns = {"topic": F.lit(topic), "partition": F.lit(0), "offset": offset, "timestamp": F.current_timestamp(), "timestampType": F.lit(0)}
    pairs.withColumns(columns).select(*ENVELOPE_SCHEMA.fieldNames(), *headers).write.mode("append").parquet(landed_path)
