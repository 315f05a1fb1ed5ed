"""Ad-click and order reports over a partitioned log (the ``topic_records``
envelope table).  Every report starts from the decoded, de-duplicated
records of :mod:`tidemark.sources.topic`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.lookup import one_row_per_key
from tidemark.operators.ranking import top_n_per_group
from tidemark.session import run_folder, use_utc
from tidemark.sources.tables import load_table
from tidemark.sources.topic import decode_ad_clicks, decode_orders, landed_once, write_topic

AD_TOPIC = "ad-clicks"
ORDER_TOPIC = "orders"


def floor_time(ts, seconds: int):
    """Floor a timestamp to a multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def ad_clicks(records: DataFrame) -> DataFrame:
    """Valid clicks, one per (partition, offset)."""
    return decode_ad_clicks(landed_once(records, AD_TOPIC))[0]


def province_top_ads_report(clicks: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most clicked ads per area, ties by ad id."""
    counts = clicks.groupBy("area", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))
    return top_n_per_group(counts, ["area"], [F.desc("click_count"), F.asc("ad_id")], n).select(
        "area", "ad_id", "click_count", "rank"
    )


def ad_blacklist_report(clicks: DataFrame, limit: int = 30, batch_seconds: int = 3) -> DataFrame:
    """Users banned once their clicks on one ad in one day reach ``limit``.

    Clicks form batches by broker time floored to ``batch_seconds``.  A user
    is banned at the end of the first batch in which some (day, ad) count
    reaches the limit; clicks before the ban all count, so the ban batch is
    the earliest batch holding the ``limit``-th click of any (day, ad).
    Counts are pre-aggregated per batch, so the ordered pass sees one row per
    (day, user, ad, batch) instead of one per click.
    """
    per_batch = (
        clicks.select(
            F.to_date("event_time").alias("day"),
            "user_id",
            "ad_id",
            floor_time(F.col("broker_time"), batch_seconds).alias("batch"),
        )
        .groupBy("day", "user_id", "ad_id", "batch")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return bans_from_counts(per_batch, limit)


def bans_from_counts(per_batch: DataFrame, limit: int) -> DataFrame:
    """Users and the first batch in which their clicks ``n`` on one ad in one day add up to ``limit``."""
    w = Window.partitionBy("day", "user_id", "ad_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    reached = per_batch.withColumn("cum", F.sum("n").over(w)).where(F.col("cum") >= limit)
    return reached.groupBy("user_id").agg(F.min("batch").alias("banned_batch"))


def order_daily_amounts_report(orders: DataFrame) -> DataFrame:
    """Orders and order amount per day of order time (UTC); orders without
    an order time are left out, orders without an amount count but add
    nothing to the sum."""
    timed = orders.where(F.col("order_time").isNotNull())
    return timed.groupBy(F.to_date("order_time").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("amount"),
        F.count_if(F.col("amount").isNull()).alias("orders_without_amount"),
    )


def ad_daily_counts_report(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy(F.to_date("event_time").alias("day"), "area", "city", "ad_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )


def ad_click_trend_report(clicks: DataFrame, bucket: int = 10, span: int = 60, step: int = 10) -> DataFrame:
    """Clicks per ``bucket``-second event bucket among the arrivals (broker
    time) of the last ``span`` seconds, for windows ending every ``step``."""
    win = F.window("broker_time", f"{span} seconds", f"{step} seconds")
    counted = clicks.groupBy(win.alias("w"), floor_time(F.col("event_time"), bucket).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counted.select(
        F.col("w.end").alias("window_end"),
        "bucket_start",
        F.date_format("bucket_start", "mm:ss").alias("xtime"),
        F.col("n").cast("string").alias("yval"),
    )


def trend_points_json(trend: DataFrame) -> DataFrame:
    """One JSON array of ``{"xtime", "yval"}`` points per window, in time
    order, ready for a chart."""
    return trend.groupBy("window_end").agg(
        F.to_json(
            F.transform(
                F.array_sort(F.collect_list(F.struct("bucket_start", "xtime", "yval"))),
                lambda p: F.struct(p["xtime"].alias("xtime"), p["yval"].alias("yval")),
            )
        ).alias("points")
    )


def trend_charts(trend: DataFrame) -> DataFrame:
    """The points of each window as the text that the chart page loads, in time order."""
    points = F.array_sort(F.collect_list(F.struct("bucket_start", "xtime", "yval")))
    text = F.transform(points, lambda p: F.format_string('{"xtime":"%s", "yval":"%s"}', p["xtime"], p["yval"]))
    return trend.groupBy("window_end").agg(F.concat(F.lit("["), F.array_join(text, ","), F.lit("]")).alias("chart"))


def clicks_with_city(clicks: DataFrame, cities: DataFrame) -> DataFrame:
    """Inner join of clicks (batch or stream) to the static city dimension on
    the city text; unknown cities drop."""
    dim = one_row_per_key(cities.select("city_id", "city_name", "area"), "city_name")
    return clicks.drop("area").join(dim, clicks["city"] == dim["city_name"]).select(
        "partition", "offset", "event_time", "user_id", "ad_id", "city_id", "city_name", "area"
    )


def ad_daily_records(clicks: DataFrame) -> DataFrame:
    """Keyed records ``day|ad`` with a JSON value, one per (day, ad)."""
    daily = clicks.groupBy(F.to_date("event_time").alias("day"), "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    day_text = F.date_format("day", "yyyy-MM-dd")
    return daily.select(
        F.concat(day_text, F.lit("|"), F.col("ad_id").cast("string")).alias("key"),
        F.to_json(F.struct(day_text.alias("day"), F.col("ad_id"), F.col("clicks"))).alias("value"),
    )


def relay_records(records: DataFrame, suffix: str = "-ok") -> DataFrame:
    """Every record of the ad topic with ``suffix`` appended to its value; the
    source position is carried so readers can drop redeliveries."""
    once = landed_once(records, AD_TOPIC)
    return once.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "key",
        F.concat(F.col("value").cast("string"), F.lit(suffix)).alias("value"),
    )


def consumer_lag_report(records: DataFrame, positions: DataFrame) -> DataFrame:
    """End offset minus position per (topic, partition), plus a per-topic
    total row with NULL partition.

    ``positions`` holds (topic, partition, position); a partition without a
    position is taken as fully consumed (position = end offset).
    """
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    per_part = ends.join(positions, ["topic", "partition"], "left").select(
        "topic",
        "partition",
        "end_offset",
        F.coalesce("position", "end_offset").alias("position"),
    ).withColumn("lag", F.col("end_offset") - F.col("position"))
    totals = per_part.groupBy("topic").agg(
        F.lit(None).cast("int").alias("partition"),
        F.sum("end_offset").alias("end_offset"),
        F.sum("position").alias("position"),
        F.sum("lag").alias("lag"),
    )
    return per_part.unionByName(totals)


def consumer_lag_at(records: DataFrame, at: str) -> DataFrame:
    """Backlog of a consumer that started from broker time ``at``, in one
    pass over the records: per partition the end offset and the smallest
    offset at or after ``at`` (the end offset when there is none)."""
    start = F.to_timestamp(F.lit(at))
    per_part = (
        records.groupBy("topic", "partition")
        .agg(
            (F.max("offset") + 1).alias("end_offset"),
            F.min(F.when(F.col("timestamp") >= start, F.col("offset"))).alias("position"),
        )
        .select("topic", "partition", "end_offset", F.coalesce("position", "end_offset").alias("position"))
        .withColumn("lag", F.col("end_offset") - F.col("position"))
    )
    totals = per_part.groupBy("topic").agg(
        F.lit(None).cast("int").alias("partition"),
        F.sum("end_offset").alias("end_offset"),
        F.sum("position").alias("position"),
        F.sum("lag").alias("lag"),
    )
    return per_part.unionByName(totals)


def positions_at(records: DataFrame, at: str) -> DataFrame:
    """A consumer's position when it starts from broker time ``at``: the
    smallest offset whose timestamp is at or after ``at``."""
    return (
        records.where(F.col("timestamp") >= F.to_timestamp(F.lit(at)))
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("position"))
    )


def offset_range(records: DataFrame, topic: str, start: int, end: int | None = None) -> DataFrame:
    """Bounded read of ``topic`` from offset ``start`` to ``end`` (exclusive;
    None = latest), one row per record."""
    once = landed_once(records, topic).where(F.col("offset") >= start)
    if end is not None:
        once = once.where(F.col("offset") < end)
    return once.select("topic", "partition", "offset", "timestamp", "key", "value")


# ---------------------------------------------------------------- entry points


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, tables_dir, "topic_records")


def run_ad_click_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid clicks; undecodable records are kept with their envelope in a
    quarantine folder."""
    clicks, bad = decode_ad_clicks(landed_once(_records(spark, tables_dir), AD_TOPIC))
    bad.write.mode("overwrite").parquet(f"{run_folder(spark, 'ad_click_decode')}/quarantine")
    return clicks


def run_province_top_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return province_top_ads_report(ad_clicks(_records(spark, tables_dir)))


def run_ad_daily_counts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad_daily_counts_report(ad_clicks(_records(spark, tables_dir)))


def run_ad_blacklist_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad_blacklist_report(ad_clicks(_records(spark, tables_dir)))


def run_ad_click_trend_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend_charts(ad_click_trend_report(ad_clicks(_records(spark, tables_dir))))


def run_ad_click_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend points; each window's points are also exported as one JSON
    array in time order."""
    trend = ad_click_trend_report(ad_clicks(_records(spark, tables_dir)))
    trend_points_json(trend).write.mode("overwrite").json(run_folder(spark, "ad_click_trend"))
    return trend


def run_ad_counts_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily clicks per ad published as keyed JSON records, read back."""
    path = run_folder(spark, "ad_counts_topic")
    write_topic(ad_daily_records(ad_clicks(_records(spark, tables_dir))), "ad-daily-counts", landed_path=path)
    back = spark.read.parquet(path)
    return back.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def run_ad_clicks_city_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks_with_city(ad_clicks(_records(spark, tables_dir)), load_table(spark, tables_dir, "cities"))


def run_order_daily_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_daily_amounts_report(decode_orders(landed_once(_records(spark, tables_dir), ORDER_TOPIC))[0])


def run_consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consumer_lag_at(_records(spark, tables_dir), "2024-03-16 00:00:00")


def run_topic_offset_range_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offset_range(_records(spark, tables_dir), ORDER_TOPIC, 100)


def run_topic_order_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded orders; undecodable payloads are kept with their envelope in a
    quarantine folder."""
    orders, bad = decode_orders(landed_once(_records(spark, tables_dir), ORDER_TOPIC))
    bad.write.mode("overwrite").parquet(f"{run_folder(spark, 'topic_order_decode')}/quarantine")
    return orders


# ---------------------------------------------------------------- the same results as DuckDB SQL

AD_CLICKS_SQL = """
WITH once AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", decode(value) AS v
  FROM topic_records WHERE topic = 'ad-clicks'),
split AS (SELECT *, string_split(v, ' ') AS f FROM once WHERE v IS NOT NULL)
SELECT "partition", "offset", make_timestamp(CAST(f[1] AS BIGINT) * 1000) AS event_time,
       f[2] AS area, f[3] AS city, f[4] AS user_id, CAST(f[5] AS INTEGER) AS ad_id, "timestamp" AS broker_time
FROM split
WHERE len(f) = 5 AND list_bool_and(list_transform(f, lambda x: x <> ''))
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[5], '[+-]?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
"""

PROVINCE_TOP_ADS_SQL = f"""
WITH c AS ({AD_CLICKS_SQL}),
n AS (SELECT area, ad_id, COUNT(*) AS click_count FROM c GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY click_count DESC, ad_id) AS rk FROM n)
SELECT area, ad_id, CAST(click_count AS BIGINT) AS click_count, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 3
"""

AD_BLACKLIST_SQL = f"""
WITH c AS ({AD_CLICKS_SQL}),
b AS (
  SELECT CAST(event_time AS DATE) AS day, user_id, ad_id,
         make_timestamp(epoch_us(broker_time) - epoch_us(broker_time) % 3000000) AS batch, COUNT(*) AS n
  FROM c GROUP BY 1, 2, 3, 4),
cum AS (SELECT *, SUM(n) OVER (PARTITION BY day, user_id, ad_id ORDER BY batch) AS total FROM b)
SELECT user_id, MIN(batch) AS banned_batch FROM cum WHERE total >= 30 GROUP BY 1
"""

AD_DAILY_COUNTS_SQL = f"""
WITH c AS ({AD_CLICKS_SQL})
SELECT CAST(event_time AS DATE) AS day, area, city, ad_id, CAST(COUNT(*) AS BIGINT) AS click_count
FROM c GROUP BY 1, 2, 3, 4
"""

AD_CLICK_TREND_SQL = f"""
WITH c AS ({AD_CLICKS_SQL}),
w AS (
  SELECT make_timestamp(epoch_us(broker_time) - epoch_us(broker_time) % 10000000 + k * 10000000) AS window_end,
         make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 10000000) AS bucket_start
  FROM c, range(1, 7) t(k))
SELECT window_end, bucket_start, strftime(bucket_start, '%M:%S') AS xtime, CAST(COUNT(*) AS VARCHAR) AS yval
FROM w GROUP BY 1, 2
"""

AD_CLICKS_CITY_SQL = f"""
WITH c AS ({AD_CLICKS_SQL})
SELECT c."partition", c."offset", c.event_time, c.user_id, c.ad_id, t.city_id, t.city_name, t.area
FROM c JOIN cities t ON c.city = t.city_name
"""

AD_COUNTS_TO_TOPIC_SQL = f"""
WITH c AS ({AD_CLICKS_SQL}),
d AS (SELECT CAST(event_time AS DATE) AS day, ad_id, COUNT(*) AS clicks FROM c GROUP BY 1, 2)
SELECT strftime(day, '%Y-%m-%d') || '|' || CAST(ad_id AS VARCHAR) AS key,
       '{{"day":"' || strftime(day, '%Y-%m-%d') || '","ad_id":' || CAST(ad_id AS VARCHAR) || ',"clicks":' || CAST(clicks AS VARCHAR) || '}}' AS value
FROM d
"""

TOPIC_RELAY_SQL = """
SELECT DISTINCT "partition" AS source_partition, "offset" AS source_offset, key,
       decode(value) || '-ok' AS value
FROM topic_records WHERE topic = 'ad-clicks'
"""

CONSUMER_LAG_SQL = """
WITH once AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records),
p AS (
  SELECT topic, "partition", MAX("offset") + 1 AS end_offset,
         MIN("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2024-03-16 00:00:00+00') AS pos
  FROM once GROUP BY 1, 2),
r AS (SELECT topic, "partition", end_offset, COALESCE(pos, end_offset) AS position FROM p)
SELECT topic, "partition", CAST(end_offset AS BIGINT) AS end_offset, CAST(position AS BIGINT) AS position,
       CAST(end_offset - position AS BIGINT) AS lag FROM r
UNION ALL
SELECT topic, NULL, CAST(SUM(end_offset) AS BIGINT), CAST(SUM(position) AS BIGINT),
       CAST(SUM(end_offset - position) AS BIGINT) FROM r GROUP BY topic
"""

TOPIC_OFFSET_RANGE_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value
FROM topic_records WHERE topic = 'orders' AND "offset" >= 100
"""

TOPIC_ORDER_DECODE_SQL = """
WITH once AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", decode(value) AS v
  FROM topic_records WHERE topic = 'orders'),
ok AS (
  SELECT * FROM once
  WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.orderId') IN ('BIGINT', 'UBIGINT'))
SELECT "partition", "offset", CAST(json_extract(v, '$.orderId') AS BIGINT) AS order_id,
       json_extract_string(v, '$.orderName') AS order_name,
       try_strptime(json_extract_string(v, '$.orderTime'), '%Y-%m-%d %H:%M:%S.%g') AS order_time,
       json_extract_string(v, '$.userId') AS user_id,
       TRY_CAST(json_extract_string(v, '$.amount') AS DECIMAL(10,2)) AS amount,
       "timestamp" AS broker_time
FROM ok
"""

ORDER_PARTITION_COMMIT_SQL = f"""
WITH o AS ({TOPIC_ORDER_DECODE_SQL})
SELECT order_id, user_id, amount, order_time, strftime(order_time, '%Y-%m-%d') AS dt, strftime(order_time, '%H') AS hour
FROM o WHERE order_time IS NOT NULL
"""

ORDER_DAILY_AMOUNTS_SQL = f"""
WITH o AS ({TOPIC_ORDER_DECODE_SQL})
SELECT CAST(order_time AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS orders, SUM(amount) AS amount,
       CAST(COUNT(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS orders_without_amount
FROM o WHERE order_time IS NOT NULL GROUP BY 1
"""

AD_CLICK_TREND_EXPORT_SQL = f"""
WITH t AS ({AD_CLICK_TREND_SQL})
SELECT window_end, '[' || string_agg('{{"xtime":"' || xtime || '", "yval":"' || yval || '"}}', ',' ORDER BY bucket_start) || ']' AS chart
FROM t GROUP BY 1
"""
