"""The shop's visit log: one user action per row, as the raw log's 13 fields.

Absent values are sentinels in the raw form: ``-1`` in the click ids and the
text ``null`` in the keyword and the four comma lists.  ``parse_visits``
turns them into SQL NULL and typed columns; the reports read the raw
columns directly where they only need a sentinel test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.lists import has_bad_item, id_list

RAW_VISIT_SCHEMA = T.StructType(
    [
        T.StructField("action_date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()),
        T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()),
        T.StructField("pay_product_ids", T.StringType()),
        T.StructField("city_id", T.LongType()),
    ]
)
RAW_VISIT_COLUMNS = [f.name for f in RAW_VISIT_SCHEMA.fields]
LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]

NULL_TEXT = "null"
NO_ID = -1
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


def is_click(product_level: bool = True):
    """Rows that click a product (``click_product_id``) or a category."""
    col = "click_product_id" if product_level else "click_category_id"
    return F.col(col) != NO_ID


def is_order():
    return F.col("order_product_ids") != NULL_TEXT


def is_payment():
    return F.col("pay_category_ids") != NULL_TEXT


def action_timestamp(col: str = "action_time"):
    """``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP (session zone, UTC in jobs)."""
    return F.try_to_timestamp(F.col(col), F.lit(TIME_FORMAT))


def parse_visits(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed visit rows and the quarantined raw rows.

    A row is quarantined (with all raw fields and a ``reason``) when its time
    or date text does not parse or a list holds a non-integer item.
    """
    raw = raw.select(*[F.col(f.name).cast(f.dataType) for f in RAW_VISIT_SCHEMA.fields])
    parsed = raw.select(
        "*",
        F.try_to_timestamp(F.col("action_date"), F.lit(DATE_FORMAT)).cast("date").alias("_date"),
        action_timestamp().alias("_time"),
        *[F.when(F.col(c) != NULL_TEXT, id_list(F.col(c))).alias("_" + c) for c in LIST_COLUMNS],
    )
    bad_list = F.lit(False)
    for c in LIST_COLUMNS:
        bad_list = bad_list | F.coalesce(has_bad_item(F.col("_" + c)), F.lit(False))
    reason = (
        F.when(F.col("_date").isNull(), F.lit("bad action_date"))
        .when(F.col("_time").isNull(), F.lit("bad action_time"))
        .when(bad_list, F.lit("non-integer list item"))
    )
    tagged = parsed.withColumn("_reason", reason)
    good = tagged.where(F.col("_reason").isNull()).select(
        F.col("_date").alias("action_date"),
        "user_id",
        "session_id",
        "page_id",
        F.col("_time").alias("action_time"),
        F.when(F.col("search_keyword") != NULL_TEXT, F.col("search_keyword")).alias("search_keyword"),
        F.when(F.col("click_category_id") != NO_ID, F.col("click_category_id")).alias("click_category_id"),
        F.when(F.col("click_product_id") != NO_ID, F.col("click_product_id")).alias("click_product_id"),
        *[F.col("_" + c).alias(c) for c in LIST_COLUMNS],
        "city_id",
    )
    quarantine = tagged.where(F.col("_reason").isNotNull()).select(*RAW_VISIT_COLUMNS, F.col("_reason").alias("reason"))
    return good, quarantine
