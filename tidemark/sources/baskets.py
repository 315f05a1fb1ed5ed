"""Nested basket messages: a basket with its buyer, a list of items and a note.

A message is decoded on two levels.  The first reads the basket and leaves
everything below it as text, so that a part of the wrong type can't spoil the
rest; the second reads each item by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.topic import landed_once, matches_topic, value_text

BASKET_TOPICS = "baskets-.*"
POSITION = ["topic", "partition", "offset"]

_MESSAGE = "basket struct<id: bigint, user: string>, items string, note string, broken string"
_ITEM = "sku bigint, name string, qty bigint, price string"


def decode_baskets(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Baskets, one per record, and the records that aren't a JSON object with an integer ``basket.id``.

    Baskets have their record's position, ``basket_id``, ``user_id``, ``note``
    and ``items``: the text of each list item, NULL if there is no list.
    Unreadable records keep their whole envelope.
    """
    once = landed_once(records.where(matches_topic(BASKET_TOPICS)))
    read = once.withColumn("message", F.from_json(value_text(), _MESSAGE, {"columnNameOfCorruptRecord": "broken"}))
    good = F.coalesce(F.col("message.broken").isNull() & F.col("message.basket.id").isNotNull(), F.lit(False))
    baskets = read.where(good).select(
        *POSITION, F.col("message.basket.id").alias("basket_id"), F.get_json_object("message.basket.user", "$.id").alias("user_id"),
        F.col("message.note").alias("note"), F.from_json("message.items", "array<string>").alias("items"),
    )
    return baskets, read.where(~good).drop("message")


def decode_items(baskets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sales, one per usable list item, and the items that aren't one, as text with their basket.

    A sale has an integer ``sku`` and ``qty`` and a ``price`` written as text
    with at most two decimals, such as ``12.50``.
    """
    rows = baskets.select(*POSITION, "basket_id", F.explode("items").alias("item")).withColumn("sale", F.from_json("item", _ITEM))
    # a price that can be read as a number was not written as text
    price = F.when(F.from_json("item", "price double")["price"].isNull() & F.col("sale.price").rlike(r"^[0-9]+(\.[0-9]{1,2})?\z"), F.col("sale.price"))
    rows = rows.withColumn("price", price.try_cast("decimal(18, 2)"))
    usable = F.coalesce(F.col("sale.sku").isNotNull() & F.col("sale.qty").isNotNull() & F.col("price").isNotNull(), F.lit(False))
    sales = rows.where(usable).select(*POSITION, "basket_id", "sale.sku", "sale.qty", "price")
    return sales, rows.where(~usable).select(*POSITION, "basket_id", "item")
