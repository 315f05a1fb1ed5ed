"""Reports over the nested basket messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.patterns import join_field, matched_keywords
from tidemark.session import run_folder
from tidemark.sources.baskets import POSITION, decode_baskets, decode_items
from tidemark.sources.tables import load_table

HANDLING_WORDS = ["fragile", "gift", "urgent", "glass"]


def product_sales_report(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Baskets, units and revenue per product sold.

    Sales are added up per record first, which needs no shuffle as the records
    are dealt by position, so that a record counts once however often it lists a product.
    """
    amount = F.col("qty").cast("decimal(19, 0)") * F.col("price")
    per_record = sales.groupBy(*POSITION, "sku").agg(F.sum("qty").alias("units"), F.sum(amount).alias("revenue"))
    sold = per_record.groupBy(F.col("sku").alias("product_id")).agg(
        F.count("*").alias("baskets"), F.sum("units").alias("units"), F.sum("revenue").cast("decimal(20, 2)").alias("revenue")
    )
    named = sold.join(products.select("product_id", "product_name"), "product_id", "left")
    return named.select("product_id", "product_name", "baskets", "units", "revenue")


def packing_slips_report(baskets: DataFrame) -> DataFrame:
    """One slip per basket: its item names and the handling words of the customer's note."""
    names = F.transform("items", lambda item: F.from_json(item, "name string"))
    slips = [join_field(names, "name").alias("item_names"), matched_keywords(F.col("note"), HANDLING_WORDS).alias("handling")]
    return baskets.select(*POSITION, "basket_id", "user_id", *slips)


def run_basket_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per product; unreadable records and unusable items are written apart."""
    baskets, unreadable = decode_baskets(load_table(spark, tables_dir, "basket_messages"))
    sales, unusable = decode_items(baskets)
    folder = run_folder(spark, "basket_product_sales")
    unreadable.write.parquet(f"{folder}/unreadable_records")
    unusable.write.parquet(f"{folder}/unusable_items")
    return product_sales_report(sales, load_table(spark, tables_dir, "products"))


def run_basket_packing_slips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packing_slips_report(decode_baskets(load_table(spark, tables_dir, "basket_messages"))[0])


# ---------------------------------------------------------------- the same results as DuckDB SQL

_BASKETS = """
WITH once AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", decode(value) AS v
  FROM basket_messages WHERE starts_with(topic, 'baskets-') AND value IS NOT NULL),
valid AS (SELECT * FROM once WHERE json_valid(v)),
baskets AS (
  SELECT * FROM valid WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.basket.id') IN ('BIGINT', 'UBIGINT'))
"""

BASKET_PRODUCT_SALES_SQL = _BASKETS + """,
items AS (SELECT topic, "partition", "offset", unnest(json_extract(v, '$.items[*]')) AS i FROM baskets),
sales AS (
  SELECT topic, "partition", "offset", CAST(i->>'$.sku' AS BIGINT) AS product_id, CAST(i->>'$.qty' AS BIGINT) AS qty,
         CAST(i->>'$.price' AS DECIMAL(18, 2)) AS price
  FROM items
  WHERE json_type(i, '$.sku') IN ('BIGINT', 'UBIGINT') AND json_type(i, '$.qty') IN ('BIGINT', 'UBIGINT')
    AND json_type(i, '$.price') = 'VARCHAR' AND regexp_full_match(i->>'$.price', '[0-9]+([.][0-9]{1,2})?'))
SELECT s.product_id, ANY_VALUE(p.product_name) AS product_name, COUNT(DISTINCT (topic, "partition", "offset")) AS baskets,
       CAST(SUM(qty) AS BIGINT) AS units, CAST(SUM(qty * price) AS DECIMAL(20, 2)) AS revenue
FROM sales s LEFT JOIN products p ON s.product_id = p.product_id GROUP BY s.product_id
"""

BASKET_PACKING_SLIPS_SQL = _BASKETS + """,
named AS (
  SELECT *, CASE WHEN json_type(v, '$.items') = 'ARRAY' THEN list_transform(json_extract(v, '$.items[*]'), lambda i: i->>'$.name') END AS names,
         COALESCE(v->>'$.note', '') AS note
  FROM baskets)
SELECT topic, "partition", "offset", CAST(v->>'$.basket.id' AS BIGINT) AS basket_id, v->>'$.basket.user.id' AS user_id,
       CASE WHEN len(names) = 1 THEN names[1]
            WHEN names IS NOT NULL THEN COALESCE(array_to_string(list_filter(names, lambda n: trim(n) <> ''), ';'), '') END AS item_names,
       COALESCE(array_to_string(list_filter(['fragile', 'gift', 'urgent', 'glass'], lambda w: contains(note, w)), ';'), '') AS handling
FROM named
"""
