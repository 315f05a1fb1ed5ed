"""How the products on sale do: clicks, orders and payments per product, and which words of their names draw clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.lists import ids_or_skip
from tidemark.functions.text import java_split_literal
from tidemark.sources.tables import load_table


def product_performance_report(visits: DataFrame, products: DataFrame) -> DataFrame:
    """Clicks, orders and payments of every product, those nobody touched included."""
    kinds = ["clicks", "orders", "payments"]
    touched = [F.array("click_product_id"), ids_or_skip(F.col("order_product_ids")), ids_or_skip(F.col("pay_product_ids"))]
    parts = [visits.select(F.explode(ids).alias("product_id"), *[F.lit(int(k == kind)).alias(k) for k in kinds]) for kind, ids in zip(kinds, touched)]
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("product_id").agg(*[F.sum(k).alias(k) for k in kinds])
    kept = counts.join(products.select("product_id", "product_name"), "product_id", "right")
    return kept.select("product_id", "product_name", *[F.coalesce(k, F.lit(0)).alias(k) for k in kinds])


def product_word_clicks_report(visits: DataFrame, products: DataFrame) -> DataFrame:
    """Words of product names, each occurrence weighing as much as its product has clicks."""
    clicks = visits.groupBy(F.col("click_product_id").alias("product_id")).agg(F.count("*").alias("clicks"))
    words = F.explode(java_split_literal(F.col("product_name"), " ")).alias("word")
    weighed = products.join(clicks, "product_id", "left").select(words, F.coalesce("clicks", F.lit(0)).alias("clicks"))
    return weighed.groupBy("word").agg(F.sum("clicks").alias("clicks"))


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, tables_dir, "visit_actions"), load_table(spark, tables_dir, "products")


def run_product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_performance_report(*_tables(spark, tables_dir))


def run_product_word_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_word_clicks_report(*_tables(spark, tables_dir))


# ---------------------------------------------------------------- the same results as DuckDB SQL

PRODUCT_PERFORMANCE_SQL = """
WITH c AS (SELECT click_product_id AS id, COUNT(*) AS n FROM visit_actions GROUP BY 1),
o AS (SELECT TRY_CAST(trim(i) AS BIGINT) AS id, COUNT(*) AS n FROM (SELECT unnest(string_split(order_product_ids, ',')) AS i FROM visit_actions) GROUP BY 1),
p AS (SELECT TRY_CAST(trim(i) AS BIGINT) AS id, COUNT(*) AS n FROM (SELECT unnest(string_split(pay_product_ids, ',')) AS i FROM visit_actions) GROUP BY 1)
SELECT product_id, product_name, COALESCE(c.n, 0) AS clicks, COALESCE(o.n, 0) AS orders, COALESCE(p.n, 0) AS payments
FROM products LEFT JOIN c ON c.id = product_id LEFT JOIN o ON o.id = product_id LEFT JOIN p ON p.id = product_id
"""

PRODUCT_WORD_CLICKS_SQL = """
WITH c AS (SELECT click_product_id AS id, COUNT(*) AS n FROM visit_actions GROUP BY 1),
w AS (
  SELECT unnest(CASE WHEN product_name = '' THEN [''] WHEN rtrim(product_name, ' ') = '' THEN CAST([] AS VARCHAR[])
                     ELSE string_split(rtrim(product_name, ' '), ' ') END) AS word, COALESCE(n, 0) AS n
  FROM products LEFT JOIN c ON c.id = product_id)
SELECT word, CAST(SUM(n) AS BIGINT) AS clicks FROM w GROUP BY 1
"""
