"""Clickstream reports over the shop's visit log.

All reports make a single pass over ``visit_actions``; products and cities
are small fixed dimensions that are broadcast after a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json import encode_tagged
from tidemark.functions.lists import ids_or_skip
from tidemark.functions.remarks import share_remark
from tidemark.functions.udfs import split_words
from tidemark.operators.lookup import lookup, one_row_per_key
from tidemark.operators.ranking import top_k, top_n_per_group
from tidemark.operators.sequence import adjacent_pairs
from tidemark.session import use_utc
from tidemark.sources.tables import load_table
from tidemark.sources.visits import NO_ID, NULL_TEXT, RAW_VISIT_COLUMNS

# ---------------------------------------------------------------- categories


def category_actions(visits: DataFrame) -> DataFrame:
    """One row per (category, action) a visit row contributes.

    The first applicable case wins: a click on ``click_category_id``; else one
    order per listed ``order_category_ids`` item; else one payment per
    ``pay_category_ids`` item.  Repeated list items count each time.
    """
    click = F.col("click_category_id") != NO_ID
    order = F.col("order_category_ids") != NULL_TEXT
    pay = F.col("pay_category_ids") != NULL_TEXT
    ids = (
        F.when(click, F.array(F.col("click_category_id")))
        .when(order, ids_or_skip(F.col("order_category_ids")))
        .when(pay, ids_or_skip(F.col("pay_category_ids")))
    )
    kind = F.when(click, F.lit(0)).when(order, F.lit(1)).when(pay, F.lit(2))
    return visits.select(kind.alias("kind"), F.explode(ids).alias("category_id"))


def category_counts(visits: DataFrame) -> DataFrame:
    """Clicks, orders and payments per category (partial aggregation first,
    so the shuffle carries one row per category and task)."""
    acts = category_actions(visits)
    return acts.groupBy("category_id").agg(
        F.sum(F.when(F.col("kind") == 0, 1).otherwise(0)).cast("bigint").alias("click_count"),
        F.sum(F.when(F.col("kind") == 1, 1).otherwise(0)).cast("bigint").alias("order_count"),
        F.sum(F.when(F.col("kind") == 2, 1).otherwise(0)).cast("bigint").alias("pay_count"),
    )


def hot_order():
    """Clicks, then orders, then payments descending; ties by category id."""
    return [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")]


def hot_categories_report(visits: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with most clicks, then orders, then payments."""
    return top_k(category_counts(visits), hot_order(), n).select(
        "category_id", "click_count", "order_count", "pay_count", "rank"
    )


def weighted_categories_report(visits: DataFrame) -> DataFrame:
    """Score = 20% clicks + 30% orders + 50% payments for every category.

    The score is computed as ``(2c + 3o + 5p) / 10`` so the only rounding is
    the final division, giving the correctly rounded double.
    """
    counts = category_counts(visits)
    score = (F.col("click_count") * 2 + F.col("order_count") * 3 + F.col("pay_count") * 5).cast("double") / 10.0
    return counts.select("category_id", "click_count", "order_count", "pay_count", score.alias("score"))


def hot_category_sessions_report(visits: DataFrame, categories: int = 10, n: int = 10) -> DataFrame:
    """For each hot category, the ``n`` sessions that clicked it most.

    The hot list has at most ``categories`` rows, so it is broadcast; the
    per-(category, session) counts are partially aggregated before the
    shuffle and the per-category top-n is limited map-side.
    """
    hot = hot_categories_report(visits, categories).select("category_id")
    clicks = visits.where(F.col("click_category_id") != NO_ID).select(
        F.col("click_category_id").alias("category_id"), "session_id"
    )
    counts = clicks.join(F.broadcast(hot), "category_id", "left_semi").groupBy("category_id", "session_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )
    ranked = top_n_per_group(counts, ["category_id"], [F.desc("click_count"), F.asc("session_id")], n)
    return ranked.select("category_id", "session_id", "click_count", "rank")


# ---------------------------------------------------------------- page flow


def page_conversion_report(visits: DataFrame, path: list[int] | None = None) -> DataFrame:
    """Single-hop conversion between consecutive pages of ``path``.

    Within a session, rows are ordered by ``action_time`` then ``page_id``;
    a hop a->b is two adjacent rows with pages a and b.  The rate divides the
    hops by **all** views of page a in the table.
    """
    path = path or list(range(1, 8))
    wanted = [(a, b) for a, b in zip(path, path[1:])]
    # hour of the action as sub-range: a very long session is still split over tasks
    hour = F.substring(F.col("action_time"), 1, 13)
    pairs = adjacent_pairs(
        visits, "session_id", ["action_time", "page_id"], "page_id", hour, names=("from_page", "to_page")
    )
    wanted_df = visits.sparkSession.createDataFrame(wanted, "from_page bigint, to_page bigint")
    hops = (
        pairs.join(F.broadcast(wanted_df), ["from_page", "to_page"], "left_semi")
        .groupBy("from_page", "to_page")
        .agg(F.count(F.lit(1)).alias("hops"))
    )
    views = (
        visits.join(F.broadcast(wanted_df.select(F.col("from_page").alias("page_id"))), "page_id", "left_semi")
        .groupBy(F.col("page_id").alias("from_page"))
        .agg(F.count(F.lit(1)).alias("from_views"))
    )
    return hops.join(views, "from_page").select(
        "from_page", "to_page", "hops", "from_views", (F.col("hops") / F.col("from_views")).alias("rate")
    )


# ---------------------------------------------------------------- products and cities


def area_top_products_report(
    visits: DataFrame, products: DataFrame, cities: DataFrame, n: int = 3, remark_top: int = 2
) -> DataFrame:
    """Top ``n`` product names by clicks per area (SQL rank: ties share a
    rank), with a remark on the cities the clicks came from.

    Clicks are counted per (area, product name, city) first; that table has at
    most areas x names x cities rows, so the remark's city list per group is
    bounded by the city dimension, never by the click volume.
    """
    clicks = visits.where(F.col("click_product_id") > NO_ID).select(
        F.col("click_product_id").alias("product_id"), "city_id"
    )
    prod = one_row_per_key(products.select("product_id", "product_name"), "product_id")
    city = one_row_per_key(cities.select("city_id", "city_name", "area"), "city_id")
    per_city = (
        clicks.join(prod, "product_id")
        .join(city, "city_id")
        .groupBy("area", "product_name", "city_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    groups = per_city.groupBy("area", "product_name").agg(
        F.sum("n").cast("bigint").alias("click_count"),
        F.collect_list(F.struct(F.col("city_name").alias("label"), F.col("n").alias("n"))).alias("parts"),
    )
    ranked = top_n_per_group(groups, ["area"], [F.desc("click_count")], n, ties="rank")
    return ranked.select(
        "area",
        "product_name",
        "click_count",
        share_remark(F.col("parts"), F.col("click_count"), remark_top).alias("city_remark"),
        "rank",
    )


def click_product_enrich_report(visits: DataFrame, products: DataFrame) -> DataFrame:
    """Every product click with its product name; exactly one row per click."""
    clicks = visits.where(F.col("click_product_id") != NO_ID).select(
        "session_id", "action_time", "click_product_id", "city_id"
    )
    dim = products.select(F.col("product_id").alias("click_product_id"), "product_name")
    return lookup(clicks, dim, "click_product_id").select(
        "session_id", "action_time", "click_product_id", "city_id", "product_name"
    )


def visit_city_lookup_report(visits: DataFrame, cities: DataFrame) -> DataFrame:
    """Every visit row with the city's name and area (NULL when unknown)."""
    rows = visits.select("session_id", "action_time", "city_id")
    return lookup(rows, cities.select("city_id", "city_name", "area"), "city_id").select(
        "session_id", "action_time", "city_id", "city_name", "area"
    )


def visit_sample_report(visits: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Bernoulli sample without replacement of a table read from files.  A
    hash of the seed and a row's place in its file decides, so the same files
    give the same rows however Spark splits them."""
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return visits.where(F.pmod(place, F.lit(1_000_000)) < int(fraction * 1_000_000)).select(*RAW_VISIT_COLUMNS)


def search_keyword_report(visits: DataFrame) -> DataFrame:
    """Searches per keyword after trimming surrounding spaces and folding
    case, with the number of distinct spellings seen; rows without a
    keyword (the text ``null``) and blank keywords are left out."""
    raw = visits.where(F.col("search_keyword") != NULL_TEXT).select("search_keyword")
    keyed = raw.select(F.lower(F.trim("search_keyword")).alias("keyword"), "search_keyword").where(F.col("keyword") != "")
    return keyed.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("search_keyword").alias("spellings")
    )


ACTION_FIELDS = {
    "click": ["session_id", "action_time", "click_category_id", "click_product_id"],
    "order": ["session_id", "action_time", "order_category_ids", "order_product_ids"],
    "pay": ["session_id", "action_time", "pay_category_ids", "pay_product_ids"],
    "search": ["session_id", "action_time", "search_keyword"],
    "none": ["session_id", "action_time"],
}


def action_type():
    """A visit row's action: click, else order, else pay, else search."""
    return (
        F.when(F.col("click_category_id") != NO_ID, F.lit("click"))
        .when(F.col("order_category_ids") != NULL_TEXT, F.lit("order"))
        .when(F.col("pay_category_ids") != NULL_TEXT, F.lit("pay"))
        .when(F.col("search_keyword") != NULL_TEXT, F.lit("search"))
        .otherwise(F.lit("none"))
    )


def visit_action_json_report(visits: DataFrame) -> DataFrame:
    """Each visit row as a JSON object with a ``type`` property and only the
    fields of that action type."""
    return visits.select(
        "session_id", "action_time", encode_tagged(action_type(), ACTION_FIELDS).alias("json")
    )


def product_name_words_report(products: DataFrame) -> DataFrame:
    """Words of every product name with their length (code points); a product
    without a name keeps one row of NULLs."""
    return split_words(products.select("product_id", "product_name"), "product_name").select(
        "product_id", "word", F.col("length").cast("int").alias("length")
    )


# ---------------------------------------------------------------- entry points


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, tables_dir, "visit_actions")


def run_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_categories_report(_visits(spark, tables_dir))


def run_weighted_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weighted_categories_report(_visits(spark, tables_dir))


def run_hot_category_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_category_sessions_report(_visits(spark, tables_dir))


def run_page_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_conversion_report(_visits(spark, tables_dir))


def run_area_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    visits = _visits(spark, tables_dir)
    return area_top_products_report(
        visits, load_table(spark, tables_dir, "products"), load_table(spark, tables_dir, "cities")
    )


def run_click_product_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    return click_product_enrich_report(_visits(spark, tables_dir), load_table(spark, tables_dir, "products"))


def run_visit_city_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_city_lookup_report(_visits(spark, tables_dir), load_table(spark, tables_dir, "cities"))


def run_search_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_keyword_report(_visits(spark, tables_dir))


def run_visit_action_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_action_json_report(_visits(spark, tables_dir))


def run_product_name_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_name_words_report(load_table(spark, tables_dir, "products"))


def run_visit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_sample_report(_visits(spark, tables_dir))


# ---------------------------------------------------------------- the same results as DuckDB SQL

CATEGORY_COUNTS_SQL = """
WITH acts AS (
  SELECT 0 AS kind, CAST(click_category_id AS VARCHAR) AS ids FROM visit_actions WHERE click_category_id <> -1
  UNION ALL
  SELECT 1, order_category_ids FROM visit_actions WHERE click_category_id = -1 AND order_category_ids <> 'null'
  UNION ALL
  SELECT 2, pay_category_ids FROM visit_actions
  WHERE click_category_id = -1 AND order_category_ids = 'null' AND pay_category_ids <> 'null'),
items AS (SELECT kind, trim(unnest(string_split(ids, ','))) AS item FROM acts)
SELECT CAST(item AS BIGINT) AS category_id,
       CAST(SUM(CASE WHEN kind = 0 THEN 1 ELSE 0 END) AS BIGINT) AS click_count,
       CAST(SUM(CASE WHEN kind = 1 THEN 1 ELSE 0 END) AS BIGINT) AS order_count,
       CAST(SUM(CASE WHEN kind = 2 THEN 1 ELSE 0 END) AS BIGINT) AS pay_count
FROM items WHERE regexp_full_match(item, '[+-]?[0-9]+')
GROUP BY 1
"""

HOT_CATEGORIES_SQL = f"""
WITH counts AS ({CATEGORY_COUNTS_SQL})
SELECT category_id, click_count, order_count, pay_count,
       CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank
FROM counts
ORDER BY rank
LIMIT 10
"""

WEIGHTED_CATEGORIES_SQL = f"""
WITH counts AS ({CATEGORY_COUNTS_SQL})
SELECT category_id, click_count, order_count, pay_count,
       CAST(2 * click_count + 3 * order_count + 5 * pay_count AS DOUBLE) / 10.0 AS score
FROM counts
"""

HOT_CATEGORY_SESSIONS_SQL = f"""
WITH hot AS ({HOT_CATEGORIES_SQL}),
counts AS (
  SELECT click_category_id AS category_id, session_id, COUNT(*) AS click_count
  FROM visit_actions WHERE click_category_id IN (SELECT category_id FROM hot)
  GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rn FROM counts)
SELECT category_id, session_id, CAST(click_count AS BIGINT) AS click_count, CAST(rn AS INTEGER) AS rank
FROM ranked WHERE rn <= 10
"""

PAGE_CONVERSION_SQL = """
WITH seq AS (
  SELECT page_id AS from_page,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page
  FROM visit_actions),
hops AS (
  SELECT from_page, to_page, COUNT(*) AS hops FROM seq
  WHERE to_page = from_page + 1 AND from_page BETWEEN 1 AND 6 GROUP BY 1, 2),
views AS (SELECT page_id AS from_page, COUNT(*) AS from_views FROM visit_actions GROUP BY 1)
SELECT h.from_page, h.to_page, CAST(h.hops AS BIGINT) AS hops, CAST(v.from_views AS BIGINT) AS from_views,
       h.hops / v.from_views AS rate
FROM hops h JOIN views v USING (from_page)
"""

AREA_TOP_PRODUCTS_SQL = """
WITH per_city AS (
  SELECT c.area, p.product_name, c.city_name, COUNT(*) AS n
  FROM visit_actions v JOIN products p ON v.click_product_id = p.product_id JOIN cities c ON v.city_id = c.city_id
  WHERE v.click_product_id > -1
  GROUP BY 1, 2, 3),
ordered AS (
  SELECT *, SUM(n) OVER (PARTITION BY area, product_name) AS total,
         COUNT(*) OVER (PARTITION BY area, product_name) AS cities,
         row_number() OVER (PARTITION BY area, product_name ORDER BY n DESC, city_name) AS pos
  FROM per_city),
groups AS (
  SELECT area, product_name, MAX(total) AS click_count, MAX(cities) AS cities,
         string_agg(city_name || ' ' || CAST(CAST(floor(100 * n / total) AS BIGINT) AS VARCHAR) || '%', ', ' ORDER BY pos)
           FILTER (WHERE pos <= 2) AS head,
         100 - SUM(CAST(floor(100 * n / total) AS BIGINT)) FILTER (WHERE pos <= 2) AS rest
  FROM ordered GROUP BY 1, 2),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS rnk FROM groups)
SELECT area, product_name, CAST(click_count AS BIGINT) AS click_count,
       CASE WHEN cities > 2 THEN head || ', 其他 ' || CAST(rest AS VARCHAR) || '%' ELSE head END AS city_remark,
       CAST(rnk AS INTEGER) AS rank
FROM ranked WHERE rnk <= 3
"""

CLICK_PRODUCT_ENRICH_SQL = """
SELECT v.session_id, v.action_time, v.click_product_id, v.city_id, p.product_name
FROM visit_actions v LEFT JOIN products p ON v.click_product_id = p.product_id
WHERE v.click_product_id <> -1
"""

VISIT_CITY_LOOKUP_SQL = """
SELECT v.session_id, v.action_time, v.city_id, c.city_name, c.area
FROM visit_actions v LEFT JOIN cities c ON v.city_id = c.city_id
"""

VISIT_ACTION_JSON_SQL = """
WITH t AS (
  SELECT *, CASE WHEN click_category_id <> -1 THEN 'click' WHEN order_category_ids <> 'null' THEN 'order'
                 WHEN pay_category_ids <> 'null' THEN 'pay' WHEN search_keyword <> 'null' THEN 'search'
                 ELSE 'none' END AS kind
  FROM visit_actions)
SELECT session_id, action_time,
       CAST(CASE kind
         WHEN 'click' THEN json_object('type', kind, 'session_id', session_id, 'action_time', action_time,
                                       'click_category_id', click_category_id, 'click_product_id', click_product_id)
         WHEN 'order' THEN json_object('type', kind, 'session_id', session_id, 'action_time', action_time,
                                       'order_category_ids', order_category_ids, 'order_product_ids', order_product_ids)
         WHEN 'pay' THEN json_object('type', kind, 'session_id', session_id, 'action_time', action_time,
                                     'pay_category_ids', pay_category_ids, 'pay_product_ids', pay_product_ids)
         WHEN 'search' THEN json_object('type', kind, 'session_id', session_id, 'action_time', action_time,
                                        'search_keyword', search_keyword)
         ELSE json_object('type', kind, 'session_id', session_id, 'action_time', action_time) END AS VARCHAR) AS json
FROM t
"""

PRODUCT_NAME_WORDS_SQL = """
SELECT product_id, w AS word, CAST(length(w) AS INTEGER) AS length
FROM products, unnest(string_split(product_name, ' ')) u(w)
UNION ALL
SELECT product_id, NULL, NULL FROM products WHERE product_name IS NULL
"""

SEARCH_KEYWORD_COUNTS_SQL = """
WITH k AS (SELECT lower(trim(search_keyword)) AS keyword, search_keyword FROM visit_actions WHERE search_keyword <> 'null')
SELECT keyword, CAST(COUNT(*) AS BIGINT) AS searches, CAST(COUNT(DISTINCT search_keyword) AS BIGINT) AS spellings
FROM k WHERE keyword <> '' GROUP BY 1
"""
