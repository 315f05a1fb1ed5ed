"""Versioned cell-store jobs over ``cell_puts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cells as ops
from tidemark.session import run_folder
from tidemark.sources.tables import load_table


def _puts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "cell_puts").select(*ops.COLUMNS)


def run_cell_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.retain_versions(_puts(spark, tables_dir), 5)


def run_cell_get(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.get_cells(_puts(spark, tables_dir), ["u0000000000", "u0000000001"], "info", 5)


def run_cell_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.scan_range(_puts(spark, tables_dir), "u0000000010", "u0000000020")


def run_cell_filter_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.filter_rows(_puts(spark, tables_dir), "info", "city", "Mordale")


def delete_targets(cells: DataFrame) -> DataFrame:
    """(row_key, stats, clicks) for every row key ending in 7."""
    keys = cells.select("row_key").distinct().where(F.col("row_key").endswith("7"))
    return keys.select("row_key", F.lit("stats").alias("family"), F.lit("clicks").alias("qualifier"))


def run_cell_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    puts = _puts(spark, tables_dir)
    return ops.retain_versions(ops.delete_newest(puts, delete_targets(puts)), 5)


def profile_puts(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Puts of the member table, the day of a member's last change being the version, and the members whose day isn't a date."""
    # read as text of a date and turned into a day number, which is the same in every time zone
    day = F.datediff(F.to_date(F.try_to_timestamp(F.col("day").cast("string"), F.lit("yyyyMMdd"))), F.lit("1970-01-01").cast("date"))
    dated = members.withColumn("version", day.cast("long") * 86_400_000)
    fields = {"age": F.col("age"), "city": F.col("dst"), "gender": F.col("gender"), "color": F.col("favorite_color")}
    return ops.row_puts(dated.where("version is not null"), "name", "info", F.col("version"), fields), dated.where("version is null").drop("version")


def run_cell_profile_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after the member table is loaded; members without a date are written apart."""
    puts, undated = profile_puts(load_table(spark, tables_dir, "member_profiles"))
    undated.write.parquet(f"{run_folder(spark, 'cell_profile_load')}/undated_members")
    return ops.retain_versions(ops.put_cells(_puts(spark, tables_dir), puts), 5)


def rename_city_requests(cells: DataFrame, old: str, new: str) -> DataFrame:
    """For every row key the request to set its city to ``new`` where it is ``old``."""
    values = {"family": "info", "qualifier": "city", "expected": old, "value": new}
    return cells.select("row_key").distinct().withColumns({name: F.lit(value) for name, value in values.items()})


def run_cell_check_and_put(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rename a city where it is current; the new puts are added to a copy of the store's table."""
    cells = _puts(spark, tables_dir)
    puts, outcome = ops.check_and_put(cells, rename_city_requests(cells, "Mordale", "Morholm"))
    store = f"{run_folder(spark, 'cell_check_and_put')}/cells"
    ops.put_cells(cells, puts).write.parquet(store)
    return outcome.select("row_key", "applied", F.col("value").alias("city"), "version")


# ---------------------------------------------------------------- the same results as DuckDB SQL

_COLLAPSED = """
WITH c AS (SELECT row_key, family, qualifier, version, MAX(value) AS value FROM cell_puts GROUP BY 1, 2, 3, 4)
"""

CELL_RETENTION_SQL = _COLLAPSED + """
SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rn FROM c)
WHERE rn <= 5
"""

CELL_GET_SQL = f"""
SELECT * FROM ({CELL_RETENTION_SQL}) WHERE row_key IN ('u0000000000', 'u0000000001') AND family = 'info'
"""

_NEWEST = _COLLAPSED + """,
n AS (SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rn FROM c)
  WHERE rn = 1)
"""

CELL_RANGE_SCAN_SQL = _NEWEST + """
SELECT * FROM n WHERE row_key >= 'u0000000010' AND row_key < 'u0000000020'
"""

CELL_FILTER_SCAN_SQL = _NEWEST + """
SELECT * FROM n WHERE row_key NOT IN (
  SELECT row_key FROM n WHERE family = 'info' AND qualifier = 'city' AND value <> 'Mordale')
"""

CELL_DELETE_SQL = _COLLAPSED + """,
t AS (SELECT row_key, family, qualifier, MAX(version) AS version FROM c
      WHERE family = 'stats' AND qualifier = 'clicks' AND row_key LIKE '%7' GROUP BY 1, 2, 3),
d AS (SELECT c.* FROM c ANTI JOIN t USING (row_key, family, qualifier, version))
SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rn FROM d)
WHERE rn <= 5
"""

CELL_PROFILE_LOAD_SQL = """
WITH dated AS (
  SELECT *, epoch_ms(try_strptime(CAST(day AS VARCHAR), '%Y%m%d')) AS version FROM member_profiles
  WHERE length(CAST(day AS VARCHAR)) = 8),
puts AS (
  SELECT row_key, family, qualifier, version, value FROM cell_puts
  UNION ALL SELECT name, 'info', 'age', version, CAST(age AS VARCHAR) FROM dated
  UNION ALL SELECT name, 'info', 'city', version, dst FROM dated
  UNION ALL SELECT name, 'info', 'gender', version, gender FROM dated
  UNION ALL SELECT name, 'info', 'color', version, favorite_color FROM dated),
c AS (
  SELECT row_key, family, qualifier, version, MAX(value) AS value FROM puts
  WHERE version IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) <= 5
"""

CELL_CHECK_AND_PUT_SQL = _COLLAPSED + """,
city AS (
  SELECT * FROM c WHERE family = 'info' AND qualifier = 'city'
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY version DESC) = 1)
SELECT k.row_key, COALESCE(value = 'Mordale', FALSE) AS applied,
       CASE WHEN value = 'Mordale' THEN 'Morholm' ELSE value END AS city,
       CASE WHEN value = 'Mordale' THEN version + 1 ELSE version END AS version
FROM (SELECT DISTINCT row_key FROM cell_puts) k LEFT JOIN city ON city.row_key = k.row_key
"""
