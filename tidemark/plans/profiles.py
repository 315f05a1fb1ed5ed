"""Member-profile jobs: merges, schema rewrites, latest rows, and the JSON,
field-map and Avro forms of member records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.tables import latest_per_key, merge_by_key, rename_columns, split_ambiguous
from tidemark.session import run_folder
from tidemark.sources.files import read_avro, register_table, write_avro
from tidemark.sources.tables import load_table

MEMBER_UPDATE_COLUMNS = ["age", "dst", "day"]
NAME_PARTS = ["firstname", "middlename", "lastname"]


def merge_members(spark: SparkSession, target: DataFrame, changes: DataFrame, table: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Merge ``changes`` into ``target`` by name, write the result to a new
    location and register it as ``table``.  Change rows whose name occurs
    more than once are not applied; they are written to ``folder/quarantine``.
    Returns (the registered table, the quarantined rows)."""
    ok, ambiguous = split_ambiguous(changes.select("name", *MEMBER_UPDATE_COLUMNS), "name")
    merged = merge_by_key(target, ok, "name", MEMBER_UPDATE_COLUMNS)
    merged.write.mode("overwrite").parquet(f"{folder}/merged")
    ambiguous.write.mode("overwrite").parquet(f"{folder}/quarantine")
    register_table(spark, table, f"{folder}/merged")
    return spark.table(table), spark.read.parquet(f"{folder}/quarantine")


def rewrite_schema(spark: SparkSession, table: str, renames: dict[str, str], folder: str) -> DataFrame:
    """Rename columns of a registered table: the renamed data is written to a
    new location and the name is registered again over it."""
    renamed = rename_columns(spark.table(table), renames)
    renamed.write.mode("overwrite").parquet(f"{folder}/v2")
    register_table(spark, table, f"{folder}/v2")
    return spark.table(table)


def flatten_name(members: DataFrame) -> DataFrame:
    return members.select("name", *[F.col(f"full_name.{p}").alias(p) for p in NAME_PARTS])


def tags_json(members: DataFrame, sep: str = "#", marker: str = "@") -> DataFrame:
    """``#``-separated tags to a JSON array: empty items dropped, the marker
    removed from every item, order and repeats kept."""
    items = F.filter(F.split(F.col("tags"), sep, -1), lambda x: x != "")
    clean = F.transform(items, lambda x: F.replace(x, F.lit(marker), F.lit("")))
    return members.select("name", F.when(F.col("tags").isNotNull(), F.to_json(clean)).alias("tags_json"))


def members_json(members: DataFrame, exclude: tuple[str, ...] = ("salary",)) -> DataFrame:
    """Each member as a JSON object without the excluded columns; NULL fields
    are left out."""
    kept = [c for c in members.columns if c not in exclude]
    return members.select("name", F.to_json(F.struct(*kept)).alias("json"))


def field_pairs(members: DataFrame) -> DataFrame:
    """One (name, field, value) row per non-NULL field; struct fields appear
    as ``parent.child``; values are text (numbers in plain decimal)."""
    pairs = []
    for field in members.schema.fields:
        if field.dataType.typeName() == "struct":
            for sub in field.dataType.fields:
                path = f"{field.name}.{sub.name}"
                pairs.append(F.struct(F.lit(path).alias("field"), F.col(path).cast("string").alias("value")))
        else:
            pairs.append(F.struct(F.lit(field.name).alias("field"), F.col(field.name).cast("string").alias("value")))
    exploded = members.select("name", F.explode(F.array(*pairs)).alias("p"))
    return exploded.where(F.col("p.value").isNotNull()).select("name", "p.field", "p.value")


def from_field_pairs(pairs: DataFrame, record_key: str, schema) -> DataFrame:
    """Rebuild records from (key, field, value) rows; ``record_key`` names a
    column identifying the original record."""
    maps = pairs.groupBy(record_key).agg(F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("m"))
    cols = []
    for field in schema.fields:
        if field.dataType.typeName() == "struct":
            cols.append(
                F.when(
                    F.exists(F.map_keys("m"), lambda k: k.startswith(field.name + ".")),
                    F.struct(*[F.col("m")[f"{field.name}.{s.name}"].cast(s.dataType).alias(s.name) for s in field.dataType.fields]),
                ).alias(field.name)
            )
        else:
            cols.append(F.col("m")[field.name].cast(field.dataType).alias(field.name))
    return maps.select(record_key, *cols)


def integer_average_age(members: DataFrame) -> DataFrame:
    """Average age per gender with integer division (toward zero)."""
    return members.groupBy("gender").agg(
        F.expr("sum(age) div count(age)").alias("avg_age"), F.count(F.lit(1)).alias("members")
    )


# ---------------------------------------------------------------- entry points


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "member_profiles")


def run_profile_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "profile_merge")
    table = "member_profiles_" + folder.rsplit("-", 1)[1]
    members = _members(spark, tables_dir)
    members.write.mode("overwrite").parquet(f"{folder}/v1")
    register_table(spark, table, f"{folder}/v1")
    merged, _ = merge_members(spark, spark.table(table), load_table(spark, tables_dir, "member_updates"), table, folder)
    return merged


def run_profile_schema_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "profile_schema_rewrite")
    table = "member_profiles_" + folder.rsplit("-", 1)[1]
    _members(spark, tables_dir).write.mode("overwrite").parquet(f"{folder}/v1")
    register_table(spark, table, f"{folder}/v1")
    return rewrite_schema(spark, table, {"dst": "home_city", "day": "changed_day"}, folder)


def run_latest_profile_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_per_key(_members(spark, tables_dir), "name", "day")


def run_profile_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_name(_members(spark, tables_dir))


def run_profile_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags_json(_members(spark, tables_dir))


def run_profile_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members_json(_members(spark, tables_dir))


def run_profile_field_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field_pairs(_members(spark, tables_dir))


def run_member_integer_average_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integer_average_age(_members(spark, tables_dir))


def run_profile_avro_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "profile_avro_round_trip")
    members = _members(spark, tables_dir)
    write_avro(members, folder, required=("name",), record_name="Member")
    return read_avro(spark, folder, members.schema, required=("name",), record_name="Member")


# ---------------------------------------------------------------- the same results as DuckDB SQL

PROFILE_MERGE_SQL = """
WITH ok AS (SELECT name, age, dst, day FROM member_updates
            WHERE name IN (SELECT name FROM member_updates GROUP BY 1 HAVING COUNT(*) = 1))
SELECT t.name, o.age, o.dst, o.day, t.full_name, t.gender, t.salary, t.favorite_number, t.favorite_color, t.tags
FROM member_profiles t JOIN ok o USING (name)
UNION ALL
SELECT * FROM member_profiles WHERE name NOT IN (SELECT name FROM ok)
UNION ALL
SELECT name, age, dst, day, NULL, NULL, NULL, NULL, NULL, NULL FROM ok
WHERE name NOT IN (SELECT name FROM member_profiles)
"""

PROFILE_SCHEMA_REWRITE_SQL = """
SELECT name, age, dst AS home_city, day AS changed_day, full_name, gender, salary, favorite_number, favorite_color, tags
FROM member_profiles
"""

PROFILE_FLATTEN_SQL = """
SELECT name, full_name.firstname AS firstname, full_name.middlename AS middlename, full_name.lastname AS lastname
FROM member_profiles
"""

PROFILE_TAGS_SQL = """
SELECT name,
       CASE WHEN tags IS NULL THEN NULL ELSE
         '[' || COALESCE(array_to_string(list_transform(list_filter(string_split(tags, '#'), lambda x: x <> ''),
                                                  lambda x: '"' || replace(x, '@', '') || '"'), ','), '') || ']' END
         AS tags_json
FROM member_profiles
"""

MEMBER_INTEGER_AVERAGE_AGE_SQL = """
SELECT gender, CAST(trunc(SUM(age) / COUNT(age)) AS BIGINT) AS avg_age, CAST(COUNT(*) AS BIGINT) AS members
FROM member_profiles GROUP BY gender
"""

PROFILE_AVRO_ROUND_TRIP_SQL = "SELECT * FROM member_profiles"
