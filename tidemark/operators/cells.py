"""A sparse, versioned wide-column store kept as a long table
``(row_key, family, qualifier, version, value)``.

A cell is ``(row_key, family, qualifier)``; each put adds a version.  Every
operation is a grouped aggregate or a join on the cell key, so a hot row key
is spread over its cells and combined map-side.  Filters on the key columns
commute with the per-cell steps and are applied first, so they reach the
Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ranking import top_n_per_group

CELL = ["row_key", "family", "qualifier"]
COLUMNS = [*CELL, "version", "value"]


def collapse_versions(puts: DataFrame) -> DataFrame:
    """Puts to one cell with the same version collapse to one; the greatest
    value in byte order wins."""
    return puts.groupBy(*CELL, "version").agg(F.max("value").alias("value"))


def retain_versions(cells: DataFrame, keep: int = 5) -> DataFrame:
    """The ``keep`` newest versions of every cell (after collapsing)."""
    ranked = top_n_per_group(collapse_versions(cells), CELL, [F.desc("version")], keep, rank_col="_r")
    return ranked.select(*COLUMNS)


def newest_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every cell: one aggregate, since ordering by
    (version, value) picks the largest version and, among puts of that
    version, the greatest value."""
    best = cells.groupBy(*CELL).agg(F.max(F.struct("version", "value")).alias("_v"))
    return best.select(*CELL, F.col("_v.version").alias("version"), F.col("_v.value").alias("value"))


def get_cells(cells: DataFrame, row_keys: Sequence[str], family: str | None = None, keep: int = 5) -> DataFrame:
    """All retained versions of the given row keys (optionally one family)."""
    cond = F.col("row_key").isin(list(row_keys))
    if family is not None:
        cond = cond & (F.col("family") == family)
    return retain_versions(cells.where(cond), keep)


def scan_range(cells: DataFrame, start: str, stop: str) -> DataFrame:
    """Newest cells with ``start <= row_key < stop`` (byte order)."""
    return newest_cells(cells.where((F.col("row_key") >= start) & (F.col("row_key") < stop)))


def filter_rows(cells: DataFrame, family: str, qualifier: str, value: str) -> DataFrame:
    """Whole rows (all newest cells) whose newest ``family:qualifier`` equals
    ``value`` or that have no such cell: a row is dropped only when the
    column exists with another value."""
    newest = newest_cells(cells)
    mismatch = newest.where(
        (F.col("family") == family) & (F.col("qualifier") == qualifier) & (F.col("value") != value)
    ).select("row_key")
    return newest.join(mismatch, "row_key", "left_anti")


def filter_cells(cells: DataFrame, family: str, qualifier: str, value: str) -> DataFrame:
    """Cell-only mode: just the matching newest cells."""
    newest = newest_cells(cells)
    return newest.where((F.col("family") == family) & (F.col("qualifier") == qualifier) & (F.col("value") == value))


def delete_newest(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Remove the newest version of each target cell (``targets`` holds cell
    keys); other versions and cells stay."""
    collapsed = collapse_versions(cells)
    newest = collapsed.join(targets.select(*CELL).distinct(), CELL, "left_semi").groupBy(*CELL).agg(
        F.max("version").alias("version")
    )
    return collapsed.join(newest, [*CELL, "version"], "left_anti")


def delete_all(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Remove every version of each target cell."""
    return cells.join(targets.select(*CELL).distinct(), CELL, "left_anti")


def put_cells(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Add puts as new versions."""
    return cells.unionByName(puts.select(*COLUMNS))


def row_puts(rows: DataFrame, row_key: str, family: str, version: Column, fields: dict[str, Column]) -> DataFrame:
    """Wide rows as puts: one for each of ``fields`` (qualifier: value) that isn't NULL."""
    cells = F.array(*[F.struct(F.lit(qualifier).alias("qualifier"), value.cast("string").alias("value")) for qualifier, value in fields.items()])
    puts = rows.select(F.col(row_key).alias("row_key"), F.lit(family).alias("family"), version.alias("version"), F.inline(cells))
    return puts.where("value is not null").select(*COLUMNS)


def check_and_put(cells: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Put ``value`` into cells whose current value is exactly ``expected``.

    ``requests`` has at most one row per cell.  Returns the new puts, each one
    version above the current one, and per request whether it was ``applied``
    with the cell's ``value`` and ``version`` afterwards (NULL: no such cell).
    """
    asked = requests.select(*CELL, "expected", F.col("value").alias("new"))
    current = newest_cells(cells.join(requests.select(*CELL), CELL, "left_semi"))
    met = asked.join(current, CELL, "left").withColumn("applied", F.coalesce(F.col("value") == F.col("expected"), F.lit(False)))
    after = met.select(*CELL, "applied", (F.col("version") + F.col("applied").cast("long")).alias("version"), F.expr("if(applied, new, value)").alias("value"))
    return after.where("applied").select(*COLUMNS), after


def create_cell_table(spark, name: str, families: Sequence[str], location: str) -> None:
    """A cell table partitioned by family; at least one family is required."""
    if not families:
        raise ValueError("a cell table needs at least one family")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} (row_key STRING, qualifier STRING, version BIGINT, value STRING, family STRING) "
        f"USING parquet PARTITIONED BY (family) LOCATION '{location}'"
    )


def cell_table_exists(spark, name: str) -> bool:
    return spark.catalog.tableExists(name)


def drop_cell_table(spark, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")
