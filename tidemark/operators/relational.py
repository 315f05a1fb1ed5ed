"""General relational operators that are more than one Spark call.

Plain projections, filters, joins of every kind, unions, intersections,
distinct, sorting, limits and samples are single DataFrame calls
(``select``, ``where``, ``join(..., how)``, ``unionByName``, ``intersect``,
``distinct``, ``orderBy``, ``limit``, ``sample``) and are used directly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.running import running
from tidemark.session import cut_lineage


def cogroup(frames: dict[str, DataFrame], key: str, value: str) -> DataFrame:
    """One row per key with one list of ``value`` per input (empty when the
    key is absent there): a tagged union and a single grouped aggregate, so
    one shuffle however many inputs.  Each list holds all of a key's rows of
    that input, so it is bounded by the busiest key."""
    tagged = reduce(
        DataFrame.unionByName,
        [df.select(F.col(key), F.lit(tag).alias("_tag"), F.col(value).alias("_v")) for tag, df in frames.items()],
    )
    return tagged.groupBy(key).agg(*[F.collect_list(F.when(F.col("_tag") == tag, F.col("_v"))).alias(tag) for tag in frames])


def subtract_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` that equal no row of ``b`` (NULLs compare equal); other
    duplicates of ``a`` are kept, unlike ``subtract`` (distinct) and
    ``exceptAll`` (multiset)."""
    other = b.distinct()
    cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(other[c]) for c in a.columns])
    return a.join(other, cond, "left_anti")


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position", parts: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` without a single-partition window.

    Rows are range-partitioned and sorted (a unique tie-break keeps the order
    total), the partitions are checkpointed so both passes see one layout,
    and each row's position is its rank inside its partition plus the sizes
    of all earlier partitions.
    """
    spark = df.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    full = list(order) + [F.asc("_tie")]
    ranged = keyed.repartitionByRange(parts, *full).sortWithinPartitions(*full).withColumn("_part", F.spark_partition_id())
    ranged = cut_lineage(ranged).withColumn("_local", F.monotonically_increasing_id())
    numbered = running(ranged, [], ["_local"], {name: ("sum", F.lit(1))}, F.col("_part"))
    return numbered.withColumn(name, F.col(name).cast("bigint")).drop("_tie", "_part", "_local")


def zip_rows(a: DataFrame, b: DataFrame, order_a: Sequence[Column], order_b: Sequence[Column]) -> DataFrame:
    """Pair the i-th row of ``a`` with the i-th row of ``b`` (each in its
    order); inputs of different sizes are an error."""
    na, nb = a.count(), b.count()
    if na != nb:
        raise ValueError(f"cannot zip {na} rows with {nb} rows")
    pa = with_position(a, order_a, "_pos")
    pb = with_position(b, order_b, "_pos")
    return pa.join(pb, "_pos").orderBy("_pos").drop("_pos")


def two_level_aggregate(
    df: DataFrame, keys: Sequence[str], bucket: Column, value: str, inner: Callable[[Column], Column], outer: Callable[[Column], Column]
) -> DataFrame:
    """Aggregate within ``(keys, bucket)`` first and across buckets second,
    e.g. the maximum per partition summed over partitions.  The bucket is an
    explicit column, so the result does not depend on the physical layout."""
    first = df.groupBy(*keys, bucket.alias("_bucket")).agg(inner(F.col(value)).alias("_inner"))
    return first.groupBy(*keys).agg(outer(F.col("_inner")).alias(value))


def seeded_fold(df: DataFrame, col: str, zero: int, buckets: int) -> DataFrame:
    """A sum fold whose zero value is applied once per bucket and once more
    for the final merge: ``total + zero * (buckets + 1)``."""
    return df.agg((F.coalesce(F.sum(col), F.lit(0)) + F.lit(zero) * (buckets + 1)).alias(col))


def group_values(df: DataFrame, key: Column | str, value: str) -> DataFrame:
    """Sorted list of values per key (``groupBy``/``groupByKey``); each list is
    as long as its key's rows, so it is bounded by the busiest key."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias("values"))


def bucket_summary(df: DataFrame, bucket: Column, value: str) -> tuple[DataFrame, DataFrame]:
    """Per explicit bucket: all values (sorted) and their maximum; and the sum
    of the maxima.  The bucket stands for a partition, made explicit so the
    result is repeatable."""
    per = df.groupBy(bucket.alias("bucket")).agg(
        F.sort_array(F.collect_list(value)).alias("values"), F.max(value).alias("max_value")
    )
    return per, per.agg(F.sum("max_value").alias("sum_of_max"))


def assign_shard(df: DataFrame, col: str, rule: dict | int | Sequence, default: int | None = None, name: str = "shard") -> DataFrame:
    """Shard column from a rule: a dict of value -> shard with a default, an
    integer n (non-negative modulo), or ascending split points (range)."""
    c = F.col(col)
    if isinstance(rule, dict):
        expr = F.lit(default)
        for value, shard in rule.items():
            expr = F.when(c == F.lit(value), F.lit(shard)).otherwise(expr)
    elif isinstance(rule, int):
        numeric = df.schema[col].dataType.typeName() in ("integer", "long", "short", "byte")
        expr = F.pmod(c if numeric else F.hash(c), F.lit(rule))
    else:
        expr = F.lit(len(rule))
        for i, point in reversed(list(enumerate(rule))):
            expr = F.when(c < F.lit(point), F.lit(i)).otherwise(expr)
    return df.withColumn(name, expr.cast("int"))


def redistribute(df: DataFrame, n: int | None = None, by: Sequence[str] = (), mode: str = "hash") -> DataFrame:
    """Change the layout only: ``shrink`` (coalesce, no shuffle), ``hash``
    (by columns or round-robin), ``range`` (sorted ranges) or ``random``."""
    if mode == "shrink":
        return df.coalesce(n)
    if mode == "range":
        return df.repartitionByRange(n, *by)
    if mode == "random":
        # a hash of the whole row: spread like random, but a retried task
        # sends every row to the same place again
        return df.repartition(n, F.xxhash64(*df.columns))
    return df.repartition(n, *by) if by else df.repartition(n)


def with_partition(df: DataFrame, keep: int | None = None) -> DataFrame:
    """Tag rows with the partition holding them, or keep one partition."""
    tagged = df.withColumn("partition_id", F.spark_partition_id())
    return tagged if keep is None else tagged.where(F.col("partition_id") == keep)


def split_columns(df: DataFrame, col: str, sep: str, fields: dict[str, int], regex: bool = False) -> DataFrame:
    """Split ``col`` on ``sep`` into named fields by 1-based position; negative
    positions count from the end; a missing position gives NULL; no
    trimming."""
    import re

    parts = F.split(F.col(col), sep if regex else re.escape(sep))
    return df.select("*", *[F.try_element_at(parts, F.lit(pos)).alias(name) for name, pos in fields.items()])


def flat_map(df: DataFrame, items: Column, name: str = "item", keep_empty: bool = False) -> DataFrame:
    """One row per item of an array expression; a scalar wrapped in
    ``F.array`` counts as a one-item list and ``F.when`` can emit 0, 1 or 2."""
    return df.select("*", (F.explode_outer(items) if keep_empty else F.explode(items)).alias(name))


def map_batches(df: DataFrame, fn: Callable[[Iterable], Iterable], schema, arrow: bool = True) -> DataFrame:
    """Per-task iterator transform with set-up and tear-down around the
    iteration (``mapInArrow`` record batches, or pandas frames)."""
    return df.mapInArrow(fn, schema) if arrow else df.mapInPandas(fn, schema)


def count_by(df: DataFrame, *cols: str) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("count"))


def tag_first_match(df: DataFrame, rules: Sequence[tuple[str, Column]], default: str, name: str = "route") -> DataFrame:
    """Tag each row with the first rule whose condition holds (else
    ``default``); each output is then ``where(route == tag)``."""
    expr = F.lit(default)
    for tag, cond in reversed(list(rules)):
        expr = F.when(cond, F.lit(tag)).otherwise(expr)
    return df.withColumn(name, expr)


def materialize(df: DataFrame, level=None, cut: bool = False) -> DataFrame:
    """Compute once for several outputs: persist at ``level`` (memory and
    disk by default), or cut the lineage with a reliable checkpoint."""
    from pyspark import StorageLevel

    if cut:
        return cut_lineage(df)
    return df.persist(level or StorageLevel.MEMORY_AND_DISK)


def sql_over(spark, text: str, **views: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views (batch or
    stream)."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
