"""The user-defined function surface.

Each function has a native form (built-in expressions, JVM-side, kept in
whole-stage code generation) used by the jobs, and a registered form that
shows the extension point: a SQL function, a vectorized pandas aggregate or
a Python table function.  Registered Python forms are the slow path.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf

# label the name function puts in front of a value
NAME_LABEL = "Name: "


def prefix_name(col: Column, label: str = NAME_LABEL) -> Column:
    """``label`` + value; NULL becomes the text ``null``."""
    return F.concat(F.lit(label), F.coalesce(col, F.lit("null")))


def register_prefix_name(spark: SparkSession, label: str = NAME_LABEL) -> None:
    """``prefix_name(s)`` as a SQL function (no Python at run time)."""
    quoted = label.replace("'", "''")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION prefix_name(s STRING) RETURNS STRING "
        f"RETURN concat('{quoted}', coalesce(s, 'null'))"
    )


def plus(df: DataFrame, a: str, b: str) -> Column:
    """``a + b`` for exactly two INT columns, checked against the schema
    before anything runs; widened to BIGINT so it cannot wrap; NULL if
    either side is NULL."""
    for c in (a, b):
        if not isinstance(df.schema[c].dataType, T.IntegerType):
            raise TypeError(f"plus takes INT arguments; {c} is {df.schema[c].dataType.simpleString()}")
    return F.col(a).cast("bigint") + F.col(b).cast("bigint")


def int_avg(col: str) -> Column:
    """Average with long (truncating) division; NULL on no values."""
    return F.expr(f"sum({col}) div count({col})")


@pandas_udf(T.LongType())
def int_avg_pandas(values: pd.Series) -> int | None:
    """The same average as a vectorized grouped-aggregate UDF.  Grouped
    pandas aggregates get no partial aggregation, so the native form is the
    default."""
    v = values.dropna()
    if v.empty:
        return None
    total, n = int(v.astype("int64").sum()), len(v)
    q = abs(total) // n
    return q if total >= 0 else -q


def register_int_avg(spark: SparkSession) -> None:
    spark.udf.register("int_avg", int_avg_pandas)


def weighted_avg(x: str, w: str) -> Column:
    """``sum(x * w) / sum(w)`` as a double; NULL when the weights sum to 0."""
    return F.try_divide(F.sum(F.col(x) * F.col(w)).cast("double"), F.sum(F.col(w)).cast("double"))


def split_words(df: DataFrame, col: str, sep: str = " ", keep_empty_rows: bool = True) -> DataFrame:
    """One (word, length) row per word of ``col``; with ``keep_empty_rows`` a
    row without words keeps one row of NULLs (a left lateral join)."""
    words = F.split(F.col(col), sep)
    exploded = F.explode_outer(words) if keep_empty_rows else F.explode(words)
    out = df.select("*", exploded.alias("word"))
    return out.withColumn("length", F.length("word"))


@udtf(returnType=T.StructType([T.StructField("word", T.StringType()), T.StructField("length", T.IntegerType())]))
class SplitWords:
    """Python table function form of :func:`split_words`, for
    ``LATERAL split_words(text)`` in SQL."""

    def eval(self, text: str | None):
        if text is None:
            return
        for word in text.split(" "):
            yield word, len(word)


def register_split_words(spark: SparkSession) -> None:
    spark.udtf.register("split_words", SplitWords)
