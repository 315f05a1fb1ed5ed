"""Raw server and traffic log lines to typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"
ACCESS_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"


def _integer(text, kind: str = "bigint"):
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(kind))


def parse_access_log(lines: DataFrame, col: str = "line") -> tuple[DataFrame, DataFrame]:
    """``ip - - dd/MM/yyyy:HH:mm:ss +0000 method path referrer status bytes``.

    A valid line has exactly ten space-separated fields, a parsable time,
    and integer status and byte count.  Other lines are quarantined with
    their raw text.
    """
    f = F.split(F.col(col), " ")
    time = F.try_to_timestamp(F.get(f, 3), F.lit(ACCESS_TIME_FORMAT))
    status = _integer(F.get(f, 8), "int")
    size = _integer(F.get(f, 9), "bigint")
    ok = F.coalesce((F.size(f) == 10) & time.isNotNull() & status.isNotNull() & size.isNotNull(), F.lit(False))
    tagged = lines.withColumn("_ok", ok)
    parsed = tagged.where("_ok").select(
        F.get(f, 0).alias("ip"),
        time.alias("request_time"),
        F.get(f, 5).alias("method"),
        F.get(f, 6).alias("path"),
        F.when(F.get(f, 7) != "-", F.get(f, 7)).alias("referrer"),
        status.alias("status"),
        size.alias("bytes"),
    )
    return parsed, tagged.where(~F.col("_ok")).select(F.col(col).alias("line"))


def request_times(lines: DataFrame, col: str = "line") -> DataFrame:
    """The request time (fourth field) of every line whose time parses."""
    time = F.try_to_timestamp(F.get(F.split(F.col(col), " "), 3), F.lit(ACCESS_TIME_FORMAT))
    return lines.select(time.alias("request_time")).where(F.col("request_time").isNotNull())


def parse_flow_log(lines: DataFrame, col: str = "line") -> DataFrame:
    """``id, phone, ip, [host,] ..., up, down, status`` tab-separated lines.

    Lines without a host carry extra empty fields, so ``up`` and ``down`` are
    taken as the third- and second-last fields.  Lines with fewer than seven
    fields or non-integer traffic are skipped.
    """
    f = F.split(F.col(col), "\t")
    up = _integer(F.try_element_at(f, F.lit(-3)))
    down = _integer(F.try_element_at(f, F.lit(-2)))
    rows = lines.select(
        F.trim(F.get(f, 1)).alias("phone"), up.alias("up"), down.alias("down"), (F.size(f) >= 7).alias("_wide")
    )
    return rows.where(F.col("_wide") & F.col("up").isNotNull() & F.col("down").isNotNull()).drop("_wide")
