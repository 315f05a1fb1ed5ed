"""Reports and exports over server logs, traffic logs and document text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.patterns import replace_groups, url_token
from tidemark.functions.text import java_split_literal, lines, strip_trailing
from tidemark.operators.relational import with_position
from tidemark.session import run_folder, use_utc
from tidemark.sources.logs import parse_access_log, parse_flow_log, request_times
from tidemark.sources.tables import load_table

LINE_SEP = "\n"


def hourly_hits_report(log_lines: DataFrame, day: str | None = None) -> DataFrame:
    """Requests per hour of day, all dates pooled unless ``day``
    (yyyy-MM-dd) is given.  Times are taken as written (no zone shift)."""
    times = request_times(log_lines)
    if day is not None:
        times = times.where(F.to_date("request_time") == F.lit(day).cast("date"))
    return times.groupBy(F.date_format("request_time", "HH").alias("hour")).agg(F.count(F.lit(1)).alias("hits"))


def route_lines(log_lines: DataFrame, keyword: str = "searchco", default: str = "other") -> DataFrame:
    """Tag each line with the route it is written to: ``keyword`` when the
    line contains it (case-sensitive), else ``default``."""
    return log_lines.select(
        F.when(F.col("line").contains(keyword), F.lit(keyword)).otherwise(F.lit(default)).alias("route"), "line"
    )


def write_routed(routed: DataFrame, path: str) -> None:
    """Each route becomes its own text output (``route=<name>/`` folder);
    duplicates are kept."""
    routed.write.mode("overwrite").option("lineSep", LINE_SEP).partitionBy("route").text(path)


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", LINE_SEP).text(path).select("route", F.col("value").alias("line"))


def write_compressed_text(log_lines: DataFrame, path: str, codec: str = "deflate") -> None:
    log_lines.select("line").write.mode("overwrite").option("compression", codec).option("lineSep", LINE_SEP).text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", LINE_SEP).text(path).select(F.col("value").alias("line"))


def traffic_totals_report(flow_lines: DataFrame) -> DataFrame:
    rows = parse_flow_log(flow_lines)
    return rows.groupBy("phone").agg(
        F.sum("up").alias("up_total"), F.sum("down").alias("down_total"), F.sum(F.col("up") + F.col("down")).alias("total")
    )


# phone prefix -> shard; other prefixes go to shard 4
PREFIX_SHARDS = {"136": 0, "137": 1, "138": 2, "139": 3}
OTHER_SHARD = 4


def traffic_by_prefix_report(flow_lines: DataFrame) -> DataFrame:
    totals = traffic_totals_report(flow_lines)
    prefix = F.substring("phone", 1, 3)
    shard = F.lit(OTHER_SHARD)
    for p, k in sorted(PREFIX_SHARDS.items(), key=lambda kv: -kv[1]):
        shard = F.when(prefix == p, F.lit(k)).otherwise(shard)
    return totals.select("phone", shard.cast("int").alias("shard"), "up_total", "down_total", "total")


def write_shards(by_prefix: DataFrame, path: str, shards: int = OTHER_SHARD + 1) -> None:
    """One Parquet output per shard, ``shard=<k>/``; shards without phones
    still get an (empty) output so that every shard exists."""
    by_prefix.write.mode("overwrite").partitionBy("shard").parquet(path)
    present = {r["shard"] for r in by_prefix.select("shard").distinct().collect()}
    empty = by_prefix.limit(0).drop("shard")
    for k in range(shards):
        if k not in present:
            empty.write.mode("overwrite").parquet(f"{path}/shard={k}")


def traffic_ranking_report(flow_lines: DataFrame, parts: int | None = None) -> DataFrame:
    """Raw traffic rows numbered by total descending, then upload ascending
    (then phone).  The global order is a range-partitioned sort with
    per-partition offsets (:func:`tidemark.operators.relational.with_position`),
    never a single-partition window."""
    rows = parse_flow_log(flow_lines).select("phone", "up", "down", (F.col("up") + F.col("down")).alias("total"))
    ranked = with_position(rows, [F.desc("total"), F.asc("up"), F.asc("phone")], "position", parts)
    return ranked.select("position", "phone", "up", "down", "total")


def word_count_report(docs: DataFrame, col: str = "text") -> DataFrame:
    """Case-sensitive counts of words split on single spaces (Java rules:
    trailing empty tokens dropped, an empty line is one empty word)."""
    line = docs.select(F.explode(lines(F.col(col))).alias("line")).withColumn("_s", strip_trailing(F.col("line"), " "))
    words = line.select(F.explode(java_split_literal(F.col("line"), " ", F.col("_s"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def referrer_search_terms_report(log_lines: DataFrame, site: str = "searchco", param: str = "wd") -> DataFrame:
    """Search terms that brought visitors from the search site: the first
    part of the ``param`` query parameter of each valid line's referrer,
    counted per term."""
    parsed = parse_access_log(log_lines)[0].where(F.col("referrer").contains(site))
    term = url_token(F.col("referrer"), param, "{}")
    return (
        parsed.select(term.alias("term"))
        .where(F.col("term").isNotNull() & (F.col("term") != ""))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("searches"))
    )


# ---------------------------------------------------------------- entry points


def _access(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, tables_dir, "access_log")


def run_access_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines; lines that do not parse are kept as raw text in a
    quarantine folder."""
    parsed, bad = parse_access_log(_access(spark, tables_dir))
    bad.write.mode("overwrite").option("lineSep", LINE_SEP).text(f"{run_folder(spark, 'access_log_parse')}/quarantine")
    return parsed


def run_referrer_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return referrer_search_terms_report(_access(spark, tables_dir))


def run_log_hourly_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_hits_report(_access(spark, tables_dir))


def run_routed_log_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = run_folder(spark, "routed_log_sink")
    write_routed(route_lines(_access(spark, tables_dir)), path)
    return read_routed(spark, path)


def run_compressed_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = run_folder(spark, "compressed_text_export")
    write_compressed_text(_access(spark, tables_dir), path)
    return read_text(spark, path)


def masked_traffic_report(lines: DataFrame) -> DataFrame:
    """Log lines with the middle digits of every phone number starred out; all else stays as it is."""
    return lines.select(replace_groups(F.col("line"), "(?<![0-9])(1[0-9]{2})[0-9]{4}([0-9]{4})(?![0-9])", "$1****$2").alias("line"))


def run_traffic_log_masked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return masked_traffic_report(load_table(spark, tables_dir, "flow_log"))


def run_traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic_totals_report(load_table(spark, tables_dir, "flow_log"))


def run_traffic_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = run_folder(spark, "traffic_by_prefix")
    write_shards(traffic_by_prefix_report(load_table(spark, tables_dir, "flow_log")), path)
    back = spark.read.parquet(path)
    return back.select("phone", F.col("shard").cast("int").alias("shard"), "up_total", "down_total", "total")


def run_traffic_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic_ranking_report(load_table(spark, tables_dir, "flow_log"))


def run_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count_report(load_table(spark, tables_dir, "documents"))


# ---------------------------------------------------------------- the same results as DuckDB SQL

ACCESS_LOG_PARSE_SQL = """
WITH s AS (SELECT string_split(line, ' ') AS f FROM access_log),
t AS (SELECT f, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts FROM s WHERE len(f) = 10)
SELECT f[1] AS ip, ts AS request_time, f[6] AS method, f[7] AS path, NULLIF(f[8], '-') AS referrer,
       CAST(f[9] AS INTEGER) AS status, CAST(f[10] AS BIGINT) AS bytes
FROM t
WHERE ts IS NOT NULL AND regexp_full_match(f[9], '[+-]?[0-9]+') AND regexp_full_match(f[10], '[+-]?[0-9]+')
  AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL AND TRY_CAST(f[10] AS BIGINT) IS NOT NULL
"""

LOG_HOURLY_HITS_SQL = """
WITH t AS (SELECT try_strptime(string_split(line, ' ')[4], '%d/%m/%Y:%H:%M:%S') AS ts FROM access_log)
SELECT strftime(ts, '%H') AS hour, CAST(COUNT(*) AS BIGINT) AS hits FROM t WHERE ts IS NOT NULL GROUP BY 1
"""

ROUTED_LOG_SINK_SQL = """
SELECT CASE WHEN contains(line, 'searchco') THEN 'searchco' ELSE 'other' END AS route, line FROM access_log
"""

COMPRESSED_TEXT_EXPORT_SQL = "SELECT line FROM access_log"

_FLOW_ROWS = """
WITH s AS (SELECT string_split(line, chr(9)) AS f FROM flow_log),
r AS (SELECT trim(f[2]) AS phone, f[len(f) - 2] AS up_t, f[len(f) - 1] AS down_t FROM s WHERE len(f) >= 7),
v AS (SELECT phone, CAST(up_t AS BIGINT) AS up, CAST(down_t AS BIGINT) AS down FROM r
      WHERE regexp_full_match(up_t, '[+-]?[0-9]+') AND regexp_full_match(down_t, '[+-]?[0-9]+'))
"""

TRAFFIC_TOTALS_SQL = _FLOW_ROWS + """
SELECT phone, CAST(SUM(up) AS BIGINT) AS up_total, CAST(SUM(down) AS BIGINT) AS down_total,
       CAST(SUM(up + down) AS BIGINT) AS total
FROM v GROUP BY 1
"""

TRAFFIC_BY_PREFIX_SQL = f"""
WITH t AS ({TRAFFIC_TOTALS_SQL})
SELECT phone, CAST(CASE substr(phone, 1, 3) WHEN '136' THEN 0 WHEN '137' THEN 1 WHEN '138' THEN 2
                    WHEN '139' THEN 3 ELSE 4 END AS INTEGER) AS shard, up_total, down_total, total
FROM t
"""

TRAFFIC_RANKING_SQL = _FLOW_ROWS + """
SELECT row_number() OVER (ORDER BY up + down DESC, up, phone) AS position, phone, up, down, up + down AS total FROM v
"""

WORD_COUNT_SQL = """
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents),
w AS (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM l)
SELECT word, CAST(COUNT(*) AS BIGINT) AS word_count FROM w GROUP BY 1
"""

REFERRER_SEARCH_TERMS_SQL = f"""
WITH p AS ({ACCESS_LOG_PARSE_SQL}),
t AS (SELECT split_part(regexp_extract(split_part(referrer, '#', 1), '[?&]wd=([^&]*)', 1), ',', 1) AS term
      FROM p WHERE contains(referrer, 'searchco'))
SELECT term, CAST(COUNT(*) AS BIGINT) AS searches FROM t WHERE term <> '' GROUP BY 1
"""

#: Digits next to a phone number would take part in two matches, so every run of digits is looked at by itself.
TRAFFIC_LOG_MASKED_SQL = """
WITH runs AS (SELECT line, regexp_extract_all(line, '[0-9]+|[^0-9]+') AS parts FROM flow_log)
SELECT array_to_string(list_transform(parts, lambda p:
         CASE WHEN regexp_full_match(p, '1[0-9]{10}') THEN left(p, 3) || '****' || right(p, 4) ELSE p END), '') AS line
FROM runs
"""
