"""Sensor reports against their SQL statements, with tiny sub-ranges so that the
cross-task stitching of running values is exercised."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck, duck_rows, spark_rows
from tidemark.plans import sensors as s
from tidemark.sources.tables import load_table

SMALL = 37  # rows per sub-range: forces many sub-ranges per sensor

CASES = [
    (lambda r: s.running_count_report(r, SMALL), s.RUNNING_COUNT_SQL),
    (lambda r: s.rolling_sum_report(r, SMALL), s.ROLLING_SUM_SQL),
    (lambda r: s.rolling_max_report(r, SMALL), s.ROLLING_MAX_SQL),
    (lambda r: s.rolling_max_row_report(r, SMALL), s.ROLLING_MAX_ROW_SQL),
    (lambda r: s.rolling_average_report(r, SMALL), s.ROLLING_AVERAGE_SQL),
    (lambda r: s.rolling_top_report(r, 3, SMALL), s.ROLLING_TOP3_SQL),
    (lambda r: s.rolling_histogram_report(r, SMALL), s.ROLLING_HISTOGRAM_SQL),
    (lambda r: s.jump_alert_report(r, 10, SMALL), s.JUMP_ALERT_SQL),
    (lambda r: s.last_high_value_report(r, 60, 10, SMALL), s.LAST_HIGH_VALUE_SQL),
    (lambda r: s.deadline_timer_report(r, 3, 5, SMALL), s.DEADLINE_TIMER_SQL),
    (lambda r: s.sum_changelog_report(r, SMALL), s.SUM_CHANGELOG_SQL),
    (lambda r: s.count_window_report(r, 5, 2, SMALL), s.COUNT_WINDOW_SQL),
    (lambda r: s.sessions_report(r, 5, 60), s.SESSIONS_SQL),
    (lambda r: s.dynamic_sessions_report(r, 60), s.DYNAMIC_SESSIONS_SQL),
    (lambda r: s.stream_dedup_report(r), s.STREAM_DEDUP_SQL),
    (lambda r: s.latest_per_sensor(r), s.LATEST_PER_SENSOR_SQL),
    (lambda r: s.top2_levels_report(r), s.TOP2_LEVELS_SQL),
    (lambda r: s.tumbling_counts_report(r), s.TUMBLING_COUNTS_SQL),
    (lambda r: s.sliding_sums_report(r), s.SLIDING_SUMS_SQL),
    (lambda r: s.window_reduce_report(r), s.WINDOW_REDUCE_SQL),
    (lambda r: s.window_average_report(r), s.WINDOW_AVERAGE_SQL),
    (lambda r: s.window_contents_report(r), s.WINDOW_CONTENTS_SQL),
    (lambda r: s.window_top_levels_report(r), s.WINDOW_TOP_LEVELS_SQL),
    (lambda r: s.threshold_alert_report(r)[0], s.THRESHOLD_ALERT_SQL),
]


@pytest.mark.parametrize("case", range(len(CASES)))
def test_sensor_report_matches_sql(spark, odd, case):
    build, sql = CASES[case]
    readings = load_table(spark, odd, "sensor_readings").select(*s.READING_COLUMNS)
    assert_same_rows(spark_rows(build(readings)), duck_rows(duck(odd), sql))


def test_last_high_value_expires_and_skips_missing_levels(spark):
    rows = [
        (0, "a", 0, 12, None), (1, "a", 60, None, 12), (2, "a", 100, 3, 12), (2, "a", 100, 3, 12), (3, "a", 161, 15, None), (4, "a", 170, 1, 15),
        (5, "a", None, 2, 15), (6, "a", 900, 20, 15), (7, "a", 961, None, None), (8, "a", 962, 4, None), (0, None, 0, 30, None), (9, None, 9, 5, 30),
    ]
    readings = spark.createDataFrame([r[:4] for r in rows], "seq long, sensor_id string, ts long, vc int")
    for bucket_rows in (2, 100):
        found = s.last_high_value_report(readings, 60, 10, bucket_rows).collect()
        assert sorted(map(str, map(tuple, found))) == sorted(str((seq, sensor, vc, stored)) for seq, sensor, _, vc, stored in rows)


def test_lateness_splits_input_once(spark, odd):
    readings = load_table(spark, odd, "sensor_readings").select(*s.READING_COLUMNS)
    counts, late = s.allowed_lateness_report(readings)
    con = duck(odd)
    assert_same_rows(spark_rows(counts), duck_rows(con, s.ALLOWED_LATENESS_SQL))
    assert_same_rows(spark_rows(late), duck_rows(con, s.LATE_ROWS_SQL))
    accepted = counts.agg(F.sum("readings")).first()[0]
    assert accepted + late.count() == readings.count()


def test_dynamic_threshold(spark, odd):
    readings = load_table(spark, odd, "sensor_readings").select(*s.READING_COLUMNS)
    rules = load_table(spark, odd, "threshold_rules")
    got = spark_rows(s.dynamic_threshold_report(readings, rules))
    assert_same_rows(got, duck_rows(duck(odd), s.DYNAMIC_THRESHOLD_SQL))


def java_hash(text: str) -> int:
    h = 0
    data = text.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_jvm_hash_matches_java_rule(spark):
    # made-up ids, including an empty id and characters outside the BMP
    ids = ["s1", "", "sensor-Ω", "😀x", "a" * 40]
    df = spark.createDataFrame([(i, 0, 0, 0) for i in ids], "sensor_id string, seq long, ts long, vc int")
    got = dict(spark_rows(s.jvm_hash_report(df)))
    assert got == {i: java_hash(i) for i in ids}
    assert got["s1"] == 3614


def test_count_window_example(spark):
    rows = [(i, "a", i, i) for i in range(1, 8)]
    df = spark.createDataFrame(rows, "seq long, sensor_id string, ts long, vc int")
    got = sorted(spark_rows(s.count_window_report(df, 5, 2, bucket_rows=2)))
    assert [(r[2], r[3]) for r in got] == [(1, 2), (1, 4), (2, 6)]


def test_rule_ranges_across_months(spark):
    import datetime as dt

    base = dt.datetime(2024, 1, 1)
    # made-up rules: two share a start (the larger rule_id wins), starts span several months
    rules = [(1, base, 5), (2, base, 7), (3, base + dt.timedelta(days=45), 9), (4, base + dt.timedelta(days=100), 11)]
    df = spark.createDataFrame(rules, "rule_id long, valid_from timestamp, threshold int")
    got = sorted((r["valid_from"], r["threshold"], r["valid_to"]) for r in s.rule_ranges(df).collect())
    assert got == [
        (base, 7, base + dt.timedelta(days=45)),
        (base + dt.timedelta(days=45), 9, base + dt.timedelta(days=100)),
        (base + dt.timedelta(days=100), 11, None),
    ]
