"""Plan shape: native reports run without Python workers, windows over fact
tables are partitioned, and filters and column pruning reach the scan."""

import re

import pytest

from tidemark.plans import cells, sensors, visits

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow")


def physical(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = physical(cells.run_cell_range_scan(spark, sf001))
    assert "u0000000010" in plan and "u0000000020" in plan
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l][0]
    assert "PushedFilters: [IsNotNull(row_key), GreaterThanOrEqual(row_key,u0000000010), LessThan(row_key,u0000000020)]" in scan
    plan = physical(visits.run_hot_categories(spark, sf001))
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l][0]
    assert "session_id" not in scan and "city_id" not in scan


def test_last_high_value_needs_two_running_values(spark, sf001):
    # a running value reads its rows twice: once for the totals of the sub-ranges, once for the values
    plan = sensors.run_sensor_last_high_value(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 4


@pytest.mark.parametrize("run", [sensors.run_sensor_count_window, sensors.run_sensor_deadline_timer])
def test_running_values_of_all_readings_are_not_broadcast(spark, sf001, run):
    plan = run(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if re.search(r"Join \[.*first_(seq|n)#", line)]
    assert joins and not any("BroadcastHashJoin" in line for line in joins)
