"""The command-line entry lists and runs reports."""

import os
import tempfile

from tidemark.__main__ import main, reports


def test_cli_lists_and_runs(spark, sf001, capsys):
    assert "hot_categories" in reports() and "sensor_rolling_sum" in reports()
    assert main(["list"]) == 0
    assert "area_top_products" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "hot")
    assert main(["run", "hot_categories", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
    assert main(["run", "no_such_report", sf001]) == 2
