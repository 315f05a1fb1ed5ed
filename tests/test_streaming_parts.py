"""Streaming building blocks on small made-up streams."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tidemark.operators.relational import materialize, sql_over, tag_first_match
from tidemark.operators.running import running_index
from tidemark.streaming import patterns


def test_recent_counts_and_helpers(spark):
    rows = [("a", dt.datetime(2024, 3, 1, 0, 0, s)) for s in (1, 2, 7)]
    df = spark.createDataFrame(rows, "k string, arrival timestamp")
    got = {(r["w"]["start"].second, r["count"]) for r in patterns.recent_counts(df, "k", "arrival", "6 seconds", "3 seconds").collect()}
    assert got == {(57, 2), (0, 2), (3, 1), (6, 1)}
    tagged = tag_first_match(df, [("early", F.second("arrival") < 2), ("mid", F.second("arrival") < 5)], "late")
    assert [r["route"] for r in tagged.orderBy("arrival").collect()] == ["early", "mid", "late"]
    kept = materialize(df)
    assert kept.count() == 3
    kept.unpersist()
    assert sql_over(spark, "SELECT count(*) FROM arrivals_view", arrivals_view=df).first()[0] == 3
    idx = running_index(spark.createDataFrame([(i, i % 2) for i in range(10)], "seq long, shard int"), "shard", "seq", 3)
    assert sorted((r["seq"], r["index"]) for r in idx.collect()) == [(i, i // 2 + 1) for i in range(10)]
