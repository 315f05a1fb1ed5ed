"""Streams in many small batches with restarts, against one pass over all rows.  All rows are made up for the tests."""

import glob
import os
import random
from datetime import datetime, timedelta, timezone

import pytest

from tidemark.session import run_folder
from tidemark.sources.topic import HEADED_SCHEMA, broker_options, write_topic
from tidemark.sources.visits import NO_ID, NULL_TEXT

START = datetime(2024, 3, 11, tzinfo=timezone.utc)


def test_broker_options():
    assert broker_options("b:1", "x,y") == {"kafka.bootstrap.servers": "b:1", "includeHeaders": "false", "subscribe": "x,y", "startingOffsets": "earliest"}
    options = broker_options("b:1", pattern="in-.*", since=START, headers=True)
    assert (options["subscribePattern"], options["startingTimestamp"], options["includeHeaders"]) == ("in-.*", "1710115200000", "true")
    assert "startingOffsets" not in options and "subscribe" not in options
    with pytest.raises(ValueError):
        broker_options("b:1", "x", "x.*")


def test_headers_are_written_to_a_topic(spark):
    folder, headers = run_folder(spark, "topic"), [("k", bytearray(b"1")), ("k", None)]
    write_topic(spark.createDataFrame([("a", "b", headers)], "key string, value string, headers array<struct<key: string, value: binary>>"), "t", landed_path=folder)
    (row,) = spark.read.schema(HEADED_SCHEMA).parquet(folder).collect()
    assert (row.topic, bytes(row.value), [tuple(h) for h in row.headers]) == ("t", b"b", headers)


def visits():
    """Clicks, orders and payments of a few sessions over three days, in random order; some rows occur twice."""
    draw, rows = random.Random(6), []
    for _ in range(90):
        day, session = f"2024-03-0{draw.randint(1, 3)}", draw.randint(1, 12)
        click, order, pay = draw.choice([(5, NULL_TEXT, NULL_TEXT), (NO_ID, "1,2", NULL_TEXT), (NO_ID, NULL_TEXT, "3"), (7, "4", "9")])
        rows.append((day, session % 5, f"s{session}", 1, f"{day} 10:{draw.randint(10, 59)}:00", NULL_TEXT, click, click, order, order, pay, pay, 1))
    return rows + rows[:5]
