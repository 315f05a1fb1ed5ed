"""Column functions, the UDF surface and general operators on small made-up
rows, compared with plain Python."""

import json
import os
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.functions import json as js
from tidemark.functions import patterns, udfs
from tidemark.operators import relational as rel
from tidemark.operators.cells import cell_table_exists, create_cell_table, drop_cell_table


def test_matched_keywords(spark):
    df = spark.createDataFrame([("red scarf and red hat",), ("nothing",), (None,)], "t string")
    got = [r[0] for r in df.select(patterns.matched_keywords(F.col("t"), ["red", " ", "hat", "red", "cap"])).collect()]
    assert got == ["red;hat", "", ""]


def test_join_field(spark):
    df = spark.createDataFrame(
        [([("a",)],), ([("a",), (" ",), (None,), ("b",)],), (None,), ([(" ",)],), ([(None,)],), ([],), ([(" ",), (None,)],)], "items array<struct<v:string>>"
    )
    assert [r[0] for r in df.select(patterns.join_field(F.col("items"), "v")).collect()] == ["a", "a;b", None, " ", None, "", ""]


def test_url_token(spark):
    # made-up search links
    df = spark.createDataFrame(
        [("http://www.searchco.test/s?wd=scarf,red&x=1#top",), ("http://www.searchco.test/s?q=1",), ("not a url",)], "u string"
    )
    got = [r[0] for r in df.select(patterns.url_token(F.col("u"), "wd", "https://shop.test/find/{}", "none")).collect()]
    assert got == ["https://shop.test/find/scarf", "none", "none"]


@pytest.mark.parametrize("pattern", [r"\d+", r"[A-Z][a-z]+", r"(?i)ab", r"o(?=k)"])
def test_find_all_offsets(spark, pattern):
    texts = ["ok 12 Abc 345 abAB Hello ok", "", "no digits here", "7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [[(m["match"], m["start"]) for m in r[0]] for r in df.select(patterns.find_all(F.col("t"), pattern)).collect()]
    want = [[(m.group(0), m.start()) for m in re.finditer(pattern, t)] for t in texts]
    assert got == want


def test_regex_groups(spark):
    df = spark.createDataFrame([("2024-03-05",)], "d string")
    row = df.select(
        patterns.extract_groups(F.col("d"), r"(\d+)-(\d+)-(\d+)", 3).alias("g"),
        patterns.replace_groups(F.col("d"), r"(\d+)-(\d+)-(\d+)", "$3/$2/$1").alias("r"),
    ).first()
    assert list(row["g"]) == ["2024", "03", "05"] and row["r"] == "05/03/2024"


def test_json_helpers(spark):
    df = spark.createDataFrame([('{"a": {"b": 1}, "items": [{"id": 2}, {"id": 3}]}',), (None,)], "j string")
    got = js.json_fields(df, "j", {"ab": "$.a.b", "ids": "$.items[*].id"}).select("ab", "ids").collect()
    assert (got[0]["ab"], got[0]["ids"]) == ("1", "[2,3]") and got[1]["ab"] is None
    arr = spark.createDataFrame([(None,), ("[1,2]",)], "j string").select(js.decode_json(F.col("j"), "array<int>", True).alias("a"))
    assert [list(r[0]) for r in arr.collect()] == [[], [1, 2]]


def test_tagged_json_round_trip(spark):
    df = spark.createDataFrame([("dog", "rex", 3, None), ("bird", "tweety", None, True)], "kind string, name string, age int, can_fly boolean")
    out = df.select(js.encode_tagged(F.col("kind"), {"dog": ["name", "age"], "bird": ["name", "can_fly"]}).alias("j")).collect()
    parsed = [json.loads(r[0]) for r in out]
    assert parsed == [{"type": "dog", "name": "rex", "age": 3}, {"type": "bird", "name": "tweety", "can_fly": True}]


def test_prefix_name_native_and_sql(spark):
    df = spark.createDataFrame([("ann",), (None,)], "n string")
    native = [r[0] for r in df.select(udfs.prefix_name(F.col("n"))).collect()]
    udfs.register_prefix_name(spark)
    df.createOrReplaceTempView("names_for_prefix")
    sql = [r[0] for r in spark.sql("SELECT prefix_name(n) FROM names_for_prefix").collect()]
    assert native == sql == ["Name: ann", "Name: null"]


def test_plus_checks_types(spark):
    df = spark.createDataFrame([(2147483647, 1), (None, 1)], "a int, b int")
    assert [r[0] for r in df.select(udfs.plus(df, "a", "b")).collect()] == [2147483648, None]
    with pytest.raises(TypeError):
        udfs.plus(df.withColumn("c", F.lit("x")), "a", "c")


def test_int_avg_native_equals_pandas(spark):
    df = spark.createDataFrame([("a", 18), ("a", 20), ("a", 22), ("b", -3), ("b", -4), ("c", None)], "k string, v int")
    native = dict(df.groupBy("k").agg(udfs.int_avg("v")).collect())
    vectorized = dict(df.groupBy("k").agg(udfs.int_avg_pandas("v")).collect())
    assert native == vectorized == {"a": 20, "b": -3, "c": None}


def test_weighted_avg(spark):
    df = spark.createDataFrame([(1.0, 2), (4.0, 1), (0.0, 0)], "x double, w int")
    assert df.agg(udfs.weighted_avg("x", "w")).first()[0] == pytest.approx(2.0)


def test_split_words_native_equals_udtf(spark):
    df = spark.createDataFrame([(1, "big red  cup"), (2, None)], "id int, t string")
    native = Counter(tuple(r) for r in udfs.split_words(df, "t").select("id", "word", "length").collect())
    udfs.register_split_words(spark)
    df.createOrReplaceTempView("texts_for_split")
    lateral = Counter(
        tuple(r)
        for r in spark.sql(
            "SELECT id, word, length FROM texts_for_split LEFT JOIN LATERAL split_words(t) ON true"
        ).collect()
    )
    assert native == lateral
    assert native[(2, None, None)] == 1


def test_cogroup_and_subtract(spark):
    a = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "k int, v string")
    b = spark.createDataFrame([(2, "w"), (3, "u")], "k int, v string")
    got = {r["k"]: (sorted(r["a"]), sorted(r["b"])) for r in rel.cogroup({"a": a, "b": b}, "k", "v").collect()}
    assert got == {1: (["x", "y"], []), 2: (["z"], ["w"]), 3: ([], ["u"])}
    left = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b")], "k int, v string")
    right = spark.createDataFrame([(1, None), (3, "c")], "k int, v string")
    assert sorted(tuple(r) for r in rel.subtract_rows(left, right).collect()) == [(2, "a"), (3, "b")]


def test_positions_and_zip(spark):
    rows = [(i % 7, f"r{i}") for i in range(50)]
    df = spark.createDataFrame(rows, "g int, name string")
    pos = rel.with_position(df, [F.desc("g"), F.asc("name")], parts=4).collect()
    assert sorted(r["position"] for r in pos) == list(range(1, 51))
    order = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(r["g"], r["name"]) for r in sorted(pos, key=lambda r: r["position"])] == order
    a = spark.createDataFrame([(i,) for i in range(10)], "x int")
    b = spark.createDataFrame([(chr(97 + i),) for i in range(10)], "y string")
    assert [tuple(r) for r in rel.zip_rows(a, b, [F.asc("x")], [F.asc("y")]).collect()] == [(i, chr(97 + i)) for i in range(10)]
    with pytest.raises(ValueError):
        rel.zip_rows(a, b.limit(3), [F.asc("x")], [F.asc("y")])


def test_aggregate_shapes(spark):
    df = spark.createDataFrame([("a", 0, 1), ("a", 0, 5), ("a", 1, 2), ("b", 1, 7)], "k string, b int, v int")
    two = dict(rel.two_level_aggregate(df, ["k"], F.col("b"), "v", F.max, F.sum).collect())
    assert two == {"a": 7, "b": 7}
    assert rel.seeded_fold(df, "v", 10, 2).first()[0] == 15 + 30
    assert {r[0]: list(r[1]) for r in rel.group_values(df, "k", "v").collect()} == {"a": [1, 2, 5], "b": [7]}
    per, total = rel.bucket_summary(df, F.col("b"), "v")
    assert total.first()[0] == 5 + 7
    assert dict((r["k"], r["count"]) for r in rel.count_by(df, "k").collect()) == {"a": 3, "b": 1}


def test_shards_layout_and_columns(spark):
    df = spark.createDataFrame([("136",), ("139",), ("150",)], "p string")
    assert [r["shard"] for r in rel.assign_shard(df, "p", {"136": 0, "139": 3}, 4).collect()] == [0, 3, 4]
    nums = spark.createDataFrame([(-3,), (5,), (12,)], "n int")
    assert [r["shard"] for r in rel.assign_shard(nums, "n", 4).collect()] == [1, 1, 0]
    assert [r["shard"] for r in rel.assign_shard(nums, "n", [0, 10]).collect()] == [0, 1, 2]
    assert rel.redistribute(nums, 2, mode="shrink").count() == 3
    assert rel.redistribute(nums, 3, ["n"]).rdd.getNumPartitions() == 3
    assert rel.with_partition(nums.repartition(1), keep=0).count() == 3
    # made-up traffic line with a missing host
    line = spark.createDataFrame([("1\t137\t\t\t5\t6\t200",)], "l string")
    got = rel.split_columns(line, "l", "\t", {"phone": 2, "up": -3, "down": -2, "nine": 9}).first()
    assert (got["phone"], got["up"], got["down"], got["nine"]) == ("137", "5", "6", None)
    assert rel.flat_map(nums, F.when(F.col("n") > 0, F.array("n", "n")), "x").count() == 4


def test_cell_table_ddl(spark):
    where = tempfile.mkdtemp(prefix="cells-")
    create_cell_table(spark, "cells_ddl_test", ["info"], where)
    assert cell_table_exists(spark, "cells_ddl_test")
    drop_cell_table(spark, "cells_ddl_test")
    assert not cell_table_exists(spark, "cells_ddl_test")
    with pytest.raises(ValueError):
        create_cell_table(spark, "cells_ddl_none", [], where)


def test_landed_topic_records_can_be_read_once_each(spark, tmp_path):
    from tidemark.sources.topic import landed_once, write_topic

    path = str(tmp_path / "topic")
    for start in (0, 5):
        write_topic(spark.range(start, start + 5).selectExpr("cast(id as string) key", "cast(id as string) value"), "numbers", landed_path=path)
    assert landed_once(spark.read.parquet(path), "numbers").count() == 10


def test_sample_is_the_same_for_any_split_size(spark, data_root):
    from tidemark.plans import visits

    folder, before = os.path.join(data_root, "sf0.01"), spark.conf.get("spark.sql.files.maxPartitionBytes")
    whole = sorted(map(tuple, visits.run_visit_sample(spark, folder).collect()), key=str)
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        split = sorted(map(tuple, visits.run_visit_sample(spark, folder).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert split == whole and whole
