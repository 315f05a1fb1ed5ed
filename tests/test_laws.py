"""Queries without a SQL statement of their result, checked by laws,
brute-force versions and exact round trips."""

import json
from collections import Counter

from pyspark.sql import functions as F

from tests.compare import norm, spark_rows
from tidemark.functions.remarks import share_remark
from tidemark.functions.text import java_split, java_split_literal
from tidemark.plans import logs, profiles, visits
from tidemark.sources.tables import load_table


def test_visit_sample_laws(spark, odd):
    raw = load_table(spark, odd, "visit_actions")
    n = raw.count()
    first = spark_rows(visits.visit_sample_report(raw))
    again = spark_rows(visits.visit_sample_report(raw))
    assert Counter(first) == Counter(again)
    source = Counter(spark_rows(raw))
    for row, k in Counter(first).items():
        assert source[row] >= k
    assert abs(len(first) - 0.1 * n) <= 4 * (0.09 * n) ** 0.5


def test_latest_profile_laws(spark, odd):
    members = load_table(spark, odd, "member_profiles")
    got = spark_rows(profiles.run_latest_profile_per_name(spark, odd))
    rows = spark_rows(members)
    best = {}
    for r in rows:
        best[r[0]] = max(best.get(r[0], r[3]), r[3])
    assert sorted(r[0] for r in got) == sorted(best)
    source = set(rows)
    for r in got:
        assert r in source and r[3] == best[r[0]]


def test_json_export_parses_back(spark, odd):
    members = load_table(spark, odd, "member_profiles")
    got = spark_rows(profiles.members_json(members))
    rows = members.collect()
    want = Counter()
    for r in rows:
        d = {k: v for k, v in r.asDict(recursive=True).items() if k != "salary" and v is not None}
        if "full_name" in d:
            d["full_name"] = {k: v for k, v in d["full_name"].items() if v is not None}
        want[(r["name"], json.dumps(d, sort_keys=True, ensure_ascii=False))] += 1
    have = Counter((n, json.dumps(json.loads(j), sort_keys=True, ensure_ascii=False)) for n, j in got)
    assert have == want


def test_field_map_round_trip(spark, odd):
    members = load_table(spark, odd, "member_profiles").withColumn("_id", F.monotonically_increasing_id()).cache()
    pairs = profiles.field_pairs(members.drop("_id").withColumn("name", F.col("name")))
    assert pairs.where(F.col("value").isNull()).count() == 0
    keyed = members.select(
        "_id", F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in ["name", "age", "dst", "day", "gender", "salary", "favorite_number", "favorite_color", "tags"]]
                              + [F.struct(F.lit(f"full_name.{p}").alias("field"), F.col(f"full_name.{p}").alias("value")) for p in ["firstname", "middlename", "lastname"]])).alias("p")
    ).where("p.value is not null").select("_id", "p.field", "p.value")
    rebuilt = profiles.from_field_pairs(keyed, "_id", members.drop("_id").schema)
    assert Counter(spark_rows(rebuilt.drop("_id"))) == Counter(spark_rows(members.drop("_id")))
    assert pairs.count() == keyed.count()


def test_java_split_rules(spark):
    # made-up lines covering the empty-token rules
    lines = ["a b", "a  b", " a", "a ", "a  ", "", "   ", "x\ty z"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    want = [s.split(" ") for s in lines]
    for i, s in enumerate(lines):
        parts = s.split(" ")
        while parts and parts[-1] == "" and s != "":
            parts.pop()
        want[i] = parts if s != "" else [""]
    got_literal = [list(r[0]) for r in df.select(java_split_literal(F.col("line"), " ")).collect()]
    got_regex = [list(r[0]) for r in df.select(java_split(F.col("line"), " ")).collect()]
    assert got_literal == want
    assert got_regex == want


def test_word_count_example(spark):
    df = spark.createDataFrame([("a b\nb",)], "text string")
    assert dict(spark_rows(logs.word_count_report(df))) == {"a": 1, "b": 2}


def test_share_remark_example(spark):
    df = spark.createDataFrame([([("A", 3), ("B", 2), ("C", 1)], 6), ([("A", 1), ("B", 1)], 2)], "parts array<struct<label:string,n:bigint>>, total bigint")
    got = [r[0] for r in df.select(share_remark(F.col("parts"), F.col("total"))).collect()]
    assert got == ["A 50%, B 33%, 其他 17%", "A 50%, B 50%"]


def test_page_conversion_example(spark):
    rows = []
    for s, pages in {"s1": [1, 2, 3], "s2": [1, 9, 2], "s3": [1]}.items():
        for i, p in enumerate(pages):
            rows.append((s, f"2024-03-01 00:00:0{i}", p))
    df = spark.createDataFrame(rows, "session_id string, action_time string, page_id bigint")
    got = {(r[0], r[1]): r[4] for r in spark_rows(visits.page_conversion_report(df))}
    assert got == {(1, 2): norm(1 / 3), (2, 3): norm(1 / 2)}


def test_traffic_totals_example(spark):
    # made-up traffic lines: one with a host, one without (two empty fields)
    lines = ["7\t10000000001\t203.0.113.7\tshop.test\t300\t4500\t200", "8\t10000000001\t203.0.113.8\t\t\t40\t60\t200", "bad line"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    assert spark_rows(logs.traffic_totals_report(df)) == [("10000000001", 340, 4560, 4900)]


def test_integer_average_example(spark):
    df = spark.createDataFrame([("M", 18), ("M", 20), ("M", 22), (None, None)], "gender string, age int")
    got = dict((r[0], (r[1], r[2])) for r in spark_rows(profiles.integer_average_age(df)))
    assert got == {"M": (20, 3), None: (None, 1)}


def test_tags_example(spark):
    df = spark.createDataFrame([("a", "#@mug#lamp#"), ("b", ""), ("c", None), ("d", "#耳机##x@y#")], "name string, tags string")
    assert dict(spark_rows(profiles.tags_json(df))) == {"a": '["mug","lamp"]', "b": "[]", "c": None, "d": '["耳机","xy"]'}


def test_repeated_loads_and_conditional_puts_change_nothing(spark, odd):
    from tidemark.operators import cells as ops
    from tidemark.plans.cells import profile_puts, rename_city_requests
    from tidemark.sources.tables import load_table

    puts, undated = profile_puts(load_table(spark, odd, "member_profiles"))
    store = ops.retain_versions(load_table(spark, odd, "cell_puts").select(*ops.COLUMNS), 5)
    loaded = ops.retain_versions(ops.put_cells(store, puts), 5).persist()
    again = ops.retain_versions(ops.put_cells(loaded, puts), 5)
    assert loaded.exceptAll(again).isEmpty() and again.exceptAll(loaded).isEmpty()
    assert undated.where("try_to_timestamp(cast(day as string), 'yyyyMMdd') is not null").isEmpty()

    requests = rename_city_requests(loaded, "Mordale", "Morholm")
    new, outcome = ops.check_and_put(loaded, requests)
    assert new.count() == outcome.where("applied").count() > 0
    later, refused = ops.check_and_put(ops.put_cells(loaded, new), requests)
    assert later.isEmpty() and refused.where("applied").isEmpty()
    assert refused.select("row_key", "value", "version").exceptAll(outcome.select("row_key", "value", "version")).isEmpty()
    loaded.unpersist()
