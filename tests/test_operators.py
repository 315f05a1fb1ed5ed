"""Operators against brute-force Python on small made-up rows, including
ties, NULLs, repeated rows and sub-ranges far smaller than a key."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from tidemark.operators.joins import interval_join, window_join
from tidemark.operators.lookup import lookup
from tidemark.operators.running import running
from tidemark.operators.sequence import adjacent_pairs


def test_running_matches_prefix_scan(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice("abc") if i % 7 else "a", rng.choice([None, rng.randint(-5, 50)])) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    out = running(
        df,
        ["k"],
        ["seq"],
        {"s": ("sum", F.col("v")), "m": ("max", F.col("v")), "lo": ("min", F.col("v"))},
        F.floor(F.col("seq") / 11),
    ).collect()
    got = {r["seq"]: (r["s"], r["m"], r["lo"]) for r in out}
    acc = {}
    for seq, k, v in rows:
        vals = acc.setdefault(k, [])
        if v is not None:
            vals.append(v)
        want = (sum(vals), max(vals), min(vals)) if vals else (None, None, None)
        assert got[seq] == want


def test_running_global_exclusive(spark):
    rows = [(i, (i * 37) % 101) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, t long")
    got = {r["seq"]: r["m"] for r in running(df, [], ["seq"], {"m": ("max", F.col("t"))}, F.floor(F.col("seq") / 9), inclusive=False).collect()}
    best = None
    for seq, t in rows:
        assert got[seq] == best
        best = t if best is None else max(best, t)


def test_adjacent_pairs_across_subranges(spark):
    rng = random.Random(5)
    rows = []
    for s in ["x", "y"]:
        for i in range(120):
            rows.append((s, f"2024-03-01 {i // 60:02d}:{i % 60:02d}:00", rng.randint(1, 4)))
    rows += rows[:5]  # repeated rows
    df = spark.createDataFrame(rows, "s string, t string, p bigint")
    got = Counter((r[0], r[1], r[2]) for r in adjacent_pairs(df, "s", ["t", "p"], "p", F.substring("t", 1, 16), ("a", "b")).collect())
    want = Counter()
    for s in ["x", "y"]:
        seq = sorted((t, p) for (ss, t, p) in rows if ss == s)
        for (t1, p1), (t2, p2) in zip(seq, seq[1:]):
            want[(s, p1, p2)] += 1
    assert got == want


def _ts(sec):
    return dt.datetime(2024, 3, 1) + dt.timedelta(seconds=sec)


def test_interval_join_inner_and_left(spark):
    clicks = [(1, _ts(0)), (1, _ts(0)), (1, _ts(100)), (2, _ts(59)), (3, _ts(10)), (None, _ts(5))]
    orders = [(1, _ts(60)), (1, _ts(61)), (1, _ts(0)), (2, _ts(119)), (2, _ts(58)), (None, _ts(5)), (1, _ts(160))]
    l = spark.createDataFrame(clicks, "u long, ct timestamp")
    r = spark.createDataFrame(orders, "u long, ot timestamp")
    inner = Counter(tuple(x) for x in interval_join(l, r, "u", "ct", "ot", 0, 60).select("u", "ct", "ot").collect())
    left = Counter(tuple(x) for x in interval_join(l, r, "u", "ct", "ot", 0, 60, "left").select("u", "ct", "ot").collect())
    want_inner, want_left = Counter(), Counter()
    for u, ct in clicks:
        hits = [ot for (v, ot) in orders if u is not None and v == u and ct <= ot <= ct + dt.timedelta(seconds=60)]
        for ot in hits:
            want_inner[(u, ct, ot)] += 1
            want_left[(u, ct, ot)] += 1
        if not hits:
            want_left[(u, ct, None)] += 1
    assert inner == want_inner
    assert left == want_left


def test_window_join_same_window(spark):
    l = spark.createDataFrame([(1, _ts(9)), (1, _ts(10))], "u long, ct timestamp")
    r = spark.createDataFrame([(1, _ts(0)), (1, _ts(19))], "u long, ot timestamp")
    got = sorted((x["ct"].second, x["ot"].second) for x in window_join(l, r, "u", "ct", "ot", 10).collect())
    assert got == [(9, 0), (10, 19)]


def test_lookup_keeps_one_row_per_fact(spark):
    fact = spark.createDataFrame([(1,), (2,), (2,), (3,)], "k long")
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k long, name string")
    got = lookup(fact, dim, "k").collect()
    assert len(got) == 4
    assert sorted(r["k"] for r in got if r["name"] is None) == [3]


def test_range_lookup_edges(spark):
    from tidemark.operators.joins import range_lookup

    ranges = spark.createDataFrame(
        [(_ts(100), _ts(3 * 86_400), 1), (_ts(3 * 86_400), None, 2)], "valid_from timestamp, valid_to timestamp, th int"
    )
    # facts: before the first range, on a boundary, spanning days, in the open range, and a NULL time
    secs = [50, 100, 86_400 * 2 + 5, 3 * 86_400, 10 * 86_400, None]
    facts = spark.createDataFrame([(i, None if s is None else _ts(s)) for i, s in enumerate(secs)], "id int, t timestamp")
    got = dict(tuple(r) for r in range_lookup(facts, ranges, F.col("t"), "valid_from", "valid_to", 3600).select("id", "th").collect())
    assert got == {0: None, 1: 1, 2: 1, 3: 2, 4: 2, 5: None}


def test_running_keeps_null_keys(spark):
    rows = [(i, None if i % 3 == 0 else "k", i) for i in range(30)]
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    got = {r["seq"]: r["s"] for r in running(df, ["k"], ["seq"], {"s": ("sum", F.col("v"))}, F.floor(F.col("seq") / 4)).collect()}
    acc = {}
    for seq, k, v in rows:
        acc[k] = acc.get(k, 0) + v
        assert got[seq] == acc[k]


def test_running_keeps_repeated_rows_and_rows_without_order(spark):
    rows = [(None, 1), (None, 1), (3, 2), (3, 2), (9, None)]
    df = spark.createDataFrame(rows, "seq long, v int")
    found = running(df, [], ["seq"], {"s": ("sum", F.col("v"))}, F.floor(F.col("seq") / 4))
    assert found.columns == ["seq", "v", "s"]
    assert Counter((r["seq"], r["s"]) for r in found.collect()) == Counter([(None, 1), (None, 2), (3, 4), (3, 6), (9, 6)])


def test_running_does_not_join_its_rows(spark):
    df = spark.range(100).select(F.col("id").alias("seq"), (F.col("id") % 3).alias("k"))
    found = running(df, ["k"], ["seq"], {"last": ("max", F.col("seq"))}, F.floor(F.col("seq") / 10), inclusive=False)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_interval_join_with_late_outputs(spark):
    from tidemark.operators.joins import interval_join_with_late

    # arrival numbers are shared by both sides; times in seconds
    left_rows = [(1, 1, 10), (3, 1, 30), (6, 1, 2)]
    right_rows = [(2, 1, 12), (4, 1, 31), (5, 1, 1), (7, 1, 40)]
    l = spark.createDataFrame([(a, k, _ts(t)) for a, k, t in left_rows], "arr long, k long, lt timestamp")
    r = spark.createDataFrame([(a, k, _ts(t)) for a, k, t in right_rows], "arr long, k long, rt timestamp")
    pairs, late_l, late_r = interval_join_with_late(l, r, "k", "lt", "rt", -2, 2, "arr", 3, bucket_rows=2)
    # brute force: watermark before each arrival = min(max left t, max right t) of earlier arrivals - 3
    events = sorted([(a, "l", t) for a, _, t in left_rows] + [(a, "r", t) for a, _, t in right_rows])
    ml = mr = None
    late = set()
    for a, side, t in events:
        if ml is not None and mr is not None and t < min(ml, mr) - 3:
            late.add((side, a))
        if side == "l":
            ml = t if ml is None else max(ml, t)
        else:
            mr = t if mr is None else max(mr, t)
    assert {("l", x["arr"]) for x in late_l.collect()} | {("r", x["arr"]) for x in late_r.collect()} == late
    ok_l = [(a, t) for a, _, t in left_rows if ("l", a) not in late]
    ok_r = [(a, t) for a, _, t in right_rows if ("r", a) not in late]
    want = {(la, ra) for la, lt in ok_l for ra, rt in ok_r if lt - 2 <= rt <= lt + 2}
    # pairs hold the left columns (arr, k, lt) then the right ones (arr, rt)
    named = pairs.toDF("l_arr", "k", "lt", "r_arr", "rt")
    assert {(x["l_arr"], x["r_arr"]) for x in named.collect()} == want


def test_interval_join_with_late_marks_its_inputs_once(spark):
    from tidemark.operators.joins import interval_join_with_late

    # both sides arrive together at 2, where only the times that came before count; a row without arrival is never late
    l = spark.createDataFrame([(0, 1, _ts(10)), (2, 1, _ts(100)), (None, None, _ts(1)), (5, 1, None)], "arr long, k long, lt timestamp")
    r = spark.createDataFrame([(1, 1, _ts(12)), (2, 1, _ts(8)), (2, 1, _ts(8)), (3, 1, _ts(8))], "arr long, k long, rt timestamp")
    pairs, late_l, late_r = interval_join_with_late(l, r, "k", "lt", "rt", -2, 2, "arr", 3, bucket_rows=2)
    assert Counter((x[0], x[3]) for x in pairs.toDF("l_arr", "k", "lt", "r_arr", "rt").collect()) == Counter([(0, 1), (0, 2), (0, 2)])
    assert late_l.collect() == [] and [x["arr"] for x in late_r.collect()] == [3]
    # late rows are read from the stored copy, without another shuffle of the inputs
    for late in (late_l, late_r):
        assert "Exchange" not in late._jdf.queryExecution().executedPlan().toString()
