"""Raw log parsers against plain-Python parsing of made-up odd lines."""

import datetime as dt
import re

from tidemark.sources.logs import parse_access_log, parse_flow_log

INT = re.compile(r"^[+-]?[0-9]+$")


def py_flow(line):
    f = line.split("\t")
    if len(f) < 7 or not INT.match(f[-3]) or not INT.match(f[-2]):
        return None
    return (f[1].strip(), int(f[-3]), int(f[-2]))


def py_access(line):
    f = line.split(" ")
    if len(f) != 10 or not INT.match(f[8]) or not INT.match(f[9]):
        return None
    try:
        t = dt.datetime.strptime(f[3], "%d/%m/%Y:%H:%M:%S")
    except ValueError:
        return None
    if not re.fullmatch(r"\d\d/\d\d/\d{4}:\d\d:\d\d:\d\d", f[3]):
        return None
    return (f[0], t, f[5], f[6], None if f[7] == "-" else f[7], int(f[8]), int(f[9]))


def test_flow_parser(spark):
    # made-up traffic lines: with and without host, trailing id space, short, non-numeric, empty
    lines = [
        "1 \t10000000001\t203.0.113.1\tshop.test\t310\t4200\t200",
        "2\t10000000001\t203.0.113.2\t\t\t25\t75\t200",
        "3\t10000000002\t10.0.0.3\thost\tx12\t5\t200",
        "4\t10000000002\t10.0.0.3",
        "",
        "5\t 10000000003 \t10.0.0.4\th\t-7\t+8\t500",
    ]
    got = sorted(tuple(r) for r in parse_flow_log(spark.createDataFrame([(l,) for l in lines], "line string")).collect())
    want = sorted(p for p in map(py_flow, lines) if p is not None)
    assert got == want


def test_access_parser(spark):
    # made-up server log lines: valid, cut short, junk, bad status, bad time, empty
    lines = [
        "172.16.0.1 - - 01/03/2024:00:00:00 +0000 GET / - 200 512",
        "172.16.0.2 - - 05/03/2024:13:45:10 +0000 POST /api http://www.searchco.test/s?wd=mug 500 17",
        "172.16.0.3 - - 05/03/2",
        "- - - malformed request",
        "172.16.0.4 - - 05/03/2024:13:45:10 +0000 GET /x - OK 17",
        "172.16.0.5 - - 32/03/2024:13:45:10 +0000 GET /x - 200 17",
        "",
    ]
    parsed, bad = parse_access_log(spark.createDataFrame([(l,) for l in lines], "line string"))
    got = sorted(tuple(r) for r in parsed.collect())
    want = sorted(p for p in map(py_access, lines) if p is not None)
    assert got == want
    assert sorted(r[0] for r in bad.collect()) == sorted(l for l in lines if py_access(l) is None)
