"""Strict CSV and JSON fields and line-end patterns, in the scans and in staging alike."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from hostlake.feeds import Feed
from hostlake.functions.cleaning import ADBLOCK_RULES, apply_rules
from hostlake.functions.hosts import is_valid_host
from hostlake.functions.records import csv_fields, csv_record, json_members
from hostlake.plans import bronze_reports
from hostlake.plans.staging import staged_rows

#: Made-up lines with the domain they hold, or None where the line is corrupt.
JSON_LINES = [
    ('{"domain":"a.b","extra":[1,{"x":null}]}', "a.b"),
    ('  {"domain":"é \\u00e9"} ', "é é"),
    ("{'domain':'a.b'}", None),
    ('{"domain":"a.b"} garbage', None),
    ('{"domain":"a.b"},{"domain":"c.d"}', None),
    ('{"domain":"a.b"}],[', None),
    ('{"domain":"a.b"},17', None),
    ('{"domain":"a.b","domain":"c.d"}', "c.d"),
    ('{"domain":"a.b","end":"x","x":NaN}', None),
    ("null", None),
    ('["a.b"]', None),
    ('"a.b"', None),
    ('{"domain":5}', None),
    ("", None),
]
CSV_LINES = [('"a""b",x', 'a"b'), ('"a,b",x', "a,b"), (' a ,x', " a "), ("a", "a"), (",x", None)]


def _lines(spark, ext, texts):
    return spark.createDataFrame([(f"s/2025-04-29/f_20250429_060000.{ext}", i, t) for i, t in enumerate(texts)], "object_key string, line_no int, line string")


def _staged(lines, kind, field):
    feed = Feed("ads", "v", "in", "in", "out", "s", kind, 1, value_field=field)
    return sorted((r["value"] for r in staged_rows(lines, [feed], dt.date(2025, 4, 29)).collect()), key=str)


def test_json_lines(spark):
    lines = _lines(spark, "json", [t for t, _ in JSON_LINES])
    got = {r["line_no"]: (r["domain"], r["is_corrupt"]) for r in bronze_reports.scan_json(lines).collect()}
    assert got == {i: (d, d is None) for i, (_, d) in enumerate(JSON_LINES)}
    assert _staged(lines, "json", "domain") == sorted((d for _, d in JSON_LINES), key=str)


@pytest.mark.parametrize(
    "field, good",
    [('"confidence":"NaN"', False), ('"confidence":1', True), ('"confidence":1e-3', True), ('"first_seen":"12:30"', False),
     ('"first_seen":"2025-04-01"', True), ('"first_seen":"2025-04-01T10:00:00Z"', True), ('"first_seen":"2025-13-01"', False), ('"threat":null', True)],
)
def test_json_field_types(spark, field, good):
    row = bronze_reports.scan_json(_lines(spark, "json", ['{"domain":"a.b",' + field + "}"])).first()
    assert row["is_corrupt"] != good and row["domain"] == ("a.b" if good else None)


@pytest.mark.parametrize(
    "line, fields",
    [
        ('{"b":[1,  2.50], "a" : {"x" : 1e3 , "x":"}"},"c":-0.0,"d":true,"e":null,"f":"t\\"\\u00e9"}',
         [("b", "[1,  2.50]"), ("a", '{"x" : 1e3 , "x":"}"}'), ("c", "-0.0"), ("d", "true"), ("e", None), ("f", 't"é')]),
        (' { "a" : 1 , "a":"2" } ', [("a", "2")]),
        ('{"a":"\\ud800x"}', [("a", "?x")]),
        ('{"a":' + "9" * 6000 + "}", [("a", "9" * 6000)]),
        ("{}", []),
        *((bad, None) for bad in ("", "[1]", "null", '{"a":1} x', '{"a":1},{"a":2}', '{"a":NaN}', '{"a":01}', '{"a":1,}', '{,}', '{"a"}', '{"a":', '{a:1}', '{"a":"', "{'a':1}", None)),
    ],
)
def test_json_members(spark, line, fields):
    found = spark.createDataFrame([(line,)], "line string").select(json_members(F.col("line"))).first()[0]
    assert (found and [tuple(f) for f in found]) == fields or (fields == found == [])


def test_csv_fields_equal_the_columns(spark):
    """The list of all fields agrees with the CSV reader's columns, on made-up lines with odd quotes."""
    pick = random.Random(6)
    texts = ["".join(pick.choice(['"', ",", ",", "a", " ", "é", '""', '","', ',"']) for _ in range(pick.randint(1, 9))) for _ in range(3000)]
    texts += [",".join(pick.choice(["", "a", ' b"c ', '"q"', '"a,""b"""', '""']) for _ in range(pick.randint(1, 12))) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in texts if t], "line string")
    columns = F.array(*[csv_record(F.col("line"), 30)[f"_c{i}"] for i in range(30)])
    wrong = []
    for line, listed, read in df.select("line", csv_fields(F.col("line")), columns).collect():
        got = [f["text"] for f in listed]
        if got + [None] * (30 - len(got)) != read and well_formed(line):
            wrong.append((line, got, [r for r in read if r]))
    assert not wrong, (len(wrong), wrong[:5])


def well_formed(line):
    """Quotes stand only around whole fields, or inside fields that don't begin with one."""
    return re.fullmatch(r'(("([^"]|"")*"|[^",][^,]*|)(,|\Z))*', line)


def test_csv_lines(spark):
    lines = _lines(spark, "csv", [t for t, _ in CSV_LINES])
    assert {r["line_no"]: r["_c0"] for r in bronze_reports.scan_csv(lines).collect()} == {i: d for i, (_, d) in enumerate(CSV_LINES)}
    assert _staged(lines, "csv", "_c0") == sorted((d for _, d in CSV_LINES), key=str)


@pytest.mark.parametrize("end", ["\r", "\n", "\u2028", "\u0085"])
def test_patterns_end_where_the_line_ends(spark, end):
    df = spark.createDataFrame([("||a.example^" + end, "a.example" + end)], "rule string, host string")
    row = df.select(apply_rules(F.col("rule"), ADBLOCK_RULES).alias("v"), is_valid_host("host").alias("ok")).first()
    assert row["v"] == "a.example^" + end and row["ok"] is False
