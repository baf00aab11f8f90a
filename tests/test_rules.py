"""Resolver block lists and threat profiles against plain Python versions, on the lake's tables and made-up rules."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from hostlake.plans import reports
from hostlake.queries import bronze, reports as q
from tests.oracle import duck

DAY = dt.date(2025, 4, 28)


def blocklist(values):
    blocked, exceptions = set(), set()
    for value in values:
        rule = value.lower()
        names = exceptions if rule.startswith("@@") else blocked
        rule = rule.removeprefix("@@").removeprefix("||")
        if rule.startswith("!"):
            continue
        rule = re.sub(r"(^|[ \t])#.*", "", rule, flags=re.S)
        if "$" in rule or "/" in rule:
            continue
        for piece in re.split(r"[ \t^]", rule):
            labels = piece.split(".")
            good = all(label and all(c in "-0123456789" or c.isalpha() for c in label) for label in labels)
            if len(labels) > 1 and good and not re.fullmatch("[0-9]+", labels[-1]):
                names.add(piece)

    def above(name):
        labels = name.split(".")
        return {".".join(labels[k:]) for k in range(1, len(labels))}

    block = {n for n in blocked if not (above(n) | {n}) & exceptions and not above(n) & blocked}
    allow = {n for n in exceptions if (above(n) | {n}) & block and not above(n) & exceptions}
    return {(n, "block") for n in block} | {(n, "allow") for n in allow}


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
def test_resolver_blocklist(spark, request, lake):
    path = request.getfixturevalue(lake)
    values = [r[0] for r in duck(path).execute("SELECT value FROM silver_hosts WHERE value IS NOT NULL AND date = DATE '2025-04-28'").fetchall()]
    got = [tuple(r) for r in q.resolver_blocklist(spark, path).collect()]
    assert len(got) == len(set(got)) and set(got) == blocklist(values)


def test_resolver_blocklist_rules(spark):
    # Made-up rules of all syntaxes.
    values = [
        "||A.example^", "x.a.example", "@@||ok.a.example^", "@@sub.ok.a.example", "0.0.0.0 b.example # c.example", "#d.example", "!e.example",
        "||f.example^$third-party", "g.example/path", "@@||h.example", "h.example", "i.h.example", "10.0.0.1", "münchen.example", "single", "k..example", "\tl.example\t#x",
    ]
    silver = spark.createDataFrame([(v, DAY, "v", "ads") for v in values], "value string, date date, vendor string, category string")
    got = {tuple(r) for r in reports.resolver_blocklist(silver, DAY).collect()}
    assert got == blocklist(values)
    assert {("a.example", "block"), ("ok.a.example", "allow"), ("b.example", "block"), ("l.example", "block")} <= got


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
def test_host_threat_profile(spark, request, lake):
    path = request.getfixturevalue(lake)
    records = {}

    def add(host, seen, threat, confidence, key):
        host = (host or "").strip(" ").lower()
        if host:
            day = key.split("/")[-2]
            day = day if re.fullmatch(r"\d{4}-\d{2}-\d{2}", day) else ""
            records.setdefault(host, []).append((seen, threat, confidence, day))

    for r in bronze.scan_csv(spark, path).collect():
        if r["_c0"] != "domain":
            seen = dt.datetime.strptime(r["_c1"], "%Y-%m-%dT%H:%M:%SZ") if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", r["_c1"] or "") else None
            add(r["_c0"], seen, r["_c2"], float(r["_c3"]) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", r["_c3"] or "") else None, r["object_key"])
    lines = duck(path).execute("SELECT DISTINCT object_key, line_no, line FROM bronze_lines WHERE ends_with(object_key, '.json')").fetchall()
    corrupt = {(r["object_key"], r["line_no"]) for r in bronze.scan_json(spark, path).collect() if r["is_corrupt"]}
    for key, number, line in lines:
        if (key, number) not in corrupt:
            r = json.loads(line)
            seen = r.get("first_seen") and dt.datetime.fromisoformat(r["first_seen"]).replace(tzinfo=None)
            add(r.get("domain"), seen, r.get("threat"), r.get("confidence"), key)
    got = {r["host"]: r for r in bronze.host_threat_profile(spark, path).collect()}
    assert set(got) == set(records)
    for host, rows in records.items():
        known = [(day, c) for _, _, c, day in rows if c is not None]
        assert got[host]["first_seen"] == min((s for s, *_ in rows if s), default=None)
        assert got[host]["threats"] == sorted({t for _, t, _, _ in rows if t})
        assert got[host]["confidence"] == (max(known)[1] if known else None)
