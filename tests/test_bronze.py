"""Bronze cleaning, scans and inventory against reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import pytest

from hostlake.feeds import Feed
from hostlake.plans import bronze_reports as br
from hostlake.queries import bronze as q
from tests import brute
from tests.oracle import assert_same_bag, duck

CASES = [
    (q.clean_adblock, q.CLEAN_ADBLOCK_SQL),
    (q.clean_hosts_zero, q.CLEAN_HOSTS_ZERO_SQL),
    (q.clean_hosts_loopback, q.CLEAN_HOSTS_LOOPBACK_SQL),
    (q.clean_expression, q.CLEAN_EXPRESSION_SQL),
    (q.dropped_lines_quarantine, q.DROPPED_LINES_QUARANTINE_SQL),
    (q.duplicate_lines_report, q.DUPLICATE_LINES_REPORT_SQL),
    (q.bronze_file_inventory, q.BRONZE_FILE_INVENTORY_SQL),
    (q.missing_landing_days, q.MISSING_LANDING_DAYS_SQL),
    (q.double_landed_days, q.DOUBLE_LANDED_DAYS_SQL),
    (q.late_landed_files, q.LATE_LANDED_FILES_SQL),
    (q.date_from_path, q.DATE_FROM_PATH_SQL),
    (q.scan_last_n_days, q.SCAN_LAST_N_DAYS_SQL),
]


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_bronze_query_matches_sql(spark, request, lake, query, sql):
    path = request.getfixturevalue(lake)
    assert_same_bag(query(spark, path), duck(path), sql)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "object_key string, line_no int, line string")


def test_adblock_rule_cases(spark):
    from hostlake.functions.cleaning import ADBLOCK_PREFIX, ADBLOCK_RULES

    cases = [
        ("||ads.example^", "ads.example"),
        ("||Ads.Example^", "Ads.Example"),
        ("||ads.example", "ads.example"),
        ("||ads.example^$third-party", "ads.example^$third-party"),
        ("||ads.example^ ", "ads.example^ "),
        ("||||a.example^^", "||a.example^"),
        ("||^", ""),
        ("@@||allowed.example^", None),
        (" ||ads.example^", None),
        ("! comment", None),
        ("", None),
    ]
    lines = _lines(spark, [("k.txt", i, line) for i, (line, _) in enumerate(cases)])
    got = {r["line_no"]: r["value"] for r in br.clean_with_rules(lines, ADBLOCK_PREFIX, ADBLOCK_RULES).collect()}
    want = {i: v for i, (_, v) in enumerate(cases) if v is not None}
    assert got == want


def test_hosts_rule_cases(spark):
    from hostlake.functions.cleaning import HOSTS_LOOPBACK_PREFIX, HOSTS_LOOPBACK_RULES, HOSTS_ZERO_PREFIX, HOSTS_ZERO_RULES

    zero = [
        ("0.0.0.0 t.example", "t.example"),
        ("0.0.0.0 \t t.example", "t.example"),
        ("0.0.0.0 t.example # note", "t.example # note"),
        ("0.0.0.0 a.example b.example", "a.example b.example"),
        ("0.0.0.0 0.0.0.0", "0.0.0.0"),
        ("0.0.0.0", "0.0.0.0"),
        ("127.0.0.1 t.example", None),
        ("# 0.0.0.0 t.example", None),
    ]
    loop = [
        ("127.0.0.1\tm.example", "m.example"),
        ("127.0.0.1 localhost", "localhost"),
        ("127.0.0.10 m.example", "127.0.0.10 m.example"),
        ("::1 localhost", None),
    ]
    for cases, prefix, rules in ((zero, HOSTS_ZERO_PREFIX, HOSTS_ZERO_RULES), (loop, HOSTS_LOOPBACK_PREFIX, HOSTS_LOOPBACK_RULES)):
        lines = _lines(spark, [("k.txt", i, line) for i, (line, _) in enumerate(cases)])
        got = {r["line_no"]: r["value"] for r in br.clean_with_rules(lines, prefix, rules).collect()}
        assert got == {i: v for i, (_, v) in enumerate(cases) if v is not None}


def test_scan_csv_fields(spark):
    lines = _lines(
        spark,
        [
            ("f/2025-04-10/a_20250410_060000.csv", 1, "domain,first_seen,threat,confidence"),
            ("f/2025-04-10/a_20250410_060000.csv", 2, '"q.example",x'),
            ("f/2025-04-10/a_20250410_060000.csv", 3, " sp.example ,y,z,w,extra"),
            ("f/2025-04-10/a_20250410_060000.csv", 4, ""),
            ("f/2025-04-10/a_20250410_060000.csv", 4, ""),
            ("f/2025-04-10/a_20250410_060000.csv", 5, "a,,c"),
            ("f/not-a-day/b.csv", 1, "b.example"),
        ],
    )
    got = {(r["object_key"], r["line_no"]): tuple(r)[2:] for r in br.scan_csv(lines).collect()}
    import datetime as dt

    d = dt.date(2025, 4, 10)
    key = "f/2025-04-10/a_20250410_060000.csv"
    assert got == {
        (key, 1): ("domain", "first_seen", "threat", "confidence", d),
        (key, 2): ("q.example", "x", None, None, d),
        (key, 3): (" sp.example ", "y", "z", "w", d),
        (key, 5): ("a", None, "c", None, d),
        ("f/not-a-day/b.csv", 1): ("b.example", None, None, None, None),
    }


def test_scan_json_flags_corrupt(spark):
    key = "p/2025-04-10/x_20250410_060000.json"
    lines = _lines(
        spark,
        [
            (key, 1, '{"domain": "a.example", "first_seen": "2024-09-23T09:27:00Z", "threat": "c2", "confidence": 0.5}'),
            (key, 2, '{"domain": "click.gru'),
            (key, 3, '{"domain": null, "threat": "scam"}'),
            (key, 4, '{"domain": "b.example", "meta": {"tags": ["new"]}}'),
            (key, 5, "# comment"),
            (key, 6, '{"domain": "c.example", "confidence": "high"}'),
            (key, 7, '{"domain": "müller.example"}'),
            (key, 8, '{"domain": 5}'),
            (key, 9, '{"domain": "n.example", "first_seen": 1700000000}'),
            (key, 10, "[1]"),
        ],
    )
    got = {r["line_no"]: (r["domain"], r["is_corrupt"]) for r in br.scan_json(lines).collect()}
    assert got == {
        1: ("a.example", False),
        2: (None, True),
        3: (None, False),
        4: ("b.example", False),
        5: (None, True),
        6: (None, True),
        7: ("müller.example", False),
        8: (None, True),
        9: (None, True),
        10: (None, True),
    }


def test_sample_is_reproducible_and_near_one_percent(spark, lake_dir):
    from hostlake.lake import Lake

    lines = Lake(spark, lake_dir).bronze_lines()
    a = br.sample_lines(lines, 0.01, seed=7)
    b = br.sample_lines(lines.repartition(5), 0.01, seed=7)
    rows_a = sorted(a.collect())
    assert rows_a == sorted(b.collect())
    n = lines.select("object_key", "line_no").distinct().count()
    assert abs(len(rows_a) - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5 + 1
    assert len(rows_a) == len(set((r[0], r[1]) for r in rows_a))


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
def test_clean_rule_effects(spark, request, lake):
    path = request.getfixturevalue(lake)
    want = {}
    for f in brute.feeds(path):
        if f["data_type"] != "text" or not f["clean_rules"]:
            continue
        lines = [t for (key, _), t in brute.lines(path).items() if key.startswith(f["sink_prefix"] + "/") and key.endswith(".txt") and t.startswith(f["starts_with"] or "")]
        n = len(lines)
        for k, rule in enumerate(f["clean_rules"], 1):
            after = [brute.java_sub(rule["pattern"], rule["replacement"], t) for t in lines]
            changed = [(a, b) for a, b in zip(lines, after) if a != b]
            want[f["category"], f["vendor"], k] = (rule["pattern"], n, len(changed), sum(b == "" for _, b in changed))
            lines = after
    got = {tuple(r)[:3]: tuple(r)[3:] for r in q.clean_rule_effects(spark, path).collect()}
    assert got == want and any(n for _, n, *_ in got.values())


def test_rule_effects_of_made_up_rules(spark):
    feeds = [
        Feed("ads", "a", "drop", "in", "bronze", "ads/a", "text", 1, None, (("^#.*", ""), ("x", "x"), ("x$", "y"), ("y", "x"))),
        Feed("ads", "none", "drop", "in", "bronze", "ads/none", "text", 1, None, (("a", "b"),)),
    ]
    rows = [("ads/a/d/f.txt", 1, "#c"), ("ads/a/d/f.txt", 1, "#c"), ("ads/a/d/f.txt", 2, "ax"), ("ads/a/d/f.txt", 3, ""), ("ads/a/d/f.csv", 4, "ax")]
    got = [tuple(r) for r in br.clean_rule_effects(_lines(spark, rows), feeds).orderBy("vendor", "rule_no").collect()]
    assert [r[4:] for r in got] == [(3, 1, 1), (3, 0, 0), (3, 1, 0), (3, 1, 0), (0, 0, 0)]
    assert br.clean_rule_effects(_lines(spark, rows), []).count() == 0
