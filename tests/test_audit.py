"""Audit reports and feed validation."""

from __future__ import annotations

import pytest

from hostlake.feeds import validate_feeds
from hostlake.queries import audit as q
from tests.oracle import assert_same_bag, duck

CASES = [
    (q.landing_audit_summary, q.LANDING_AUDIT_SUMMARY_SQL),
    (q.failed_copies_unretried, q.FAILED_COPIES_UNRETRIED_SQL),
    (q.stage_audit_latest, q.STAGE_AUDIT_LATEST_SQL),
]


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_audit_query_matches_sql(spark, request, lake, query, sql):
    path = request.getfixturevalue(lake)
    assert_same_bag(query(spark, path), duck(path), sql)


def test_validate_feed_config_on_lake(spark, lake_dir):
    rows = {(r["category"], r["vendor"]): (list(r["problems"]), r["is_valid"]) for r in q.validate_feed_config(spark, lake_dir).collect()}
    assert rows[("telemetry", "heath")] == (["unsupported_type"], False)
    assert rows[("ads_and_trackers", "alder")] == ([], True)
    assert rows[("malware", "dune")] == ([], True)
    assert len(rows) == 13


def test_validate_feed_problem_codes(spark):
    schema = (
        "category string, vendor string, source_bucket string, source_prefix string, sink_bucket string, "
        "sink_prefix string, data_type string, days_to_load int, starts_with string, "
        "clean_rules array<struct<pattern:string,replacement:string>>, value_field string"
    )
    rows = [
        ("c", "ok", "b", "p", "b", "s", "text", 2, "||", [("^a", "")], None),
        ("c", "days", "b", "p", "b", "s", "text", 0, None, None, None),
        ("c", "nulldays", "b", "p", "b", "s", "text", None, None, None, None),
        ("c", "pattern", "b", "p", "b", "s", "text", 1, None, [("(unclosed", ""), ("ok", "")], None),
        ("c", "nullpattern", "b", "p", "b", "s", "text", 1, None, [(None, "")], None),
        ("c", "csv", "b", "p", "b", "s", "csv", 1, None, None, None),
        ("c", "many", "b", "p", "b", "s", "XML", -1, None, [("[", "")], None),
        ("c", "json", "b", "p", "b", "s", "json", 3, None, None, "domain"),
    ]
    got = {r["vendor"]: (list(r["problems"]), r["is_valid"]) for r in validate_feeds(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        "ok": ([], True),
        "days": (["bad_days"], False),
        "nulldays": (["bad_days"], False),
        "pattern": (["bad_pattern"], False),
        "nullpattern": (["bad_pattern"], False),
        "csv": (["no_value_field"], False),
        "many": (["bad_days", "bad_pattern", "unsupported_type"], False),
        "json": ([], True),
    }


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
def test_land_manifest(spark, request, lake):
    path = request.getfixturevalue(lake)
    assert_same_bag(q.land_manifest(spark, path), duck(path), q.LAND_MANIFEST_SQL)


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
def test_feed_freshness(spark, request, lake):
    path = request.getfixturevalue(lake)
    assert_same_bag(q.feed_freshness(spark, path), duck(path), q.FEED_FRESHNESS_SQL)
