"""Requests that blocklist entries would block, on a small log."""

from __future__ import annotations

import datetime as dt

from hostlake.plans.reports import blocked_requests, exposed_requests


def test_the_longest_entry_of_each_category_counts(spark):
    day = dt.date(2025, 4, 28)
    # Made-up log and entries.
    log = [(1, "www.Ads.example"), (1, "www.ads.example"), (2, "ads.example"), (None, "ads.example"), (3, "bads.example"), (3, "x."), (4, None)]
    entries = [("ads.EXAMPLE", "a"), ("example", "a"), ("example", "b"), ("", "a"), (None, "a"), ("ads.example", "a"), (".example", "b")]
    requests = spark.createDataFrame(log, "user_id long, host string")
    silver = spark.createDataFrame([(v, day, "v", c) for v, c in entries] + [("www.ads.example", day - dt.timedelta(1), "v", "a")], "value string, date date, vendor string, category string")
    got = {tuple(r) for r in blocked_requests(requests, silver, day).collect()}
    assert got == {("a", "ads.example", 4, 2), ("a", "example", 1, 1), ("b", "example", 5, 3)}


def test_requests_before_the_first_listing(spark):
    at = lambda day, hour: dt.datetime(2025, 4, day, hour)
    # Made-up log and entries.
    log = [(1, "a.Ads.example", at(1, 5)), (1, "a.ads.example", at(2, 23)), (1, "a.ads.example", at(3, 0)), (2, "ads.example", at(5, 1)), (None, "ads.example", at(1, 1)), (3, "ads.example", None), (4, "free.example", at(1, 1))]
    entries = [("ads.EXAMPLE", 4), ("a.ads.example", 3), ("", 1), (None, 1), ("ee.example", 1)]
    requests = spark.createDataFrame(log, "user_id long, host string, ts timestamp")
    silver = spark.createDataFrame([(v, dt.date(2025, 4, d)) for v, d in entries], "value string, date date")
    assert [tuple(r) for r in exposed_requests(requests, silver).collect()] == [("a.ads.example", 1, dt.date(2025, 4, 3), 2, at(2, 23))]
