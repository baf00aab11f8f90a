"""Corrections of staged history: equal to what a right staging would have given, and safe to run again."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from hostlake.feeds import Feed, feeds_frame, load_feeds
from hostlake.plans import corrections, staging
from hostlake.queries import corrections as q
from hostlake.queries.common import BRONZE_DAYS, REPORT_DAY, day_range
from hostlake.queries.model import _PRIOR_NATURAL_SQL
from hostlake.session import fresh_folder
from hostlake.warehouse import Warehouse
from tests import brute
from tests.oracle import assert_same_bag, duck

DAYS = [dt.date(2025, 1, d) for d in (1, 2, 3)]
PLAIN = Feed("ads", "v+1 %", "in", "in/v", "out", "ads/v", "text", 3)
RULED = Feed("ads", "v+1 %", "in", "in/v", "out", "ads/v", "text", 3, "|", (("^[|]", ""),))


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
def test_correct_feed_rule_query(spark, request, lake):
    path = request.getfixturevalue(lake)
    assert_same_bag(q.correct_feed_rule(spark, path), duck(path), q.CORRECT_FEED_RULE_SQL)


@pytest.mark.parametrize("lake", ["small_lake_dir", "odd_dir"])
def test_undo_repeated_landings_query(spark, request, monkeypatch, lake):
    path = request.getfixturevalue(lake)
    days = day_range(BRONZE_DAYS[0], REPORT_DAY)
    stamp = re.compile(r"^(.*)_(\d{8}_\d{6})([^/]*)$")
    latest, lines = {}, brute.lines(path)
    for key, _ in lines:
        if m := stamp.match(key):
            latest[m[1], m[3]] = max(latest.get((m[1], m[3]), ""), m[2])
    again = {key for key, _ in lines if (m := stamp.match(key)) and m[2] < latest[m[1], m[3]]}
    assert again

    written = {(c, v, d) for _, d, v, c in brute.staged(path, REPORT_DAY, days)}
    monkeypatch.setattr(brute, "lines", lambda _: {k: line for k, line in lines.items() if k[0] not in again})
    left = brute.staged(path, REPORT_DAY, days)
    feeds = {(f["category"], f["vendor"]) for f in brute.feeds(path)}
    silver = pq.read_table(f"{path}/silver_hosts.parquet").to_pylist()
    old = [(r["date"], r["value"], r["category"], r["vendor"]) for r in silver if (r["category"], r["vendor"], r["date"]) not in written]
    want = [r for r in old if r[2:] in feeds] + [(d, value, c, v) for value, d, v, c in left]
    modelled = {r["date"] for r in silver} | {d for *_, d in written}
    want += [r for r in duck(path).execute(_PRIOR_NATURAL_SQL).fetchall() if r[0] not in modelled]
    assert rows(q.undo_repeated_landings(spark, path)) == Counter(want)


def test_files_taken_out_stay_out(spark):
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"))
    folder = "ads/v/2025-01-02"
    files = {"x_20250102_010101.txt": ["|a"], "x_20250102_020202.txt": ["a"], "only_20250102_010101.txt": ["a"], "plain.txt": ["a"]}
    lines = [(f"{folder}/{name}", k, line) for name, texts in files.items() for k, line in enumerate(texts)]
    lines += [("ads/v/2025-01-01/x_20250102_010101.txt", 0, "|a"), ("ads/v/2025-01-01/x_20250102_020202.txt", 0, "")]
    bronze = spark.createDataFrame(lines, "object_key string, line_no int, line string")
    config = feeds_frame(spark, [RULED])
    staging.stage_feeds(bronze, config, wh, DAYS[2])
    assert wh.read_silver().count() == 2
    taken = corrections.undo_repeated_landings(wh, bronze, config, DAYS)
    assert {r["object_key"] for r in taken.collect()} == {f"{folder}/x_20250102_010101.txt", "ads/v/2025-01-01/x_20250102_010101.txt"}
    # The latest files have no kept line, so both days are empty now.
    assert wh.read_silver().count() == 0
    assert corrections.undo_repeated_landings(wh, bronze, config, DAYS).count() == 0
    staging.stage_feeds(bronze, config, wh, DAYS[2])
    assert wh.read_silver().count() == 0
    assert load_feeds(config) == [RULED]


def test_only_days_that_lose_a_file_are_staged_again(spark, monkeypatch):
    again, staged_lines = [], corrections.staged_lines
    monkeypatch.setattr(corrections, "staged_lines", lambda lines, *args, **kwargs: again.append(lines) or staged_lines(lines, *args, **kwargs))
    names = ["2025-01-01/x_20250101_010101.txt", "2025-01-02/x_20250102_010101.txt", "2025-01-02/x_20250102_020202.txt", "2025-01-02/y.txt", "2025-01-03/x_20250103_010101.txt"]
    bronze = spark.createDataFrame([(f"ads/v/{name}", 0, f"|{name}") for name in names], "object_key string, line_no int, line string")
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"))
    config = feeds_frame(spark, [RULED])
    staging.stage_feeds(bronze, config, wh, DAYS[2])
    corrections.undo_repeated_landings(wh, bronze, config, DAYS)
    assert rows(again[0].select("object_key")) == Counter((f"ads/v/{name}",) for name in names[2:4])
    assert rows(wh.read_silver().select("value")) == Counter((name,) for name in [names[0], *names[2:]])
