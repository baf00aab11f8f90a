"""How often rows are shuffled, and that scans don't gather what they can't reduce."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from hostlake.feeds import Feed
from hostlake.operators import keys, star
from hostlake.plans import corrections, reports, scoring
from hostlake.sources import bronze
from hostlake.streaming import jobs
from hostlake.warehouse import Warehouse

DAY = dt.date(2025, 4, 1)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_lookup_shuffles_the_rows_once(spark, monkeypatch):
    monkeypatch.setattr(star, "BROADCAST_MAX_ROWS", 2)
    rows = [("a", DAY, "v", "c")] * 3 + [("b", DAY, "v", "c"), ("new", DAY, "v", "c"), (None, DAY, "v", "c")]
    staging = spark.createDataFrame(rows, "value string, date date, vendor string, category string")
    hosts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, None)], "host_key long, host string")
    categories = spark.createDataFrame([(7, "c")], "category_key long, category string")
    vendors = spark.createDataFrame([(8, "v")], "vendor_key long, vendor_name string")
    fact = star.lookup_keys(staging, hosts, categories, vendors)
    assert plan_of(fact).count("Exchange hashpartitioning") == 2  # the rows and the dimension
    assert Counter(r["host_key"] for r in fact.collect()) == {1: 3, 2: 1, 3: 1, None: 2}
    natural = star.resolve_fact(fact, hosts, categories, vendors)
    assert Counter(r["host"] for r in natural.collect()) == {"a": 3, "b": 2, None: 2}


def test_only_frequent_hosts_are_sent_to_several_tasks(spark, monkeypatch):
    for name, value in {"BROADCAST_MAX_ROWS": 2, "FREQUENT": 1, "LOOKED_AT": 1.0}.items():
        monkeypatch.setattr(star, name, value)
    sent, with_places = [], star.with_places
    monkeypatch.setattr(star, "with_places", lambda *args: sent.append(with_places(*args)) or sent[-1])
    listed = [("hot", n) for n in range(500)] + [(f"h{n}", n) for n in range(50)] + [(None, n) for n in range(50)]
    hosts = spark.createDataFrame([(-1, "hot"), (-2, None)] + [(n, f"h{n}") for n in range(50)], "host_key long, host string")
    joined = star.join_dimension(spark.createDataFrame(listed, "host string, n int"), hosts, "host", ["n"])
    assert Counter((r["host"], r["host_key"]) for r in joined.collect()) == {("hot", -1): 500, (None, None): 50, **{(f"h{n}", n): 1 for n in range(50)}}
    assert Counter(r["host"] for r in sent[0].collect()) == {"hot": star.SPREAD, **{f"h{n}": 1 for n in range(50)}}


def test_new_members_are_gathered_once_for_their_keys(spark, tmp_path):
    spark.createDataFrame([(f"h{n % 40}",) for n in range(200)], "value string").write.parquet(f"{tmp_path}/staged")
    fresh = star.distinct_members(spark.read.parquet(f"{tmp_path}/staged"), "value", "host")
    keyed = keys.assign_keys(fresh, ["host"], "host_key", 10)
    assert sorted(r["host_key"] for r in keyed.collect()) == list(range(11, 51))
    final_plan = plan_of(keyed).partition("Initial Plan")[0]
    assert "ReusedExchange" in final_plan


@pytest.mark.parametrize("report", [reports.host_first_last_seen, reports.hosts_per_vendor_day])
def test_host_reports_shuffle_before_they_aggregate(spark, report):
    silver = spark.createDataFrame([("a", DAY, "v", "c")], "value string, date date, vendor string, category string")
    assert "HashAggregate" not in plan_of(report(silver)).rpartition("Exchange")[2]


def test_copies_of_lines_are_looked_for_after_the_shuffle(spark):
    lines = spark.createDataFrame([("k", 1, "a"), ("k", 1, "a"), ("k", 2, "a")], "object_key string, line_no int, line string")
    once = bronze.dedupe_lines(lines)
    assert "HashAggregate" not in plan_of(once).rpartition("Exchange")[2]
    assert once.count() == 2


def test_silver_is_adopted_without_a_shuffle_or_sort(spark, tmp_path, monkeypatch):
    name, writes, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet

    def noted(self, *args, **kwargs):
        writes.append((plan_of(self._df), int(spark.conf.get(name))))
        write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    before = spark.conf.get(name)
    rows = [(f"h{n}", DAY + dt.timedelta(days=n % 150), "v", "c") for n in range(600)]  # more days than are written side by side
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.import_table("silver", spark.createDataFrame(rows, "value string, date date, vendor string, category string"))
    [(plan, side_by_side)] = writes
    assert "Exchange" not in plan and side_by_side > 0 and spark.conf.get(name) == before
    assert sorted(map(tuple, warehouse.read_silver().collect())) == sorted(rows)


def test_a_corrected_history_is_written_without_a_shuffle(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path))
    wh.write_silver(spark.createDataFrame([(f"|h{n}", DAY + dt.timedelta(days=n % 3), "v", "c") for n in range(9)], "value string, date date, vendor string, category string"))
    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args, **kwargs: plans.append(plan_of(self._df)) or write(self, *args, **kwargs))
    corrections.correct_feed_rule(wh, Feed("c", "v", "in", "in/v", "out", "c/v", "text", 3, "|", (("^[|]", ""),)))
    assert plans and not any("Exchange" in plan for plan in plans)
    assert Counter((r["value"], r["date"]) for r in wh.read_silver().collect()) == Counter((f"h{n}", DAY + dt.timedelta(days=n % 3)) for n in range(9))
    # A rule that no line meets leaves no row.
    assert corrections.correct_feed_rule(wh, Feed("c", "v", "in", "in/v", "out", "c/v", "text", 3, "none", ()))
    assert wh.read_silver().count() == 0


def test_examples_are_read_from_the_history_once(spark):
    silver = spark.createDataFrame([("a.example", DAY, "v", "c")] * 2 + [("no host", DAY, "v", "c")], "value string, date date, vendor string, category string")
    examples = scoring.labeled_hosts(silver)
    assert "Aggregate" not in plan_of(examples)
    assert [tuple(r) for r in examples.collect()] == [("a.example", "c")]


def test_line_numbers_are_gathered_without_a_sort(spark):
    numbers = [1, 1, 63, 64, 511, 512, 513, 70_000]
    rows = spark.createDataFrame([("k", n) for n in numbers], "object_key string, line_no int")
    seen = jobs.seen_lines(rows)
    assert "Sort" not in plan_of(seen)
    assert sum((r[name] or 0).bit_count() if (r[name] or 0) >= 0 else (r[name] + (1 << 64)).bit_count() for r in seen.collect() for name in jobs.LINE_BITS) == 7
