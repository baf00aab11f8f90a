"""Updating the model by the dates that staging wrote: equal to full runs, reading only those dates."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hostlake.feeds import Feed, feeds_frame
from hostlake.queries import model as q
from hostlake.queries.common import AS_OF
from hostlake.session import fresh_folder
from hostlake.warehouse import Warehouse
from tests import brute
from tests.oracle import duck
from tests.test_staging import _expected_silver

DAYS = [dt.date(2025, 1, d) for d in (1, 2, 3)]
TABLES = ["stg_hosts", "dim_host", "dim_category", "dim_vendor", "fact_hosts", "obt_hosts", "ops_model_load"]


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
def test_incremental_model(spark, request, lake):
    path = request.getfixturevalue(lake)
    feeds = {(f["category"], f["vendor"]) for f in brute.feeds(path)}
    rows = [(d, v, c, vd) for (v, d, vd, c), n in _expected_silver(path, AS_OF).items() for _ in range(n) if (c, vd) in feeds]
    modelled = {d for d, *_ in rows} | {r["date"] for r in pq.read_table(f"{path}/silver_hosts.parquet").to_pylist()}
    prior = duck(path).execute(q._PRIOR_NATURAL_SQL).fetchall()
    written = {d for _, d, _, _ in brute.staged(path, AS_OF)}
    want = Counter((*r, r[0] in written) for r in [*rows, *(r for r in prior if r[0] not in modelled)])
    assert Counter(tuple(r) for r in q.incremental_model(spark, path).collect()) == want


def _silver(spark, rows):
    return spark.createDataFrame([(v, DAYS[d], "v+1 %", c) for v, d, c in rows], "value string, date date, vendor string, category string")


def _rows(wh, names=TABLES):
    return {n: Counter(tuple(r) for r in wh.read(n).collect()) for n in names}


@pytest.fixture
def lake(spark):
    feeds = feeds_frame(spark, [Feed(c, "v+1 %", "in", "in", "out", c, "text", 1) for c in ("ads", "007")])
    wh = Warehouse(spark, fresh_folder(spark, "updates"))
    wh.write_silver(_silver(spark, [("a", 0, "ads"), ("b", 0, "007"), ("b", 1, "ads"), (None, 2, "ads"), ("a", 2, "ads"), ("a", 2, "ads")]))
    return wh, feeds
