"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(lake_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # The reference SQL must not depend on the session time zone: use another one here.
    con.execute("SET TimeZone = 'America/Los_Angeles'")
    for path in glob.glob(os.path.join(lake_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def spark_rows(df, columns):
    return [tuple(_norm(r[c], 9) for c in columns) for r in df.select(*columns).collect()]


def sql_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i], 9) for i in idx) for row in res.fetchall()]


def assert_same_bag(df, con, sql, columns=None):
    """The Spark result and the SQL result hold the same rows, as multisets."""
    columns = columns or df.columns
    got = Counter(spark_rows(df, columns))
    want = Counter(sql_rows(con, sql, columns))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
