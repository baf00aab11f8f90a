"""Brute-force Python versions of staging, used to check the Spark plans on small lakes."""

from __future__ import annotations

import csv
import datetime as dt
import json
import re

import pyarrow.parquet as pq

EXT = {"text": ".txt", "csv": ".csv", "json": ".json"}


def feeds(lake_dir):
    return pq.read_table(f"{lake_dir}/feeds.parquet").to_pylist()


def lines(lake_dir):
    seen = {}
    for r in pq.read_table(f"{lake_dir}/bronze_lines.parquet").to_pylist():
        seen[(r["object_key"], r["line_no"])] = r["line"]
    return seen


def java_sub(pattern, repl, text):
    # The configured patterns use only constructs where Python's ASCII mode matches Java.
    return re.sub(pattern, repl.replace("$", "\\"), text, flags=re.ASCII)


def value_of(feed, line):
    """(keep, value) of one line under one feed's rules."""
    t = feed["data_type"]
    if t == "text":
        if feed["starts_with"] is not None and not line.startswith(feed["starts_with"]):
            return False, None
        v = line
        for rule in feed["clean_rules"] or []:
            v = java_sub(rule["pattern"], rule["replacement"], v)
        return True, v
    if t == "csv":
        if line == "":
            return False, None
        fields = next(csv.reader([line]))
        i = int(feed["value_field"][2:])
        v = fields[i] if i < len(fields) else None
        return True, (v if v != "" else None)
    if t == "json":
        try:
            obj = json.loads(line)
        except ValueError:
            return True, None
        if not isinstance(obj, dict):
            return True, None
        v = obj.get(feed["value_field"])
        return True, v if isinstance(v, str) else None
    return False, None


def staged(lake_dir, as_of, all_days=None, more_lines=None):
    out = []
    all_lines = lines(lake_dir) | (more_lines or {})
    for f in feeds(lake_dir):
        ext = EXT.get(f["data_type"])
        if ext is None:
            continue
        days = all_days or [as_of - dt.timedelta(days=i) for i in range(f["days_to_load"] or 0)]
        folders = {f"{f['sink_prefix']}/{d.isoformat()}/": d for d in days}
        for (key, _), line in all_lines.items():
            folder, _, name = key.rpartition("/")
            day = folders.get(folder + "/")
            if day is None or not name or name[0] in "_." or not name.endswith(ext):
                continue
            keep, v = value_of(f, line)
            if keep:
                out.append((v, day, f["vendor"], f["category"]))
    return out
