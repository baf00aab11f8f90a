"""Landed files as a bronze source: the day-folder glob, the text reader and the listing."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from hostlake.feeds import Feed
from hostlake.plans import staging
from hostlake.plans.landing import listing_from_storage
from hostlake.session import fresh_folder

FEEDS = [
    Feed("ads", "alder", "drop", "in/ads/alder", "bronze", "ads/alder", "text", 2, "||", ((r"^\|\|", ""), (r"\^$", ""))),
    Feed("malware", "dune", "drop", "in/malware/dune", "bronze", "malware/dune", "csv", 3, None, (), "_c0"),
    Feed("phishing", "elm", "drop", "in/phishing/elm", "bronze", "phishing/elm", "json", 2, None, (), "domain"),
]

# Made-up bronze files for the test, with odd rows: comments, blank lines, a header,
# a quoted field, a truncated JSON record, a nested folder and files outside the window.
FILES = {
    "ads/alder/2024-03-01/a_20240301_060000.txt": ["||a.example^", "! comment", "", "||b.example^$third-party", "||a.example^"],
    "ads/alder/2024-02-29/a_20240229_060000.txt": ["||c.example^", "@@||ok.example^"],
    "ads/alder/2024-02-28/a_20240228_060000.txt": ["||too-old.example^"],
    "ads/alder/2024-03-02/a_20240302_060000.txt": ["||future.example^"],
    "ads/alder/2024-03-01/sub/nested.txt": ["||nested.example^"],
    "ads/alder/2024-03-01/_hidden.txt": ["||hidden.example^"],
    "ads/alder/2024-03-01/e.csv": ["||wrong-ext.example^"],
    "malware/dune/2024-02-28/d_20240228_060000.csv": ["domain,first_seen", '"q.example",x', " sp.example ,y", ""],
    "phishing/elm/2024-03-01/p_20240301_060000.json": ['{"domain": "p.example"}', '{"domain": null}', '{"domain": "tr', "# note"],
}


def _write(root):
    for key, lines in FILES.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))


def test_stage_files_equals_line_table_staging(spark):
    root = fresh_folder(spark, "bronze-files")
    _write(root)
    as_of = dt.date(2024, 3, 1)
    got = Counter(tuple(r) for r in staging.stage_files(spark, root, FEEDS, as_of).collect())
    rows = [(k, i + 1, line) for k, lines in FILES.items() for i, line in enumerate(lines)]
    table = spark.createDataFrame(rows, "object_key string, line_no int, line string")
    want = Counter(tuple(r) for r in staging.staged_rows(table, FEEDS, as_of).collect())
    assert got == want
    values = {r[0] for r in got}
    assert {"a.example", "b.example^$third-party", "c.example", "domain", "q.example", " sp.example ", "p.example", None} == values
    assert sum(1 for r in got.elements() if r[0] == "a.example") == 2


def test_listing_from_storage(spark):
    root = fresh_folder(spark, "bucket")
    _write(root)
    got = {r["object_key"]: r["size_bytes"] for r in listing_from_storage(spark, root).collect()}
    want = {k: len("".join(line + "\n" for line in v).encode()) for k, v in FILES.items() if not os.path.basename(k).startswith("_")}
    assert got == want
