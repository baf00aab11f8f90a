"""Host records of XML files that are held as lines. All records are made up for the tests."""

from __future__ import annotations

import random
import re
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest
from hostlake.queries import bronze as q
from tests.oracle import duck

START = re.compile(r"<host(?=[ \t\r\n/>])")


def records(text):
    """``name, is_corrupt`` of each record, one after the other."""
    text = re.sub(r"<!--.*?(-->|\Z)", "", text, flags=re.S)
    starts = [m.start() for m in START.finditer(text)]
    for a, b in zip(starts, [*starts[1:], len(text)]):
        own = text[a:b]
        tag = re.match(r"""<host(?:[^>"']|"[^"]*"|'[^']*')*>""", own)
        end = re.search(r"</host\s*>", own)
        own = own[: tag.end()] if tag and tag[0].endswith("/>") else own[: end.end()] if end else own
        try:
            host = minidom.parseString(own).documentElement
            yield host.getAttribute("name") if host.hasAttribute("name") else None, False
        except ExpatError:
            yield None, True


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
def test_scan_xml(spark, request, lake):
    path = request.getfixturevalue(lake)
    files = duck(path).execute(
        "SELECT object_key, string_agg(line, chr(10) ORDER BY line_no) FROM (SELECT DISTINCT * FROM bronze_lines) WHERE object_key LIKE '%.xml' GROUP BY 1"
    ).fetchall()
    want = {(key, n, *found) for key, text in files for n, found in enumerate(records(text), 1)}
    rows = [tuple(r) for r in q.scan_xml(spark, path).collect()]
    assert len(rows) == len(want) and set(rows) == want
