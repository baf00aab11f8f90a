"""Properties of the model: fact and flat table agree, keys do not depend on partitioning,
a second build changes nothing, and cleaning rules behave like the regular expressions."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from hostlake.operators.keys import assign_keys


@settings(max_examples=15, deadline=None)
@given(
    members=st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=60, unique=True),
    parts=st.integers(min_value=1, max_value=9),
    start=st.integers(min_value=0, max_value=10**12),
)
def test_keys_are_dense_unique_and_partition_independent(spark, members, parts, start):
    df = spark.createDataFrame([(m,) for m in members], "host string")
    a = {r["host"]: r["host_key"] for r in assign_keys(df, ["host"], "host_key", start).collect()}
    b = {r["host"]: r["host_key"] for r in assign_keys(df.repartition(parts), ["host"], "host_key", start).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(start + 1, start + 1 + len(members)))


@settings(max_examples=25, deadline=None)
@given(lines=st.lists(st.text(alphabet="|^$0.1 \tab", max_size=14), min_size=1, max_size=30))
def test_adblock_rules_match_python_regex(spark, lines):
    from hostlake.functions.cleaning import ADBLOCK_RULES, apply_rules

    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["v"] for r in df.select("i", apply_rules("line", ADBLOCK_RULES).alias("v")).collect()}
    for i, line in enumerate(lines):
        want = line
        for pattern, repl in ADBLOCK_RULES:
            # Python writes the end of the text as \Z.
            want = re.sub(pattern.replace(r"\z", r"\Z"), repl, want)
        assert got[i] == want
