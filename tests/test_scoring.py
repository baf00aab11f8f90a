"""Host scoring: the classifier learns a planted signal; the randomness score ranks random labels high."""

from __future__ import annotations

import datetime as dt
import random

from hostlake.plans import scoring


def _silver(spark, rows):
    return spark.createDataFrame(rows, "value string, date date, vendor string, category string")


def test_classifier_learns_parent_domains(spark):
    # Made-up hosts for the test: each category lists hosts under its own parent domains.
    rnd = random.Random(3)
    parents = {"malware": ["evil-a.test", "evil-b.test"], "ads_and_trackers": ["ads-a.test", "ads-b.test"], "phishing": ["bank-x.test"]}
    rows = []
    for cat, ps in parents.items():
        for i in range(300):
            host = f"h{rnd.randrange(10**6)}.{rnd.choice(ps)}"
            rows.append((host, dt.date(2025, 4, 1), "v", cat))
    new = [(f"new{i}.{p}", cat) for cat, ps in parents.items() for p in ps for i in range(20)]
    hosts = spark.createDataFrame(new + new[:5], "host string, category string")
    got = {r["host"]: r for r in scoring.classify_hosts(_silver(spark, rows), hosts).collect()}
    assert len(got) == len(new) and all(0.0 < r["probability"] <= 1.0 for r in got.values())
    assert sum(got[h]["category"] == cat for h, cat in new) > 0.95 * len(new)


def test_classifier_names_the_commonest_category_without_a_signal(spark):
    # Made-up hosts that say nothing about their category.
    rnd = random.Random(5)
    rows = [(f"h{i}.same.test", dt.date(2025, 4, 1), "v", rnd.choice(["malware", "malware", "phishing"])) for i in range(600)]
    hosts = spark.createDataFrame([("a.b",), ("c.same.test",)], "host string")
    got = scoring.classify_hosts(_silver(spark, rows), hosts).collect()
    assert {r["category"] for r in got} == {"malware"} and all(0.5 < r["probability"] < 0.8 for r in got)


def test_randomness_ranks_random_labels_high(spark):
    rows = [(h, dt.date(2025, 4, 1), "v", "malware") for h in [
        "yc6gnizbx52l6.obsen0.invalid", "3n1wk6pf.obsen0.invalid", "dwhmlh1y.obsen0.invalid",
        "www.example.com", "mail.example.org", "shop.example.net", "login.bank.test",
    ]]
    got = {r["host"]: r["score"] for r in scoring.random_host_scores(_silver(spark, rows)).collect()}
    random_like = [got[h] for h in got if h.endswith("obsen0.invalid")]
    words = [got[h] for h in got if not h.endswith("obsen0.invalid")]
    assert min(random_like) > max(words)
