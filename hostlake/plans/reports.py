"""Reports over the silver history ``(value, date, vendor, category)``.

A feed is ``(category, vendor)``; a host is a non-null value compared exactly (case, spaces,
rule options and Unicode all matter). Every report is a DataFrame plan: aggregations pre-
aggregate map-side, so a host listed by every feed many times a day costs one row per
task before the shuffle, and windows partition by host or feed, never globally.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlake.functions.hosts import is_valid_host, parent_domain, suffixes
from hostlake.session import cut_lineage

FEED = ["category", "vendor"]


def _hosts(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("value").isNotNull())


def hosts_per_vendor_day(silver: DataFrame) -> DataFrame:
    """Entries (nulls and duplicates included) and distinct hosts per day and feed."""
    # As in host_first_last_seen, a scan task's hosts are not held in memory before the shuffle.
    return silver.repartition("date", "category", "vendor", "value").groupBy("date", "category", "vendor").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("value").alias("n_hosts"),
    )


def vendor_sets_by_key(silver: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and host, the sorted array of vendors listing it.

    ``collect_set`` deduplicates map-side, so a host listed many times by every vendor
    sends at most one short set per task into the shuffle.
    """
    return (
        _hosts(silver)
        .groupBy(*keys, "value")
        .agg(F.array_sort(F.collect_set("vendor")).alias("vendors"))
    )


def _vendor_set_counts(silver: DataFrame, keys: list[str]) -> DataFrame:
    """Hosts per ``keys`` and distinct vendor set: ``keys, vendors, n``."""
    return vendor_sets_by_key(silver, keys).groupBy(*keys, "vendors").agg(F.count(F.lit(1)).alias("n"))


def _pair_counts(by_set: DataFrame, keys: list[str]) -> DataFrame:
    """Hosts shared by each vendor pair, from host counts per distinct vendor set.

    Hosts are collapsed into one row per distinct vendor set before pairs are formed, so
    pairs are only ever built from vendor lists, whatever the number of hosts.
    """
    pairs = F.flatten(
        F.transform(
            F.col("vendors"),
            lambda a, i: F.transform(
                F.slice(F.col("vendors"), i + 2, F.greatest(F.size("vendors") - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("vendor_a"), b.alias("vendor_b")),
            ),
        )
    )
    return (
        by_set.select(*keys, "n", F.explode(pairs).alias("p"))
        .groupBy(*keys, F.col("p.vendor_a").alias("vendor_a"), F.col("p.vendor_b").alias("vendor_b"))
        .agg(F.sum("n").alias("n_both"))
    )


def _set_sizes(by_set: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct hosts per ``keys`` and vendor, from host counts per distinct vendor set."""
    return (
        by_set.select(*keys, F.explode("vendors").alias("vendor"), "n")
        .groupBy(*keys, "vendor")
        .agg(F.sum("n").cast("long").alias("n"))
    )


def vendor_overlap_daily(silver: DataFrame) -> DataFrame:
    """Per day and vendor pair (a < b): set sizes, shared hosts and Jaccard similarity.

    Pairs with no shared host still appear when both vendors listed something that day.
    """
    by_set = cut_lineage(_vendor_set_counts(silver, ["date"]))  # a few rows a day, read three times
    sizes = _set_sizes(by_set, ["date"])
    a = sizes.select("date", F.col("vendor").alias("vendor_a"), F.col("n").alias("n_a"))
    b = sizes.select("date", F.col("vendor").alias("vendor_b"), F.col("n").alias("n_b"))
    pairs = a.join(b, "date").where(F.col("vendor_a") < F.col("vendor_b"))
    both = _pair_counts(by_set, ["date"])
    out = pairs.join(both, ["date", "vendor_a", "vendor_b"], "left").withColumn(
        "n_both", F.coalesce("n_both", F.lit(0)).cast("long")
    )
    return out.select(
        "date",
        "vendor_a",
        "vendor_b",
        F.col("n_a").cast("long"),
        F.col("n_b").cast("long"),
        "n_both",
        (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias("jaccard"),
    )


def host_first_last_seen(silver: DataFrame) -> DataFrame:
    """Per host and feed: first and last listing day and the number of listing days.

    Most hosts come once a day, so summing up a scan task's rows before the shuffle would take much
    memory and save little.
    """
    return (
        _hosts(silver)
        .repartition("value", "category", "vendor")
        .groupBy(F.col("value").alias("host"), "category", "vendor")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.countDistinct("date").alias("n_days"),
        )
    )


def host_churn_daily(silver: DataFrame) -> DataFrame:
    """Per feed and day: hosts added, removed and kept against the feed's previous day with data.

    Silver is reduced once to each feed's hosts with the days they were listed. Each such
    day says whether the feed's day before listed the host too, and whether its next day
    still does.
    """
    listed = silver.groupBy(*FEED, "value").agg(F.collect_set("date").alias("days"))
    by_feed = Window.partitionBy(*FEED).orderBy("date")
    feed_days = listed.select(*FEED, F.explode("days").alias("date")).distinct().select(
        *FEED, "date", F.lag("date").over(by_feed).alias("prev_date"), F.lead("date").over(by_feed).alias("next_date")
    )
    # One row per feed and day: small, so adaptive execution broadcasts it at run time.
    hosts = listed.select(*FEED, "days", F.explode(F.when(F.col("value").isNotNull(), F.col("days"))).alias("date"))
    days = hosts.join(feed_days, [*FEED, "date"])
    kept = F.coalesce(F.array_contains("days", F.col("prev_date")), F.lit(False))
    gone = ~F.coalesce(F.array_contains("days", F.col("next_date")), F.lit(False))
    marks = F.array(
        F.struct(F.col("date"), (~kept).cast("long").alias("added"), F.lit(0).cast("long").alias("removed"), kept.cast("long").alias("kept")),
        F.struct(F.col("next_date").alias("date"), F.lit(0).cast("long").alias("added"), gone.cast("long").alias("removed"), F.lit(0).cast("long").alias("kept")),
    )
    counts = days.select(*FEED, F.inline(marks)).groupBy(*FEED, "date").agg(
        *(F.sum(c).alias(f"n_{c}") for c in ("added", "removed", "kept"))
    )
    out = feed_days.where(F.col("prev_date").isNotNull()).join(counts, [*FEED, "date"], "left")
    return out.select(*FEED, "date", "prev_date", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_added", "n_removed", "n_kept")))


def new_hosts_on_day(silver: DataFrame, day: dt.date) -> DataFrame:
    """Hosts listed on ``day`` and by no feed on any earlier date, with how many feeds listed them."""
    on_day = F.col("date") == F.lit(day)
    return (
        _hosts(silver)
        .where(F.col("date") <= F.lit(day))
        .groupBy(F.col("value").alias("host"))
        .agg(
            F.min("date").alias("first_date"),
            F.countDistinct(F.when(on_day, F.col("category")), F.when(on_day, F.col("vendor"))).alias("n_feeds"),
        )
        .where(F.col("first_date") == F.lit(day))
        .select("host", "n_feeds")
    )


def consensus_hosts(silver: DataFrame, k: int = 3) -> DataFrame:
    """Hosts that at least ``k`` distinct vendors list on the same day."""
    return (
        _hosts(silver)
        .groupBy("date", F.col("value").alias("host"))
        .agg(F.countDistinct("vendor").alias("n_vendors"))
        .where(F.col("n_vendors") >= k)
    )


def day_runs(days: DataFrame, keys: list[str]) -> DataFrame:
    """Maximal runs of consecutive days per ``keys`` from distinct ``(keys, date)`` rows.

    Gaps and islands: within a run, ``date - row_number`` is constant.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    grp = F.date_sub(F.col("date"), F.row_number().over(w))
    return (
        days.withColumn("_run", grp)
        .groupBy(*keys, "_run")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("n_days"))
        .drop("_run")
    )


def listing_intervals(silver: DataFrame) -> DataFrame:
    """Every maximal run of consecutive days on which a feed listed a host."""
    days = _hosts(silver).select(F.col("value").alias("host"), *FEED, "date").distinct()
    return day_runs(days, ["host", *FEED]).select(
        "host", *FEED, "start_date", "end_date", F.col("n_days").cast("long")
    )


def host_longest_streak(silver: DataFrame) -> DataFrame:
    """Per host, its longest run of consecutive days listed by any feed (earliest on ties)."""
    days = _hosts(silver).select(F.col("value").alias("host"), "date").distinct()
    runs = day_runs(days, ["host"])
    best = runs.groupBy("host").agg(
        F.min(F.struct((-F.col("n_days")).alias("neg"), "start_date", "end_date")).alias("b")
    )
    return best.select(
        "host",
        F.col("b.start_date").alias("start_date"),
        F.col("b.end_date").alias("end_date"),
        (-F.col("b.neg")).cast("long").alias("n_days"),
    )


def parent_domain_rollup(silver: DataFrame) -> DataFrame:
    """Per category and parent domain: distinct hosts and their entries."""
    per_host = _hosts(silver).groupBy("category", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_host.groupBy("category", parent_domain("value").alias("parent")).agg(
        F.count(F.lit(1)).alias("n_hosts"), F.sum("n").cast("long").alias("n_rows")
    )


def top_parent_domains(silver: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` parent domains with the most distinct hosts in each category."""
    roll = parent_domain_rollup(silver)
    w = Window.partitionBy("category").orderBy(F.col("n_hosts").desc(), F.col("parent").asc())
    return (
        roll.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("category", F.col("rank").cast("int"), "parent", "n_hosts")
    )


def category_conflicts(silver: DataFrame) -> DataFrame:
    """Hosts that feeds place in two or more categories, with the sorted categories."""
    return (
        _hosts(silver)
        .select("value", "category")
        .distinct()
        .groupBy(F.col("value").alias("host"))
        .agg(F.array_sort(F.collect_list("category")).alias("categories"))
        .withColumn("n_categories", F.size("categories").cast("int"))
        .where(F.col("n_categories") >= 2)
    )


def vendor_exclusive_hosts(silver: DataFrame) -> DataFrame:
    """Hosts only one vendor has ever listed, with that vendor and its number of listing days."""
    per = _hosts(silver).select("value", "vendor", "date").distinct()
    return (
        per.groupBy(F.col("value").alias("host"))
        .agg(F.min("vendor").alias("vendor"), F.max("vendor").alias("_maxv"), F.count(F.lit(1)).alias("n_days"))
        .where(F.col("vendor") == F.col("_maxv"))
        .select("host", "vendor", "n_days")
    )


def consolidated_blocklist(silver: DataFrame, day: dt.date) -> DataFrame:
    """One merged list per category for ``day``: each non-empty host once, with its vendor count."""
    return (
        silver.where((F.col("date") == F.lit(day)) & F.col("value").isNotNull() & (F.col("value") != ""))
        .groupBy("category", F.col("value").alias("host"))
        .agg(F.countDistinct("vendor").alias("n_vendors"))
    )


def write_blocklists(blocklist: DataFrame, path: str) -> None:
    """Publish one text file per category (``<path>/category=<name>/hosts.txt``), one host
    per line, sorted ascending (binary order).

    The sort is distributed: a range-partitioned global sort writes ordered part files
    under ``<path>/_parts``; then, per category and in parallel over categories, the parts
    are concatenated in order into the single published file, a streamed byte copy. No
    task sorts a whole category.
    """
    parts = f"{path.rstrip('/')}/_parts"
    ordered = blocklist.select("category", "host").orderBy("category", "host")
    ordered.write.mode("overwrite").partitionBy("category").text(parts)
    spark = blocklist.sparkSession
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "part-*")
        .load(parts)
        .select("path")
    )
    per_category = listing.select(
        F.regexp_extract("path", r"/category=([^/]*)/[^/]*$", 1).alias("category_dir"),
        F.col("path"),
    ).groupBy("category_dir").agg(F.array_sort(F.collect_list("path")).alias("files"))
    target = path.rstrip("/")

    def concat(batches):
        import pandas as pd
        from pyarrow import fs as pafs

        for pdf in batches:
            done = []
            for category_dir, files in zip(pdf["category_dir"], pdf["files"]):
                out_fs, out_root = pafs.FileSystem.from_uri(target if "://" in target else "file://" + target)
                out_dir = f"{out_root}/category={category_dir}"
                out_fs.create_dir(out_dir, recursive=True)
                with out_fs.open_output_stream(f"{out_dir}/hosts.txt", compression=None) as out:
                    for f in files:
                        in_fs, in_path = pafs.FileSystem.from_uri(f)
                        with in_fs.open_input_stream(in_path, compression=None) as src:
                            while True:
                                chunk = src.read(1 << 20)
                                if not chunk:
                                    break
                                out.write(chunk)
                done.append(category_dir)
            yield pd.DataFrame({"category_dir": done})

    per_category.mapInPandas(concat, "category_dir string").write.format("noop").mode("overwrite").save()
    # The ordered parts were made by this call; once concatenated they are removed.
    from pyarrow import fs as pafs

    parts_fs, parts_path = pafs.FileSystem.from_uri(parts if "://" in parts else "file://" + parts)
    parts_fs.delete_dir(parts_path)


def invalid_host_values(silver: DataFrame) -> DataFrame:
    """Distinct values that are not well-formed ASCII host names, with their entries."""
    return (
        _hosts(silver)
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(~is_valid_host("value"))
    )


def subdomain_tree_counts(silver: DataFrame) -> DataFrame:
    """Distinct hosts under every domain suffix (the last k labels, for every k)."""
    hosts = _hosts(silver).select("value").distinct()
    return (
        hosts.select(F.explode(suffixes("value")).alias("s"))
        .groupBy(F.col("s.suffix").alias("suffix"), F.col("s.n_labels").alias("n_labels"))
        .agg(F.count(F.lit(1)).alias("n_hosts"))
    )


def listings_by_weekday(silver: DataFrame, calendar: DataFrame) -> DataFrame:
    """Entries, days and entries per day by category, weekday name and weekend flag.

    Silver is first reduced to one row per category and day; only that joins the calendar.
    """
    per_day = silver.groupBy("category", "date").agg(F.count(F.lit(1)).alias("n"))
    cal = F.broadcast(calendar.select("date", "day_name", "is_weekend"))
    return (
        per_day.join(cal, "date")
        .groupBy("category", "day_name", "is_weekend")
        .agg(F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_days"))
        .withColumn("avg_rows_per_day", F.col("n_rows") / F.col("n_days"))
    )


def weekly_listing_trend(silver: DataFrame, calendar: DataFrame) -> DataFrame:
    """Entries, distinct hosts and days per category and ISO week of the calendar."""
    cal = F.broadcast(calendar.select("date", "year", "week_of_year"))
    return (
        silver.join(cal, "date")
        .groupBy("category", "year", "week_of_year")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("value").alias("n_hosts"),
            F.countDistinct("date").alias("n_days"),
        )
    )


def vendor_jaccard(silver: DataFrame) -> DataFrame:
    """All-time Jaccard similarity of every pair of vendors that share at least one host."""
    by_set = _vendor_set_counts(silver, [])
    sizes = _set_sizes(by_set, [])
    both = _pair_counts(by_set, [])
    a = sizes.select(F.col("vendor").alias("vendor_a"), F.col("n").alias("n_a"))
    b = sizes.select(F.col("vendor").alias("vendor_b"), F.col("n").alias("n_b"))
    return both.join(a, "vendor_a").join(b, "vendor_b").withColumn(
        "jaccard", F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))
    )


def vendor_similarity_components(silver: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Vendors grouped into connected clusters of strongly overlapping all-time host lists.

    Two vendors are linked when the Jaccard similarity of their host sets is at least
    ``threshold``; a component is named by its smallest vendor.
    """
    from hostlake.operators.graph import connected_components

    vertices = _hosts(silver).select(F.col("vendor").alias("id")).distinct()
    links = vendor_jaccard(silver).where(F.col("jaccard") >= threshold)
    comps = connected_components(vertices, links.select(F.col("vendor_a").alias("src"), F.col("vendor_b").alias("dst")))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("n_members"))
    return comps.join(sizes, "component").select(F.col("id").alias("vendor"), "component", "n_members")


def host_reappearances(silver: DataFrame, min_gap_days: int = 7) -> DataFrame:
    """Hosts that every feed dropped for at least ``min_gap_days`` days and that came back.

    One row per such gap: the last day before it, the day the host returned, and the
    number of days without any listing in between.
    """
    days = _hosts(silver).select(F.col("value").alias("host"), "date").distinct()
    runs = day_runs(days, ["host"])
    w = Window.partitionBy("host").orderBy("start_date")
    gaps = runs.select(
        "host",
        F.lag("end_date").over(w).alias("last_before"),
        F.col("start_date").alias("returned"),
    ).where(F.col("last_before").isNotNull())
    return gaps.withColumn("gap_days", (F.datediff("returned", "last_before") - 1).cast("long")).where(
        F.col("gap_days") >= min_gap_days
    )


def vendor_lead_time(silver: DataFrame) -> DataFrame:
    """Per ordered vendor pair: hosts both list, those the leader listed earlier, and by how many days.

    A host's first days are one short array, so pairs are formed inside its row, and equal
    leads are counted before their median is taken.
    """
    first = _hosts(silver).groupBy("value", "vendor").agg(F.min("date").alias("date"))
    per_host = first.groupBy("value").agg(F.collect_list(F.struct("vendor", "date")).alias("firsts")).where(F.size("firsts") > 1)
    leader = per_host.select("firsts", F.explode("firsts").alias("a"))
    pairs = leader.select("a", F.explode("firsts").alias("b")).where(F.col("a.vendor") != F.col("b.vendor"))
    leads = pairs.groupBy(F.col("a.vendor").alias("leader"), F.col("b.vendor").alias("follower"), F.datediff("b.date", "a.date").alias("days")).agg(
        F.count(F.lit(1)).alias("n")
    )
    led = F.col("days") > 0
    out = leads.groupBy("leader", "follower").agg(
        F.sum("n").alias("n_common"),
        F.coalesce(F.sum(F.when(led, F.col("n"))), F.lit(0)).cast("long").alias("n_led"),
        (F.sum(F.when(led, F.col("days") * F.col("n"))) / F.sum(F.when(led, F.col("n")))).alias("avg_lead_days"),
        F.expr("percentile(CASE WHEN days > 0 THEN days END, 0.5, CASE WHEN days > 0 THEN n ELSE 0 END)").alias("median_lead_days"),
    )
    return out.where(F.col("n_led") > 0)


#: A name has two labels or more, and the last one is no number.
RULE_NAME = r"^[\p{L}0-9-]+(\.[\p{L}0-9-]+)+\z"


def rule_names(silver: DataFrame, day: dt.date) -> DataFrame:
    """The names in one day's rules of all syntaxes: ``host, is_exception``, each once."""
    rules = _hosts(silver).where(F.col("date") == F.lit(day)).select(F.lower("value").alias("rule")).distinct()
    is_exception = F.col("rule").startswith("@@")
    rules = rules.select(is_exception.alias("is_exception"), F.regexp_replace("rule", r"^(@@)?(\|\|)?", "").alias("rule"))
    rules = rules.where(~F.col("rule").startswith("!")).withColumn("rule", F.regexp_replace("rule", r"(?s)(^|[ \t])#.*", ""))
    pieces = rules.where(~F.col("rule").rlike(r"[$/]")).select("is_exception", F.explode(F.split("rule", r"[ \t^]")).alias("host"))
    return pieces.where(F.col("host").rlike(RULE_NAME) & ~F.col("host").rlike(r"\.[0-9]+\z")).distinct()


def _covered(names: DataFrame, by: DataFrame, itself: bool) -> DataFrame:
    """The hosts of ``names`` that a host of ``by`` covers: an ending of theirs, or with ``itself`` the same name."""
    endings = names.select("host", F.explode(suffixes("host")).alias("end")).select("host", "end.suffix")
    endings = endings if itself else endings.where(F.col("suffix") != F.col("host"))
    return endings.join(by.select(F.col("host").alias("suffix")), "suffix", "left_semi").select("host").distinct()


def resolver_blocklist(silver: DataFrame, day: dt.date) -> DataFrame:
    """The fewest names a resolver must block, and the exceptions among them: ``host, action``."""
    names = cut_lineage(rule_names(silver, day))
    blocked, exceptions = names.where("NOT is_exception"), names.where("is_exception")
    block = blocked.join(_covered(blocked, exceptions, True), "host", "left_anti").join(_covered(blocked, blocked, False), "host", "left_anti")
    block = cut_lineage(block.select("host"))
    allow = _covered(exceptions, block, True).join(_covered(exceptions, exceptions, False), "host", "left_anti")
    return block.withColumn("action", F.lit("block")).unionByName(allow.withColumn("action", F.lit("allow")))


def blocked_requests(requests: DataFrame, silver: DataFrame, day: dt.date) -> DataFrame:
    """What one day's entries would block of a log ``user_id, host``: ``category, entry, n_requests, n_users``.

    An entry blocks its own host and all subdomains, in any case. In each category only the
    longest entry that blocks a request counts. Requests are first counted by host and user,
    and entries are looked up once for each distinct host, so busy hosts stay cheap.
    """
    log = requests.groupBy(F.lower("host").alias("host"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    entries = silver.where((F.col("date") == F.lit(day)) & (F.col("value") != "")).select("category", F.lower("value").alias("entry")).distinct()
    endings = log.select("host").distinct().select("host", F.explode(suffixes("host")).alias("end"))
    longest = F.max(F.struct(F.col("end.n_labels").alias("n_labels"), F.col("entry")))["entry"]
    best = endings.join(entries, F.col("end.suffix") == F.col("entry")).groupBy("host", "category").agg(longest.alias("entry"))
    return log.join(best, "host").groupBy("category", "entry").agg(F.sum("n").alias("n_requests"), F.count_distinct("user_id").alias("n_users"))


def exposed_requests(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Requests for hosts that were listed only later, from a log ``user_id, host, ts``.

    One row per host and user: ``host, user_id, first_listed, n_requests, last_request``. A host is
    listed from the first day on which any entry covers it, itself or as a subdomain, in any
    case. Requests without a time or a user are left out, and so are hosts that nobody lists.
    They are first counted by host, user and day, so busy hosts stay cheap.
    """
    days = (
        requests.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(F.lower("host").alias("host"), "user_id", F.to_date("ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("last"))
    )
    entries = silver.where(F.col("value") != "").groupBy(F.lower("value").alias("entry")).agg(F.min("date").alias("listed"))
    endings = days.select("host").distinct().select("host", F.explode(suffixes("host")["suffix"]).alias("entry"))
    first = endings.join(entries, "entry").groupBy("host").agg(F.min("listed").alias("first_listed"))
    exposed = days.join(first, "host").where(F.col("date") < F.col("first_listed"))
    return exposed.groupBy("host", "user_id", "first_listed").agg(F.sum("n").alias("n_requests"), F.max("last").alias("last_request"))
