"""Bronze reports and scans over a bronze line table ``(object_key, line_no, line)``.

Rows equal in ``(object_key, line_no)`` are stored copies of one file line and count once.
Feeds are matched to keys by their sink folder (see ``operators.feed_match``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlake.feeds import Feed
from hostlake.functions import paths
from hostlake.functions.cleaning import apply_rules, keeps_prefix
from hostlake.functions.records import ISO_TIME, csv_record, json_number, json_record, json_text
from hostlake.operators.feed_match import feed_table, folder_ancestors, match_sink_prefix
from hostlake.sources import bronze

#: Positional columns kept from a vendor CSV record.
CSV_COLUMNS = ("_c0", "_c1", "_c2", "_c3")


def _lines(lines: DataFrame) -> DataFrame:
    return bronze.dedupe_lines(lines)


def clean_with_rules(lines: DataFrame, prefix: str | None, rules) -> DataFrame:
    """Kept lines (starting with ``prefix``) cleaned by ``rules``: ``object_key, line_no, value``."""
    return (
        _lines(lines)
        .where(keeps_prefix("line", prefix))
        .select("object_key", "line_no", apply_rules("line", rules).alias("value"))
    )


def _text_rule_value(feeds: Sequence[Feed], feed_id: Column, line: Column) -> Column:
    """The line after its feed's rules, one CASE branch per distinct rule list."""
    groups: dict[tuple, list[int]] = {}
    for i, f in enumerate(feeds):
        groups.setdefault(f.clean_rules, []).append(i)
    out = None
    for rules, ids in groups.items():
        v = apply_rules(line, rules)
        out = F.when(feed_id.isin(*ids), v) if out is None else out.when(feed_id.isin(*ids), v)
    return out if out is not None else line


def _text_feed_lines(lines: DataFrame, feeds: Sequence[Feed]) -> tuple[DataFrame, list[Feed]]:
    """Deduplicated lines of every text feed's ``.txt`` files (any day or depth), per feed."""
    text = [f for f in feeds if f.data_type == "text"]
    txt = _lines(lines).where(F.col("object_key").endswith(".txt"))
    return match_sink_prefix(txt, "object_key", text), text


def clean_expression(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Each text feed's rules applied in order to every line of its files, without the prefix filter."""
    matched, text = _text_feed_lines(lines, feeds)
    return matched.select(
        "category", "vendor", "object_key", "line_no", _text_rule_value(text, F.col("feed_id"), F.col("line")).alias("value")
    )


def _keeps(feeds: Sequence[Feed], feed_id: Column, line: Column) -> Column:
    """Whether the line has its feed's prefix, one CASE branch per distinct prefix."""
    prefixes: dict[str | None, list[int]] = {}
    for i, f in enumerate(feeds):
        prefixes.setdefault(f.starts_with, []).append(i)
    kept = None
    for prefix, ids in prefixes.items():
        k = keeps_prefix(line, prefix)
        kept = F.when(feed_id.isin(*ids), k) if kept is None else kept.when(feed_id.isin(*ids), k)
    return kept if kept is not None else F.lit(True)


def clean_rule_effects(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Per text feed and cleaning rule, how many kept lines the rule changes and how many it empties.

    Each rule gets the text that the rules before it left. Rules without effect, and those of
    feeds without lines, have rows with 0: ``category, vendor, rule_no, pattern, n_lines,
    n_changed, n_emptied``.
    """
    feeds = [f for f in feeds if f.data_type == "text" and f.clean_rules]
    spark = lines.sparkSession
    rules = [(i, f.category, f.vendor, k, pattern) for i, f in enumerate(feeds) for k, (pattern, _) in enumerate(f.clean_rules, 1)]
    table = spark.createDataFrame(rules, "feed_id int, category string, vendor string, rule_no int, pattern string")
    text = match_sink_prefix(lines.where(F.col("object_key").endswith(".txt")).select("object_key", "line_no", "line"), "object_key", feeds)
    rows = text.where(_keeps(feeds, F.col("feed_id"), F.col("line"))).withColumn("text_0", F.col("line"))
    steps = range(1, max((len(f.clean_rules) for f in feeds), default=0) + 1)
    for k in steps:  # a projection for each rule, so that no text is cleaned twice
        one_rule = [replace(f, clean_rules=f.clean_rules[k - 1 : k]) for f in feeds]
        rows = rows.withColumn(f"text_{k}", _text_rule_value(one_rule, F.col("feed_id"), F.col(f"text_{k - 1}")))
    effects = {}
    for k in steps:
        before, after = F.col(f"text_{k - 1}"), F.col(f"text_{k}")
        effects |= {f"changed_{k}": before != after, f"emptied_{k}": (before != "") & (after == "")}
    # Stored copies of a line are dropped by what is counted of it, so the texts aren't shuffled.
    once = rows.select("feed_id", "object_key", "line_no", *(c.alias(n) for n, c in effects.items())).distinct()
    counts = once.groupBy("feed_id").agg(F.count("*").alias("n_lines"), *(F.count_if(n).alias(n) for n in effects))

    def of_rule(name: str) -> Column:
        return F.get(F.array(*(F.col(f"{name}_{k}") for k in steps)), F.col("rule_no") - 1) if steps else F.lit(0)

    found = {"n_lines": F.col("n_lines"), "n_changed": of_rule("changed"), "n_emptied": of_rule("emptied")}
    out = table.join(counts, "feed_id", "left")
    return out.select("category", "vendor", "rule_no", "pattern", *(F.coalesce(c, F.lit(0)).cast("long").alias(n) for n, c in found.items()))


def dropped_lines(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Lines of text feeds that staging drops (``no_prefix``) or cleans to '' (``empty_value``)."""
    matched, text = _text_feed_lines(lines, feeds)
    kept = _keeps(text, F.col("feed_id"), F.col("line"))
    value = _text_rule_value(text, F.col("feed_id"), F.col("line"))
    reason = F.when(~kept, F.lit("no_prefix")).when(value == "", F.lit("empty_value"))
    return (
        matched.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("category", "vendor", "object_key", "line_no", "line", "reason")
    )


def write_quarantine(quarantined: DataFrame, path: str) -> None:
    """Store quarantined lines as their own table, partitioned by landing day."""
    (
        quarantined.withColumn("date", paths.folder_date("object_key"))
        .hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def duplicate_lines_report(lines: DataFrame) -> DataFrame:
    """Lines repeating inside one file, with the number of line numbers they occupy."""
    return (
        _lines(lines)
        .groupBy("object_key", "line")
        .agg(F.count(F.lit(1)).alias("n_times"))
        .where(F.col("n_times") >= 2)
    )


def bronze_file_inventory(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """One row per bronze file: feed, landing day, run stamp, line counts and longest line."""
    # Copies of a line are dropped by what is counted of it, so the text itself isn't shuffled.
    measured = lines.select("object_key", "line_no", F.length("line").alias("chars"), F.col("line").rlike(r"^\s*$").alias("blank"))
    per_file = measured.distinct().groupBy("object_key").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(F.col("blank"), 1).otherwise(0)).cast("long").alias("n_blank"),
        F.max("chars").cast("int").alias("max_chars"),
    )
    tagged = match_sink_prefix(per_file, "object_key", feeds, longest_only=True)
    return tagged.select(
        "object_key",
        "category",
        "vendor",
        paths.folder_date("object_key").alias("date"),
        paths.run_stamp("object_key").alias("stamp"),
        "n_lines",
        "n_blank",
        "max_chars",
    )


def missing_landing_days(lines: DataFrame, feeds: Sequence[Feed], first: dt.date, last: dt.date) -> DataFrame:
    """Feed-days in ``[first, last]`` on which nothing was landed under ``<sink_prefix>/<day>/``."""
    spark = lines.sparkSession
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    expected = spark.createDataFrame(
        [(f.category, f.vendor, d, f"{f.sink_prefix}/{d.isoformat()}") for f in feeds for d in days],
        "category string, vendor string, date date, folder string",
    )
    folders = (
        lines.select("object_key")
        .distinct()
        .select(F.explode(folder_ancestors(F.col("object_key"))).alias("folder"))
        .where(F.col("folder").rlike(r"/\d{4}-\d{2}-\d{2}$"))
        .distinct()
    )
    return expected.join(folders, "folder", "left_anti").select("category", "vendor", "date")


def distinct_keys(lines: DataFrame) -> DataFrame:
    """One row per object key, with its stored line rows counted as ``_rows``.

    Filters on per-key expressions are written ``after_keys(...)`` so that the optimizer
    keeps them above the aggregation: they then run once per file instead of once per line.
    """
    return lines.groupBy("object_key").agg(F.count(F.lit(1)).alias("_rows"))


def after_keys(cond: Column) -> Column:
    """A per-key filter that references the key count, so it is not pushed below the grouping."""
    return F.when(F.col("_rows") > 0, cond).otherwise(F.lit(False))


def _day_files(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Distinct keys laid out as ``<sink_prefix>/<yyyy-MM-dd>/<name>``, tagged with their feed."""
    keys = distinct_keys(lines)
    parts = bronze.split_staged_key("object_key")
    spark = lines.sparkSession
    feeds_t = F.broadcast(feed_table(spark, feeds).select("category", "vendor", "sink_prefix"))
    tagged = keys.withColumns(parts).withColumn("date", paths.parse_day("day_text"))
    tagged = tagged.where(after_keys((F.col("file_name") != "") & F.col("date").isNotNull()))
    return tagged.join(feeds_t, tagged["key_prefix"] == feeds_t["sink_prefix"]).drop("_rows")


def double_landed_days(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Feed-days whose folder holds files of two or more distinct run stamps."""
    files = _day_files(lines, feeds).withColumn(
        "stamp_text", paths.stamp_text("object_key")
    )
    return (
        files.groupBy("category", "vendor", "date")
        .agg(
            F.countDistinct(F.when(F.col("stamp_text") != "", F.col("stamp_text"))).alias("n_stamps"),
            F.countDistinct("object_key").alias("n_files"),
        )
        .where(F.col("n_stamps") >= 2)
    )


def late_landed_files(lines: DataFrame) -> DataFrame:
    """Files whose run stamp falls on another day than their folder's."""
    tagged = distinct_keys(lines).select(
        "object_key",
        "_rows",
        paths.folder_date("object_key").alias("folder_date"),
        paths.run_stamp("object_key").alias("stamp"),
    )
    late = tagged.withColumn("days_late", F.datediff(F.to_date("stamp"), F.col("folder_date")).cast("int"))
    return late.where(after_keys(F.coalesce(F.col("days_late") != 0, F.lit(False)))).select(
        "object_key", "folder_date", "stamp", "days_late"
    )


def date_from_path(keys: DataFrame) -> DataFrame:
    """Each distinct key with the landing day of its folder (null when not a real day)."""
    return keys.select("object_key").distinct().select("object_key", paths.folder_date("object_key").alias("date"))


def scan_csv(lines: DataFrame) -> DataFrame:
    """Header-less CSV records of every ``.csv`` file: positional fields and the folder day."""
    rec = csv_record(F.col("line"), len(CSV_COLUMNS))
    return (
        _lines(lines)
        .where(F.col("object_key").endswith(".csv") & (F.col("line") != ""))
        .select(
            "object_key",
            "line_no",
            *[rec[c].alias(c) for c in CSV_COLUMNS],
            paths.folder_date("object_key").alias("date"),
        )
    )


def scan_json(lines: DataFrame) -> DataFrame:
    """JSON records of every ``.json`` file under the declared schema, with a corrupt flag.

    A line that is not a JSON object with fields of the declared types is corrupt (text
    fields must hold JSON strings, ``first_seen`` an ISO-8601 text, the confidence a
    number), and its fields are all null.
    """
    parsed = _lines(lines).where(F.col("object_key").endswith(".json")).withColumn("doc", json_record(F.col("line"), ["domain", "first_seen", "threat", "confidence"]))
    (domain, bad_domain), (threat, bad_threat), (seen, bad_seen) = (json_text(F.col("doc"), c) for c in ("domain", "threat", "first_seen"))
    confidence, bad_confidence = json_number(F.col("doc"), "confidence")
    time = F.when(seen.rlike(ISO_TIME), F.try_to_timestamp(seen))
    corrupt = F.col("doc").isNull() | bad_domain | bad_threat | bad_seen | bad_confidence | (seen.isNotNull() & time.isNull())
    fields = {"domain": domain, "first_seen": time, "threat": threat, "confidence": confidence}
    return parsed.withColumn("is_corrupt", corrupt).select(
        "object_key", "line_no", *[F.when(~F.col("is_corrupt"), v).alias(c) for c, v in fields.items()], "is_corrupt", "line"
    )


def scan_last_n_days(lines: DataFrame, feeds: Sequence[Feed], as_of: dt.date) -> DataFrame:
    """The files each feed's staging reads: its format's files in its window's day folders."""
    keys = lines.select("object_key").distinct()
    files = bronze.window_files(keys, feeds, as_of)
    tags = feed_table(lines.sparkSession, feeds).select("feed_id", "category", "vendor")
    return files.join(F.broadcast(tags), "feed_id").select("category", "vendor", "object_key", "date")


def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample: each line kept with probability ``fraction``.

    The draw is a hash of the seed and the line's identity, so it does not depend on
    partitioning, and stored copies of one line are kept or dropped together.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("object_key"), F.col("line_no")), F.lit(scale))
    return (
        lines.where(draw < F.lit(int(fraction * scale)))
        .select("object_key", "line_no", "line")
        .distinct()
    )


def host_threat_profile(lines: DataFrame) -> DataFrame:
    """What CSV and JSON feeds tell about each host: ``host, first_seen, threats, confidence``.

    The confidence is the greatest of the latest landing day that has one.
    """
    csv = scan_csv(lines).where(F.coalesce(F.col("_c0") != "domain", F.lit(False)))
    time = F.when(F.col("_c1").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"), F.try_to_timestamp("_c1"))
    number = F.when(F.col("_c3").rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.col("_c3").try_cast("double"))
    records = csv.select(F.col("_c0").alias("host"), time.alias("first_seen"), F.col("_c2").alias("threat"), number.alias("confidence"), "date")
    json = scan_json(lines).where(~F.col("is_corrupt"))
    records = records.unionByName(json.select(F.col("domain").alias("host"), "first_seen", "threat", "confidence", paths.folder_date("object_key").alias("date")))
    known = F.when(F.col("confidence").isNotNull(), F.struct("date", "confidence"))  # a null date sorts first
    return (
        records.withColumn("host", F.lower(F.trim("host")))
        .where(F.col("host") != "")
        .groupBy("host")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.array_sort(F.collect_set(F.when(F.col("threat") != "", F.col("threat")))).alias("threats"),
            F.max(known)["confidence"].alias("confidence"),
        )
    )
