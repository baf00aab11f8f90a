"""Staging: bronze look-back window to the date-partitioned silver history.

For every feed, the lines of its window files become host values:

* text: keep lines that start with ``starts_with`` (literal, case-sensitive, untrimmed; no
  prefix keeps all), then apply ``clean_rules`` in order;
* csv: the ``value_field`` column (``_c0`` is the first) of the line read as a header-less
  comma-separated record, quotes removed, spaces kept; empty lines give no row;
* json: the string field ``value_field`` of the line's object, null when absent, null or
  not valid JSON.

The row's ``date`` is the landing day named by the file's folder. Feeds sharing one rule set
share one branch of a single expression, so a run scans bronze once for all feeds.

Silver holds one table per feed, partitioned by date; a run replaces exactly the (feed, day)
partitions it has rows for and leaves every other day alone, so reruns are idempotent.
"""

from __future__ import annotations

import datetime as dt
import traceback
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hostlake.feeds import COLUMNAR_FORMATS, LINE_FORMATS, Feed, feed_problems, feeds_frame, load_feeds, with_new_rules
from hostlake.functions.cleaning import apply_rules, keeps_prefix
from hostlake.functions.records import csv_fields, csv_record, json_members, json_text_field
from hostlake.schemas import FIELD_LIST
from hostlake.sources import bronze
from hostlake.warehouse import Warehouse


def _csv_index(value_field: str | None) -> int | None:
    if value_field and value_field.startswith("_c") and value_field[2:].isdigit():
        return int(value_field[2:])
    return None


def _rule_key(f: Feed) -> tuple:
    if f.data_type == "text":
        return ("text", f.starts_with, f.clean_rules)
    return (f.data_type, f.value_field)


def value_and_keep(feeds: Sequence[Feed], feed_id: Column, line: Column) -> tuple[Column, Column]:
    """The staged value and the keep flag of a line, by the rules of the line's feed.

    One CASE branch per distinct rule set; all built-in expressions, so the whole staging
    projection stays in generated code.
    """
    groups: dict[tuple, list[int]] = {}
    for i, f in enumerate(feeds):
        groups.setdefault(_rule_key(f), []).append(i)
    value = None
    keep = None
    for key, ids in groups.items():
        f = feeds[ids[0]]
        cond = feed_id.isin(*ids)
        if f.data_type == "text":
            v = apply_rules(line, f.clean_rules)
            k = keeps_prefix(line, f.starts_with)
        elif f.data_type == "csv":
            idx = _csv_index(f.value_field)
            v = csv_record(line, idx + 1)[f.value_field] if idx is not None else F.lit(None).cast("string")
            k = line != ""
        elif f.data_type == "json":
            v = json_text_field(line, f.value_field) if f.value_field else F.lit(None).cast("string")
            k = F.lit(True)
        else:
            continue
        value = F.when(cond, v) if value is None else value.when(cond, v)
        keep = F.when(cond, k) if keep is None else keep.when(cond, k)
    if value is None:
        return F.lit(None).cast("string"), F.lit(False)
    return value, F.coalesce(keep, F.lit(False))


def other_fields(feeds: Sequence[Feed], feed_id: Column, line: Column) -> Column:
    """What a line's record says besides the feed's ``value_field``: a list of ``name, text``, sorted by name.

    Empty for text feeds and for lines that are not a JSON object.
    """
    of_kind = {kind: [i for i, f in enumerate(feeds) if f.data_type == kind] for kind in ("csv", "json")}
    own = F.lit(None).cast("string")
    for i, f in enumerate(feeds):
        own = F.when(feed_id == i, F.lit(f.value_field)).otherwise(own)
    found = F.when(feed_id.isin(*of_kind["csv"]), csv_fields(line))
    if of_kind["json"]:
        found = found.otherwise(json_members(F.when(feed_id.isin(*of_kind["json"]), line)))
    others = F.filter(found, lambda field: ~field["name"].eqNullSafe(own))
    return F.coalesce(F.array_sort(others), F.array().cast(FIELD_LIST))


def staged_lines(
    lines: DataFrame,
    feeds: Sequence[Feed],
    as_of: dt.date,
    all_days: Sequence[dt.date] | None = None,
    dedupe: bool = True,
    all_fields: bool = False,
) -> DataFrame:
    """Every line of the feeds' window files: ``feed_id, object_key, date, value, keep`` (and ``fields``).

    ``feed_id`` is the feed's position in ``feeds``; ``value`` is null where ``keep`` is false.
    """
    files = bronze.window_files(lines, feeds, as_of, all_days)
    value, keep = value_and_keep(feeds, F.col("feed_id"), F.col("line"))
    found = {"keep": keep, "value": F.when(keep, value)}
    if all_fields:
        found["fields"] = other_fields(feeds, F.col("feed_id"), F.col("line"))
    rows = files.withColumns(found).drop("line")
    # Copies of one file line are equal in every column, so grouping on all of them keeps the
    # aggregation hash-based and shuffles the cleaned value, not the raw line.
    return rows.distinct() if dedupe and "line_no" in lines.columns else rows


def tag_feeds(rows: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Rows with the ``vendor`` and ``category`` of their ``feed_id``."""
    tags = [(i, f.vendor, f.category) for i, f in enumerate(feeds)]
    return rows.join(F.broadcast(rows.sparkSession.createDataFrame(tags, "feed_id int, vendor string, category string")), "feed_id")


def staged_rows(
    lines: DataFrame,
    feeds: Sequence[Feed],
    as_of: dt.date,
    all_days: Sequence[dt.date] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """The rows one staging run extracts from a bronze line table, before writing.

    ``lines`` has ``object_key, line`` (and ``line_no`` when ``dedupe`` drops stored copies
    of one file line). Feeds whose format is not a line format yield nothing. ``all_days``
    stages the given days for every feed instead of each look-back window.
    Output: ``value, date, vendor, category``.
    """
    feeds = [f for f in feeds if f.data_type in LINE_FORMATS]
    if not feeds:
        return lines.sparkSession.createDataFrame([], "value string, date date, vendor string, category string")
    rows = staged_lines(lines.select([c for c in ("object_key", "line_no", "line") if c in lines.columns]), feeds, as_of, all_days, dedupe)
    return tag_feeds(rows.where("keep"), feeds).select("value", "date", "vendor", "category")


def trace_listings(lines: DataFrame, feeds: Sequence[Feed], days: Sequence[dt.date], audit: DataFrame) -> DataFrame:
    """Each host that staging ``days`` of bronze would list, with the file and line that caused it.

    Output: ``host, category, vendor, date, object_key, line_no, line, file_source``. The vendor's
    file is the one that a successful copy brought to the bronze file; null if the audit has none.
    """
    feeds = [f for f in feeds if f.data_type in LINE_FORMATS]
    files = bronze.window_files(lines.select("object_key", "line_no", "line"), feeds, days[-1], days)
    value, keep = value_and_keep(feeds, F.col("feed_id"), F.col("line"))
    listed = bronze.dedupe_lines(files.where(keep).withColumn("host", value).where(F.col("host") != ""))
    copies = audit.where("is_success").groupBy(F.col("file_destination").alias("object_key")).agg(F.max("file_source").alias("file_source"))
    return tag_feeds(listed, feeds).join(copies, "object_key", "left").select(
        "host", "category", "vendor", "date", "object_key", "line_no", "line", "file_source"
    )


def stage_files(
    spark: SparkSession, bronze_root: str, feeds: Sequence[Feed], as_of: dt.date
) -> DataFrame:
    """Staged rows read from landed bronze files (text, csv and json feeds).

    Each feed reads only its window's day folders through a brace glob, so listing and
    reading stay proportional to the window.
    """
    parts = []
    for i, f in enumerate(feeds):
        if f.data_type not in LINE_FORMATS:
            continue
        lines = bronze.read_feed_files(spark, bronze_root, f, as_of)
        value, keep = value_and_keep([f], F.lit(0), F.col("line"))
        parts.append(
            lines.where(keep).select(
                value.alias("value"), "date", F.lit(f.vendor).alias("vendor"), F.lit(f.category).alias("category")
            )
        )
    if not parts:
        return spark.createDataFrame([], "value string, date date, vendor string, category string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_columnar(spark: SparkSession, bronze_root: str, feed: Feed, as_of: dt.date) -> DataFrame:
    """Staged rows of a Parquet or ORC feed: its ``value_field`` column as the host value."""
    rows = bronze.read_columnar_files(spark, bronze_root, feed, as_of)
    return rows.select(
        F.col(feed.value_field).cast("string").alias("value"),
        "date",
        F.lit(feed.vendor).alias("vendor"),
        F.lit(feed.category).alias("category"),
    )


# ---------------------------------------------------------------------------------------
# The staging job


@dataclass(frozen=True)
class RowCounts:
    """What a run did with one feed: files and lines read, rows kept, those without a value, rows written."""

    n_files: int = 0
    n_read: int = 0
    n_kept: int = 0
    n_no_value: int = 0
    n_written: int = 0


@dataclass(frozen=True)
class StageOutcome:
    feed: Feed
    is_success: bool
    error_message: str
    finished: dt.datetime
    rows: RowCounts = RowCounts()


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def files_by_feed(lines: DataFrame, feeds: Sequence[Feed], as_of: dt.date) -> dict[int, int]:
    """How many files each feed has in its window, by position; feeds without files are left out.

    Reads only the key column of the window (pushed-down prefixes), then one row per feed.
    """
    keys = bronze.window_files(lines.select("object_key"), feeds, as_of)
    return {r["feed_id"]: r["n"] for r in keys.groupBy("feed_id").agg(F.count_distinct("object_key").alias("n")).collect()}


def write_feeds(rows: DataFrame, feeds: Sequence[Feed], n_files: Sequence[int], warehouse: Warehouse) -> list[RowCounts]:
    """Write staged lines to silver as far as they are kept; returns what was read and written of each feed.

    ``rows`` are those of ``staged_lines``. They are counted by the tasks that write them, so there is no second scan, and a task
    that is tried again counts once. Dropped lines go that far, but only as a flag.
    """
    counts = []
    for i in range(len(feeds)):
        own, kept = F.col("feed_id") == i, F.col("keep")
        no_value = F.coalesce(F.col("value") == "", F.lit(True))
        counts += [F.count_if(c).alias(f"{name}_{i}") for name, c in (("read", own), ("kept", own & kept), ("no_value", own & kept & no_value))]
    counted = Observation()
    warehouse.write_silver(tag_feeds(rows, feeds), lambda out: out.observe(counted, *counts).where("keep"))
    n = counted.get
    return [RowCounts(n_files[i], n[f"read_{i}"], n[f"kept_{i}"], n[f"no_value_{i}"], n[f"kept_{i}"]) for i in range(len(feeds))]


def write_columnar_feed(feed: Feed, bronze_root: str, warehouse: Warehouse, as_of: dt.date) -> StageOutcome:
    """Stage the Parquet or ORC files of one feed's window; what goes wrong stands in the outcome."""
    try:
        records = bronze.read_columnar_files(warehouse.spark, bronze_root, feed, as_of)
        rows = records.select(F.lit(0).alias("feed_id"), "date", F.col(feed.value_field).cast("string").alias("value"), F.lit(True).alias("keep"))
        n_files = records.select("object_key").distinct().count()
        return StageOutcome(feed, True, "", _now(), write_feeds(rows, [feed], [n_files], warehouse)[0])
    except Exception as error:
        if isinstance(error, AnalysisException) and error.getCondition() == "PATH_NOT_FOUND":
            return StageOutcome(feed, False, f"read: no {feed.data_type} file in the window ending {as_of}", _now())
        return StageOutcome(feed, False, f"write: {_last_line(error)}", _now())


def _last_line(error: Exception) -> str:
    return traceback.format_exception_only(type(error), error)[-1].strip()[:2000]


def current_feeds(warehouse: Warehouse, feeds_df: DataFrame) -> list[Feed]:
    """The configured feeds, with the rules that were given to them since."""
    feeds = load_feeds(feeds_df)
    return with_new_rules(feeds, warehouse.read("feed_rules")) if warehouse.exists("feed_rules") else feeds


def stage_feeds(
    lines: DataFrame,
    feeds_df: DataFrame,
    warehouse: Warehouse,
    as_of: dt.date,
    only: set[tuple[str, str]] | None = None,
    roots: Mapping[str, str] | None = None,
) -> list[StageOutcome]:
    """Stage every feed's window into silver and audit each feed in ``ops_stage_load`` and ``ops_stage_rows``.

    A feed fails, and its silver stays as it was, when its configuration is invalid (see
    ``validate_feeds``) or it has no file in its window. The other feeds are written in one
    dynamic-overwrite job; should that job fail, each feed is retried alone so that one
    broken feed never stops the others. ``only`` limits the run to some feeds.

    Lines can't hold Parquet and ORC files. ``roots``, the places of the bronze buckets by name,
    let the run read such feeds' files themselves; without it they fail as unsupported.

    Files and rules that ``plans.corrections`` noted in the warehouse are left out and followed.

    If the warehouse's silver holds ``fields`` (see ``schemas.RECORD_FIELDS``), it gets all that
    the records say.
    """
    feeds = current_feeds(warehouse, feeds_df)
    if warehouse.exists("withdrawn_files"):
        lines = bronze.without_files(lines, warehouse.read("withdrawn_files"))
    if only is not None:
        feeds = [f for f in feeds if (f.category, f.vendor) in only]
    columnar = COLUMNAR_FORMATS if roots else ()
    problems = feed_problems(feeds_frame(lines.sparkSession, feeds), (*LINE_FORMATS, *columnar)) if feeds else {}
    present = files_by_feed(lines, feeds, as_of)
    outcomes: list[StageOutcome] = []
    good: list[tuple[Feed, int]] = []
    for i, f in enumerate(feeds):
        probs = problems.get((f.category, f.vendor), [])
        if probs:
            msg = "validate: " + ", ".join(probs)
            outcomes.append(StageOutcome(f, False, msg, _now()))
        elif f.data_type in columnar:
            outcomes.append(write_columnar_feed(f, roots[f.sink_bucket], warehouse, as_of))
        elif i not in present:
            outcomes.append(StageOutcome(f, False, f"read: no {f.data_type} file in the window ending {as_of}", _now()))
        else:
            good.append((f, present[i]))
    all_fields = "fields" in warehouse.silver_extra.names
    if good:
        try:
            own, n_files = zip(*good)
            counts = write_feeds(staged_lines(lines, own, as_of, all_fields=all_fields), own, n_files, warehouse)
            done = _now()
            outcomes.extend(StageOutcome(f, True, "", done, n) for (f, _), n in zip(good, counts))
        except Exception:
            for f, n_files in good:
                try:
                    counts = write_feeds(staged_lines(lines, [f], as_of, all_fields=all_fields), [f], [n_files], warehouse)
                    outcomes.append(StageOutcome(f, True, "", _now(), counts[0]))
                except Exception as exc:  # isolate the feed; the audit keeps the reason
                    outcomes.append(StageOutcome(f, False, f"write: {_last_line(exc)}", _now()))
    audit_stage_outcomes(warehouse, outcomes)
    return outcomes


def audit_stage_outcomes(warehouse: Warehouse, outcomes: Sequence[StageOutcome]) -> DataFrame:
    """Append one row per outcome to ``ops_stage_load``, with new unique keys, and to ``ops_stage_rows``."""
    spark = warehouse.spark
    counts = [(o.finished, o.feed.category, o.feed.vendor, o.is_success, *astuple(o.rows)) for o in outcomes]
    warehouse.append("ops_stage_rows", spark.createDataFrame(counts, warehouse.schema("ops_stage_rows")).coalesce(1))
    rows = [(o.finished, o.is_success, o.feed.param_str(), o.error_message) for o in outcomes]
    df = spark.createDataFrame(rows, "ts timestamp, is_success boolean, param_str string, error_message string")
    return warehouse.append_with_keys("ops_stage_load", df, "stage_load_key")


def restage_diff(batch: DataFrame, silver: DataFrame) -> DataFrame:
    """Per feed and day of a staging batch: distinct hosts the batch adds, removes and keeps
    against the silver rows it would replace (null values are not hosts)."""
    feed_days = batch.select("category", "vendor", "date").distinct()
    new = batch.where(F.col("value").isNotNull()).select("category", "vendor", "date", "value").distinct()
    old = (
        silver.join(feed_days, ["category", "vendor", "date"], "left_semi")
        .where(F.col("value").isNotNull())
        .select("category", "vendor", "date", "value")
        .distinct()
    )
    both = new.withColumn("_new", F.lit(True)).join(
        old.withColumn("_old", F.lit(True)), ["category", "vendor", "date", "value"], "full"
    )
    counts = both.groupBy("category", "vendor", "date").agg(
        F.sum(F.when(F.col("_new") & F.col("_old").isNull(), 1).otherwise(0)).cast("long").alias("n_added"),
        F.sum(F.when(F.col("_old") & F.col("_new").isNull(), 1).otherwise(0)).cast("long").alias("n_removed"),
        F.sum(F.when(F.col("_new") & F.col("_old"), 1).otherwise(0)).cast("long").alias("n_kept"),
    )
    return feed_days.join(counts, ["category", "vendor", "date"], "left").select(
        "category",
        "vendor",
        "date",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_added", "n_removed", "n_kept")],
    )
