"""Corrections of what staging wrote long ago, when bronze no longer holds the files or holds them twice.

* ``correct_feed_rule`` gives a feed that was staged as whole lines its filter and cleaning rules,
  and cleans all its silver history by them.
* ``undo_repeated_landings`` takes out vendor files that a later run landed again on the same day.

Both leave a note in the warehouse that later staging runs follow, and both are recovered by
running them again. ``rebuild_model`` then brings the corrections into the model.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hostlake.feeds import LINE_FORMATS, Feed
from hostlake.functions import paths
from hostlake.operators.keys import current_max_key
from hostlake.plans.modeling import build_model
from hostlake.plans.staging import current_feeds, staged_lines, tag_feeds, value_and_keep
from hostlake.session import cut_lineage
from hostlake.sources import bronze
from hostlake.warehouse import Warehouse


def correct_feed_rule(warehouse: Warehouse, feed: Feed) -> bool:
    """Clean the silver history of a feed by the rules that ``feed`` now has; False if that is done already.

    Silver must hold the feed's whole lines. Lines that the filter drops go, null ones too. The
    cleaned rows are complete in a folder of their own before silver changes, so a run that
    stopped while silver was written goes on from there and cleans no value twice.
    """
    rules = warehouse.read("feed_rules")
    own = (F.col("category") == feed.category) & (F.col("vendor") == feed.vendor)
    last = rules.where(own).orderBy(F.desc("version")).first()
    known = last is not None and last["starts_with"] == feed.starts_with and tuple(map(tuple, last["clean_rules"])) == feed.clean_rules
    if known and last["is_applied"]:
        return False

    def note(folder: str, is_applied: bool) -> None:
        version = current_max_key(warehouse.read("feed_rules"), "version") + 1
        row = (version, feed.category, feed.vendor, feed.starts_with, list(feed.clean_rules), folder, is_applied)
        warehouse.append("feed_rules", warehouse.spark.createDataFrame([row], warehouse.schema("feed_rules")).coalesce(1))

    silver = warehouse.read_silver()
    folder = last["folder"] if known else f"corrected-{uuid.uuid4().hex[:12]}"
    if not known:
        value, keep = value_and_keep([feed], F.lit(0), F.col("value"))
        warehouse.write_parts(silver.where(own & keep).withColumn("value", value).write, ["date"], f"{warehouse.root}/{folder}")
        note(folder, False)
    cleaned = warehouse.spark.read.schema(silver.schema).parquet(f"{warehouse.root}/{folder}")
    warehouse.write_silver(cleaned, as_it_lies=True)
    feed_days = warehouse.silver_files().where(own).select("category", "vendor", "date").distinct()
    warehouse.clear_silver(feed_days.join(cleaned.select("date").distinct(), "date", "left_anti"))
    note(folder, True)
    return True


def repeated_files(lines: DataFrame, feeds: Sequence[Feed], days: Sequence[dt.date]) -> DataFrame:
    """``category, vendor, date, object_key`` of the bronze files that a later run landed again.

    Files of one day folder are copies if their names are equal without the run stamp. The one
    with the latest stamp isn't listed, nor is a file without a stamp.
    """
    files = bronze.window_files(lines.select("object_key").distinct(), feeds, days[-1], days)
    stamped = files.withColumn("stamp", paths.stamp_text("object_key")).where("stamp != ''")
    copies = Window.partitionBy("feed_id", F.regexp_replace("object_key", r"^(.*)_\d{8}_\d{6}", "$1"))
    repeated = stamped.withColumn("latest", F.max("stamp").over(copies)).where("stamp < latest")
    return tag_feeds(repeated, feeds).select("category", "vendor", "date", "object_key")


def undo_repeated_landings(warehouse: Warehouse, lines: DataFrame, feeds_df: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Stage the feed-days with repeated files again without them; returns the files taken out.

    They are noted in ``withdrawn_files`` last: a run that stopped before that finds them again,
    and one after it finds nothing to do.
    """
    feeds = [f for f in current_feeds(warehouse, feeds_df) if f.data_type in LINE_FORMATS]
    left = bronze.without_files(lines, warehouse.read("withdrawn_files"))
    taken_out = cut_lineage(repeated_files(left, feeds, days))
    # One row for each feed and day at most.
    feed_days = taken_out.select("category", "vendor", "date").distinct()
    affected = feed_days.collect()
    if not affected:
        return taken_out
    names, dates = {(r["category"], r["vendor"]) for r in affected}, sorted({r["date"] for r in affected})
    own = [f for f in feeds if (f.category, f.vendor) in names]
    all_fields = "fields" in warehouse.silver_extra.names
    kept = bronze.without_files(bronze.in_folders_of(left, taken_out), taken_out)
    rows = tag_feeds(staged_lines(kept, own, dates[-1], dates, all_fields=all_fields).where("keep"), own)
    rows = cut_lineage(rows.join(F.broadcast(feed_days), ["category", "vendor", "date"], "left_semi"))
    warehouse.write_silver(rows)
    warehouse.clear_silver(feed_days.join(rows.select("category", "vendor", "date").distinct(), ["category", "vendor", "date"], "left_anti"))
    warehouse.append("withdrawn_files", taken_out.select("object_key").distinct().coalesce(1))
    return taken_out


def rebuild_model(warehouse: Warehouse, feeds_df: DataFrame) -> None:
    """A full model run that also empties the dates from which a correction took the last row."""
    days = warehouse.silver_files().select("date").distinct()
    build_model(warehouse, feeds_df)
    empty = days.join(warehouse.read("stg_hosts").select("date").distinct(), "date", "left_anti")
    for row in empty.collect():  # calendar days
        for name in ("fact_hosts", "obt_hosts"):
            warehouse.clear_date(name, row["date"])


def with_rules_of(feed: Feed, other: Feed) -> Feed:
    """``feed`` with the filter and cleaning rules of ``other``."""
    return replace(feed, starts_with=other.starts_with, clean_rules=other.clean_rules)
