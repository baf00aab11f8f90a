"""Bronze sources: landed vendor files seen as lines, and the staging look-back window.

Bronze can be read in two shapes that give the same ``(object_key, line)`` rows:

* landed files under a bronze root, ``<root>/<sink_prefix>/<yyyy-MM-dd>/<name>``, read with
  Spark's text reader (one row per line, the key taken from ``_metadata.file_path``);
* a bronze line table ``(object_key, line_no, line)`` that keeps every line of every file.

The look-back window of a feed is its ``days_to_load`` day folders ending at ``as_of``. Day
folders are not ``key=value`` partitions, so the window is applied by naming the folders: a
brace glob for files, and pushed-down key ranges for a line table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlake.feeds import EXTENSIONS, LINE_FORMATS, Feed
from hostlake.functions import paths
from hostlake.functions._util import as_col


def window_days(as_of: dt.date, days_to_load: int) -> list[dt.date]:
    """``as_of`` and the ``days_to_load - 1`` days before it, newest first."""
    return [as_of - dt.timedelta(days=i) for i in range(max(int(days_to_load or 0), 0))]


def day_glob(as_of: dt.date, days_to_load: int) -> str:
    """Brace glob naming the day folders of a look-back window, e.g. ``{2024-03-01,2024-02-29}``."""
    return "{" + ",".join(d.isoformat() for d in window_days(as_of, days_to_load)) + "}"


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """Drop stored copies of one file line: rows equal in ``(object_key, line_no)``.

    Copies are equal in every column, so a plain distinct drops them with a hash aggregate. They
    are few: looking for them before the shuffle too would only hold a whole scan task's rows in memory.
    """
    return lines.repartition("object_key", "line_no").distinct()


def without_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of all files but those that ``files`` lists by ``object_key``."""
    return lines.join(files.select("object_key"), "object_key", "left_anti").select(*lines.columns)


def in_folders_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of all files in the day folders from which ``files`` lists a file.

    The folders, at most one for each feed and day, are named in a filter: later joins shuffle only what is left.
    """
    folders = files.select(paths.folder("object_key").alias("folder")).distinct().collect()
    return lines.where(paths.folder("object_key").isin([r["folder"] for r in folders]))


def split_staged_key(key: Column | str) -> dict[str, Column]:
    """Parts of a key laid out as ``prefix/day/name``; all '' when it has fewer than two '/'.

    Plain string functions, no regular expression: this runs on every bronze line.
    """
    k = as_col(key)
    name = F.substring_index(k, "/", -1)
    rest = F.substr(k, F.lit(1), F.length(k) - F.length(name) - 1)
    day = F.substring_index(rest, "/", -1)
    prefix = F.substr(rest, F.lit(1), F.length(rest) - F.length(day) - 1)
    deep = F.length(k) - F.length(F.replace(k, F.lit("/"), F.lit(""))) >= 2
    return {
        "key_prefix": F.when(deep, prefix).otherwise(F.lit("")),
        "day_text": F.when(deep, day).otherwise(F.lit("")),
        "file_name": F.when(deep, name).otherwise(F.lit("")),
    }


def feed_windows(
    spark: SparkSession, feeds: Sequence[Feed], as_of: dt.date, all_days: Sequence[dt.date] | None = None
) -> DataFrame:
    """One row per feed and window day: ``feed_id, sink_prefix, day_text, date, ext``.

    ``feed_id`` is the feed's position in ``feeds``. ``all_days`` replaces every feed's
    look-back window with the given days. Built from configuration, so its size is known:
    feeds times window days.
    """
    rows = []
    for i, f in enumerate(feeds):
        ext = EXTENSIONS.get(f.data_type)
        if ext is None:
            continue
        days = list(all_days) if all_days is not None else window_days(as_of, f.days_to_load or 0)
        for d in days:
            rows.append((i, f.sink_prefix, d.isoformat(), d, ext))
    schema = "feed_id int, sink_prefix string, day_text string, date date, ext string"
    return spark.createDataFrame(rows, schema)


def window_key_filter(key: Column, feeds: Sequence[Feed], as_of: dt.date, all_days=None) -> Column | None:
    """OR of key ranges, one for each feed folder and window: filters that Parquet can push down.

    A range runs from ``<sink_prefix>/<first day>`` to before the day after the last one.
    """
    ranges = set()
    for f in feeds:
        days = list(all_days) if all_days is not None else window_days(as_of, f.days_to_load or 0)
        if EXTENSIONS.get(f.data_type) and days:
            after = max(days) + dt.timedelta(days=1)
            ranges.add((f"{f.sink_prefix}/{min(days).isoformat()}", f"{f.sink_prefix}/{after.isoformat()}"))
    conditions = [(key >= low) & (key < high) for low, high in sorted(ranges)]
    while len(conditions) > 1:  # a balanced tree, however many feeds there are
        conditions = [reduce(or_, conditions[k : k + 2]) for k in range(0, len(conditions), 2)]
    return conditions[0] if conditions else None


def window_files(
    keys: DataFrame,
    feeds: Sequence[Feed],
    as_of: dt.date,
    all_days: Sequence[dt.date] | None = None,
    key_col: str = "object_key",
) -> DataFrame:
    """Rows of ``keys`` that are files of a feed's look-back window, tagged ``feed_id, date``.

    A file is ``<sink_prefix>/<D>/<N>``: ``D`` a window day, ``N`` without ``/``, not
    starting with ``_`` or ``.``, ending in the extension of the feed's format. A key under
    two feeds' prefixes belongs to each. The window table is configuration-sized and is
    broadcast; the key filter reaches the scan.
    """
    spark = keys.sparkSession
    win = feed_windows(spark, feeds, as_of, all_days)
    k = F.col(key_col)
    pushed = window_key_filter(k, feeds, as_of, all_days)
    if pushed is not None:
        keys = keys.where(pushed)
    parts = split_staged_key(k)
    tagged = keys.withColumns(parts).where(
        (F.col("file_name") != "") & ~F.col("file_name").rlike(r"^[_.]")
    )
    joined = tagged.join(
        F.broadcast(win),
        (tagged["key_prefix"] == win["sink_prefix"]) & (tagged["day_text"] == win["day_text"]),
        "inner",
    ).where(F.col("file_name").endswith(F.col("ext")))
    return joined.drop("key_prefix", "day_text", "file_name", "sink_prefix", "ext")


# ---------------------------------------------------------------------------------------
# Landed files


def read_text_files(spark: SparkSession, root: str, patterns: Iterable[str]) -> DataFrame:
    """Lines of the files matching ``patterns`` under ``root`` as ``(object_key, line)``.

    Missing day folders inside a brace glob are not an error; a pattern matching nothing at
    all raises Spark's path-not-found error. ``object_key`` is the file path relative to
    ``root``, decoded from the percent-encoded metadata path.
    """
    root = root.rstrip("/")
    full = [f"{root}/{p}" for p in patterns]
    return keyed_lines(spark.read.text(full), root)


def keyed_lines(files: DataFrame, root: str) -> DataFrame:
    """``object_key, line`` of text files read from under ``root``.

    The key comes from a generator, which works it out once a line. As a plain column it would
    be worked out again in every part of every filter that later steps put on it.
    """
    key = relative_key(F.col("_metadata.file_path"), root)
    return files.select(F.explode(F.array(key)).alias("object_key"), F.col("value").alias("line"))


def landed_lines(spark: SparkSession, root: str, feeds: Sequence[Feed], as_of: dt.date) -> DataFrame:
    """Lines of all landed files in the feeds' windows: ``object_key, line``; empty if there is none.

    One brace glob names the day folders, so listing stays proportional to the windows.
    """
    folders = sorted({f"{f.sink_prefix}/{day_glob(as_of, f.days_to_load or 0)}" for f in feeds if f.data_type in LINE_FORMATS and f.days_to_load})
    endings = ",".join(EXTENSIONS[kind] for kind in LINE_FORMATS)
    try:
        return read_text_files(spark, root, ["{" + ",".join(folders) + "}/*{" + endings + "}"])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "object_key string, line string")


def relative_key(file_path: Column, root: str) -> Column:
    """Bucket-relative key of a file under ``root`` from its metadata path."""
    decoded = F.url_decode(F.regexp_replace(file_path, r"\+", "%2B"))
    root_noscheme = root.replace("file://", "").replace("file:", "")
    return F.regexp_replace(decoded, r"^.*?" + _regex_quote(root_noscheme.rstrip("/")) + "/", "")


def _regex_quote(text: str) -> str:
    return "\\Q" + text + "\\E"


def read_feed_files(spark: SparkSession, root: str, feed: Feed, as_of: dt.date) -> DataFrame:
    """Bronze lines of one feed's look-back window, read from landed files.

    Text, CSV and JSON files are read line by line as ``(object_key, line, date)``; the
    formats are parsed afterwards by the same expressions as a bronze line table.
    """
    ext = EXTENSIONS[feed.data_type]
    glob = f"{feed.sink_prefix}/{day_glob(as_of, feed.days_to_load)}/*{ext}"
    lines = read_text_files(spark, root, [glob])
    return lines.withColumn("date", paths.folder_date("object_key"))


def read_columnar_files(
    spark: SparkSession, root: str, feed: Feed, as_of: dt.date, schema: T.StructType | str | None = None
) -> DataFrame:
    """Rows of a Parquet or ORC feed's window files with ``object_key`` and folder ``date``."""
    ext = EXTENSIONS[feed.data_type]
    root = root.rstrip("/")
    glob = f"{root}/{feed.sink_prefix}/{day_glob(as_of, feed.days_to_load)}/*{ext}"
    reader = spark.read.format(feed.data_type)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(glob)
    key = relative_key(F.col("_metadata.file_path"), root)
    return df.withColumn("object_key", key).withColumn("date", paths.folder_date(key))
