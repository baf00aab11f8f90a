"""Structured Streaming jobs over the lake.

Every job keeps its progress and state in a checkpoint folder, so a restart resumes where
the last committed micro-batch ended. Results leave through ``foreachBatch`` into one
folder per micro-batch id, overwritten on replay, which makes the sink idempotent; the
current answer is the latest row per key across those folders (``latest_per_key``).

* ``stage_files_stream``: landed bronze text files staged as they arrive, each file once,
  appended to a silver table partitioned by feed and date (exactly-once file sink);
* ``audit_outcome_counts``: running landing outcomes per day, counted incrementally;
* ``daily_listing_counts``: lines per feed in one-day event-time windows of the run stamp,
  with a two-day watermark that drops closed windows from state;
* ``first_sightings``: the first day of each host in each feed, independent of arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlake.feeds import Feed
from hostlake.functions import paths
from hostlake.operators.feed_match import match_sink_prefix
from hostlake.plans.staging import value_and_keep
from hostlake.schemas import BRONZE_LINES, OPS_RAW_LOAD, STG_HOSTS
from hostlake.session import read_if_present
from hostlake.sources import bronze

#: Files per micro-batch of streams whose result doesn't depend on how input is cut.
FILES_PER_TRIGGER = 64
#: Size of a micro-batch of landed files. They are small and many, so their number doesn't limit it.
BYTES_PER_TRIGGER = 4 << 30
#: A file is new if it wasn't read before, however old it is.
ANY_AGE = "36500d"


def parquet_stream(spark: SparkSession, table: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table, one file or a folder of files, as a stream; without a limit a backlog is one batch."""
    if not spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(table).inputFiles():
        raise FileNotFoundError(f"no Parquet file to stream in {table}")
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(table)


#: Restarts of a failed stream from its checkpoint before the failure is raised.
RESTARTS = 2


def _run(query_writer, checkpoint: str) -> None:
    """Run a stream over everything available, restarting it from its checkpoint on failure.

    The checkpoint holds committed progress and state and the sinks are idempotent per
    micro-batch, so a restart neither skips nor repeats input.
    """
    for attempt in range(RESTARTS + 1):
        q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        try:
            q.awaitTermination()
            return
        except Exception:
            if attempt == RESTARTS:
                raise


def _batch_sink(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def latest_per_key(spark: SparkSession, out_dir: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The last row written for each key across the micro-batch folders of a sink."""
    rows = read_if_present(spark, out_dir, schema + ", batch_id long")
    if rows is None:  # the stream has produced nothing yet
        return spark.createDataFrame([], schema)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_rk", F.row_number().over(w)).where("_rk = 1").drop("_rk", "batch_id")


# -- staging bronze files as they arrive ---------------------------------------------------


def bronze_file_stream(spark: SparkSession, bronze_root: str, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Lines of landed bronze files as a stream: ``object_key, line``."""
    root = bronze_root.rstrip("/")
    lines = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .load(root)
    )
    return bronze.keyed_lines(lines, root)


def staged_stream(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Staged rows of streamed lines: files of any day, by the feeds' staging rules."""
    feeds = [f for f in feeds if f.data_type in ("text", "csv", "json")]
    spark = lines.sparkSession
    # A generator works the parts of the key out once a line, however many filters use them.
    parts = F.struct(*(part.alias(name) for name, part in bronze.split_staged_key("object_key").items()))
    tagged = lines.select("line", F.inline(F.array(parts))).withColumn("date", paths.parse_day(F.col("day_text")))
    ext_of = {"text": ".txt", "csv": ".csv", "json": ".json"}
    table = spark.createDataFrame(
        [(i, f.sink_prefix, ext_of[f.data_type], f.vendor, f.category) for i, f in enumerate(feeds)],
        "feed_id int, sink_prefix string, ext string, vendor string, category string",
    )
    joined = tagged.join(F.broadcast(table), tagged["key_prefix"] == table["sink_prefix"]).where(
        F.col("date").isNotNull()
        & (F.col("file_name") != "")
        & ~F.col("file_name").rlike(r"^[_.]")
        & F.col("file_name").endswith(F.col("ext"))
    )
    value, keep = value_and_keep(feeds, F.col("feed_id"), F.col("line"))
    return joined.where(keep).select(value.alias("value"), "date", "vendor", "category")


def stage_files_stream(
    spark: SparkSession, bronze_root: str, feeds: Sequence[Feed], silver_dir: str, checkpoint: str
) -> DataFrame:
    """Stage every bronze file once into a streaming silver table; returns its rows."""
    staged = staged_stream(bronze_file_stream(spark, bronze_root), feeds)
    writer = staged.writeStream.format("parquet").partitionBy("category", "vendor", "date").option("path", silver_dir)
    _run(writer, checkpoint)
    return spark.read.schema(STG_HOSTS).parquet(silver_dir).select(*STG_HOSTS.names)


# -- landing outcomes ------------------------------------------------------------------------


def audit_outcome_counts(
    spark: SparkSession, audit: str, out_dir: str, checkpoint: str
) -> DataFrame:
    """Landing successes and failures per UTC day, with distinct sources, counted incrementally.

    The stream keeps one count per (day, outcome, source); the answer sums them per
    (day, outcome), so distinct sources are exact without a distinct aggregate on a stream.
    """
    rows = parquet_stream(spark, audit, OPS_RAW_LOAD, FILES_PER_TRIGGER)
    per_source = rows.groupBy(F.to_date("ts").alias("date"), "is_success", "file_source").agg(F.count(F.lit(1)).alias("n"))
    _run(per_source.writeStream.outputMode("update").foreachBatch(_batch_sink(out_dir)), checkpoint)
    latest = latest_per_key(
        spark, out_dir, "date date, is_success boolean, file_source string, n long", ["date", "is_success", "file_source"]
    )
    return latest.groupBy("date", "is_success").agg(
        F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).alias("n_sources")
    )


# -- lines per feed and day of the run stamp -----------------------------------------------

#: Columns with the line numbers seen of a file, one bit each; together they hold 512 numbers in a row.
LINE_BITS = [f"lines_{i}" for i in range(8)]


def seen_lines(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Per key, file and ``bucket`` of 512 lines: the numbers of the lines in ``rows``, as ``LINE_BITS``.

    Whole numbers, unlike bitmaps, are put together in a hash table, so a task needn't hold and sort its rows.
    """
    slot = F.shiftright("line_no", 6).bitwiseAND(7)
    bits = [F.bit_or(F.when(slot == i, F.expr("shiftleft(1L, line_no)"))).alias(name) for i, name in enumerate(LINE_BITS)]
    return rows.groupBy(*keys, "object_key", F.shiftright("line_no", 9).alias("bucket")).agg(*bits)


def daily_listing_counts(spark: SparkSession, bronze_lines: str, feeds: Sequence[Feed], out_dir: str, checkpoint: str) -> DataFrame:
    """Lines per feed in one-day windows of the file's run stamp (UTC), two-day watermark.

    A backlog is one batch, so the watermark never passes rows that are still to be read.
    The state of a file is one bit for each of its line numbers: a stored copy of a line adds nothing.
    """
    lines = parquet_stream(spark, bronze_lines, BRONZE_LINES)
    stamped = lines.withColumn("stamp", paths.run_stamp("object_key")).where(F.col("stamp").isNotNull())
    tagged = match_sink_prefix(stamped, "object_key", feeds)
    seen = seen_lines(tagged.withWatermark("stamp", "2 days"), F.window("stamp", "1 day"), "category", "vendor").select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "category", "vendor", "object_key", "bucket", *LINE_BITS
    )
    _run(seen.writeStream.outputMode("update").foreachBatch(_batch_sink(out_dir)), checkpoint)
    latest = latest_per_key(
        spark,
        out_dir,
        "window_start timestamp, window_end timestamp, category string, vendor string, object_key string, bucket int, " + ", ".join(f"{name} long" for name in LINE_BITS),
        ["window_start", "category", "vendor", "object_key", "bucket"],
    )
    n_lines = sum(F.coalesce(F.bit_count(name), F.lit(0)) for name in LINE_BITS)
    return latest.groupBy("window_start", "window_end", "category", "vendor").agg(F.sum(n_lines).alias("n_lines"))


# -- first sighting of each host --------------------------------------------------------------


def first_sightings(spark: SparkSession, silver: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Each host's first listing day and the feeds listing it that day, from streamed silver.

    The state is the first day of each host in each feed. It only ever moves back, so the
    smallest day written counts, whatever the order of arrival.
    """
    rows = parquet_stream(spark, silver, "value string, date date, vendor string, category string", FILES_PER_TRIGGER)
    firsts = rows.where(F.col("value").isNotNull()).groupBy(F.col("value").alias("host"), "category", "vendor").agg(F.min("date").alias("first_date"))
    _run(firsts.writeStream.outputMode("update").foreachBatch(_batch_sink(out_dir)), checkpoint)
    written = read_if_present(spark, out_dir, "host string, category string, vendor string, first_date date")
    if written is None:
        return spark.createDataFrame([], "host string, first_date date, n_feeds long")
    by_feed = written.groupBy("host", "category", "vendor").agg(F.min("first_date").alias("first_date"))
    by_day = by_feed.groupBy("host", "first_date").agg(F.count(F.lit(1)).alias("n_feeds"))
    return by_day.groupBy("host").agg(F.min(F.struct("first_date", "n_feeds")).alias("first")).select("host", "first.*")
