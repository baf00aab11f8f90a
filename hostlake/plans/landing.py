"""Landing: copy vendor files into dated bronze folders under run-stamped names, auditing each.

1. Manifest: every listed object under a feed's source prefix (a plain string prefix, any
   depth), with the reason it is skipped: ``folder`` (key ends in ``/``), ``empty`` (zero
   bytes) or ``hidden`` (base name starts with ``_`` or ``.``).
2. Destinations: ``<sink_prefix>/<yyyy-MM-dd>/<stem>_<yyyyMMdd_HHmmss><ext>`` from one run
   stamp; sub-folders are flattened. When several sources of a feed meet at one
   destination, only the greatest source key is copied and the others fail.
3. Copy: byte-exact, in parallel on the executors, one outcome per file; a failure never
   stops the others and sources stay in place. Destinations are deterministic, so a
   retried task or a resumed run rewrites the same names.
4. Audit: the outcomes are materialised once, then appended to ``ops_raw_load``.

With ``only_changed``, a source is left out that an earlier run has copied for the same feed since
it was last modified. New, changed and failed files remain, so a daily run moves the day's files
and not the whole bucket.

Buckets are named in the feed table; ``buckets`` maps each name to a filesystem root
(a local folder or any URI pyarrow can open).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlake.feeds import Feed
from hostlake.functions import paths
from hostlake.functions._util import as_col
from hostlake.operators.feed_match import match_source_prefix
from hostlake.session import cut_lineage
from hostlake.warehouse import Warehouse


def manifest(listing: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Per feed, every listed object under its source prefix and why it would be skipped."""
    matched = match_source_prefix(listing.select("object_key", "size_bytes"), "object_key", feeds)
    reason = (
        F.when(F.col("object_key").endswith("/"), F.lit("folder"))
        .when(F.col("size_bytes") == 0, F.lit("empty"))
        .when(paths.is_hidden_name("object_key"), F.lit("hidden"))
    )
    return matched.select("category", "vendor", "object_key", "size_bytes", reason.alias("skip_reason"))


def destination_key(sink_prefix, key, run_ts: dt.datetime) -> F.Column:
    """``<sink_prefix>/<run day>/<stem>_<run stamp><ext>`` for a source key."""
    day = run_ts.strftime("%Y-%m-%d")
    stamp = run_ts.strftime("%Y%m%d_%H%M%S")
    return F.concat(
        as_col(sink_prefix),
        F.lit(f"/{day}/"),
        paths.stem(key),
        F.lit(f"_{stamp}"),
        paths.extension(key),
    )


def copy_plan(listing: DataFrame, feeds: Sequence[Feed], run_ts: dt.datetime) -> DataFrame:
    """The copies a landing run attempts: one row per feed and eligible source object.

    Columns: ``category, vendor, source_bucket, file_source, sink_bucket, sink_prefix,
    file_destination, will_copy`` (false for a source losing a destination collision).
    """
    spark = listing.sparkSession
    eligible = manifest(listing, feeds).where(F.col("skip_reason").isNull())
    buckets = spark.createDataFrame(
        [(f.category, f.vendor, f.source_bucket, f.sink_bucket, f.sink_prefix) for f in feeds],
        "category string, vendor string, source_bucket string, sink_bucket string, sink_prefix string",
    )
    planned = eligible.join(F.broadcast(buckets), ["category", "vendor"]).select(
        "category",
        "vendor",
        "source_bucket",
        F.col("object_key").alias("file_source"),
        "sink_bucket",
        "sink_prefix",
        destination_key(F.col("sink_prefix"), F.col("object_key"), run_ts).alias("file_destination"),
    )
    w = Window.partitionBy("category", "vendor", "file_destination")
    return planned.withColumn("will_copy", F.col("file_source") == F.max("file_source").over(w))


def due_copies(plan: DataFrame, listing: DataFrame, audit: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The copies of a plan that no run before ``run_ts`` has made since the source was last modified.

    A copy counts for the feed in whose sink folder it arrived, so a file that is landed for one
    feed is still due for another. A source without a time of modification is always due.
    """
    modified = listing.select(F.col("object_key").alias("file_source"), "last_modified")
    earlier = audit.where(F.col("is_success") & (F.col("ts") < F.lit(run_ts).cast("timestamp")))
    landed = earlier.select(F.col("file_source").alias("source"), F.col("file_destination").alias("arrived"), "ts")
    known = (
        (F.col("file_source") == F.col("source"))
        & F.col("arrived").startswith(F.concat("sink_prefix", F.lit("/")))
        & (F.col("ts") > F.col("last_modified"))
    )
    return plan.join(modified, "file_source").join(landed, known, "left_anti").select(*plan.columns)


def _copier(roots: Mapping[str, str]):
    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        systems: dict[str, tuple] = {}

        def publish(sfs, source: str, dfs, folder: str, name: str) -> None:
            """Copy under a hidden name, which no reader lists, and rename when complete."""
            partial = f"{folder}/_{uuid.uuid4().hex}.partial"
            try:
                if sfs.equals(dfs):
                    sfs.copy_file(source, partial)  # the store copies by itself
                else:
                    # No compression detection: a .gz file is copied as its bytes.
                    with sfs.open_input_stream(source, compression=None) as fin, dfs.open_output_stream(partial, compression=None) as fout:
                        while chunk := fin.read(1 << 20):
                            fout.write(chunk)
                dfs.move(partial, f"{folder}/{name}")
            except Exception:
                if dfs.get_file_info(partial).type != pafs.FileType.NotFound:
                    dfs.delete_file(partial)
                raise

        def open_root(bucket: str):
            if bucket not in systems:
                systems[bucket] = pafs.FileSystem.from_uri(roots[bucket])
            return systems[bucket]

        for pdf in batches:
            ok = []
            for src_bucket, src, dst_bucket, dst, will in zip(
                pdf["source_bucket"], pdf["file_source"], pdf["sink_bucket"], pdf["file_destination"], pdf["will_copy"]
            ):
                if not will:
                    ok.append(False)
                    continue
                try:
                    (sfs, sroot), (dfs, droot) = open_root(src_bucket), open_root(dst_bucket)
                    folder, _, name = f"{droot.rstrip('/')}/{dst}".rpartition("/")
                    dfs.create_dir(folder, recursive=True)
                    publish(sfs, f"{sroot.rstrip('/')}/{src}", dfs, folder, name)
                    ok.append(True)
                except Exception:  # whatever is wrong with one file, the others go on
                    ok.append(False)
            out = pdf[["category", "vendor", "file_source", "file_destination"]].copy()
            out["is_success"] = ok
            yield out

    return copy


def copy_files(plan: DataFrame, roots: Mapping[str, str], run_ts: dt.datetime, parallelism: int | None = None) -> DataFrame:
    """Run the copies of a plan on the executors; one outcome row per planned copy.

    The result is checkpointed, so the copies run exactly once even when the outcomes are
    read by several later steps.
    """
    spark = plan.sparkSession
    n = parallelism or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    outcomes = plan.repartition(n, "file_destination").mapInPandas(
        _copier(dict(roots)),
        "category string, vendor string, file_source string, file_destination string, is_success boolean",
    )
    return cut_lineage(outcomes.withColumn("ts", F.lit(run_ts).cast("timestamp")))


def audit_outcomes(warehouse: Warehouse, outcomes: DataFrame) -> DataFrame:
    """Append one ``ops_raw_load`` row per outcome under new keys."""
    return warehouse.append_with_keys(
        "ops_raw_load", outcomes.select("ts", "is_success", "file_source", "file_destination"), "raw_load_key"
    )


def land_feeds(
    listing: DataFrame,
    feeds: Sequence[Feed],
    run_ts: dt.datetime,
    roots: Mapping[str, str],
    warehouse: Warehouse,
    only_changed: bool = False,
) -> DataFrame:
    """Land every eligible file of every feed and audit each attempt; returns the outcomes.

    ``only_changed`` leaves out what earlier runs have landed already (see ``due_copies``).

    Resumable: copies this run already audited (same ``run_ts``) are not redone, and
    their audit rows are reused, so a restarted run neither copies to a second name nor
    audits an outcome twice.
    """
    plan = copy_plan(listing, feeds, run_ts)
    if only_changed:
        plan = due_copies(plan, listing, warehouse.read("ops_raw_load"), run_ts)
    done = cut_lineage(
        warehouse.read("ops_raw_load")
        .where(F.col("ts") == F.lit(run_ts).cast("timestamp"))
        .select("file_source", "file_destination", "is_success")
        .distinct()
    )
    todo = plan.join(done, ["file_source", "file_destination"], "left_anti")
    fresh = copy_files(todo, roots, run_ts)
    audit_outcomes(warehouse, fresh)
    earlier = plan.join(done, ["file_source", "file_destination"]).select(
        "category", "vendor", "file_source", "file_destination", "is_success", F.lit(run_ts).cast("timestamp").alias("ts")
    )
    return fresh.unionByName(earlier)


def listing_from_storage(spark: SparkSession, root: str) -> DataFrame:
    """List the objects under a bucket root: ``object_key, size_bytes, last_modified`` (contents not read)."""
    from hostlake.sources.bronze import relative_key

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(relative_key(F.col("path"), root).alias("object_key"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("last_modified"))
