"""The warehouse: Parquet tables under one root folder, read and written by path.

Tables are always read with their declared schema, so an empty or missing table reads as
an empty DataFrame and partition columns keep their declared type and position.

Writes:

* ``overwrite`` replaces a whole table;
* ``append`` adds rows;
* ``replace_dates`` replaces exactly the ``date`` partitions present in the batch and keeps
  all others (dynamic partition overwrite requested on the write itself, never relying on
  a session setting: a static overwrite would silently erase the other days);
* ``append_with_keys`` appends rows under new surrogate keys.

Parquet gives no multi-table transaction: one writer at a time, and a crashed job is
recovered by running it again; every job here is written to make that rerun safe.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlake.operators.keys import assign_keys, current_max_key
from hostlake.schemas import ALL_TABLES, AUDITS, DATE_PARTITIONED, DECLARED_TABLES, STG_HOSTS
from hostlake.session import read_if_present, setting

#: Size that joined files should have.
FILE_BYTES = 128 << 20
#: Of the tables that grow with the history: about half the size that Spark's default gives.
COMPRESSION = "zstd"
#: Partitions that a task writes side by side. Only if it meets more does it sort the rows that are left.
OPEN_PARTITIONS = 100

SILVER = "silver"
SILVER_PARTITIONS = ["category", "vendor", "date"]


class Warehouse:
    """Tables of one warehouse root, ``<root>/<name>``.

    ``silver_extra`` names columns that silver and the staging table hold besides the declared
    ones. Where a feed, or an older file, lacks one, it is null.
    """

    def __init__(self, spark: SparkSession, root: str, silver_extra: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.silver_extra = silver_extra or T.StructType()

    # -- locations -----------------------------------------------------------------------

    def path(self, name: str) -> str:
        """The table's folder: named like it, or the latest one that ``join_files`` made."""
        moves = read_if_present(self.spark, f"{self.root}/table_folders", self.schema("table_folders")) if name in AUDITS else None
        if moves is not None:
            name = moves.where(F.col("name") == name).agg(F.max_by("folder", "version")).first()[0] or name
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return read_if_present(self.spark, self.path(name), self.schema(name)) is not None

    def schema(self, name: str) -> T.StructType:
        return T.StructType(STG_HOSTS.fields + self.silver_extra.fields) if name in (SILVER, "stg_hosts") else ALL_TABLES[name]

    # -- reads ---------------------------------------------------------------------------

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Current contents of a table in declared column order; empty when missing."""
        schema = schema or self.schema(name)
        table = read_if_present(self.spark, self.path(name), schema)
        return self.spark.createDataFrame([], schema) if table is None else table.select(*schema.names)

    # -- writes --------------------------------------------------------------------------

    def overwrite(self, name: str, df: DataFrame, partition_by: list[str] | None = None, as_it_lies: bool = False) -> None:
        """Replace the whole table. ``as_it_lies`` is as in ``replace_dates``."""
        schema = self.schema(name) if name in ALL_TABLES else df.schema
        parts = partition_by if partition_by is not None else (["date"] if name in DATE_PARTITIONED else [])
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if parts:
            out = out if as_it_lies else out.hint("rebalance", *parts)
            self.write_parts(out.write.mode("overwrite"), parts, self.path(name))
        else:
            out.write.mode("overwrite").parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows, selecting the table's columns by name."""
        schema = self.schema(name)
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        writer = out.write.mode("append")
        if name in DATE_PARTITIONED:
            writer = writer.partitionBy("date")
        writer.parquet(self.path(name))

    def replace_dates(self, name: str, df: DataFrame, as_it_lies: bool = False) -> None:
        """Replace the ``date`` partitions present in ``df``; keep every other date.

        Rows are brought together by date first, so that a date gets few files. ``as_it_lies`` saves
        that shuffle for rows that are read from a table which is in order of dates already.
        """
        schema = self.schema(name)
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        out = out if as_it_lies else out.hint("rebalance", "date")
        self.write_parts(out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic"), ["date"], self.path(name))

    def write_parts(self, writer: DataFrameWriter, parts: list[str], path: str) -> None:
        """Write a partitioned table without sorting each task's rows by partition first, which would hold them all in memory."""
        with setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_PARTITIONS)):
            writer.partitionBy(*parts).parquet(path, compression=COMPRESSION)

    def append_with_keys(self, name: str, df: DataFrame, key_col: str) -> DataFrame:
        """Append ``df`` under new keys above the table's current maximum; returns the rows."""
        schema = self.schema(name)
        start = current_max_key(self.read(name), key_col)
        order = [c for c in schema.names if c != key_col]
        keyed = assign_keys(df.select(*order), order, key_col, start)
        self.append(name, keyed)
        return keyed

    def join_files(self, name: str, file_bytes: int = FILE_BYTES) -> tuple[int, int]:
        """Join the small files of an audit table; returns the number of files before and after.

        The rows are written to a new folder. When it is complete, one row in ``table_folders``
        makes it the table: until then readers see the old files, from then on the new ones, and
        a run that stops in between changes nothing. The old folder is left to its owner.
        """
        files = self.spark.read.format("binaryFile").load(self.path(name)).agg(F.count("*"), F.sum("length")).first()
        n_files, wanted = files[0], max(1, -(-(files[1] or 0) // file_bytes))
        if n_files <= wanted:
            return n_files, n_files
        folder = f"{name}-{uuid.uuid4().hex[:12]}"
        self.read(name).repartition(wanted).write.parquet(f"{self.root}/{folder}")
        version = current_max_key(self.read("table_folders"), "version") + 1
        self.append("table_folders", self.spark.createDataFrame([(name, version, folder)], self.schema("table_folders")).coalesce(1))
        return n_files, wanted

    # -- silver --------------------------------------------------------------------------

    def silver_path(self) -> str:
        return self.path(SILVER)

    def read_silver(self) -> DataFrame:
        """The whole silver history of all feeds: ``value, date, vendor, category`` and the extra columns."""
        return self.read(SILVER)

    def write_silver(
        self, staged: DataFrame, last_step: Callable[[DataFrame], DataFrame] = lambda rows: rows, as_it_lies: bool = False
    ) -> None:
        """Replace the (feed, date) partitions present in ``staged``; one folder per feed.

        ``last_step`` transforms the rows in the tasks that write them. ``as_it_lies`` is as in ``replace_dates``.
        """
        extra = [F.col(f.name) if f.name in staged.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in self.silver_extra.fields]
        rows = last_step(staged if as_it_lies else staged.hint("rebalance", *SILVER_PARTITIONS)).select("value", *extra, *SILVER_PARTITIONS)
        self.write_parts(rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic"), SILVER_PARTITIONS, self.silver_path())

    def silver_files(self) -> DataFrame:
        """``category, vendor, date, file_name, folder, n_bytes`` of every silver file, from a listing: no file is read."""
        files = read_if_present(self.spark, self.silver_path(), None, "binaryFile", recursiveFileLookup="true")
        if files is None:
            return self.spark.createDataFrame([], "category string, vendor string, date date, file_name string, folder string, n_bytes long")
        folder = lambda name: F.url_decode(F.replace(F.regexp_extract("path", f"/{name}=([^/]*)/", 1), F.lit("+"), F.lit("%2B")))
        return files.select(
            folder("category").alias("category"),
            folder("vendor").alias("vendor"),
            F.try_to_date(folder("date")).alias("date"),
            F.substring_index("path", "/", -1).alias("file_name"),
            F.regexp_extract("path", "^(.*)/", 1).alias("folder"),
            F.col("length").alias("n_bytes"),
        )

    def clear_silver(self, feed_days: DataFrame) -> None:
        """Leave no row in silver for these ``category, vendor, date``, which a batch without rows can't replace."""
        folders = self.silver_files().join(F.broadcast(feed_days), ["category", "vendor", "date"], "left_semi").select("folder").distinct()
        for row in folders.collect():  # one for each feed and day at most
            self._clear_partition(row["folder"], SILVER, SILVER_PARTITIONS)

    def clear_date(self, name: str, day: dt.date) -> None:
        """Leave no row for a date in a table that is partitioned by date."""
        self._clear_partition(f"{self.path(name)}/date={day.isoformat()}", name, ["date"])

    def _clear_partition(self, folder: str, name: str, parts: list[str]) -> None:
        schema = T.StructType([f for f in self.schema(name).fields if f.name not in parts])
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(folder)

    def silver_feed_path(self, category: str, vendor: str) -> str:
        """Folder of one feed's silver table (itself partitioned by date)."""
        return f"{self.silver_path()}/category={category}/vendor={vendor}"

    # -- setup ---------------------------------------------------------------------------

    def init(self, reset: bool = False) -> list[str]:
        """Create the seven declared tables empty when missing; ``reset`` empties them all.

        Returns the names of the tables created or reset.
        """
        touched = []
        for name, schema in DECLARED_TABLES.items():
            if reset or not self.exists(name):
                self.overwrite(name, self.spark.createDataFrame([], schema))
                touched.append(name)
        return touched

    def import_table(self, name: str, df: DataFrame) -> None:
        """Adopt an existing table's rows as this warehouse's table ``name``."""
        if name == SILVER:
            self.write_silver(df, as_it_lies=True)
        else:
            self.overwrite(name, df)
