"""A lake snapshot: one Parquet table per name in one folder.

The query catalog reads the lake's current tables (feeds, bronze lines, silver history,
dimensions, fact, audits) from such a folder, ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Lake:
    """Read access to the tables of one lake folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    # Named accessors keep call sites readable.
    def feeds(self) -> DataFrame:
        return self.table("feeds")

    def source_objects(self) -> DataFrame:
        return self.table("source_objects")

    def bronze_lines(self) -> DataFrame:
        return self.table("bronze_lines")

    def silver_hosts(self) -> DataFrame:
        return self.table("silver_hosts")

    def dim_host(self) -> DataFrame:
        return self.table("dim_host")

    def dim_vendor(self) -> DataFrame:
        return self.table("dim_vendor")

    def dim_category(self) -> DataFrame:
        return self.table("dim_category")

    def fact_hosts(self) -> DataFrame:
        return self.table("fact_hosts")

    def ops_raw_load(self) -> DataFrame:
        return self.table("ops_raw_load")

    def ops_stage_load(self) -> DataFrame:
        return self.table("ops_stage_load")
