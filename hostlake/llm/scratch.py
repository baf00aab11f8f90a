"""Tables in the shared scratch folder, which outlive lost executors, and objects for all tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlake.session import fresh_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once and read back from its own table."""
    path = fresh_folder(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a table that the caller has written in this run, on whatever filesystem it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class Shared:
    """An object of this package for all tasks.

    Its contents are broadcast as plain data, and its class travels with the function that
    uses it, so workers need no installed copy of the package.
    """

    def __init__(self, spark: SparkSession, value: object):
        self.kind = type(value)
        self.contents = spark.sparkContext.broadcast(vars(value))

    @property
    def value(self):
        out = object.__new__(self.kind)
        out.__dict__.update(self.contents.value)
        return out
