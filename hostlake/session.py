"""Session helpers: where jobs may write scratch tables, and the time zone they assume.

Jobs never invent a machine-local folder on a cluster. Scratch tables (lineage cuts,
per-run warehouses of the query catalog) live under the shared folder named by
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a fresh
temporary folder, which is what tests use.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared scratch folder of the session, set up on first use.

    On a cluster the folder must be configured as ``spark.checkpoint.dir``. A local
    session without it gets a new temporary folder, recorded in the same setting so
    that later calls and ``DataFrame.checkpoint`` agree.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors before running jobs"
            )
        root = tempfile.mkdtemp(prefix="hostlake-")
        spark.conf.set(CHECKPOINT_CONF, root)
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:  # a Connect session has no SparkContext; its server has its own setting
        pass
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared scratch root, unique to this call."""
    path = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    if _is_local(spark) and path.startswith(("/", "file:")):
        os.makedirs(path.replace("file:", ""), exist_ok=False)
    return path


def read_if_present(
    spark: SparkSession, path: str, schema: T.StructType | str | None, kind: str = "parquet", **options: str
) -> DataFrame | None:
    """The table at ``path``, or None if nothing is there; a schema of None is found by Spark.

    Spark looks the path up on its own filesystem. Any other failure is raised: a table that
    can't be read for now must not count as missing.
    """
    try:
        reader = spark.read.format(kind).options(**options)
        return (reader if schema is None else reader.schema(schema)).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used where a plan must not be re-evaluated differently (sampled range bounds,
    nondeterministic expressions) or where lineage grows across iterations.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting that holds for what is written inside the block only."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all lake timestamps and days are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
