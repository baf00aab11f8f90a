"""The calendar dimension: one row per day of a fixed span."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlake.functions.calendar import calendar_columns

#: Default span of the calendar, both ends included.
CALENDAR_START = dt.date(2015, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def date_spine(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Each day from ``start`` to ``end`` inclusive, generated in parallel with ``range``."""
    n_days = (end - start).days + 1
    return spark.range(n_days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """The calendar dimension: date parts, English names, weekend and leap-year flags."""
    return date_spine(spark, start, end).select(*calendar_columns("date"))


def uncovered_dates(calendar_df: DataFrame, *dated: DataFrame) -> DataFrame:
    """Distinct ``date`` values of the given tables that have no calendar row."""
    days = None
    for df in dated:
        d = df.select("date").where(F.col("date").isNotNull()).distinct()
        days = d if days is None else days.unionByName(d)
    if days is None:
        return calendar_df.select("date").limit(0)
    return days.distinct().join(F.broadcast(calendar_df.select("date")), "date", "left_anti")


def build_dim_date(
    warehouse,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    must_cover: tuple[DataFrame, ...] = (),
) -> DataFrame:
    """Store the calendar as ``dim_date``, replacing its previous contents.

    The span is fixed by ``start`` and ``end``; every date of the ``must_cover`` tables
    (silver, fact) must find its row, or the calendar is not stored. The calendar has one
    row per day of a bounded span, so it is broadcast for that check.
    """
    cal = calendar(warehouse.spark, start, end)
    missing = [r["date"] for r in uncovered_dates(cal, *must_cover).limit(10).collect()]
    if missing:
        raise ValueError(f"dates outside the calendar span {start}..{end}: {missing}")
    warehouse.overwrite("dim_date", cal, partition_by=[])
    return warehouse.read("dim_date")
