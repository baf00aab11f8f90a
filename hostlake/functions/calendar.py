"""Calendar attributes of a date column, as the calendar dimension defines them.

Weekdays run 1 = Sunday to 7 = Saturday, weeks are ISO-8601 weeks, and ``year`` is the
calendar year, so 2016-01-03 is week 53 of year 2016.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostlake.functions._util import as_col


def is_leap_year(year) -> Column:
    """Divisible by 4, and either not by 100 or by 400."""
    y = as_col(year)
    return ((y % 4) == 0) & (((y % 100) != 0) | ((y % 400) == 0))


def is_weekend(date) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(as_col(date)).isin(1, 7)


def calendar_columns(date) -> list[Column]:
    """The calendar dimension's columns for ``date``, in declared order."""
    d = as_col(date)
    return [
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("day_of_week"),
        F.weekofyear(d).alias("week_of_year"),
        F.quarter(d).alias("quarter"),
        F.dayofyear(d).alias("day_of_year"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        is_weekend(d).alias("is_weekend"),
        is_leap_year(F.year(d)).alias("is_leap_year"),
    ]
