"""Calendar attributes of the date dimension, computed from a date column.

Times are read as UTC calendar days; the session time zone is pinned to UTC by
``changemart.session.prepare``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changemart.specs import SEASON_NAMES


def date_key(ts: Column) -> Column:
    """yyyyMMdd of the UTC day as an integer; NULL stays NULL."""
    day = F.to_date(ts)
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def month_number_key(ts: Column, null_month: int = 197001) -> Column:
    """year * 100 + month of the UTC day, ``null_month`` when the time is NULL."""
    day = F.to_date(ts)
    return F.coalesce((F.year(day) * 100 + F.month(day)).cast("int"), F.lit(null_month))


def calendar_row(day: Column) -> list[Column]:
    """The ten date dimension columns of a date; Monday is day 1 of the week."""
    seasons = F.array(*[F.lit(s) for s in SEASON_NAMES])
    return [
        (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int").alias("date_key"),
        day.alias("full_date"),
        F.year(day).alias("calendar_year"),
        F.quarter(day).alias("calendar_season"),
        F.element_at(seasons, F.quarter(day)).alias("season_name"),
        F.month(day).alias("month_number"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.dayofmonth(day).alias("day_number"),
        (F.weekday(day) + 1).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_of_week_name"),
    ]
