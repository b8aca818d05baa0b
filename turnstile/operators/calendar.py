"""Calendars and day grids, generated inside Spark."""

from __future__ import annotations

import calendar as pycal
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The calendar of the swipe data: every day from 2014-01-01 to 2020-12-31.
CALENDAR_START = dt.date(2014, 1, 1)
CALENDAR_END = dt.date(2020, 12, 31)


def days_between(spark: SparkSession, start: dt.date, end: dt.date,
                 name: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    if end < start:
        raise ValueError(f"calendar end {end} is before start {start}")
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))


def build_calendar(spark: SparkSession, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> DataFrame:
    """The calendar table: one ``date`` row per day (2,557 by default)."""
    return days_between(spark, start, end)


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    """First and last day of a month."""
    if not 1 <= month <= 12:
        raise ValueError(f"month must be 1-12, got {month}")
    return dt.date(year, month, 1), dt.date(year, month, pycal.monthrange(year, month)[1])


def days_of_month(first_day: Column) -> Column:
    """Array of every day of the month starting at ``first_day``."""
    return F.sequence(first_day, F.last_day(first_day))
