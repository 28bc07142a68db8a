"""Calendar dimension: a day spine with calendar, fiscal and current-period attributes.

Weeks run Monday to Sunday; the week-of-year is the ISO week. The fiscal
quarter is the calendar quarter and the fiscal year is the year of the date
moved forward by an offset (89 days, so the fiscal year turns on 4 October
in a common year).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FISCAL_OFFSET_DAYS = 89


def date_spine(spark: SparkSession, start: date | str, end: date | str, name: str = "calendar_date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    lo, hi = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    return spark.range(1).select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias(name))


def _week_start(d: Column) -> Column:
    return F.date_sub(d, F.weekday(d))


def calendar_attributes(df: DataFrame, date_col: str = "calendar_date") -> DataFrame:
    """Key, parts, names, adjacent days, Monday-to-Sunday week, ISO week and month bounds."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "calendar_date_key": F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d),
            "calendar_year": F.year(d),
            "calendar_month": F.month(d),
            "calendar_day_of_month": F.dayofmonth(d),
            "calendar_date_full": F.date_format(d, "EEEE MMMM dd yyyy"),
            "calendar_day_name": F.date_format(d, "EEEE"),
            "calendar_date_previous_day": F.date_sub(d, 1),
            "calendar_date_next_day": F.date_add(d, 1),
            "calendar_week_start": _week_start(d),
            "calendar_week_end": F.date_add(_week_start(d), 6),
            "calendar_week_day": F.weekday(d) + 1,
            "calendar_week_of_year": F.weekofyear(d),
            "calendar_month_year": F.date_format(d, "MMMM yyyy"),
            "calendar_month_name": F.date_format(d, "MMMM"),
            "calendar_first_day_of_month": F.trunc(d, "month"),
            "calendar_last_day_of_month": F.last_day(d),
        }
    )


def fiscal_periods(df: DataFrame, date_col: str = "calendar_date", offset_days: int = FISCAL_OFFSET_DAYS) -> DataFrame:
    d = F.col(date_col)
    return df.withColumns({"fiscal_quarter": F.quarter(d), "fiscal_year": F.year(F.date_add(d, offset_days))})


def current_period_flags(df: DataFrame, today: date, date_col: str = "calendar_date") -> DataFrame:
    """Flags for the day, week, month and year holding ``today``."""
    d, t = F.col(date_col), F.lit(today)
    return df.withColumns(
        {
            "current_day": d == t,
            "current_week": _week_start(d) == _week_start(t),
            "current_month": (F.year(d) == F.year(t)) & (F.month(d) == F.month(t)),
            "current_year": F.year(d) == F.year(t),
        }
    )


CALENDAR_COLUMNS = [
    "calendar_date_key", "calendar_date", "calendar_year", "calendar_month", "calendar_day_of_month",
    "calendar_date_full", "calendar_day_name", "calendar_date_previous_day", "calendar_date_next_day",
    "calendar_week_start", "calendar_week_end", "calendar_week_day", "calendar_week_of_year", "calendar_month_year",
    "calendar_month_name", "calendar_first_day_of_month", "calendar_last_day_of_month", "fiscal_quarter",
    "fiscal_year", "current_day", "current_week", "current_month", "current_year",
]


def calendar(spark: SparkSession, start: date | str, end: date | str, today: date) -> DataFrame:
    """The full calendar dimension between two dates."""
    days = date_spine(spark, start, end)
    out = current_period_flags(fiscal_periods(calendar_attributes(days)), today)
    return out.select(*CALENDAR_COLUMNS)
