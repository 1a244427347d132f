"""The calendar dimension and its role-playing lookups.

The calendar is a date spine: ``rows`` consecutive days from ``start``,
capped at ``end``. With the defaults it runs from 1990-01-01 to 2017-05-18,
because 10,000 days run out before the cap. Dates outside it get NULL keys
and attributes in the facts.

Facts do not join the calendar table: every calendar attribute is a function
of the date, so a role's columns are computed in place and set to NULL
outside the calendar's range, which gives the same rows as a left join
without a join or a broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START = "1990-01-01"
DEFAULT_ROWS = 10_000
DEFAULT_END = "2030-12-31"

# Calendar columns copied into a fact for each date role, without the prefix.
ROLE_COLUMNS = ("year", "quarter", "month", "month_name", "quarter_name", "day_type", "season")


def date_spine(spark: SparkSession, start: str = DEFAULT_START, rows: int = DEFAULT_ROWS,
               end: str = DEFAULT_END) -> DataFrame:
    """One row per day: ``rows`` days from ``start``, none after ``end``."""
    return (spark.range(rows)
            .select(F.date_add(F.to_date(F.lit(start)), F.col("id").cast("int")).alias("date_day"))
            .filter(F.col("date_day") <= F.to_date(F.lit(end))))


def season(month: Column) -> Column:
    return (F.when(month.isin(12, 1, 2), "Winter")
            .when(month.isin(3, 4, 5), "Spring")
            .when(month.isin(6, 7, 8), "Summer")
            .otherwise("Fall"))


def calendar_expressions(d: Column) -> dict[str, Column]:
    """The 20 calendar attributes of a date column, by name, in dimension order."""
    year, month, quarter, day = F.year(d), F.month(d), F.quarter(d), F.dayofmonth(d)
    dow = F.dayofweek(d)  # 1 = Sunday ... 7 = Saturday
    quarter_name = F.concat(F.lit("Q"), quarter.cast("string"))
    return {
        "date_key": d,
        "full_date": d,
        "year": year,
        "month": month,
        "day": day,
        "day_of_week": dow,
        "day_of_year": F.dayofyear(d),
        "week_of_year": F.weekofyear(d),
        "quarter": quarter,
        "day_type": F.when(dow.isin(1, 7), "Weekend").otherwise("Weekday"),
        "season": season(month),
        # Full English names; date_format uses an English locale.
        "month_name": F.date_format(d, "MMMM"),
        "day_name": F.date_format(d, "EEEE"),
        "quarter_name": quarter_name,
        "year_month": F.concat(year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0")),
        "year_quarter": F.concat(year.cast("string"), F.lit("-"), quarter_name),
        "is_new_year": (month == 1) & (day == 1),
        "is_year_end": (month == 12) & (day == 31),
        "is_month_start": day == 1,
        "is_month_end": d == F.last_day(d),
    }


def calendar_columns(d: Column) -> list[Column]:
    return [e.alias(name) for name, e in calendar_expressions(d).items()]


def dim_date(spark: SparkSession, start: str = DEFAULT_START, rows: int = DEFAULT_ROWS,
             end: str = DEFAULT_END) -> DataFrame:
    """Calendar dimension, one row per day of the spine."""
    return date_spine(spark, start, rows, end).select(calendar_columns(F.col("date_day")))


@dataclass(frozen=True)
class Calendar:
    """The calendar's parameters: ``rows`` days from ``start``, none after ``end``."""

    start: str = DEFAULT_START
    rows: int = DEFAULT_ROWS
    end: str = DEFAULT_END

    def frame(self, spark: SparkSession) -> DataFrame:
        return dim_date(spark, self.start, self.rows, self.end)

    def contains(self, d: Column) -> Column:
        first = F.to_date(F.lit(self.start))
        last = F.least(F.date_add(first, self.rows - 1), F.to_date(F.lit(self.end)))
        return (d >= first) & (d <= last)


def role_columns(calendar: Calendar, d: Column, role: str,
                 columns: tuple[str, ...] = ROLE_COLUMNS) -> dict[str, Column]:
    """Calendar attributes of date ``d`` for one role, NULL outside the calendar.

    This equals a left join of the calendar on the date, but needs no join:
    every attribute is a function of the date itself.
    """
    attrs = calendar_expressions(d)
    inside = calendar.contains(d)
    out = {f"{role}_date_key": F.when(inside, d)}
    for c in columns:
        out[f"{role}_{c}"] = F.when(inside, attrs[c])
    return out


def join_calendar(df: DataFrame, calendar: Calendar, role: str, date_col: str,
                  columns: tuple[str, ...] = ROLE_COLUMNS) -> DataFrame:
    """Add ``<role>_date_key`` and ``<role>_<attribute>`` columns for ``date_col``."""
    return df.withColumns(role_columns(calendar, F.col(date_col), role, columns))
