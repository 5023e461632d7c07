"""Calendar attributes of a trade date, as native Column expressions.

These keep the original definitions, which are not the ISO ones: weeks start
on Sunday, the holiday list is three December days, and the leap-year flag is
set only on February dates of years divisible by four.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_number(d: Column) -> Column:
    """Sunday-based week of the year, 0-53; days before the first Sunday are week 0.

    ``weekofyear`` is ISO-8601 and differs on most days, so it is not used.
    """
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("long")


def weekday_name(d: Column) -> Column:
    """Full English day name, e.g. ``Monday``."""
    return F.date_format(d, "EEEE")


def weekday_weekend(d: Column) -> Column:
    """``Weekend`` on Sunday (1) and Saturday (7), otherwise (NULL too) ``Weekday``."""
    return F.when(F.dayofweek(d).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))


# Days of December flagged as holidays.
HOLIDAY_DECEMBER_DAYS = (25, 26, 31)


def holiday(d: Column) -> Column:
    return (F.when((F.month(d) == 12) & F.dayofmonth(d).isin(*HOLIDAY_DECEMBER_DAYS),
                   F.lit("Holiday"))
            .otherwise(F.lit("Non-Holiday")))


def leap_year(d: Column) -> Column:
    """``Leap Year`` only for February dates of a year divisible by 4 (no century rule)."""
    return (F.when((F.month(d) == 2) & (F.year(d) % 4 == 0), F.lit("Leap Year"))
            .otherwise(F.lit("Non-Leap Year")))


# Season of each month group.
SEASON_MONTHS = (
    ("Winter", (12, 1, 2)),
    ("Spring", (3, 4, 5)),
    ("Summer", (6, 7, 8)),
    ("Fall", (9, 10, 11)),
)


def season(d: Column) -> Column:
    m = F.month(d)
    expr = None
    for name, months in SEASON_MONTHS:
        expr = (F.when(m.isin(*months), F.lit(name)) if expr is None
                else expr.when(m.isin(*months), F.lit(name)))
    return expr.otherwise(F.lit("Unknown"))


def calendar_columns(d: Column) -> dict[str, Column]:
    """The ten calendar attributes of the date dimension, keyed by column name."""
    return {
        "year": F.year(d).cast("long"),
        "month": F.month(d).cast("long"),
        "day": F.dayofmonth(d).cast("long"),
        "weekday": weekday_name(d),
        "quarter": F.quarter(d).cast("long"),
        "week_number": week_number(d),
        "weekday_weekend": weekday_weekend(d),
        "holiday": holiday(d),
        "leap_year": leap_year(d),
        "season": season(d),
    }
