"""The date and price dimensions of a market's star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.calendar import calendar_columns
from barforge.functions.ids import hashed_id, random_id
from barforge.markets import MarketSpec, market_spec
from barforge.schemas import DATE_DIM_COLUMNS

PRICE_SALT = "price"


def date_dimension(staged: DataFrame) -> DataFrame:
    """One row per trade date observed in staging (NULL included), with ten
    calendar attributes.  Dates without bars are not filled in.

    Distinct dates are taken first, so the attributes are computed once per
    date and the hot dates of a reload collapse in the map-side aggregate.
    """
    dates = staged.select("date").distinct()
    return dates.withColumns(calendar_columns(F.col("date"))).select(*DATE_DIM_COLUMNS)


def price_dimension(staged: DataFrame, market: str | MarketSpec, *,
                    id_mode: str = "hashed") -> DataFrame:
    """One row per staged bar: its own id, the bar's id, four prices, whole
    trade count and adjusted flag."""
    spec = market_spec(market)
    own_id = (hashed_id(PRICE_SALT, spec.name, F.col("id")) if id_mode == "hashed"
              else random_id())
    return staged.select(
        own_id.alias("id"),
        F.col("id").alias(spec.id_column),
        "open_price", "close_price", "lowest_price", "highest_price",
        F.col("number_of_transaction").cast("long").alias("number_of_transaction"),
        "adjusted",
    )


# Reference SQL (DuckDB dialect) for the date dimension of one raw table.
DATE_DIMENSION_SQL = """
SELECT date,
       year(date)::BIGINT AS year,
       month(date)::BIGINT AS month,
       day(date)::BIGINT AS day,
       dayname(date) AS weekday,
       quarter(date)::BIGINT AS quarter,
       strftime(date, '%U')::BIGINT AS week_number,
       CASE WHEN dayofweek(date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS weekday_weekend,
       CASE WHEN month(date) = 12 AND day(date) IN (25, 26, 31) THEN 'Holiday'
            ELSE 'Non-Holiday' END AS holiday,
       CASE WHEN month(date) = 2 AND year(date) % 4 = 0 THEN 'Leap Year'
            ELSE 'Non-Leap Year' END AS leap_year,
       CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter'
            WHEN month(date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(date) IN (6, 7, 8) THEN 'Summer'
            WHEN month(date) IN (9, 10, 11) THEN 'Fall'
            ELSE 'Unknown' END AS season
FROM (SELECT DISTINCT date FROM {raw_table})
"""
