"""Reports over the raw bar history: reloads, duplicates, late loads, bad
timestamps, and compaction to one bar per symbol-day.

Every report is an aggregate or a filter.  Aggregates are partial per task, so
a trade date reloaded many times (or any other heavy key) is combined before
the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.time import utc_date_of_millis, utc_date_of_timestamp
from barforge.schemas import RAW_HISTORY_COLUMNS

# Columns whose values tell a revised bar from a plain reload of the same bar.
BAR_VALUE_COLUMNS = ("trading_volume", "volume_weighted", "open_price", "close_price",
                     "highest_price", "lowest_price", "timestamp_unix", "number_of_transaction")


def dedupe_raw_history(raw: DataFrame) -> DataFrame:
    """One bar per (symbol, date): the most recently loaded copy.

    The latest ``extracted_at`` wins, then the largest ``request_id`` (NULL
    lowest); remaining ties are normally whole-row copies, and are otherwise
    broken by the other columns in order (NULL lowest), so the kept row never
    depends on the input order.  Rows with a
    NULL symbol or date cannot be matched and are kept unchanged, every copy.
    Running it on its own output changes nothing.

    ``max_by`` is a partial aggregate, so a symbol-day with many reloads is
    reduced map-side rather than sorted in one task.
    """
    cols = [c for c in RAW_HISTORY_COLUMNS if c in raw.columns]
    keyed = raw.filter(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    latest = (keyed.groupBy("symbol", "date")
              .agg(F.max_by(F.struct(*cols), F.struct(*_dedupe_order(cols))).alias("_bar"))
              .select("_bar.*"))
    unkeyed = raw.filter(F.col("symbol").isNull() | F.col("date").isNull())
    return latest.select(*cols).unionByName(unkeyed.select(*cols))


def _dedupe_order(cols: list[str]) -> list[str]:
    return ["extracted_at", "request_id"] + [c for c in cols
                                              if c not in ("extracted_at", "request_id")]


def reload_counts_by_date(raw: DataFrame, market: str) -> DataFrame:
    """Per trade date: rows, distinct symbols, distinct loads (request ids) and
    the first and last load time.  A day loaded once has as many rows as
    symbols unless whole-row copies exist."""
    return (raw.groupBy("date")
            .agg(F.count(F.lit(1)).alias("bar_rows"),
                 F.countDistinct("symbol").alias("symbols"),
                 F.countDistinct("request_id").alias("loads"),
                 F.min("extracted_at").alias("first_extracted_at"),
                 F.max("extracted_at").alias("last_extracted_at"))
            .select(F.lit(market).alias("market"), "date", "bar_rows", "symbols", "loads",
                    "first_extracted_at", "last_extracted_at"))


def timestamp_date_mismatch(raw: DataFrame, market: str) -> DataFrame:
    """Bars whose timestamp falls on another UTC calendar day than their trade
    date.  A narrow filter: no shuffle."""
    ts_date = utc_date_of_millis(F.col("timestamp_unix"))
    return (raw.filter(F.col("date").isNotNull() & F.col("timestamp_unix").isNotNull())
            .withColumn("timestamp_date", ts_date)
            .filter(F.col("timestamp_date") != F.col("date"))
            .select(F.lit(market).alias("market"), "symbol", "date", "timestamp_unix",
                    "timestamp_date", "request_id"))


def late_loaded_bars(raw: DataFrame, market: str, *, max_lag_days: int = 1) -> DataFrame:
    """Loads that wrote a trade date more than ``max_lag_days`` after it.

    A load is a (date, request_id, extracted_at) group; the lag is counted in
    UTC calendar days from the trade date to the load.  A Friday loaded on
    Saturday has lag 1.
    """
    return (raw.filter(F.col("date").isNotNull())
            .groupBy("date", "request_id", "extracted_at")
            .agg(F.count(F.lit(1)).alias("bar_rows"))
            .withColumn("lag_days",
                        F.datediff(utc_date_of_timestamp(F.col("extracted_at")), F.col("date")))
            .filter(F.col("lag_days") > max_lag_days)
            .select(F.lit(market).alias("market"), "date", "request_id", "extracted_at",
                    F.col("lag_days").cast("int").alias("lag_days"), "bar_rows"))


def duplicate_bar_report(raw: DataFrame, market: str) -> DataFrame:
    """Symbol-days held more than once, with the number of loads behind them
    and whether all copies carry the same values (two NULLs agree).

    Agreement is tested as min(values) = max(values) over a struct of the
    value columns: both are partial aggregates, so no group is sorted.
    """
    values = F.struct(*BAR_VALUE_COLUMNS)
    return (raw.filter(F.col("symbol").isNotNull() & F.col("date").isNotNull())
            .groupBy("symbol", "date")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("request_id").alias("loads"),
                 F.min(values).alias("_lo"), F.max(values).alias("_hi"))
            .filter(F.col("copies") > 1)
            .select(F.lit(market).alias("market"), "symbol", "date", "copies", "loads",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_values")))


# Reference SQL (DuckDB dialect) for the reports, per raw table and market.
RELOAD_COUNTS_SQL = """
SELECT '{market}' AS market, date, count(*) AS bar_rows, count(DISTINCT symbol) AS symbols,
       count(DISTINCT request_id) AS loads, min(extracted_at) AS first_extracted_at,
       max(extracted_at) AS last_extracted_at
FROM {market}_bars GROUP BY date
"""

TIMESTAMP_DATE_MISMATCH_SQL = """
SELECT '{market}' AS market, symbol, date, timestamp_unix,
       (DATE '1970-01-01' + CAST(floor(timestamp_unix / 86400000) AS INTEGER)) AS timestamp_date,
       request_id
FROM {market}_bars
WHERE date IS NOT NULL AND timestamp_unix IS NOT NULL
  AND (DATE '1970-01-01' + CAST(floor(timestamp_unix / 86400000) AS INTEGER)) <> date
"""

LATE_LOADED_SQL = """
SELECT '{market}' AS market, date, request_id, extracted_at,
       CAST(CAST(timezone('UTC', extracted_at) AS DATE) - date AS INTEGER) AS lag_days,
       count(*) AS bar_rows
FROM {market}_bars WHERE date IS NOT NULL
GROUP BY date, request_id, extracted_at
HAVING CAST(timezone('UTC', extracted_at) AS DATE) - date > 1
"""

DUPLICATE_BARS_SQL = """
SELECT '{market}' AS market, symbol, date, count(*) AS copies,
       count(DISTINCT request_id) AS loads,
       count(DISTINCT (trading_volume, volume_weighted, open_price, close_price, highest_price,
                       lowest_price, timestamp_unix, number_of_transaction)) = 1 AS same_values
FROM {market}_bars WHERE symbol IS NOT NULL AND date IS NOT NULL
GROUP BY symbol, date HAVING count(*) > 1
"""

DEDUPE_RAW_HISTORY_SQL = """
SELECT * EXCLUDE (_rank) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY symbol, date
      ORDER BY extracted_at DESC NULLS LAST, request_id DESC NULLS LAST,
               symbol DESC NULLS LAST, trading_volume DESC NULLS LAST,
               volume_weighted DESC NULLS LAST, open_price DESC NULLS LAST,
               close_price DESC NULLS LAST, highest_price DESC NULLS LAST,
               lowest_price DESC NULLS LAST, timestamp_unix DESC NULLS LAST,
               number_of_transaction DESC NULLS LAST, date DESC NULLS LAST,
               adjusted DESC NULLS LAST) AS _rank
  FROM {market}_bars WHERE symbol IS NOT NULL AND date IS NOT NULL)
WHERE _rank = 1
UNION ALL
SELECT * FROM {market}_bars WHERE symbol IS NULL OR date IS NULL
"""
