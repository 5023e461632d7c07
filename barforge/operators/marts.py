"""Per-symbol all-history averages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.markets import MarketSpec, market_spec
from barforge.schemas import MART_COLUMNS, PRICE_COLUMNS


def symbol_averages(staged: DataFrame, prices: DataFrame,
                    market: str | MarketSpec) -> DataFrame:
    """Unweighted mean open, close, low and high (from the price dimension) and
    mean whole trade count (from staging) per symbol, over every staged row.

    Prices come through a left lookup on the bar id, so a bar without a price
    row still counts for the trade-count average.  NULLs are skipped per
    column and NULL symbols form one group.  The date dimension contributes no
    column and, being unique on date, cannot change a row count, so it is not
    joined.  The aggregate is partial per task, so a heavy symbol does not
    land whole in one task.
    """
    spec = market_spec(market)
    p = prices.select(F.col(spec.id_column).alias("_p_key"),
                      *PRICE_COLUMNS)
    return bar_averages(staged.select("id", "symbol", "number_of_transaction")
                        .join(p, F.col("id") == F.col("_p_key"), "left"))


def bar_averages(bars: DataFrame) -> DataFrame:
    """The mart's averages per symbol over bars that carry their prices."""
    return (bars.groupBy("symbol")
            .agg(*[F.avg(c).alias(f"avg_{c}") for c in PRICE_COLUMNS],
                 F.avg(F.col("number_of_transaction").cast("long"))
                  .alias("avg_number_of_transaction"))
            .select(*MART_COLUMNS))


def label_market(df: DataFrame, market: str) -> DataFrame:
    """Put a ``market`` column in front of ``df``."""
    return df.select(F.lit(market).alias("market"), *df.columns)


# Reference SQL (DuckDB dialect) for the symbol mart of one raw table.
SYMBOL_AVERAGES_SQL = """
SELECT symbol,
       avg(open_price) AS avg_open_price,
       avg(close_price) AS avg_close_price,
       avg(lowest_price) AS avg_lowest_price,
       avg(highest_price) AS avg_highest_price,
       avg(round(number_of_transaction)::BIGINT) AS avg_number_of_transaction
FROM {raw_table}
GROUP BY symbol
"""

# Reference SQL (DuckDB dialect) for the three marts in one table.
ALL_MARKET_AVERAGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS market, * FROM ({SYMBOL_AVERAGES_SQL.format(raw_table=m + '_bars')})"
    for m in ("stock", "forex", "crypto"))
