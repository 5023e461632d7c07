"""Roll individual trades up into daily open/high/low/close bars.

This is the aggregate the market-data API serves as a daily bar, computed
with Spark from a trades table: one bar per symbol and calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.time import midnight_millis

# Columns a trades table must provide.
TRADE_COLUMNS = ("symbol", "ts", "seq", "price", "size")

BAR_COLUMNS = ("market", "symbol", "trading_volume", "volume_weighted", "open_price",
               "close_price", "highest_price", "lowest_price", "timestamp_unix",
               "number_of_transaction", "date", "request_id", "adjusted")


def daily_bars(trades: DataFrame, market: str) -> DataFrame:
    """One bar per symbol and calendar date of ``ts``.

    open and close are the first and last trade price by (ts, seq, price);
    low and high the min and max price; the trade count and volume are
    doubles; the weighted price is sum(price * size) / sum(size).  The bar's
    timestamp is the date's midnight UTC and its request id names the market
    and day.  Trades with a NULL in a used column are ignored.

    Every aggregate is partial per task, so a very active symbol-day is reduced
    before the shuffle.  The first and last trade carry their price themselves.
    """
    t = trades.select(*TRADE_COLUMNS).where(" and ".join(f"{c} is not null" for c in TRADE_COLUMNS))
    order = F.struct("ts", "seq", "price")
    bars = (t.withColumn("date", F.to_date("ts"))
            .groupBy("symbol", "date")
            .agg(F.min(order)["price"].alias("open_price"),
                 F.max(order)["price"].alias("close_price"),
                 F.min("price").alias("lowest_price"),
                 F.max("price").alias("highest_price"),
                 F.count(F.lit(1)).cast("double").alias("number_of_transaction"),
                 F.sum("size").cast("double").alias("trading_volume"),
                 F.sum(F.col("price") * F.col("size")).alias("_notional")))
    return bars.select(
        F.lit(market).alias("market"), "symbol", "trading_volume",
        (F.col("_notional") / F.col("trading_volume")).alias("volume_weighted"),
        "open_price", "close_price", "highest_price", "lowest_price",
        midnight_millis(F.col("date")).alias("timestamp_unix"),
        "number_of_transaction", "date",
        F.concat(F.lit(f"{market}-"), F.date_format("date", "yyyy-MM-dd")).alias("request_id"),
        F.lit(False).alias("adjusted"))
