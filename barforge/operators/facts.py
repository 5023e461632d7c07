"""The trading-volume fact of a market's star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.markets import MarketSpec, market_spec
from barforge.operators.joins import broadcast_if_small, sized_side


def volume_fact(staged: DataFrame, dates: DataFrame, prices: DataFrame,
                market: str | MarketSpec, *, broadcast_rows: int | None = None) -> DataFrame:
    """Each staged bar's keys to the date and price dimensions, with its
    symbol, volume and volume-weighted price.

    Stock and crypto join both dimensions with inner joins, dropping bars whose
    date or price row is missing (a NULL date never matches).  Forex uses left
    joins and keeps every bar; its ``date`` is the dimension's, so a bar whose
    date is missing there gets NULL.  Stock also collapses whole-row
    duplicates.

    The date dimension is broadcast after a size check.  The price dimension
    is as large as staging; when both are bucketed on the bar id the join
    needs no shuffle, and the stock ``distinct`` reuses that partitioning.
    Equal rows share their bar id, so whole rows are compared only if an id
    repeats.
    """
    spec = market_spec(market)
    how = spec.fact_join
    d = sized_side(dates.select(F.col("date").alias("_d_date")), broadcast_rows)
    p = prices.select(F.col(spec.id_column).alias("_p_key"), F.col("id").alias("_p_id"))
    joined = (staged.join(p, F.col("id") == F.col("_p_key"), how)
                    .join(d, F.col("date") == F.col("_d_date"), how))
    out = joined.select(
        F.col("id").alias(spec.id_column),
        F.col("_p_id").alias("price_id"),
        "request_id",
        F.col("_d_date").alias("date"),
        "symbol", "trading_volume", "volume_weighted",
    )
    if spec.fact_distinct:
        repeated = out.groupBy(spec.id_column).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        if broadcast_if_small(repeated) is not None:
            out = out.distinct()
    return out.select(*spec.fact_columns)
