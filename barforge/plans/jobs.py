"""Named jobs over a data folder.

Each job takes a SparkSession and the folder holding the tables
(``<table>.parquet``) and returns a DataFrame.  Model jobs build the market's
models in a fresh run workspace under the shared checkpoint folder and return
the stored table read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.markets import MARKET_NAMES
from barforge.operators.marts import label_market
from barforge.plans.models import MarketModels
from barforge.sources.tables import read_raw
from barforge.workspace import Workspace


def market_models(spark: SparkSession, data_dir: str, market: str, *,
                  id_mode: str = "hashed", workspace: Workspace | None = None) -> MarketModels:
    """The models of one market over its whole raw history, built on demand."""
    ws = workspace or Workspace(spark)
    return MarketModels(read_raw(spark, data_dir, market), market, ws, id_mode=id_mode)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Pre-staging -----------------------------------------------------------------

def stg_stock_1(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_models(spark, data_dir, "stock").prestaged


def stg_forex_1(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_models(spark, data_dir, "forex").prestaged


def stg_crypto_1(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_models(spark, data_dir, "crypto").prestaged


# Staging ---------------------------------------------------------------------

def stg_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_models(spark, data_dir, "stock").staged


def stg_forex(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_models(spark, data_dir, "forex").staged


def stg_crypto(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_models(spark, data_dir, "crypto").staged


def stage_with_random_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging of all three markets with a new random id per row and run."""
    ws = Workspace(spark)
    return union_all([
        label_market(market_models(spark, data_dir, m, id_mode="uuid", workspace=ws).staged, m)
        for m in MARKET_NAMES])


# Dimensions ------------------------------------------------------------------

def dim_stock_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_models(spark, data_dir, "stock").dates


def dim_forex_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_models(spark, data_dir, "forex").dates


def dim_crypto_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_models(spark, data_dir, "crypto").dates


def dim_stock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_models(spark, data_dir, "stock").prices


def dim_forex_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_models(spark, data_dir, "forex").prices


def dim_crypto_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_models(spark, data_dir, "crypto").prices


# Facts -----------------------------------------------------------------------

def fact_stock_trading_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_models(spark, data_dir, "stock").fact


def fact_forex_trading_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_models(spark, data_dir, "forex").fact


def fact_crypto_trading_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_models(spark, data_dir, "crypto").fact


# Marts -----------------------------------------------------------------------

def agg_stock_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_models(spark, data_dir, "stock").mart


def agg_forex_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_models(spark, data_dir, "forex").mart


def agg_crypto_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_models(spark, data_dir, "crypto").mart


def all_market_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three symbol marts in one table, labelled by market."""
    ws = Workspace(spark)
    return union_all([
        label_market(market_models(spark, data_dir, m, workspace=ws).mart, m)
        for m in MARKET_NAMES])


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: staged rows, fact rows, rows the fact drops, NULL-date rows."""
    ws = Workspace(spark)
    parts = []
    for m in MARKET_NAMES:
        models = market_models(spark, data_dir, m, workspace=ws)
        parts.append(models.staged.agg(
            F.lit(m).alias("market"),
            F.count(F.lit(1)).alias("staged_rows"),
            F.lit(0).cast("long").alias("fact_rows"),
            F.count_if(F.col("date").isNull()).alias("null_date_rows")))
        parts.append(models.fact.agg(
            F.lit(m).alias("market"),
            F.lit(0).cast("long").alias("staged_rows"),
            F.count(F.lit(1)).alias("fact_rows"),
            F.lit(0).cast("long").alias("null_date_rows")))
    totals = union_all(parts).groupBy("market").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("staged_rows", "fact_rows", "null_date_rows")])
    return totals.select("market", "staged_rows", "fact_rows",
                         (F.col("staged_rows") - F.col("fact_rows")).alias("dropped_rows"),
                         "null_date_rows")


# Reference SQL (DuckDB dialect): per market, staged rows, fact rows and drops.
FACT_RECONCILIATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS market, count(*) AS staged_rows,
       count(*) - {drop} AS fact_rows, {drop} AS dropped_rows,
       count(*) FILTER (WHERE date IS NULL) AS null_date_rows
FROM {m}_bars"""
    for m, drop in (("stock", "count(*) FILTER (WHERE date IS NULL)"),
                    ("forex", "0"),
                    ("crypto", "count(*) FILTER (WHERE date IS NULL)")))


# Incremental builds ------------------------------------------------------------

def load_cutoff(raw: DataFrame):
    """Midpoint of the history's load times: a run before it saw the older loads."""
    r = raw.agg(F.min("extracted_at").alias("a"), F.max("extracted_at").alias("b")).first()
    return r.a + (r.b - r.a) / 2


def _incremental(spark: SparkSession, data_dir: str, market: str, model: str) -> DataFrame:
    from barforge.plans.incremental import two_runs
    raw = read_raw(spark, data_dir, market)
    return two_runs(raw, market, model, load_cutoff(raw), Workspace(spark))


def incremental_dim_dates(spark: SparkSession, data_dir: str, market: str = "stock") -> DataFrame:
    return _incremental(spark, data_dir, market, "dates")


def incremental_dim_forex_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _incremental(spark, data_dir, "forex", "prices")


def incremental_dim_crypto_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _incremental(spark, data_dir, "crypto", "prices")


def incremental_fact_stock_trading_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _incremental(spark, data_dir, "stock", "fact")


def incremental_fact_forex_trading_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _incremental(spark, data_dir, "forex", "fact")


def incremental_fact_crypto_trading_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _incremental(spark, data_dir, "crypto", "fact")
