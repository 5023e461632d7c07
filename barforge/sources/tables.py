"""Reading the stored tables a job starts from.

A data folder holds one parquet dataset per table, named ``<table>.parquet``
(a file or a folder of files, partitioned or not).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barforge.markets import MarketSpec, market_spec


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Full scan of a stored table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str, market: str | MarketSpec) -> DataFrame:
    """A market's raw bar history."""
    return read_table(spark, data_dir, market_spec(market).raw_table)
