"""Build one market's models from its raw history, storing each as it goes.

The models form a small graph::

    raw -> stg_m_1 -> stg_m -> dim_m_dates
                            -> dim_m_prices
                            -> fact_m_trading_volume (stg_m + both dimensions)
                            -> agg_m_avg             (stg_m + price dimension)

Each model is built the first time it is asked for and stored in the run's
workspace, so every later model reads the same stored rows (and the same ids).
Staging, the price dimension and the fact are bucketed on the bar id, so the
fact and mart join them without a shuffle and the id checks and merges need none.
Hashed ids follow from a bar's values and copy number alone: staging is built
from these, and pre-staging is stored only for those who read it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from barforge.markets import MarketSpec, market_spec
from barforge.operators.dimensions import date_dimension, price_dimension
from barforge.operators.facts import volume_fact
from barforge.operators.marts import symbol_averages
from barforge.operators.staging import (fresh_ids, numbered_bars, prestage, prestage_numbered, rekey_collisions,
                                        stage_numbered)
from barforge.workspace import Workspace, sorted_buckets


class MarketModels:
    """Lazily built, stored models of one market."""

    def __init__(self, raw: DataFrame, market: str | MarketSpec, workspace: Workspace, *,
                 id_mode: str = "hashed", tag: str = ""):
        self.raw = raw
        self.spec = market_spec(market)
        self.ws = workspace
        self.id_mode = id_mode
        self.tag = tag

    def _name(self, table: str) -> str:
        return f"{self.tag}{table}"

    def _store_small(self, df: DataFrame, name: str) -> DataFrame:
        return self.ws.store(df, self._name(f"{self.spec.name}_{name}"))

    @cached_property
    def _numbered(self) -> DataFrame:
        return numbered_bars(self.raw, materialize=self._store_small)

    @cached_property
    def prestaged(self) -> DataFrame:
        df = (prestage_numbered(self._numbered, self.spec) if self.id_mode == "hashed"
              else prestage(self.raw, self.spec, id_mode=self.id_mode))
        # Only the collision probe reads pre-staging ids, and it shuffles the id
        # column alone; bucketing here would shuffle whole rows to save that.
        return self.ws.store(df, self._name(self.spec.prestage_table))

    @cached_property
    def staged(self) -> DataFrame:
        # Ids are stored once, then checked against pre-staging ids; the table is
        # rewritten only in the rare case that an id collides.
        name = self._name(self.spec.stage_table)
        if self.id_mode == "hashed":
            earlier = prestage_numbered(self._numbered, self.spec)
            stored = self.ws.store(stage_numbered(self._numbered, self.spec, self.ws.buckets), name,
                                   bucket_by="id", clustered=True)
        else:
            earlier = self.prestaged
            stored = self.ws.store(fresh_ids(earlier, self.spec, id_mode=self.id_mode), name, bucket_by="id")
        with sorted_buckets(self.ws.spark):
            checked = rekey_collisions(stored, earlier, id_mode=self.id_mode)
        if checked is stored:
            return stored
        return self.ws.store(checked, f"{name}_rekeyed", bucket_by="id")

    @cached_property
    def dates(self) -> DataFrame:
        return self.ws.store(date_dimension(self.staged), self._name(self.spec.dates_table))

    @cached_property
    def prices(self) -> DataFrame:
        df = price_dimension(self.staged, self.spec, id_mode=self.id_mode)
        return self.ws.store(df, self._name(self.spec.prices_table),
                             bucket_by=self.spec.id_column, clustered=True)

    @cached_property
    def fact(self) -> DataFrame:
        staged, dates, prices = self.staged, self.dates, self.prices
        with sorted_buckets(self.ws.spark):
            df = volume_fact(staged, dates, prices, self.spec)
        # The join leaves the rows partitioned on the bar id.
        return self.ws.store(df, self._name(self.spec.fact_table), bucket_by=self.spec.id_column, clustered=True)

    @cached_property
    def mart(self) -> DataFrame:
        df = symbol_averages(self.staged, self.prices, self.spec)
        return self.ws.store(df, self._name(self.spec.mart_table))
