"""The three markets and the ways their model families differ.

Every model is written once and takes a :class:`MarketSpec`.  The spec holds
the few places where the stock, forex and crypto families deliberately differ,
so those differences survive parameterisation instead of being copy-pasted.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class MarketSpec:
    """Static description of one market.

    name: market name, also the prefix of its tables (``stock_bars``, ``stg_stock``).
    locale, market_path: the two path parts of the grouped-daily endpoint.
    id_column: name of the bar key in the market's fact and price dimension.
    prestage_whole_count: pre-staging rounds the trade count to a whole number
        (stock) or keeps the raw double (forex, crypto).
    fact_join: ``"inner"`` drops bars without a date or price row (stock,
        crypto); ``"left"`` keeps them with NULL keys (forex).
    fact_distinct: the fact collapses whole-row duplicates (stock only).
    fact_columns: the fact's column order, which differs between markets.
    price_write: ``"rebuild"`` replaces the price dimension on every run
        (stock); ``"merge"`` merges it on ``id_column`` (forex, crypto).
    """

    name: str
    locale: str
    market_path: str
    id_column: str
    prestage_whole_count: bool
    fact_join: str
    fact_distinct: bool
    fact_columns: tuple[str, ...]
    price_write: str

    @property
    def raw_table(self) -> str:
        return f"{self.name}_bars"

    @property
    def prestage_table(self) -> str:
        return f"stg_{self.name}_1"

    @property
    def stage_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def dates_table(self) -> str:
        return f"dim_{self.name}_dates"

    @property
    def prices_table(self) -> str:
        return f"dim_{self.name}_prices"

    @property
    def fact_table(self) -> str:
        return f"fact_{self.name}_trading_volume"

    @property
    def mart_table(self) -> str:
        return f"agg_{self.name}_avg"


_STOCK_FACT = ("stock_id", "price_id", "request_id", "date", "symbol",
               "trading_volume", "volume_weighted")


def _fact_columns(id_column: str) -> tuple[str, ...]:
    return (id_column, "date", "price_id", "request_id", "symbol",
            "trading_volume", "volume_weighted")


# Endpoint path parts per market: locale, then market path.
MARKETS: dict[str, MarketSpec] = {
    "stock": MarketSpec("stock", "us", "stocks", "stock_id",
                        prestage_whole_count=True, fact_join="inner",
                        fact_distinct=True, fact_columns=_STOCK_FACT,
                        price_write="rebuild"),
    "forex": MarketSpec("forex", "global", "fx", "forex_id",
                        prestage_whole_count=False, fact_join="left",
                        fact_distinct=False, fact_columns=_fact_columns("forex_id"),
                        price_write="merge"),
    "crypto": MarketSpec("crypto", "global", "crypto", "crypto_id",
                         prestage_whole_count=False, fact_join="inner",
                         fact_distinct=False, fact_columns=_fact_columns("crypto_id"),
                         price_write="merge"),
}

MARKET_NAMES: tuple[str, ...] = ("stock", "forex", "crypto")


def market_spec(market: str | MarketSpec) -> MarketSpec:
    """Look up a market by name; an unknown name is an error."""
    if isinstance(market, MarketSpec):
        return market
    try:
        return MARKETS[market]
    except KeyError:
        raise ValueError(f"unknown market {market!r}; expected one of {MARKET_NAMES}") from None
