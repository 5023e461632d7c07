"""Named report and data-quality jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.markets import MARKET_NAMES, market_spec
from barforge.operators import analysis, history, quality
from barforge.plans.jobs import market_models, union_all
from barforge.plans.models import MarketModels
from barforge.operators.marts import label_market
from barforge.sources import day_files, responses
from barforge.sources.tables import read_raw, read_table
from barforge.workspace import Workspace


def _each_market(spark: SparkSession, data_dir: str, report) -> DataFrame:
    return union_all([report(read_raw(spark, data_dir, m), m) for m in MARKET_NAMES])


def dedupe_raw_history(spark: SparkSession, data_dir: str, market: str = "stock") -> DataFrame:
    """The market's raw history compacted to its latest copy of each bar,
    written as a new table; the raw history is left as it is."""
    ws = Workspace(spark)
    compacted = history.dedupe_raw_history(read_raw(spark, data_dir, market))
    return ws.store(compacted, f"{market}_bars_deduplicated")


def reload_counts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _each_market(spark, data_dir, history.reload_counts_by_date)


def timestamp_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _each_market(spark, data_dir, history.timestamp_date_mismatch)


def late_loaded_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _each_market(spark, data_dir, history.late_loaded_bars)


def duplicate_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _each_market(spark, data_dir, history.duplicate_bar_report)


def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every column of the three raw tables."""
    return union_all([
        quality.not_null_failures(read_raw(spark, data_dir, m), market_spec(m).raw_table)
        for m in MARKET_NAMES])


def unique_failures(spark: SparkSession, data_dir: str, table: str = "stock_bars",
                    column: str = "request_id") -> DataFrame:
    """Repeated values of one column (by default, request ids shared by bars)."""
    return quality.unique_failures(read_table(spark, data_dir, table), column)


def relationship_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crypto trade dates that are not stock trading days: crypto_bars.date
    against the stock date dimension built in the same run."""
    stock = market_models(spark, data_dir, "stock")
    return quality.relationship_failures(read_raw(spark, data_dir, "crypto"), "date",
                                         stock.dates, "date")


def model_tables(models: MarketModels) -> dict[str, DataFrame]:
    """The tables a market's declared tests read, by table name."""
    spec = models.spec
    tables = {spec.stage_table: models.staged, spec.dates_table: models.dates,
              spec.prices_table: models.prices}
    if spec.name == "stock":
        tables[spec.fact_table] = models.fact
    return tables


def test_models(models: list[MarketModels], ws: Workspace, *, name: str = "quality_report",
                raise_on_failure: bool = True) -> DataFrame:
    """Run the declared tests of the given markets' models, write the report,
    then fail the run if an error-severity test failed."""
    tables: dict[str, DataFrame] = {}
    checks = []
    for m in models:
        tables.update(model_tables(m))
        checks += quality.market_checks(m.spec)
    report = ws.store(quality.run_checks(checks, tables), name)
    if raise_on_failure:
        quality.raise_on_failures(report)
    return report


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 37 declared tests over all three markets' freshly built models.

    The report is returned whatever its outcome; pipelines call
    :func:`test_models`, which fails the run on an error.
    """
    ws = Workspace(spark)
    models = [market_models(spark, data_dir, m, workspace=ws) for m in MARKET_NAMES]
    return test_models(models, ws, raise_on_failure=False)


def build_market_models(spark: SparkSession, data_dir: str, market: str = "stock", *,
                        raise_on_failure: bool = False) -> DataFrame:
    """Build one market's five model tables, then run its declared tests."""
    ws = Workspace(spark)
    models = market_models(spark, data_dir, market, workspace=ws)
    for table in ("staged", "dates", "prices", "fact", "mart"):
        getattr(models, table)
    return test_models([models], ws, name=f"{market}_quality_report",
                       raise_on_failure=raise_on_failure)


def check_contract(spark: SparkSession, data_dir: str, *,
                   raise_on_violation: bool = True) -> DataFrame:
    """Declared types and key constraints of the three staged tables.  A
    violation fails the run once the result is stored."""
    ws = Workspace(spark)
    parts = []
    for m in MARKET_NAMES:
        models = market_models(spark, data_dir, m, workspace=ws)
        parts.append(quality.check_contract(models.staged, models.spec.stage_table))
    contract = ws.store(union_all(parts), "staged_contract")
    if raise_on_violation:
        quality.raise_on_contract_violations(contract)
    return contract


def _analysed(spark: SparkSession, data_dir: str, report) -> DataFrame:
    return _each_market(spark, data_dir, lambda raw, market: label_market(report(raw), market))


def symbol_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _analysed(spark, data_dir, analysis.symbol_gaps)


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _analysed(spark, data_dir, analysis.daily_top_movers)


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _analysed(spark, data_dir, analysis.monthly_bars)


def price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return _analysed(spark, data_dir, analysis.price_trends)


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return _analysed(spark, data_dir, analysis.market_index)


def symbol_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return _analysed(spark, data_dir, analysis.symbol_risk)


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _analysed(spark, data_dir, analysis.momentum_backtest)


def seasonal_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _analysed(spark, data_dir, analysis.seasonal_volume)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols fetched, exported and loaded per market and date of the saved responses and day files."""
    saved = read_table(spark, data_dir, "api_responses")
    lines = read_table(spark, data_dir, "day_file_lines").filter(F.col("path").startswith("exports/")).select(
        "*", day_files.path_market(F.col("path")).alias("market"), day_files.path_date(F.col("path")).alias("date"))
    markets = read_table(spark, data_dir, "market_specs").select("market")
    days = saved.select("market", "date").union(lines.select("market", "date")).dropna().join(markets, "market", "left_semi")
    exported = day_files.parse_lines(lines).filter(F.col("line_status") == "good")
    loaded = union_all([label_market(read_raw(spark, data_dir, m).select("date", "symbol"), m) for m in MARKET_NAMES])
    return analysis.ingest_audit(responses.flatten_responses(saved).select("market", "date", "symbol"),
                                 exported.select("market", "date", "record.symbol"), loaded, days)
