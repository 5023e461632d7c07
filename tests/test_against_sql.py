"""Jobs over the given tables compared with their reference SQL run in DuckDB."""

import math

import duckdb
import pytest

from barforge.markets import MARKET_NAMES
from barforge.operators import history
from barforge.operators.dimensions import DATE_DIMENSION_SQL
from barforge.operators.marts import ALL_MARKET_AVERAGES_SQL, SYMBOL_AVERAGES_SQL
from barforge.plans import jobs, reports

TABLES = ("stock_bars", "forex_bars", "crypto_bars", "market_specs")


def per_market(template):
    return "\nUNION ALL\n".join(template.format(market=m) for m in MARKET_NAMES)

CASES = [
    (jobs.agg_stock_avg, SYMBOL_AVERAGES_SQL.format(raw_table="stock_bars")),
    (jobs.agg_crypto_avg, SYMBOL_AVERAGES_SQL.format(raw_table="crypto_bars")),
    (jobs.all_market_averages, ALL_MARKET_AVERAGES_SQL),
    (jobs.dim_forex_dates, DATE_DIMENSION_SQL.format(raw_table="forex_bars")),
    (jobs.fact_reconciliation, jobs.FACT_RECONCILIATION_SQL),
    (reports.dedupe_raw_history, history.DEDUPE_RAW_HISTORY_SQL.format(market="stock")),
    (reports.reload_counts_by_date, per_market(history.RELOAD_COUNTS_SQL)),
    (reports.timestamp_date_mismatch, per_market(history.TIMESTAMP_DATE_MISMATCH_SQL)),
    (reports.late_loaded_bars, per_market(history.LATE_LOADED_SQL)),
    (reports.duplicate_bar_report, per_market(history.DUPLICATE_BARS_SQL)),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    expected = _rows(con.execute(sql).fetchall())
    got = _rows(job(spark, data_dir).collect())
    assert got == expected


def test_compaction_of_its_own_output_changes_nothing(spark, data_root):
    from barforge.operators.history import dedupe_raw_history
    once = reports.dedupe_raw_history(spark, f"{data_root}/odd")
    twice = dedupe_raw_history(once)
    assert _rows(once.collect()) == _rows(twice.collect())
