"""Named ingest jobs over a data folder.

Jobs that write (landing table, day files, raw history) work in a fresh run
workspace, so the given tables are never modified: the date-partitioned raw
history there takes over the trade dates that a load changes, or the whole
table where the job is about that layout.  Parameters that a job needs but the data folder does not fix (a
market, a trade day) default to the stock market and the latest day the
relevant table holds, found with a Spark aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.markets import MARKET_NAMES, market_spec
from barforge.plans import ingest, recovery
from barforge.plans.jobs import market_models
from barforge.plans.reports import test_models
from barforge.plans.stored_models import StoredModels, model_columns
from barforge.plans.stored_models import data_dictionary as columns_described
from barforge.sources import day_files, landing, raw_history, responses
from barforge.sources.model_tables import write_model_table as write_documented_table
from barforge.schemas import RAW_BAR
from barforge.sources.tables import read_raw, read_table
from barforge.workspace import Workspace

def _latest_date(df: DataFrame, column: str = "date") -> str | None:
    d = df.agg(F.max(column).alias("d")).first().d
    return None if d is None else d.isoformat()


def _latest_export_day(lines: DataFrame, market: str) -> str | None:
    return _latest_date(lines.filter(day_files.path_market(F.col("path")) == market)
                        .select(day_files.path_date(F.col("path")).alias("date")))


def _storage(spark: SparkSession, data_dir: str, ws: Workspace) -> ingest.Storage:
    return ingest.Storage(raw_root=ws.path("raw"), rejects_path=ws.path("rejects"),
                          base={m: read_raw(spark, data_dir, m) for m in MARKET_NAMES})


def request_plan(spark: SparkSession, data_dir: str, start: str | None = None,
                 end: str | None = None) -> DataFrame:
    """One request path per market of market_specs and calendar date, by
    default for every date from the first to the last trade date of the raw
    histories (a full re-fetch of the history)."""
    if start is None or end is None:
        first, last = _trade_date_span(spark, data_dir)
        start, end = start or first, end or last
    return responses.request_plan(read_table(spark, data_dir, "market_specs"), start, end)


def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.flatten_responses(read_table(spark, data_dir, "api_responses"))


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.response_rejects(read_table(spark, data_dir, "api_responses"))


def _landing_after_loads(spark: SparkSession, data_dir: str, market: str,
                         ws: Workspace) -> tuple[landing.ParquetLanding, str | None]:
    """Load every day of the market's saved responses, in date order, into a
    landing table; each load with a chosen response replaces the table.
    Returns the landing table and the last day that replaced it."""
    saved = read_table(spark, data_dir, "api_responses").filter(F.col("market") == market)
    classified = ws.store(responses.classify_responses(saved).drop("body"), f"{market}_responses")
    chosen = ws.store(responses.choose_responses(classified, require_bars=True),
                      f"{market}_chosen")
    table = landing.ParquetLanding(ws.path(f"{market}_landing"))
    last = None
    days = [r.date for r in classified.select("date").distinct().orderBy("date").collect()]
    for day in days:
        day_choice = chosen.filter(F.col("date") == F.lit(day))
        if day_choice.limit(1).count():
            table.replace(responses.explode_bars(day_choice, keep=()))
            last = day.isoformat()
    return table, last


def write_landing_table(spark: SparkSession, data_dir: str, market: str = "stock") -> DataFrame:
    """The landing table after loading every saved day of the market in order."""
    ws = Workspace(spark)
    table, last = _landing_after_loads(spark, data_dir, market, ws)
    if last is None:
        return spark.createDataFrame([], RAW_BAR)
    return table.read(spark)


def read_landing_day(spark: SparkSession, data_dir: str, market: str = "stock") -> DataFrame:
    """The landing rows of the last loaded day, read by date for export."""
    ws = Workspace(spark)
    table, last = _landing_after_loads(spark, data_dir, market, ws)
    if last is None:
        return spark.createDataFrame([], RAW_BAR)
    return landing.read_landing_day(table, spark, last)


def export_day_files(spark: SparkSession, data_dir: str, market: str = "stock") -> DataFrame:
    """Export the market's latest raw day as NDJSON and read it back."""
    ws = Workspace(spark)
    raw = read_raw(spark, data_dir, market)
    day = _latest_date(raw)
    folder = day_files.export_day(raw, ws.path("exports"), market, day)
    return day_files.read_exported_day(spark, folder)


def read_day_files(spark: SparkSession, data_dir: str, market: str = "stock") -> DataFrame:
    """Parsed records of the market's latest exported day; bad lines are
    quarantined in the run workspace."""
    ws = Workspace(spark)
    lines = read_table(spark, data_dir, "day_file_lines")
    day = _latest_export_day(lines, market)
    return day_files.read_day_records(lines, market, day, quarantine=ws.path("quarantine"))


def _load_latest_export(spark: SparkSession, data_dir: str, market: str, replace: bool) -> DataFrame:
    ws = Workspace(spark)
    path = ws.path(f"raw/{market}_bars")
    raw_history.write_history(read_raw(spark, data_dir, market), path)
    lines = read_table(spark, data_dir, "day_file_lines")
    day = _latest_export_day(lines, market)
    records = ws.store(day_files.read_day_records(lines, market, day,
                                                  quarantine=ws.path("quarantine")),
                       f"{market}_{day}_records")
    if replace:
        raw_history.replace_day(records, path, day)
    else:
        raw_history.append_day(records, path)
    return raw_history.read_history(spark, path)


def append_raw_day(spark: SparkSession, data_dir: str, market: str = "stock") -> DataFrame:
    """Raw history after appending the market's latest exported day."""
    return _load_latest_export(spark, data_dir, market, replace=False)


def replace_raw_day(spark: SparkSession, data_dir: str, market: str = "stock") -> DataFrame:
    """Raw history after loading the market's latest exported day in place."""
    return _load_latest_export(spark, data_dir, market, replace=True)


def write_model_table(spark: SparkSession, data_dir: str, market: str = "stock") -> DataFrame:
    """The market's symbol mart written as a documented table."""
    ws = Workspace(spark)
    mart = market_models(spark, data_dir, market, workspace=ws).mart
    return write_documented_table(
        mart, f"barforge_{ws.run_id}_agg_{market}_avg", ws.path(f"agg_{market}_avg_table"),
        description=f"All-history averages per {market} symbol.")


def daily_market_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily run for the latest trade date of the saved responses."""
    ws = Workspace(spark)
    saved = read_table(spark, data_dir, "api_responses")
    day = _latest_date(saved)
    storage = _storage(spark, data_dir, ws)
    return ingest.daily_market_load(spark, saved, read_table(spark, data_dir, "market_specs"),
                                    storage, day, ws, raise_on_failure=False)


def _trade_date_span(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """First and last trade date over the three raw histories."""
    span = None
    for m in MARKET_NAMES:
        part = read_raw(spark, data_dir, m).select("date")
        span = part if span is None else span.unionByName(part)
    r = span.agg(F.min("date").alias("a"), F.max("date").alias("b")).first()
    return r.a.isoformat(), r.b.isoformat()


# Days of catch-up run dates after the last trade date of the history.
CATCH_UP_DAYS = 8


def _history_span(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Run dates from the day after the histories' first trade date to a week
    past their last one."""
    import datetime as dt
    first, last = _trade_date_span(spark, data_dir)
    start = dt.date.fromisoformat(first) + dt.timedelta(days=1)
    end = dt.date.fromisoformat(last) + dt.timedelta(days=CATCH_UP_DAYS)
    return start.isoformat(), end.isoformat()


def backfill_trade_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade dates missing from raw history over the run dates of its span."""
    start, end = _history_span(spark, data_dir)
    raw = {m: read_raw(spark, data_dir, m) for m in MARKET_NAMES}
    return ingest.backfill_trade_dates(read_table(spark, data_dir, "market_specs"), raw,
                                       start, end)


def backfill_load_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch-up load of every missing trade date over the raw histories' span."""
    ws = Workspace(spark)
    start, end = _history_span(spark, data_dir)
    return ingest.backfill_load_range(
        spark, read_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "market_specs"), _storage(spark, data_dir, ws), start, end, ws,
        raise_on_failure=False)


def _recorded_span(markets: DataFrame, recordings: DataFrame) -> tuple[str | None, str | None]:
    """First and last date whose request path, of any market, has a recorded answer."""
    at = F.to_date(F.substring_index("path", "/", -1))
    days = (recordings.select("path", at.alias("date"))
            .join(F.broadcast(markets), F.col("path") == responses.request_path(
                F.col("locale"), F.col("market_path"), F.col("date")))
            .agg(F.min("date").cast("string").alias("first"), F.max("date").cast("string").alias("last")).first())
    return days.first, days.last


def fetch_responses(spark: SparkSession, data_dir: str, start: str | None = None,
                    end: str | None = None) -> DataFrame:
    """Every answer to the requests of [start, end], stored as received.

    The answers of api_recordings stand in for the network; by default the
    dates that they cover are requested.
    """
    markets, recordings = read_table(spark, data_dir, "market_specs"), read_table(spark, data_dir, "api_recordings")
    if start is None or end is None:
        first, last = _recorded_span(markets, recordings)
        start, end = start or first, end or last
    if start is None or end is None:        # nothing is recorded
        return spark.createDataFrame([], responses.FETCHED)
    plan = responses.request_plan(markets, start, end)
    return Workspace(spark).store(responses.replay_responses(plan, recordings), "received")


def fetch_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch-up over the dates that api_recordings covers, with its recorded
    answers in place of the network."""
    ws = Workspace(spark)
    markets = read_table(spark, data_dir, "market_specs")
    recordings = read_table(spark, data_dir, "api_recordings")
    first, last = _recorded_span(markets, recordings)
    day = lambda x: F.lit(x).cast("date")
    return ingest.fetch_missing_days(
        spark, lambda plan: responses.replay_responses(plan, recordings), markets, _storage(spark, data_dir, ws),
        day(first), day(last), ws, raise_on_failure=False)


def recover_lost_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of the saved responses and day files that raw history lacks, added to it."""
    ws = Workspace(spark)
    storage = _storage(spark, data_dir, ws)
    return recovery.recover_lost_bars(
        spark, read_table(spark, data_dir, "api_responses"), read_table(spark, data_dir, "day_file_lines"),
        read_table(spark, data_dir, "market_specs"), storage, ws, raise_on_failure=False,
        raw={m: storage.history(spark, m) for m in MARKET_NAMES})


def stored_models(spark: SparkSession, ws: Workspace) -> StoredModels:
    """Models that a run stores in its own folder and database."""
    return StoredModels(spark, ws.path("models"), f"barforge_{ws.run_id}")


def refresh_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all models without the latest trade date, then add that date in a
    new session, which finds only the stored tables and the raw histories."""
    ws = Workspace(spark)
    store = stored_models(spark, ws)

    def rows(store: StoredModels) -> dict[str, int]:
        return {name: table.count() for m in MARKET_NAMES for name, table in store.models(m).named().items()}

    latest = {m: read_raw(spark, data_dir, m).agg(F.max("date").alias("date")) for m in MARKET_NAMES}
    for m in MARKET_NAMES:
        earlier = read_raw(spark, data_dir, m).join(F.broadcast(latest[m]), "date", "left_anti")
        store.build(earlier, m, ws)
    store.register()
    before = rows(store)

    later = spark.newSession()
    later.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    store = StoredModels(later, store.root, store.database)
    ws = Workspace(later)
    for m in MARKET_NAMES:
        raw = read_raw(later, data_dir, m)
        day = raw.agg(F.max("date").alias("date")).filter(F.col("date").isNotNull())
        store.bring_up_to_date(raw, m, day, ws)
    test_models([store.models(m) for m in MARKET_NAMES], ws, raise_on_failure=False)
    after = rows(store)
    return spark.createDataFrame(
        [(table, m, before[table], after[table]) for m in MARKET_NAMES for table in model_columns(market_spec(m))],
        "table_name string, market string, rows_before bigint, rows_after bigint")


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types and descriptions of all stored models' columns, read from the catalog."""
    ws = Workspace(spark)
    store = stored_models(spark, ws)
    for m in MARKET_NAMES:
        store.build(read_raw(spark, data_dir, m), m, ws)
    store.register()
    return columns_described(store)


def daily_ingest_append(spark: SparkSession, data_dir: str, market: str = "stock") -> DataFrame:
    """The original append chain for the market's latest saved day."""
    ws = Workspace(spark)
    saved = read_table(spark, data_dir, "api_responses")
    day = _latest_date(saved.filter(F.col("market") == market))
    path = ws.path(f"raw/{market}_bars")
    raw_history.write_history(read_raw(spark, data_dir, market), path)
    return ingest.daily_ingest_append(spark, saved, market, day,
                                      landing.ParquetLanding(ws.path("landing")),
                                      ws.path("exports"), path, ws)


def day_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported file: market, trade date, arrival, line outcomes, exports."""
    return day_files.day_file_inventory(read_table(spark, data_dir, "day_file_lines"))
