"""Bring lost bars back: those that were fetched or exported, but never loaded.

A bar is lost if its market's raw history has no row of its symbol and trade
date.  Recovered bars are appended; rows that are already there stay as they
are, so a second run finds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators.joins import sized_side
from barforge.operators.marts import label_market
from barforge.plans.ingest import Storage, load_and_update, write_rejects
from barforge.schemas import RAW_COLUMNS
from barforge.sources import day_files, raw_history
from barforge.sources.responses import classify_responses, explode_bars
from barforge.workspace import Workspace, read_if_stored

KEYS = ("market", "date", "symbol")
VALUES = tuple(c for c in RAW_COLUMNS if c not in KEYS)


def file_candidates(parsed: DataFrame) -> DataFrame:
    """Every record of the day files, dated as its file's path says."""
    rank = F.struct(F.lit(1).alias("file"), F.col("modified_at").cast("timestamp").alias("at"), "path",
                    F.col("line_number").cast("bigint").alias("number"), F.lit(0).alias("place"))
    return parsed.filter(F.col("line_status") == "good").select(
        "market", "date", "record.symbol", F.lit("file").alias("source"), *[F.col(f"record.{c}") for c in VALUES],
        rank.alias("_rank"))


def response_candidates(classified: DataFrame) -> DataFrame:
    """Every bar of the usable responses."""
    bars = explode_bars(classified.filter(F.col("reason").isNull()), keep=("market", "response_id", "fetched_at"),
                        place=("place",))
    rank = F.struct(F.lit(0).alias("file"), F.col("fetched_at").cast("timestamp").alias("at"), F.lit("").alias("path"),
                    F.col("response_id").cast("bigint").alias("number"), "place")
    return bars.select(*KEYS, F.lit("response").alias("source"), *VALUES, rank.alias("_rank"))


def lost_bars(candidates: DataFrame, raw: dict[str, DataFrame]) -> DataFrame:
    """The best candidate of each market, date and symbol that no raw history holds.

    Only the candidates' trade dates are read from the histories, and loaded
    bars leave before candidates of the same bar are compared.
    """
    candidates = candidates.dropna(subset=list(KEYS)).filter(F.col("market").isin(*raw))
    days = sized_side(candidates.select("date").distinct())
    loaded = reduce(DataFrame.unionByName, [
        label_market(history.join(days, "date", "left_semi").select("date", "symbol"), market)
        for market, history in raw.items()])
    values = F.struct("source", *VALUES)
    return (candidates.join(loaded, list(KEYS), "left_anti")
                      .groupBy(*KEYS).agg(F.max_by(values, "_rank").alias("_best")).select(*KEYS, "_best.*"))


def keep_bad_lines(parsed: DataFrame, path: str) -> None:
    """Add the unreadable lines to those stored at ``path``, each once."""
    bad = day_files.bad_lines(parsed).withColumn("reason", F.lit("malformed"))
    known = read_if_stored(parsed.sparkSession, path)
    if known is not None:
        bad = bad.join(known.select("path", "line_number"), ["path", "line_number"], "left_anti")
    bad.write.mode("append").parquet(path)


def recover_lost_bars(spark: SparkSession, responses: DataFrame, lines: DataFrame, markets: DataFrame,
                      storage: Storage, ws: Workspace, *, raw: dict[str, DataFrame],
                      raise_on_failure: bool = True) -> DataFrame:
    """Append every lost bar to its market's raw history and bring the models
    up to date; one row per recovered bar.

    ``responses`` are saved API responses and ``lines`` those of exported day
    files.  Where both hold a bar, the file's record counts, and of several the
    latest.  Unusable responses and unreadable lines are stored with a reason.
    ``raw`` is that of :func:`~barforge.plans.ingest.backfill_load_range`.
    """
    path = F.col("path")
    exported = lines.filter(path.startswith("exports/")).select(
        "*", day_files.path_market(path).alias("market"), day_files.path_date(path).alias("date"))
    parsed = ws.store(day_files.parse_lines(exported.join(F.broadcast(markets.select("market")), "market", "left_semi")),
                      "exported_lines")
    classified = ws.store(classify_responses(responses.join(F.broadcast(markets.select("market")), "market", "left_semi"))
                          .drop("body"), "saved_responses")
    keep_bad_lines(parsed, storage.bad_lines_path)
    write_rejects(classified, storage)
    lost = ws.store(lost_bars(file_candidates(parsed).unionByName(response_candidates(classified)), raw), "lost_bars")

    def load() -> None:
        for market in raw:
            raw_history.append_day(lost.filter(F.col("market") == market), storage.raw(market))

    load_and_update(spark, lost.select("market", "date").distinct(), load, storage, ws, raw=raw,
                    raise_on_failure=raise_on_failure)
    return lost.select("market", "date", "symbol", "source", *VALUES)
