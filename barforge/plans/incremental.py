"""Incremental model builds: each run merges its model into the table the
previous run left, on the model's merge key.

Ids are deterministic, so a bar seen by two runs gets the same staging id and
the same price-row id in both, and the merge replaces it instead of adding it
again: after any number of runs the table equals a single build over all
rows.

A bar's id depends only on its own values and on how many exact copies of it
exist, and exact copies share their trade date.  So a later run over an
append-only history only needs to rebuild the trade dates that received new
rows: the price dimension and fact rows of every other date would come out
identical and are kept by the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.markets import market_spec
from barforge.operators.joins import sized_side
from barforge.operators.upsert import check_unique_keys, merge_on_key
from barforge.plans.models import MarketModels
from barforge.workspace import Workspace

# Merge key of each incremental model, by model attribute.
MERGE_KEYS = {"dates": "date", "prices": "{id_column}", "fact": "{id_column}"}


def merge_key(model: str, market: str) -> str:
    return MERGE_KEYS[model].format(id_column=market_spec(market).id_column)


def incremental_run(raw: DataFrame, market: str, model: str, ws: Workspace, *,
                    previous: DataFrame | None, run: str) -> DataFrame:
    """Build ``model`` from ``raw`` and merge it into ``previous`` (the first
    run creates the table).  Returns the stored table after this run."""
    key = merge_key(model, market)
    built = getattr(MarketModels(raw, market, ws, tag=f"{run}_"), model)
    name = f"{run}_{market}_{model}_merged"
    bucket = None if model == "dates" else key
    if previous is None:
        return built            # stored already, bucketed on its key
    check_unique_keys(built, key)
    # Both tables are bucketed on the key, and so are their rows in the merged one.
    return ws.store(merge_on_key(previous, built, key), name, bucket_by=bucket, clustered=True)


def dates_with_new_rows(raw: DataFrame, cutoff) -> DataFrame:
    """Rows of every trade date (NULL included) that has rows loaded at or
    after ``cutoff``.  The changed dates are few and distinct: once their number
    is checked they are broadcast, and the history is not shuffled."""
    changed = sized_side(raw.filter(F.col("extracted_at") >= F.lit(cutoff))
                         .select(F.col("date").alias("_d")).distinct())
    return raw.join(changed, raw["date"].eqNullSafe(changed["_d"]), "left_semi")


def two_runs(raw: DataFrame, market: str, model: str, cutoff, ws: Workspace, *,
             changed_dates_only: bool = True) -> DataFrame:
    """Run 1 sees the rows loaded before ``cutoff``; run 2 sees every row and
    merges into what run 1 left.  Returns the table after run 2.

    With ``changed_dates_only`` run 2 rebuilds the price dimension and fact
    only for the dates that received rows since ``cutoff`` (same result).  The
    date dimension is always rebuilt in full: each run contributes its own
    NULL-date row.
    """
    first = incremental_run(raw.filter(F.col("extracted_at") < F.lit(cutoff)), market, model, ws,
                            previous=None, run="run1")
    second_input = raw
    if changed_dates_only and model != "dates":
        # The rows of the changed dates are stored once: the build scans its
        # input several times, and the slice is small next to the history.
        second_input = ws.store(dates_with_new_rows(raw, cutoff), f"run2_{market}_changed_rows")
    return incremental_run(second_input, market, model, ws, previous=first, run="run2")
