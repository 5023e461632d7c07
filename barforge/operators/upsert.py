"""Merging a model's new rows into the table an earlier run left.

Matched keys are replaced, new keys inserted, nothing is deleted, and NULL
keys never match (a NULL-key row from each run is kept).  Parquet has no
MERGE, and overwriting a folder while reading it would delete the data being
read, so the merged table is always written to a new location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """The merge source holds a key more than once."""


def check_unique_keys(source: DataFrame, key: str) -> None:
    """Reject a source with a repeated non-NULL key before anything is written."""
    dup = (source.filter(F.col(key).isNotNull()).groupBy(key).count()
           .filter(F.col("count") > 1).limit(1).collect())
    if dup:
        raise DuplicateKeyError(f"merge source repeats {key} = {dup[0][key]!r}")


def merge_on_key(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Target rows whose key the source does not hold, plus every source row.

    The anti-join drops only target rows with a matching non-NULL key; NULL
    target keys never match and stay.  When both sides are bucketed on the key
    the anti-join needs no shuffle.
    """
    source_keys = source.select(key).filter(F.col(key).isNotNull())
    kept = target.join(source_keys, key, "left_anti").select(*target.columns)
    return kept.unionByName(source.select(*target.columns))
