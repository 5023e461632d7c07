"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000
MICROS_PER_DAY = 86_400_000_000


def utc_date_of_millis(ms: Column) -> Column:
    """UTC calendar date of an epoch-milliseconds value."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MILLIS_PER_DAY)).cast("int"))


def utc_date_of_timestamp(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def midnight_millis(d: Column) -> Column:
    """Epoch milliseconds of a date's midnight, UTC."""
    return F.unix_date(d).cast("long") * F.lit(MILLIS_PER_DAY)


def trade_date_for_run(run_date: Column) -> Column:
    """A daily run loads the day before it runs."""
    return F.date_sub(run_date, 1)
