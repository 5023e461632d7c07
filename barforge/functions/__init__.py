"""Column-level building blocks: calendar attributes, counts, ids and time."""

from barforge.functions.calendar import calendar_columns, week_number
from barforge.functions.counts import whole_count
from barforge.functions.ids import hashed_id, number_copies, random_id, row_fingerprint
from barforge.functions.time import (midnight_millis, trade_date_for_run, utc_date_of_millis,
                                     utc_date_of_timestamp)

__all__ = [
    "calendar_columns", "week_number", "whole_count", "hashed_id", "number_copies",
    "random_id", "row_fingerprint", "midnight_millis", "trade_date_for_run",
    "utc_date_of_millis", "utc_date_of_timestamp",
]
