"""Trade-count conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_count(x: Column) -> Column:
    """Round a trade count to a whole number, halves away from zero, as bigint.

    A bare cast truncates (2.5 -> 2); ``round`` is HALF_UP, so 2.5 -> 3 and
    -2.5 -> -3.  NULL stays NULL, and a NaN or out-of-range value becomes NULL
    instead of failing the job under ANSI mode.
    """
    return F.round(x).try_cast("long")
