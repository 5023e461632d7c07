"""Join helpers: broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame | None:
    """Count ``df``: ``None`` if empty, broadcast-hinted if at most ``max_rows``,
    otherwise ``df`` unchanged so the planner shuffles it (AQE splits skew).

    Only the count reaches the driver.  Call it on a stored table or a cheap
    plan: the count runs the plan once.
    """
    limit = DEFAULT_BROADCAST_ROWS if max_rows is None else max_rows
    n = df.count()
    if n == 0:
        return None
    return F.broadcast(df) if n <= limit else df


def sized_side(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Like :func:`broadcast_if_small` but keeps an empty side as it is."""
    side = broadcast_if_small(df, max_rows)
    return df if side is None else side
