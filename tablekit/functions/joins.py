"""Join helpers: broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (rows) sent whole to every task.
BROADCAST_ROW_LIMIT = 100_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a lookup table for broadcast after checking its size.

    The check reads at most ``max_rows + 1`` rows; a larger table is left to
    the planner, which shuffles both sides instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
