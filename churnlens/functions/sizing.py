"""Broadcast only what is proven small, with the shuffle join as the way beyond."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup table may hold and still be shipped to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    Meant for aggregated lookup tables (per category, per tenure, per model part). The
    check counts at most ``max_rows + 1`` rows of the table; when it is larger the
    join stays a shuffle join, whose hot keys adaptive execution splits.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
