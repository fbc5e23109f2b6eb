"""Joins whose small side is broadcast only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a lookup table (for example a vocabulary with its topic posteriors) that may be broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` for a shuffle join.

    The count is one cheap aggregate; above the bound the join shuffles both sides on the key, and
    adaptive execution splits skewed partitions.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
