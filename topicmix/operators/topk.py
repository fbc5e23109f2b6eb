"""Top-k rows per group.

``row_number() <= k`` over a window is planned by Spark with a partial ``WindowGroupLimit`` before the
shuffle, so every map task forwards at most k rows per group: a group holding a large share of all
rows never reaches one task whole.  The order must be total (break every tie) for repeatable ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, with their rank in ``rank_col``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
