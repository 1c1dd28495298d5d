"""Join helpers that keep broadcasts behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is ever broadcast.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` as is.

    The check reads at most ``max_rows + 1`` rows; beyond the limit the join
    falls back to a shuffle join chosen by the optimiser.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
