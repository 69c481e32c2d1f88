"""Broadcast only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast (about
# 100 bytes a row, so roughly 50 MB per executor).
DEFAULT_BROADCAST_ROWS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint if it holds at most ``max_rows`` rows.

    The count is an action, so pass a table that is already materialised
    (written or checkpointed) or cheap to recompute.  Above the bound the
    join falls back to a shuffle join, where adaptive execution still splits
    skewed keys.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
