"""Broadcast a join side only after checking its size.

Small lookup sides (watch lists, site rules, the slots a backfill loads) are
broadcast so the large side is not shuffled. Their size is counted first; past
the bound the plain shuffle join is kept, so a lookup that grows with the data
never becomes an oversized broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a lookup side that are broadcast without question.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
