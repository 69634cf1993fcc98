"""Join helpers: size-checked broadcast and range lookups by day bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast. Lookup rows
# here are narrow (a key and a dozen short fields), so this stays well under a
# hundred megabytes per executor.
BROADCAST_MAX_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably has at most ``max_rows`` rows.

    The bound is checked with a capped count (``limit(max_rows + 1)``), which
    stops reading as soon as the bound is exceeded. Larger sides are left to a
    shuffled join, where adaptive execution can still split skewed keys.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
