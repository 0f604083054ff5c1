"""Join helpers that broadcast only sides whose size is known to be bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a narrow side (a few columns) that is broadcast. An
# axis of two million timestamps is about 32 MB, well inside broadcast limits.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its measured row count is within ``limit``.

    ``rows`` must be a count the caller measured or a bound it can prove
    (for example the number of distinct 2-decimal latitudes). Above the
    limit the side is left to the planner, which shuffles both sides.
    """
    return F.broadcast(df) if rows <= limit else df
