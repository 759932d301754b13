"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest side, in estimated bytes, that is shipped whole to every executor.
BROADCAST_LIMIT = 128 * 1024 * 1024
ID_ROW_BYTES = 32  # rough in-memory size of a row with one id


def vector_row_bytes(rank: int) -> int:
    """Rough in-memory size of an (id, rank floats) row."""
    return 48 + 4 * rank


def checked_broadcast(df: DataFrame, row_bytes: int, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """`df` marked for broadcast when its counted size is under `limit`.

    The count is one scan of the (small) side; the large side then joins
    without being shuffled.  Above the limit the join is left to Spark, which
    sort-merges and splits skewed keys adaptively.
    """
    if df.count() * row_bytes <= limit:
        return F.broadcast(df)
    return df
