"""Joins against small per-shard tables, broadcast only after a size check.

Shard listings, positions and per-shard aggregates grow with the number of
shards, not with the data. Their size is still checked before a broadcast:
past the bound the join falls back to Spark's shuffle join, so an unusually
large listing degrades to a slower plan instead of an out-of-memory error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every executor. Per-shard rows
# are about 200 bytes, so this stays far below the driver's broadcast limit.
MAX_BROADCAST_ROWS = 200_000


def bounded(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, materialize: bool = False) -> DataFrame:
    """``small`` with a broadcast hint if it holds at most ``max_rows`` rows.

    With ``materialize``, the side is persisted first, so that an aggregate
    over a large table is computed once for both the check and the join. If an
    executor holding it is lost, Spark recomputes the lost blocks.
    """
    if small.isStreaming:
        return small
    if materialize:
        small = small.persist(StorageLevel.MEMORY_AND_DISK)
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
    materialize: bool = False,
) -> DataFrame:
    """Join ``big`` with a side expected to be small, broadcasting it when it is."""
    return big.join(bounded(small, max_rows, materialize), list(on), how)
