"""Helpers that fit joins and shuffles to the size of their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables at or under this estimated size are broadcast.
BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024
# Rows gathered by key go to one task for each of these bytes of the tables they are read from.
GATHER_BYTES = 4 * 1024 * 1024
# Rows that come from no table have a boundless estimate.
UNKNOWN_BYTES = 1 << 50


def estimated_bytes(df: DataFrame) -> int:
    """Optimizer's size estimate of a DataFrame (no job is run)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size if isinstance(size, int) else int(size.toString())


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its estimated size is under ``limit_bytes``.

    Larger inputs are left to the planner (shuffle join, or an adaptive
    broadcast once runtime statistics prove them small).
    """
    return F.broadcast(df) if estimated_bytes(df) <= limit_bytes else df


def gather_tasks(*dfs: DataFrame) -> int | None:
    """How many tasks the rows of ``dfs`` should be gathered in; ``None`` if the size of a source is unknown."""
    size = 0
    for df in dfs:
        tables = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        size += sum(int(str(tables.apply(i).stats().sizeInBytes())) for i in range(tables.size()))
    return None if size > UNKNOWN_BYTES else max(dfs[0].sparkSession.sparkContext.defaultParallelism, -(-size // GATHER_BYTES))


def gather(df: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Rows with equal ``keys`` in one task, which holds no more of them the more rows there are.

    Without a number of its own, a shuffle is merged into fewer and larger tasks by its compressed
    size, of which short rows take many times as much in memory.
    """
    tasks = tasks or gather_tasks(df)
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
