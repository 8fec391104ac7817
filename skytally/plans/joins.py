"""Helpers for size-based broadcast hints and null-safe joins."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 16 << 20
BROADCAST_LIMIT_ROWS = 500_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate without running a job. For file sources, it is based on the size on disk."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_source_size_bytes(df: DataFrame) -> int:
    """Return the total size of the plan's source tables. Unlike the output estimate, it is not inflated by joins."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def broadcast_if_small(
    side: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size of `side` is within the limit, else leave it to a shuffle join."""
    return F.broadcast(side) if estimate_size_bytes(side) <= limit_bytes else side


def broadcast_if_few(
    side: DataFrame, limit_rows: int = BROADCAST_LIMIT_ROWS
) -> DataFrame:
    """Add a broadcast hint based on row count, for narrow checkpointed aggregates whose size Spark cannot estimate."""
    return F.broadcast(side) if side.count() <= limit_rows else side


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Hide an aggregate's output partitioning to force a new shuffle when it is joined on its keys.

    AQE only splits a skewed join key, or detects that a side has become small, if both sides come from a shuffle.
    """
    return aggregated.coalesce(1 << 30)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Iterable[str], how: str = "inner"
) -> DataFrame:
    """Like `left.join(right, keys, how)` for inner and left joins, except that null join keys match each other."""
    aliases = {key: f"right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
