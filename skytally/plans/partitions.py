"""Helpers for distributing rows across tasks and table partitions."""

import math
from collections.abc import Collection, Iterable, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.predicates import is_one_of
from skytally.plans.joins import (
    estimate_size_bytes,
    join_null_safe,
    get_source_size_bytes,
)
from skytally.sources.tables import literal_table

# Spark's minimum file split size (the default of spark.sql.files.openCostInBytes).
_MIN_SPLIT_BYTES = 4 << 20
_SMALL_INPUT_SPLITS = 4

# About 600,000 flights in Parquet, which need over ten times as much memory in a sort or hash table.
_SOURCE_BYTES_PER_TASK = 8 << 20
_ROWS_PER_TASK = 1 << 19
_MAX_TASKS = 100_000

# Sources without size statistics report more than this.
_UNKNOWN_SIZE_BYTES = 1 << 55


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for `df`: one per core, scaling up with the size of its source tables."""
    spark = df.sparkSession
    source_bytes = get_source_size_bytes(df)
    if source_bytes >= _UNKNOWN_SIZE_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return _clamp_task_count(df, source_bytes / _SOURCE_BYTES_PER_TASK)


def _clamp_task_count(df: DataFrame, estimated_tasks: float) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        min(math.ceil(estimated_tasks), _MAX_TASKS),
        2,
    )


def repartition_by_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Repartition by `keys` into tasks of a target size.

    An aggregation or window on these keys, or a superset of them, needs no further shuffle.
    """
    return df.repartition(estimate_task_count(df), *keys)


def repartition_for_write(
    df: DataFrame,
    keys: Iterable[str],
    partition_cols: Collection[str],
    row_counts: Mapping[tuple, int],
) -> DataFrame:
    """Repartition so that one shuffle serves both the write and grouping by `keys` and the added `task` column.

    The keys must determine `partition_cols`. Table partitions get contiguous ranges sized by `row_counts`, which are
    divided into evenly sized tasks: small partitions share a task, and large ones are split by the hash of the keys.
    """
    total_rows = max(sum(row_counts.values()), 1)
    n_tasks = _clamp_task_count(df, total_rows / _ROWS_PER_TASK)
    offsets = accumulate(row_counts.values(), initial=0)
    layout = literal_table(
        df.sparkSession,
        (
            (*partition, offset, row_counts[partition])
            for partition, offset in zip(row_counts, offsets)
        ),
        dict(df.select(*partition_cols).dtypes)
        | {"partition_start": "bigint", "partition_rows": "bigint"},
    )
    position = F.col("partition_start") + F.pmod(F.xxhash64(*keys), "partition_rows")
    task_id = (
        F.zeroifnull(position / math.ceil(total_rows / n_tasks))
        .cast("int")
        .alias("task")
    )
    with_task_id = join_null_safe(
        df, F.broadcast(layout), partition_cols, "left"
    ).select(*df.columns, task_id)
    return with_task_id.repartitionById(n_tasks, "task")


def repartition_if_small(df: DataFrame, by: Iterable[str]) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Larger inputs are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *by)
        if estimate_size_bytes(df) < _SMALL_INPUT_SPLITS * _MIN_SPLIT_BYTES
        else df
    )


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce an input that fits in one split to a single partition, so that grouping it needs no shuffle."""
    return df.coalesce(1) if estimate_size_bytes(df) <= _MIN_SPLIT_BYTES else df


def collect_partition_values(
    df: DataFrame, partition_cols: Iterable[str]
) -> set[tuple]:
    """Collect the distinct partition values. Use only with low-cardinality calendar columns, such as months."""
    return {tuple(row) for row in df.select(*partition_cols).distinct().collect()}


def count_rows_per_partition(
    df: DataFrame, partition_cols: Iterable[str]
) -> dict[tuple, int]:
    """Return the row count of each partition. Use only with low-cardinality calendar columns."""
    return {
        tuple(partition): count
        for *partition, count in df.groupBy(*partition_cols).count().collect()
    }


def find_empty_partitions(
    df: DataFrame, partition_cols: Collection[str], candidates: set[tuple]
) -> set[tuple]:
    """Return the candidate partitions that have no rows in `df`. Runs no job if there are no candidates."""
    if not candidates:
        return set()
    return candidates - collect_partition_values(
        df.filter(is_one_of(partition_cols, candidates)), partition_cols
    )


def filter_partitions(
    existing: DataFrame,
    incoming: DataFrame,
    partition_cols: Collection[str],
    keys: Collection[str],
    how: str,
    limit_rows: int,
) -> DataFrame:
    """Apply a 'left_semi' or 'left_anti' join to the partitions of `existing` that appear in `incoming`.

    The join keys must determine the partition. A batch typically has most of its rows in a few partitions and a long
    tail across many others, so keys for the partitions with the fewest incoming rows are broadcast, up to
    `limit_rows` in total, and only the remaining partitions are shuffled.
    """
    row_counts = count_rows_per_partition(incoming, partition_cols)
    by_size = sorted(row_counts, key=row_counts.get)
    n_small = sum(
        total <= limit_rows for total in accumulate(map(row_counts.get, by_size))
    )
    is_small = is_one_of(partition_cols, by_size[:n_small])
    is_large = is_one_of(partition_cols, by_size[n_small:])
    broadcast_joined = existing.filter(is_small).join(
        F.broadcast(incoming.filter(is_small).select(*keys)), list(keys), how
    )
    shuffle_joined = existing.filter(is_large).join(
        incoming.filter(is_large).select(*keys), list(keys), how
    )
    return broadcast_joined.union(shuffle_joined).select(*existing.columns)
