"""Row numbers within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.plans.joins import broadcast_if_small, join_null_safe
from skytally.plans.lineage import materialize


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the 1-based row number within each group. Null keys form a group like any other value.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned and numbered within
    each partition, and the only window runs over one row per group and partition.
    """
    sort_keys = [*keys, *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df = sorted_df.withColumns(
        {"_range": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    return with_presorted_row_number(sorted_df, keys, "_range", "_serial", output_col)


def with_presorted_row_number(
    df: DataFrame, keys: Sequence[str], run_col: str, seq_col: str, output_col: str
) -> DataFrame:
    """Like `with_row_number`, for rows already sorted by `run_col` and, within a run, by consecutive `seq_col` values.

    Both columns are dropped. The input is materialized first so that both reads see the same values.
    """
    df = materialize(df)
    run_stats = df.groupBy(*keys, run_col).agg(
        F.count("*").alias("_length"), F.max(seq_col).alias("_last")
    )
    cumulative_count = F.sum("_length").over(Window.partitionBy(*keys).orderBy(run_col))
    offsets = run_stats.select(
        *keys, run_col, (cumulative_count - F.col("_last")).alias("_shift")
    )
    with_offsets = join_null_safe(
        df, broadcast_if_small(materialize(offsets)), [*keys, run_col]
    )
    return with_offsets.withColumn(output_col, F.col(seq_col) + F.col("_shift")).drop(
        run_col, seq_col, "_shift"
    )
