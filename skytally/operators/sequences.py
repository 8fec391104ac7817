"""Operations on ordered rows within a key: lag and lead lookups, and runs of consecutive days or months.

Lookups avoid sending an entire key to one task. Each key's rows are split into blocks covering at least `span` units
of the ordering column, and rows within `reach` of a block boundary are replicated to the adjacent block. Ordering
values must be unique within each key.
"""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skytally.plans.partitions import repartition_by_keys


def with_bounded_lag(
    df: DataFrame,
    keys: Collection[str],
    order_col: str,
    columns: Iterable[str],
    reach: float,
    span: float,
) -> DataFrame:
    """Add `previous`: a struct of `columns` from the key's preceding row, or null if there is none within `reach`."""

    def bounded_lag(window: WindowSpec) -> Column:
        return F.when(
            F.col(order_col) - F.lag(order_col).over(window) <= reach,
            F.lag(F.struct(*columns)).over(window),
        )

    return _with_lookback_window(
        df, keys, F.col(order_col), reach, span, "previous", bounded_lag
    )


def with_unbounded_lag(
    df: DataFrame,
    keys: Collection[str],
    order_col: str,
    columns: Iterable[str],
    span: float,
) -> DataFrame:
    """Add `previous` with no lookback limit. Each block's first row is filled from a window over the boundary rows."""
    previous = F.lag(F.struct(*columns))
    block_window = Window.partitionBy(
        F.xxhash64(*keys, "block"), *keys, "block"
    ).orderBy(order_col)
    lagged = repartition_by_keys(
        df.withColumn("block", F.floor(F.col(order_col) / span)), [*keys, "block"]
    )
    lagged = lagged.withColumns(
        {
            "previous": previous.over(block_window),
            "next": F.lead(order_col).over(block_window),
        }
    )

    is_first = F.col("previous").isNull()
    boundaries = lagged.filter(is_first | F.col("next").isNull())
    first_rows = boundaries.withColumn(
        "carried", previous.over(Window.partitionBy(*keys).orderBy(order_col))
    ).filter(is_first)
    return (
        lagged.filter(~is_first)
        .select(*df.columns, "previous")
        .union(first_rows.select(*df.columns, "carried"))
    )


def with_distance_to_next_match(
    df: DataFrame,
    keys: Collection[str],
    order_col: str,
    condition: Column,
    reach: float,
    span: float,
) -> DataFrame:
    """Add `wait`: the distance to the key's next row matching `condition`, or null if there is none within `reach`."""

    def distance_to_match(descending_window: WindowSpec) -> Column:
        lookahead_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
        distance = F.min(F.when(condition, F.col(order_col))).over(
            lookahead_window
        ) - F.col(order_col)
        return F.when(distance <= reach, distance)

    return _with_lookback_window(
        df, keys, -F.col(order_col), reach, span, "wait", distance_to_match
    )


def with_run_length(
    df: DataFrame, keys: Collection[str], index: Column, output_col: str
) -> DataFrame:
    """Add the length of the run of consecutive `index` values ending at each row (at least 1).

    Each key must have at most one row per index, such as a day or month number, which also bounds its row count.
    """
    run_id = index - F.row_number().over(Window.partitionBy(*keys).orderBy(index))
    run_length = F.row_number().over(Window.partitionBy(*keys, "run").orderBy(index))
    return df.withColumn("run", run_id).withColumn(output_col, run_length).drop("run")


def _with_lookback_window(
    df: DataFrame,
    keys: Collection[str],
    position: Column,
    reach: float,
    span: float,
    output_col: str,
    window_fn: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Add `output_col` using `window_fn`, which must depend only on rows at most `reach` before the current row."""
    block_size = max(span, reach)
    own_block = F.floor(position / block_size)
    overlap_block = F.floor((position + reach) / block_size)
    blocks = F.when(own_block == overlap_block, F.array(own_block)).otherwise(
        F.array(own_block, overlap_block)
    )

    # Put the hash first so the window's sort resolves most comparisons on a single number.
    window = Window.partitionBy(F.xxhash64(*keys, "block"), *keys, "block").orderBy(
        position
    )
    partitioned = repartition_by_keys(
        df.withColumn("block", F.explode(blocks)), [*keys, "block"]
    )
    windowed = partitioned.withColumn(output_col, window_fn(window))
    return windowed.filter(F.col("block") == own_block).drop("block")
