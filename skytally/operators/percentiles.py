"""Exact percentiles of a low-cardinality column, such as whole minutes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    keys: Iterable[str],
    value_col: str,
    percents: Iterable[int],
    category: str,
) -> DataFrame:
    """Return `n_rows` per key, plus the `mean` and nearest-rank percentiles (`p50`, `p90`, ...) of non-null values.

    `n_categories` is the key's distinct count of `category`, another low-cardinality column. Rows are pre-aggregated
    by value and category, so the window runs over each key's histogram rather than its raw rows.
    """
    histogram = df.groupBy(*keys, category, value_col).agg(
        F.count("*").alias("n_rows"), F.count(value_col).alias("n_values")
    )
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative = histogram.withColumns(
        {
            "up_to_here": F.sum("n_values").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "in_all": F.sum("n_values").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct(category).alias("n_categories"),
        F.try_divide(
            F.sum(F.col(value_col) * F.col("n_values")), F.sum("n_values")
        ).alias("mean"),
        *(
            F.min(
                F.when(
                    F.col("up_to_here") * 100 >= F.col("in_all") * percent,
                    F.col(value_col),
                )
            ).alias(f"p{percent}")
            for percent in percents
        ),
    )
