"""Stratified sampling with a fixed number of rows per group."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.plans.joins import broadcast_if_few, join_null_safe
from skytally.plans.lineage import checkpoint


def stratified_sample(
    df: DataFrame, keys: Iterable[str], id_col: str, size: int, seed: int
) -> DataFrame:
    """Sample min(n, size) of each group's n rows without replacement, and add each row's sampling `weight`.

    Each row's unique ID is hashed with the seed and the lowest hashes are selected, so the sample is deterministic
    regardless of partitioning or task retries. A first pass counts hashes by order of magnitude to find each
    group's exact cutoff. Only rows within the cutoff, at most about twice `size` per group, are then shuffled
    and ranked.
    """
    keys = list(keys)
    hashed = df.withColumn(
        "lot", F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 1)
    )
    magnitude = F.floor(F.log2(F.col("lot") + 1.0))

    window = Window.partitionBy(keys).orderBy("magnitude")
    histogram = hashed.groupBy(*keys, magnitude.alias("magnitude")).count()
    cumulative = histogram.withColumn(
        "lower_lots", F.sum("count").over(window) - F.col("count")
    )
    cutoffs = checkpoint(
        cumulative.groupBy(keys).agg(
            F.max(F.when(F.col("lower_lots") < size, F.col("magnitude"))).alias(
                "cutoff"
            ),
            (F.sum("count") / F.least(F.sum("count"), F.lit(size))).alias("weight"),
        )
    )
    candidates = join_null_safe(hashed, broadcast_if_few(cutoffs), keys).filter(
        magnitude <= F.col("cutoff")
    )
    rank = F.row_number().over(Window.partitionBy(keys).orderBy("lot", id_col))
    return (
        candidates.withColumn("place", rank)
        .filter(F.col("place") <= size)
        .select(*df.columns, "weight")
    )
