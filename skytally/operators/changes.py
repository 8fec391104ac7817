"""Deduplication to the latest row per key, and change detection between snapshots."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.combining import count_within_partitions
from skytally.plans.partitions import count_rows_per_partition, repartition_for_write


def newest_per_key(
    df: DataFrame, keys: Collection[str], order: Iterable[str]
) -> DataFrame:
    """Return the latest row for each key, ranked by the `order` columns descending.

    Spark plans this with a partial group limit before the shuffle, so even a hot key shuffles only one row per
    input task. Sorting by the key's hash first resolves nearly every comparison with a single integer.
    """
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(
        *(F.desc(column) for column in order)
    )
    return (
        df.withColumn("age_rank", F.row_number().over(window))
        .filter("age_rank = 1")
        .drop("age_rank")
    )


def differences(
    old: DataFrame, new: DataFrame, keys: Iterable[str], measures: Iterable[str]
) -> DataFrame:
    """Return the keys whose summed measures differ between two snapshots, with the new measures and a `change` column.

    The change is 'insert', 'update' or 'delete'. A single aggregation replaces an outer join, which also makes
    key matching null-safe and allows duplicate keys within a snapshot.
    """
    keys, measures = list(keys), list(measures)
    combined = old.select(*keys, *measures, F.lit(False).alias("is_new")).union(
        new.select(*keys, *measures, F.lit(True))
    )

    def sum_measures(condition: Column) -> Column:
        sums = (
            F.sum(F.when(condition, F.col(measure))).alias(measure)
            for measure in measures
        )
        return F.when(F.bool_or(condition), F.struct(*sums))

    totals = combined.groupBy(*keys).agg(
        sum_measures(~F.col("is_new")).alias("old"),
        sum_measures(F.col("is_new")).alias("new"),
    )
    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    return totals.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *keys, "new.*", change_type.alias("change")
    )


def find_mismatched_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between `left` and `right`."""
    signed = left.withColumn("side", F.lit(1)).unionByName(
        right.withColumn("side", F.lit(-1))
    )
    return (
        signed.groupBy(*left.columns)
        .agg(F.sum("side").alias("side"))
        .filter("side != 0")
        .drop("side")
    )


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, partition_by: Collection[str]
) -> DataFrame:
    """Return the distinct incoming rows not in `existing` (null-safe), repartitioned for writing by `partition_by`.

    `subtract` would sort both sides for a join and shuffle again. This uses one shuffle after map-side deduplication.
    The task count scales with `incoming`, so `existing` should be filtered to the rows that could match.
    """
    combined = incoming.withColumn("is_seen", F.lit(False)).unionByName(
        existing.withColumn("is_seen", F.lit(True))
    )
    preaggregated = count_within_partitions(combined, "n_copies").drop("n_copies")
    repartitioned = repartition_for_write(
        preaggregated,
        incoming.columns,
        partition_by,
        count_rows_per_partition(incoming, partition_by),
    )
    flagged = repartitioned.groupBy("task", *incoming.columns).agg(
        F.bool_or("is_seen").alias("is_seen")
    )
    return flagged.filter("NOT is_seen").select(*incoming.columns)
