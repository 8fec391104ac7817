"""Ridge regression on categorical factors, modelling the target as its mean plus one effect per factor.

The normal equations depend on the co-occurrence counts of level pairs. These are aggregated in one pass, and the
conjugate gradient method then solves the equations without rescanning the data, as gradient descent would on
every iteration.
"""

from collections.abc import Mapping
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.linear_systems import solve_symmetric
from skytally.plans.joins import broadcast_if_small
from skytally.plans.lineage import checkpoint
from skytally.sources.tables import literal_table

# A model is stored as a table, with the overall mean in the INTERCEPT_FACTOR row. Null is treated as a regular level.
MODEL_COLUMNS = {
    "factor": "string",
    "level": "string",
    "n_rows": "bigint",
    "effect": "double",
}
INTERCEPT_FACTOR = "(mean)"


def fit_additive(
    df: DataFrame, factors: Mapping[str, Column], target: Column, penalty: float
) -> DataFrame:
    """Fit a model of two or more factors, minimizing squared error plus `penalty` times the sum of squared effects."""
    pairs = checkpoint(_count_pairs(df, factors, target))
    total_count, grand_total = pairs.agg(
        F.zeroifnull(F.sum("n")), F.sum("total")
    ).first()
    mean = grand_total / total_count if total_count else 0.0

    # Each row is counted once per factor pair, so each of its levels is counted once per other factor.
    n_other_factors = len(factors) - 1
    n_pairs = comb(len(factors), 2)
    equations = (
        pairs.withColumn("unknown", F.explode(F.array("first", "second")))
        .groupBy("unknown")
        .agg(
            (F.sum("n") / n_other_factors).cast("bigint").alias("n_rows"),
            (F.sum("total") / n_other_factors).alias("total"),
        )
        .withColumns(
            {
                "diagonal": F.col("n_rows") + penalty,
                "right_side": F.col("total") - mean * F.col("n_rows"),
            }
        )
    )
    solution = solve_symmetric(equations, pairs.withColumnRenamed("n", "coefficient"))

    factor_and_level = F.split("unknown", "=", 2)
    effects = solution.select(
        F.get(factor_and_level, 0), F.get(factor_and_level, 1), "n_rows", "solution"
    )
    return literal_table(
        df.sparkSession,
        [(INTERCEPT_FACTOR, None, total_count // n_pairs, mean)],
        MODEL_COLUMNS,
    ).union(effects)


def predict_additive(
    df: DataFrame, factors: Mapping[str, Column], model: DataFrame
) -> DataFrame:
    """Add a `prediction` column. Levels not seen in training have zero effect."""
    effects = broadcast_if_small(
        model.select(_encode_term(F.col("factor"), F.col("level")), "effect")
    )
    prediction = (
        model.filter(F.col("factor") == INTERCEPT_FACTOR).agg(F.sum("effect")).scalar()
    )
    joined = df
    for name, level in factors.items():
        term_column = f"{name}_term"
        effect_column = f"{name}_effect"
        joined = joined.withColumn(term_column, _encode_term(F.lit(name), level)).join(
            effects.toDF(term_column, effect_column), term_column, "left"
        )
        prediction += F.zeroifnull(effect_column)
    return joined.select(*df.columns, prediction.alias("prediction"))


def _encode_term(factor: Column, level: Column) -> Column:
    """Encode a term as 'factor=level', or just 'factor' if the level is null."""
    return F.concat_ws("=", factor, level.cast("string"))


def _count_pairs(
    df: DataFrame, factors: Mapping[str, Column], target: Column
) -> DataFrame:
    observations = df.select(
        *(level.alias(name) for name, level in factors.items()), target.alias("target")
    )
    grouped_terms = (
        F.when(F.grouping(name) == 0, _encode_term(F.lit(name), F.col(name)))
        for name in factors
    )
    terms = F.array_compact(F.array(*grouped_terms))
    return (
        observations.groupingSets(
            [list(pair) for pair in combinations(factors, 2)], *factors
        )
        .agg(
            terms.alias("terms"),
            F.count("*").alias("n"),
            F.sum("target").alias("total"),
        )
        .select(
            F.col("terms")[0].alias("first"),
            F.col("terms")[1].alias("second"),
            "n",
            "total",
        )
    )
