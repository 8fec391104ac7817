"""Solve sparse symmetric positive definite systems with enlarged conjugate gradients (Grigori et al., 2016).

The matrix stays distributed. Only vectors with one value per unknown are held on the driver, like model coefficients
in Spark ML. Each job multiplies the matrix by a whole block of search directions, so a few jobs replace the dozens
that standard conjugate gradients would need.
"""

from collections import deque
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from skytally.plans.lineage import checkpoint

_DIRECTIONS_PER_BLOCK = 64
_MAX_RETAINED_BLOCKS = 8
_RELATIVE_TOLERANCE = 1e-13
_MAX_STEPS = 500


def solve_symmetric(equations: DataFrame, off_diagonal: DataFrame) -> DataFrame:
    """Add `solution` to `equations`, which has columns (unknown, diagonal, right_side) and optionally others.

    `off_diagonal` holds the off-diagonal entries as (first, second, coefficient), one row per pair of unknowns.
    """
    spark = equations.sparkSession
    system = equations.toArrow().sort_by("unknown").combine_chunks()
    upper, lower = (
        off_diagonal.select(*cols, "coefficient")
        for cols in (("first", "second"), ("second", "first"))
    )
    entries = checkpoint(upper.union(lower).repartition("first"))
    # Jacobi preconditioning: scale the matrix to a unit diagonal.
    scale = system["diagonal"].to_numpy()[:, None] ** -0.5

    def multiply(directions: np.ndarray) -> np.ndarray:
        broadcast = spark.sparkContext.broadcast(
            (system["unknown"], scale * directions)
        )
        products = entries.mapInArrow(
            partial(_multiply_rows, broadcast), "row bigint, product array<double>"
        ).toArrow()
        broadcast.destroy()
        dense_products = np.zeros_like(directions)
        values = pc.list_flatten(products["product"]).to_numpy()
        dense_products[products["row"].to_numpy()] = values.reshape(
            -1, dense_products.shape[1]
        )
        return directions + scale * dense_products

    solution = scale * _conjugate_gradients(
        multiply, scale * system["right_side"].to_numpy()[:, None]
    )
    return spark.createDataFrame(
        system.append_column("solution", pa.array(solution.ravel()))
    )


def _conjugate_gradients(
    multiply: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    candidates = rhs * (
        np.arange(len(rhs))[:, None] % _DIRECTIONS_PER_BLOCK
        == np.arange(_DIRECTIONS_PER_BLOCK)
    )
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_MAX_RETAINED_BLOCKS)
    for _ in range(_MAX_STEPS):
        if np.linalg.norm(residual) <= _RELATIVE_TOLERANCE * np.linalg.norm(rhs):
            return solution
        directions = _orthogonalize_directions(
            np.hstack([residual, candidates]), history
        )
        products = multiply(directions)
        inverse_cholesky = np.linalg.inv(np.linalg.cholesky(directions.T @ products)).T
        history.append(
            (directions @ inverse_cholesky, candidates := products @ inverse_cholesky)
        )
        # In exact arithmetic only the latest block updates the solution; revisiting the rest corrects rounding errors.
        for directions, products in history:
            step_sizes = directions.T @ residual
            solution += directions @ step_sizes
            residual -= products @ step_sizes
    raise ArithmeticError(f"the solution did not converge in {_MAX_STEPS} steps")


def _orthogonalize_directions(
    candidates: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return an orthonormal basis for the candidate directions after making them conjugate to those in `history`."""
    basis = candidates / np.maximum(
        np.linalg.norm(candidates, axis=0), np.finfo(float).tiny
    )
    for _ in range(2):
        for directions, products in history:
            basis = basis - directions @ (products.T @ basis)
        basis, singular_values, _ = np.linalg.svd(basis, full_matrices=False)
        basis = basis[:, singular_values > 1e-8]
    return basis


def _multiply_rows(
    broadcast: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    unknowns, directions = broadcast.value
    products = np.zeros_like(directions)
    for batch in batches:
        rows, columns = (
            pc.index_in(batch[name], unknowns).to_numpy()
            for name in ("first", "second")
        )
        for product, direction in zip(products.T, directions.T):
            product += np.bincount(
                rows, batch["coefficient"].to_numpy() * direction[columns], len(product)
            )
    rows = np.flatnonzero(products.any(axis=1))
    yield pa.record_batch(
        {"row": rows, "product": pa.array(list(products[rows]), pa.list_(pa.float64()))}
    )
