"""Linear algebra for distributed matrices. Only coefficient vectors are collected to the driver."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.workers import Batches, Columns, map_batches

Operator = Callable[[np.ndarray], np.ndarray]


def sum_vectors(
    df: DataFrame, batch_to_vector: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Map each record batch of ``df`` to a vector and return the element-wise sum."""

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        total = sum(map(batch_to_vector, batches), np.zeros(size))
        yield {"place": np.flatnonzero(total), "value": total[total != 0]}

    partial_sums = map_batches(df, sum_partition, "place bigint, value double")
    indices, values = (
        partial_sums.groupBy("place").agg(F.sum("value")).toArrow().columns
    )
    return np.bincount(indices.to_numpy(), values.to_numpy(), size).astype(float)


def conjugate_gradient(
    matvec: Operator,
    rhs: np.ndarray,
    tolerance: float,
    precondition: Operator = np.copy,
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs`` to a relative residual tolerance."""
    solution, residual = np.zeros_like(rhs), rhs
    direction, rho_prev = 0.0, 1.0
    for _ in range(10 * len(rhs) + 10):
        if np.linalg.norm(residual) <= tolerance * np.linalg.norm(rhs):
            return solution
        preconditioned = precondition(residual)
        rho = residual @ preconditioned
        direction = preconditioned + rho / rho_prev * direction
        rho_prev = rho
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
    raise ArithmeticError("the linear system is too ill-conditioned to solve")
