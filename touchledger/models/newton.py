"""Newton's method for models in which a path's score is the sum of its channels' coefficients.

Channels are free text with unbounded cardinality, so the full Hessian is never formed. Each step
is solved by conjugate gradients, with Spark summing Hessian-vector products over the distinct
channel sets. The Hessian's leading block, which covers the most frequent channels, is used as the
preconditioner, leaving only the rare channels to iterate on.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.models.algebra import conjugate_gradient, sum_vectors
from touchledger.operators.frames import create_local_dataframe
from touchledger.operators.ranking import add_row_numbers
from touchledger.operators.skew import lookup_join
from touchledger.sources.storage import materialize

_HESSIAN_BLOCK_SIZE = 128
_TOLERANCE = 1e-7
_STEP_TOLERANCE = 1e-3
_MAX_STEPS = 200
# Maximum fraction by which a positive-constrained coefficient can shrink in one step.
_MAX_SHRINK = 0.99


class Loss(NamedTuple):
    """Each channel set's loss and its first two derivatives with respect to the score."""

    value: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray


class ChannelSetBatch:
    """A batch of channel sets as a sparse binary matrix, with ``users`` and ``converters``."""

    def __init__(self, batch: pa.RecordBatch, size: int):
        self.users = batch["users"].to_numpy()
        self.converters = batch["converters"].to_numpy()
        self._sets = batch["features"].value_parent_indices().to_numpy()
        self._features = batch["features"].flatten().to_numpy()
        self._size = size

    def per_set(self, coefficients: np.ndarray) -> np.ndarray:
        """Sum the coefficients of each set's features."""
        return np.bincount(self._sets, coefficients[self._features], len(self.users))

    def per_feature(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the sets that contain each feature."""
        return np.bincount(self._features, values[self._sets], self._size)

    def corner(self, weights: np.ndarray, block_size: int) -> np.ndarray:
        """Return the weighted co-occurrence matrix of the first ``block_size`` features."""
        indicators = np.zeros((len(weights), block_size))
        in_block = self._features < block_size
        indicators[self._sets[in_block], self._features[in_block]] = 1
        return indicators.T * weights @ indicators


LossFunction = Callable[[np.ndarray, ChannelSetBatch], Loss]


class _TaylorExpansion(NamedTuple):
    """The objective and its gradient, with the diagonal and leading block of its Hessian."""

    value: float
    gradient: np.ndarray
    diagonal: np.ndarray
    corner: np.ndarray

    def solve_roughly(self, rhs: np.ndarray, free: np.ndarray) -> np.ndarray:
        solution = rhs / np.where(free, self.diagonal, 1)
        indices = np.flatnonzero(free[:_HESSIAN_BLOCK_SIZE])
        solution[indices] = np.linalg.solve(
            self.corner[np.ix_(indices, indices)], rhs[indices]
        )
        return solution


@dataclass(frozen=True)
class ChannelDesign:
    """A sparse design matrix that encodes each channel set as indices in ``features``.

    Index 0 is the intercept, followed by the ``channels`` in descending order of user count.
    """

    sets: DataFrame
    channels: DataFrame
    size: int

    @classmethod
    def of(cls, channel_sets: DataFrame) -> Self:
        """Index the result of :func:`touchledger.operators.paths.channel_sets`."""
        sets = materialize(
            channel_sets.withColumn("set", F.monotonically_increasing_id())
        )
        exploded = sets.withColumn("channel", F.explode_outer("channels")).drop(
            "channels"
        )
        audiences = exploded.dropna().groupBy("channel")
        audiences = audiences.agg(
            *(F.sum(name).alias(name) for name in ("users", "converters"))
        )
        channels = materialize(
            add_row_numbers(audiences, "feature", [F.desc("users"), "channel"])
        )
        indexed = lookup_join(
            exploded, channels.select("channel", "feature"), "channel", "left"
        )
        features = F.array_prepend(F.collect_list("feature"), 0).alias("features")
        sets = indexed.groupBy("set", "users", "converters").agg(features)
        return cls(materialize(sets), channels, channels.count() + 1)

    def total(
        self, vector_fn: Callable[[ChannelSetBatch], np.ndarray], length: int = 0
    ) -> np.ndarray:
        """Sum ``vector_fn`` over all batches; ``length`` defaults to the number of features."""
        size = self.size
        return sum_vectors(
            self.sets,
            lambda batch: vector_fn(ChannelSetBatch(batch, size)),
            length or size,
        )

    def with_values(self, **values: np.ndarray) -> DataFrame:
        """Return each channel's ``users`` and ``converters``, plus one column per given vector."""
        columns = {"feature": np.arange(self.size), **values}
        schema = ", ".join(["feature bigint", *(f"{name} double" for name in values)])
        feature_values = create_local_dataframe(self.sets.sparkSession, columns, schema)
        return self.channels.join(feature_values, "feature").drop("feature")

    def minimize(
        self,
        loss: LossFunction,
        initial_point: np.ndarray,
        ridge: float,
        positive: bool = False,
    ) -> np.ndarray:
        """Minimize the summed loss plus ``ridge / 2`` times the squared channel coefficients.

        With ``positive``, the intercept is fixed and the coefficients stay above zero. A
        backtracking line search halves each step until it lowers the objective.
        """
        penalty = np.r_[0.0, np.full(self.size - 1, ridge)]
        point = initial_point
        expansion = self._expand(loss, initial_point, penalty)
        step = None
        for _ in range(_MAX_STEPS):
            if step is None:
                step = self._newton_step(loss, point, penalty, expansion, positive)
            trial_point = point + (
                np.maximum(step, -_MAX_SHRINK * point) if positive else step
            )
            if np.abs(trial_point - point).max() < _TOLERANCE:
                return trial_point
            trial_expansion = self._expand(loss, trial_point, penalty)
            if trial_expansion.value <= expansion.value + 1e-12 * abs(expansion.value):
                point = trial_point
                expansion = trial_expansion
                step = None
            else:
                step = step / 2
        raise ArithmeticError(f"the fit did not converge in {_MAX_STEPS} steps")

    def _expand(
        self, loss: LossFunction, point: np.ndarray, penalty: np.ndarray
    ) -> _TaylorExpansion:
        size = self.size
        block_size = min(self.size, _HESSIAN_BLOCK_SIZE)

        def compute_partial_sums(batch: ChannelSetBatch) -> np.ndarray:
            value, slope, curvature = loss(batch.per_set(point), batch)
            block = batch.corner(curvature, block_size).ravel()
            return np.r_[
                value.sum(),
                batch.per_feature(slope),
                batch.per_feature(curvature),
                block,
            ]

        totals = self.total(compute_partial_sums, 1 + 2 * size + block_size**2)
        (value,), gradient, diagonal, block = np.split(
            totals, [1, 1 + size, 1 + 2 * size]
        )
        return _TaylorExpansion(
            value + penalty @ point**2 / 2,
            gradient + penalty * point,
            diagonal + penalty,
            block.reshape(block_size, block_size) + np.diag(penalty[:block_size]),
        )

    def _newton_step(
        self,
        loss: LossFunction,
        point: np.ndarray,
        penalty: np.ndarray,
        expansion: _TaylorExpansion,
        positive: bool,
    ) -> np.ndarray:
        """Solve for the Newton step over the free coefficients.

        With ``positive``, coefficients whose diagonal Newton step would reach zero form the active
        set and step directly toward zero.
        """
        is_channel = np.arange(self.size) > 0
        active = (
            positive & is_channel & (expansion.gradient >= point * expansion.diagonal)
        )
        free = ~active & (is_channel | (not positive))

        def apply_hessian(vector: np.ndarray) -> np.ndarray:
            def multiply_batch(batch: ChannelSetBatch) -> np.ndarray:
                curvature = loss(batch.per_set(point), batch).curvature
                return batch.per_feature(curvature * batch.per_set(vector))

            return (self.total(multiply_batch) + penalty * vector) * free

        preconditioner = partial(expansion.solve_roughly, free=free)
        step = conjugate_gradient(
            apply_hessian, -expansion.gradient * free, _STEP_TOLERANCE, preconditioner
        )
        return step - point * active
