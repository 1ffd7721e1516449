"""Minimum covariance determinant (MCD) estimation for any number of cohorts, without sampling.

A concentration step recomputes the mean and covariance from the fraction of a cohort nearest to the
current estimate, which never increases the determinant (Rousseeuw and Van Driessen 1999). Each step
is one aggregation: moments are summed per cohort and narrow distance band, then accumulated,
nearest band first, until they cover that fraction. A task therefore receives only a few hundred
rows per cohort, regardless of its size. As in the regularized estimator of Boudt et al. (2020), a
fixed diagonal is added so that mostly constant features don't make the covariance singular.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.operators.frames import fits_broadcast
from touchledger.operators.skew import plan_slices
from touchledger.sources.storage import ScratchDirectory
from touchledger.workers import distribute_package

_BANDS_PER_UNIT = 32
_MODEL_SCHEMA = "cohort string, centre array<double>, whitener array<double>, log_det double, gain double"


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series for the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    exponents = (shape + i for i in range(int(2 * x) + 50))
    return sum(math.exp(n * math.log(x) - x - math.lgamma(n + 1)) for n in exponents)


def chi_square_quantile(share: float, dof: int) -> float:
    """Invert :func:`chi_square_cdf` at probability ``share`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, dof) < share else (low, middle)
        )
    return high


@dataclass(frozen=True)
class RobustCovariance:
    """Regularized MCD estimator with a minimum standard deviation for each feature column.

    ``support`` is the fraction of a cohort used for the estimate; the rest may be arbitrary
    outliers. Iteration stops when no cohort's log determinant decreases by more than ``tolerance``.
    """

    least_spreads: Mapping[str, float]
    support: float = 0.6
    tolerance: float = 0.02

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance for rows joined to their cohort's model."""
        centred = [
            f"({name} - centre[{i}])" for i, name in enumerate(self.least_spreads)
        ]
        whitened = (
            " + ".join(
                f"whitener[{i * len(centred) + j}] * {centred[j]}" for j in range(i + 1)
            )
            for i in range(len(centred))
        )
        return F.expr(" + ".join(f"pow({term}, 2)" for term in whitened))

    def fit(self, points: DataFrame, scratch: ScratchDirectory) -> DataFrame:
        """Fit the ``centre`` and ``whitener`` (inverse Cholesky factor) of each ``cohort``.

        ``points`` should already be materialized.
        """
        distribute_package(points.sparkSession)
        n_features = len(self.least_spreads)
        # Trimming shrinks the covariance of normal data by a known factor.
        trim_factor = chi_square_cdf(
            chi_square_quantile(self.support, n_features), n_features + 2
        )

        # Initialize with the sample mean but not the sample covariance, which would mask outliers.
        single_band = points.withColumns({"band": F.lit(0), "log_det": F.lit(math.inf)})
        models = scratch.store(self._concentrate(single_band, inflation=0.0))
        slice_plan = plan_slices(points, "cohort")
        is_small = fits_broadcast(models)
        band = F.floor(F.log1p(self.squared_distance()) * _BANDS_PER_UNIT)
        models = models.withColumn("log_det", F.lit(math.inf))
        while not models.where(F.col("gain") > self.tolerance).isEmpty():
            joined = slice_plan.salted_join(
                points, F.broadcast(models) if is_small else models
            )
            updated = self._concentrate(
                joined.withColumn("band", band), self.support / trim_factor
            )
            models = scratch.store(updated)
        return models.select("cohort", "centre", "whitener")

    def _concentrate(self, banded: DataFrame, inflation: float) -> DataFrame:
        products = combinations_with_replacement(["1D", *self.least_spreads], 2)
        moments = F.expr(f"array({', '.join(f'sum({a} * {b})' for a, b in products)})")
        bands = banded.groupBy("cohort", "band").agg(
            moments.alias("moments"), F.max("log_det").alias("log_det")
        )
        return bands.groupBy("cohort").applyInArrow(
            lambda group: self._refit(group, inflation), _MODEL_SCHEMA
        )

    def _refit(self, bands: pa.Table, inflation: float) -> pa.Table:
        """Refit a cohort's model from its bands; the last included band is weighted fractionally."""
        min_stds = np.array(list(self.least_spreads.values()))
        moments = np.stack(bands.sort_by("band")["moments"].to_numpy())
        counts = moments[:, 0]
        n_support = self.support * counts.sum()
        weights = np.clip((n_support - (np.cumsum(counts) - counts)) / counts, 0, 1)
        means = np.zeros((len(min_stds) + 1,) * 2)
        upper = np.triu_indices(len(means))
        means[upper] = means.T[upper] = weights @ moments / n_support

        centre = means[0, 1:]
        covariance = inflation * (means[1:, 1:] - np.outer(centre, centre)) + np.diag(
            min_stds**2
        )
        cholesky_factor = np.linalg.cholesky(covariance)
        log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
        model = {
            "cohort": bands["cohort"][:1],
            "centre": [centre.tolist()],
            "whitener": [np.linalg.inv(cholesky_factor).ravel()],
            "log_det": [log_det],
            "gain": [bands["log_det"][0].as_py() - log_det],
        }
        return pa.table(model)
