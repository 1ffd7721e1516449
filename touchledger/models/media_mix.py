"""Media-mix regression of daily revenue on daily spend, without any touch data.

Each channel's daily adstock series stays on the cluster as one row. The ridge regression is solved
in its dual form, with one residual per day, so the data collected to the driver is bounded by the
number of days regardless of the number of channels.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.numbers import sum_or_zero
from touchledger.models.algebra import conjugate_gradient, sum_vectors
from touchledger.operators.profiling import daily_conversions
from touchledger.sources.storage import materialize
from touchledger.workers import Batches, Columns, map_batches

CARRY_OVER = 0.5

_TOLERANCE = 1e-14
_ADSTOCK_SCHEMA = (
    "channel string, total_spend double, spread double, stock array<double>"
)


def _subtract_weekday_means(series: np.ndarray) -> np.ndarray:
    """Subtract each weekday's mean, which is equivalent to fitting one intercept per weekday."""
    weekdays = np.arange(len(series)) % 7
    return series - (np.bincount(weekdays, series) / np.bincount(weekdays))[weekdays]


def _compute_adstock(
    batches: Batches, days: int, carry_over: float
) -> Iterator[Columns]:
    """Yield each channel's standardized adstock as ``stock``.

    The series is centered by weekday and divided by its standard deviation (``spread``). A
    constant series becomes all zeros.
    """
    for batch in batches:
        std_devs, adstocks = [], []
        for spend_entries in batch["spent"]:
            day_offsets, amounts = (
                field.to_numpy() for field in spend_entries.values.flatten()
            )
            daily_spend = np.bincount(day_offsets, amounts, days)
            adstock = np.array(
                [*accumulate(daily_spend, lambda acc, spend: carry_over * acc + spend)]
            )
            std_devs.append(adstock.std() if np.ptp(adstock) else np.inf)
            adstocks.append(_subtract_weekday_means(adstock) / std_devs[-1])
        totals = {name: batch[name] for name in ("channel", "total_spend")}
        yield totals | {"spread": std_devs, "stock": adstocks}


def _daily_revenue(conversions: DataFrame, first_day: int, days: int) -> np.ndarray:
    day_offset = F.unix_date("date") - first_day
    daily_totals = daily_conversions(conversions).where(day_offset.between(0, days - 1))
    offsets, amounts = (
        daily_totals.select(day_offset, F.col("revenue").cast("double"))
        .toArrow()
        .columns
    )
    return np.bincount(offsets.to_numpy(), amounts.to_numpy(), days).astype(float)


def _fitted_values(batch: pa.RecordBatch, residuals: np.ndarray) -> np.ndarray:
    adstocks = batch["stock"].flatten().to_numpy().reshape(-1, len(residuals))
    return adstocks @ residuals @ adstocks


def media_mix(
    conversions: DataFrame, ad_days: DataFrame, carry_over: float = CARRY_OVER
) -> DataFrame:
    """Estimate each paid channel's long-run ``revenue_per_dollar``, including carry-over."""
    daily_spend = materialize(
        ad_days.groupBy(F.unix_date("spend_date").alias("day"), "channel").agg(
            sum_or_zero("spend").alias("spend")
        )
    )
    first_day, last_day = daily_spend.agg(
        F.zeroifnull(F.min("day")), F.zeroifnull(F.max("day"))
    ).first()
    days = last_day - first_day + 1
    entry = F.struct(F.col("day") - first_day, F.col("spend").cast("double"))
    channels = daily_spend.dropna().groupBy("channel")
    channels = channels.agg(
        F.sum("spend").cast("double").alias("total_spend"),
        F.collect_list(entry).alias("spent"),
    )
    standardize = partial(_compute_adstock, days=days, carry_over=carry_over)
    adstocks = materialize(map_batches(channels, standardize, _ADSTOCK_SCHEMA))

    def apply_dual_matrix(residuals: np.ndarray) -> np.ndarray:
        return residuals + sum_vectors(
            adstocks, partial(_fitted_values, residuals=residuals), days
        )

    revenue = _daily_revenue(conversions, first_day, days)
    residuals = conjugate_gradient(
        apply_dual_matrix, _subtract_weekday_means(revenue), _TOLERANCE
    )
    r_squared = (
        float(1 - np.mean(residuals**2) / revenue.var()) if np.ptp(revenue) else None
    )
    products = F.zip_with(
        "stock", F.lit(residuals), lambda adstock, residual: adstock * residual
    )
    coefficient = F.aggregate(
        products, F.lit(0.0), lambda total, product: total + product
    )
    return adstocks.select(
        "channel",
        "total_spend",
        (coefficient / F.col("spread") / (1 - carry_over)).alias("revenue_per_dollar"),
        F.lit(r_squared).cast("double").alias("r_squared"),
    )
