"""Short-term daily revenue forecast: a recent level multiplied by a weekday seasonality profile."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchledger.functions.numbers import ratio, sum_or_zero
from touchledger.functions.times import day_of
from touchledger.sources.storage import materialize

FORECAST_DAYS = 14

_LEVEL_WEEKS = 4
_PROFILE_WEEKS = 12
# Number of orders at which an observed weekday profile has the same weight as its prior.
_PROFILE_PRIOR_ORDERS = 1000


def _weekday_share(
    weekday_window: WindowSpec, total_window: WindowSpec, prior: Column
) -> Column:
    smoothed_orders = (
        F.sum("orders").over(weekday_window) + _PROFILE_PRIOR_ORDERS * prior
    )
    return smoothed_orders / (
        F.sum("orders").over(total_window) + _PROFILE_PRIOR_ORDERS
    )


def forecast_revenue(
    conversions: DataFrame, start: date, days: int = FORECAST_DAYS
) -> DataFrame:
    """Return daily forecast and actual revenue per channel from ``start``, fitted on earlier data.

    ``conversions`` must include the closing channel. A channel's level is its mean weekly revenue
    over the last four weeks. Its weekday profile uses order counts, which are robust to large
    orders, and is shrunk towards the pooled profile of all channels, which in turn is shrunk
    towards a uniform profile.
    """
    daily_totals = materialize(
        conversions.where(F.isnotnull("channel"))
        .groupBy("channel", day_of("time").alias("date"))
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    age_days = F.date_diff(F.lit(start), "date")
    history = daily_totals.where(age_days > 0)
    levels = history.groupBy("channel").agg(
        ratio(
            sum_or_zero(F.when(age_days <= 7 * _LEVEL_WEEKS, F.col("revenue"))),
            F.lit(_LEVEL_WEEKS),
        ).alias("weekly_revenue")
    )
    weekday_orders = (
        history.where(age_days <= 7 * _PROFILE_WEEKS)
        .groupBy("channel", F.weekday("date").alias("weekday"))
        .agg(F.sum("orders").alias("orders"))
    )
    pooled_share = _weekday_share(
        Window.partitionBy("weekday"), Window.partitionBy(), F.lit(1 / 7)
    )
    channel_share = _weekday_share(
        Window.partitionBy("channel", "weekday"),
        Window.partitionBy("channel"),
        F.col("pooled"),
    )
    weekday_forecasts = (
        levels.withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .join(weekday_orders, ["channel", "weekday"], "left")
        .fillna(0, ["orders"])
        .withColumn("pooled", pooled_share)
        .select(
            "channel",
            "weekday",
            (F.col("weekly_revenue") * channel_share).alias("forecast"),
        )
    )
    horizon = F.sequence(F.lit(start), F.date_add(F.lit(start), days - 1))
    return (
        weekday_forecasts.withColumn("date", F.explode(horizon))
        .where(F.weekday("date") == F.col("weekday"))
        .join(daily_totals, ["channel", "date"], "left")
        .select(
            "channel",
            "date",
            F.zeroifnull("revenue").alias("actual_revenue"),
            F.greatest("forecast", F.lit(0.0)).alias("forecast_revenue"),
        )
    )
