"""Attribution, scoring and forecasting queries based on statistical and ML models."""

from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from touchledger.models import budget, channel_effects, markov, propensity
from touchledger.models.bootstrap import credit_intervals
from touchledger.models.forecast import forecast_revenue
from touchledger.models.lift import incremental_lift
from touchledger.models.media_mix import media_mix
from touchledger.models.next_channel import predict_next_channel
from touchledger.models.segments import segment_users
from touchledger.operators.credit import credited_touches
from touchledger.operators.frames import cast_report_types
from touchledger.operators.journey_models import closing_channels
from touchledger.sources.storage import new_work_dir
from touchledger.sources.tables import MarketingData

# Data at or after these cutoffs is held out so predictions can be evaluated against actuals.
HOLDOUT_START = datetime(2025, 3, 1)
FORECAST_START = date(2025, 3, 18)


def shapley_channel_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the overall conversion rate into per-channel Shapley values."""
    data = MarketingData(spark, data_dir)
    return channel_effects.shapley_values(data.log, data.conversions)


def markov_removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to channels by their Markov chain removal effects."""
    data = MarketingData(spark, data_dir)
    return markov.removal_effects(data.log, data.conversions)


def campaign_conversion_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate conversion probability and remaining touches for users exposed to each campaign."""
    data = MarketingData(spark, data_dir)
    return markov.conversion_outlook(data.log, data.conversions)


def channel_conversion_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's effect on conversion odds, controlling for the other channels."""
    data = MarketingData(spark, data_dir)
    return channel_effects.conversion_odds(data.log, data.conversions)


def data_driven_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to channels by their estimated effect on conversion."""
    data = MarketingData(spark, data_dir)
    return channel_effects.data_driven_credit(data.log, data.conversions)


def attribution_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each channel's share of linear credit."""
    data = MarketingData(spark, data_dir)
    return credit_intervals(credited_touches(data.log, data.conversions))


def conversion_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HOLDOUT_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save a 30-day conversion propensity model, then score every known user."""
    data = MarketingData(spark, data_dir)
    model_path = output_dir or new_work_dir(spark, "propensity-model")
    propensity.fit_propensity(data.log, data.conversions, cutoff).save(model_path)
    model = PipelineModel.load(model_path)
    return propensity.score_propensity(model, data.log, data.conversions, cutoff)


def channel_mix_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by channel mix."""
    return cast_report_types(segment_users(MarketingData(spark, data_dir).log))


def next_channel_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Return the predicted and actual channel for each touch in the holdout set."""
    return predict_next_channel(MarketingData(spark, data_dir).log, cutoff)


def media_mix_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue per dollar spent on each paid channel from daily totals.

    Serves as a cross-check on touch-based attribution.
    """
    data = MarketingData(spark, data_dir)
    return media_mix(data.conversions, data.ad_days)


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return two weeks of forecast and actual daily revenue per closing channel."""
    data = MarketingData(spark, data_dir)
    return cast_report_types(
        forecast_revenue(closing_channels(data.log, data.conversions), start)
    )


def channel_incremental_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's incremental conversions relative to similar unexposed users."""
    data = MarketingData(spark, data_dir)
    return incremental_lift(data.log, data.conversions)


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate the existing total spend across campaigns to increase expected revenue."""
    data = MarketingData(spark, data_dir)
    touch_credits = credited_touches(data.log, data.conversions)
    return budget.reallocate_budget(
        budget.fit_response_curves(touch_credits, data.ad_days)
    )
