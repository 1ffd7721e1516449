"""Audience and conversion path reports."""

from pyspark.sql import DataFrame, SparkSession

from touchledger.operators import audiences, paths
from touchledger.operators.frames import cast_report_types
from touchledger.sources.tables import MarketingData


def touches_before_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate by number of touches."""
    data = MarketingData(spark, data_dir)
    return paths.path_lengths(data.log, data.conversions)


def time_to_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hours from first touch to first purchase by acquisition channel."""
    data = MarketingData(spark, data_dir)
    return audiences.time_to_conversion(data.log, data.conversions)


def common_conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel paths that led at least two users to convert."""
    data = MarketingData(spark, data_dir)
    return cast_report_types(paths.common_paths(data.log, data.conversions))


def frequent_channel_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion rates for channel sequences with at least 1% support among converters."""
    data = MarketingData(spark, data_dir)
    return cast_report_types(paths.frequent_sequences(data.log, data.conversions))


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize channel transitions between each user's consecutive touches."""
    return audiences.channel_transitions(MarketingData(spark, data_dir).log)


def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users shared by each pair of channels."""
    return audiences.audience_overlap(MarketingData(spark, data_dir).log)


def funnel_stage_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who reach each funnel stage, by entry channel."""
    data = MarketingData(spark, data_dir)
    return audiences.funnel_progression(data.log, data.conversions)


def acquisition_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue for cohorts defined by acquisition month and channel."""
    data = MarketingData(spark, data_dir)
    return cast_report_types(audiences.cohort_revenue(data.log, data.conversions))


def sample_user_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full histories for a deterministic 10% sample of users, for exploratory analysis."""
    data = MarketingData(spark, data_dir)
    return cast_report_types(audiences.sample_journeys(data.log, data.conversions))
