"""Rule-based attribution queries that weight the touches in each conversion's journey."""

from pyspark.sql import DataFrame, SparkSession

from touchledger.operators import identity, journey_models, lookback
from touchledger.operators.frames import cast_report_types
from touchledger.sources.tables import MarketingData


def conversion_scoped_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each conversion's full revenue using first-touch, last-touch and linear models."""
    data = MarketingData(spark, data_dir)
    return journey_models.conversion_scoped_models(data.log, data.conversions)


def lookback_window_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel attribution for lookback windows of 1, 7, 30 and 90 days."""
    data = MarketingData(spark, data_dir)
    return lookback.lookback_credit(data.log, data.conversions)


def repeat_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel attribution separately for first and repeat purchases."""
    data = MarketingData(spark, data_dir)
    return journey_models.repeat_purchases(data.log, data.conversions)


def time_decay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-decay attribution per campaign with a seven-day half-life."""
    data = MarketingData(spark, data_dir)
    return journey_models.time_decay_credit(data.log, data.conversions)


def position_based_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute position-based campaign attribution: 40% first, 40% last and 20% middle touches."""
    data = MarketingData(spark, data_dir)
    return journey_models.position_based_credit(data.log, data.conversions)


def last_non_direct_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversion with the last non-direct touch that preceded it."""
    data = MarketingData(spark, data_dir)
    return cast_report_types(
        journey_models.last_non_direct_touch(data.log, data.conversions)
    )


def assisted_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare last-touch and assisted conversions per channel."""
    data = MarketingData(spark, data_dir)
    return cast_report_types(
        journey_models.assisted_conversions(data.log, data.conversions)
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each user ID in the sign-in identity links to a person ID."""
    return identity.resolve_persons(MarketingData(spark, data_dir).identity_links)


def cross_device_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel attribution at the user ID level and the cross-device person level."""
    data = MarketingData(spark, data_dir)
    identity_map = identity.resolve_persons(data.identity_links)
    return cast_report_types(
        identity.cross_device_credit(data.log, data.conversions, identity_map)
    )
