"""Approximate reach, quantiles and heavy hitters."""

from pyspark.sql import DataFrame, SparkSession

from touchledger.operators import sketches
from touchledger.operators.frames import cast_report_types
from touchledger.sources.storage import new_work_dir
from touchledger.sources.tables import MarketingData
from touchledger.sources.warehouse import write_data_set


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users reached per campaign, per channel and overall."""
    return sketches.campaign_reach(MarketingData(spark, data_dir).log)


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per channel and day, and estimate 1-, 7- and 28-day reach from those."""
    daily = sketches.daily_reach_sketches(MarketingData(spark, data_dir).log)
    return sketches.rolling_reach(
        write_data_set(daily, new_work_dir(spark, "reach-sketches"))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles by the buyer's acquisition channel."""
    data = MarketingData(spark, data_dir)
    return cast_report_types(sketches.order_value_quantiles(data.log, data.conversions))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and campaigns that account for at least 0.1% of raw log rows."""
    return sketches.heavy_hitters(MarketingData(spark, data_dir).log)
