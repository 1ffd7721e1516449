"""Audits to review before publishing: unattributed revenue and users who distort attribution."""

from pyspark.sql import DataFrame, SparkSession

from touchledger.operators import audits
from touchledger.operators.frames import cast_report_types
from touchledger.operators.star import dim_channel
from touchledger.sources.tables import MarketingData


def revenue_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile CRM revenue with the revenue attributed by each full-history model."""
    data = MarketingData(spark, data_dir)
    return cast_report_types(audits.revenue_leakage(data.log, data.conversions))


def unattributed_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversions that no model can attribute, with the reason for each."""
    data = MarketingData(spark, data_dir)
    return cast_report_types(
        audits.unattributed_conversions(data.log, data.conversions)
    )


def channel_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag channels missing a spend or dimension row, and show the revenue dashboards omit."""
    data = MarketingData(spark, data_dir)
    coverage = audits.channel_coverage(
        data.log, data.conversions, data.spend, dim_channel(spark)
    )
    return cast_report_types(coverage)


def hyperactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user IDs whose activity suggests bots or shared devices."""
    data = MarketingData(spark, data_dir)
    return cast_report_types(audits.hyperactive_users(data.log, data.conversions))
