"""Spend and return KPI queries: overall and by channel, campaign, week and user."""

from pyspark.sql import DataFrame, SparkSession

from touchledger.operators import cleaning, kpis, spend
from touchledger.operators.credit import credit_by
from touchledger.operators.frames import cast_report_types
from touchledger.plans.attribute import save_tables
from touchledger.plans.publish import run_publishing
from touchledger.plans.refresh import OutputLayout
from touchledger.sources.storage import new_work_dir
from touchledger.sources.tables import MarketingData


def _build_kpi_master(data: MarketingData) -> DataFrame:
    return kpis.kpi_master(data.spend, credit_by(data.log, data.conversions, "channel"))


def publish_kpis_and_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned tables, run the publishing stage on them, and return the exported KPIs."""
    data = MarketingData(spark, data_dir)
    output = OutputLayout(spark, output_dir or new_work_dir(spark, "publishing"))
    save_tables(
        output.warehouse, cleaning.clean_sources(data.log, data.orders, data.spend)
    )
    run_publishing(output.warehouse, output.export_dir)
    return cast_report_types(output.kpi_master())


def spend_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost per click (CPC) and click-through rate per channel, with spend and CPC ranks."""
    return cast_report_types(
        kpis.spend_efficiency(MarketingData(spark, data_dir).spend)
    )


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend, conversions and revenue, order value statistics and overall ROAS."""
    data = MarketingData(spark, data_dir)
    return cast_report_types(kpis.overall_kpis(data.spend, data.conversions))


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by ROAS and by CAC, and assign each a ROAS band."""
    return cast_report_types(
        kpis.channel_scorecard(_build_kpi_master(MarketingData(spark, data_dir)))
    )


def spend_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points and threshold lines for plotting linear revenue against spend."""
    return cast_report_types(
        kpis.spend_vs_revenue(_build_kpi_master(MarketingData(spark, data_dir)))
    )


def campaign_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROAS and CAC per campaign from the latest ad platform reports."""
    data = MarketingData(spark, data_dir)
    return cast_report_types(
        spend.campaign_roas(data.log, data.conversions, data.ad_days)
    )


def weekly_new_customer_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the acquisition cost per new customer by week and channel."""
    data = MarketingData(spark, data_dir)
    return cast_report_types(
        spend.weekly_acquisition_cost(data.log, data.conversions, data.ad_days)
    )


def user_cost_and_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allocated ad spend and revenue per user."""
    data = MarketingData(spark, data_dir)
    return cast_report_types(
        spend.user_economics(data.log, data.conversions, data.ad_days)
    )
