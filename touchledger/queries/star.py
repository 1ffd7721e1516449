"""Queries for the star schema and its dashboard rollups."""

from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.times import localize_time
from touchledger.operators import cleaning, dashboards, star
from touchledger.operators.frames import cast_report_types
from touchledger.operators.journeys import journeys_from_log
from touchledger.operators.profiling import touches_by_channel
from touchledger.plans.concurrency import run_concurrently
from touchledger.plans.publish import write_fact_table
from touchledger.sources.storage import materialize, new_work_dir
from touchledger.sources.tables import MarketingData
from touchledger.sources.warehouse import Warehouse


def _create_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    return Warehouse(spark, output_dir or new_work_dir(spark, "warehouse"))


def fact_attribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the fact table of journey touches with each model's attributed revenue."""
    data = MarketingData(spark, data_dir)
    journeys = journeys_from_log(data.log, data.conversions)
    return cast_report_types(
        write_fact_table(_create_warehouse(spark, output_dir), journeys)
    )


def dim_channel_touches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the channel dimension and return it with each channel's touch count."""
    channels = _create_warehouse(spark, output_dir).save(
        "dim_channel", star.dim_channel(spark)
    )
    touches = cleaning.dedupe_touches(MarketingData(spark, data_dir).log)
    return star.align_channels(touches_by_channel(touches), channels, fill=0)


def dim_campaign(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the campaign dimension."""
    touches = cleaning.dedupe_touches(MarketingData(spark, data_dir).log)
    return _create_warehouse(spark, output_dir).save(
        "dim_campaign", star.dim_campaign(touches)
    )


def dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the date dimension, with one row per UTC date that has touches."""
    touch_log = MarketingData(spark, data_dir).log
    dates = star.dim_date(
        touch_log.withColumn("touch_time", localize_time("touch_timestamp"))
    )
    return _create_warehouse(spark, output_dir).save("dim_date", dates)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to its dimensions to produce a denormalized view for dashboards."""
    data = MarketingData(spark, data_dir)
    utc_log = data.log.withColumn("touch_time", localize_time("touch_timestamp"))
    table_builders = {
        "fact": lambda: star.fact_attribution(
            journeys_from_log(data.log, data.conversions)
        ),
        "channels": lambda: star.dim_channel(spark),
        "campaigns": lambda: materialize(
            star.dim_campaign(cleaning.dedupe_touches(data.log))
        ),
        "dates": lambda: materialize(star.dim_date(utc_log)),
    }
    denormalized_fact = star.star_join(**run_concurrently(spark, table_builders))
    return cast_report_types(denormalized_fact).select(
        "log_id",
        "conversion_id",
        "channel",
        "campaign",
        "date_value",
        "linear_revenue",
        "channel_type",
        "channel_group",
        "funnel_stage",
        "week_number",
        "is_weekend",
    )


def star_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate linear revenue and conversions over a cube of channel, funnel stage and month."""
    data = MarketingData(spark, data_dir)
    return cast_report_types(dashboards.revenue_cube(data.log, data.conversions))


def daily_channel_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily linear revenue per channel with current and previous rolling 7-day totals."""
    data = MarketingData(spark, data_dir)
    return cast_report_types(dashboards.daily_revenue_trend(data.log, data.conversions))


def top_campaigns_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten campaigns by linear revenue for each channel and month."""
    data = MarketingData(spark, data_dir)
    return cast_report_types(dashboards.top_campaigns(data.log, data.conversions))
