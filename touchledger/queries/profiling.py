"""Data profiling queries: table sizes, completeness, and touch and conversion distributions."""

from pyspark.sql import DataFrame, SparkSession

from touchledger.operators import cleaning, profiling
from touchledger.operators.frames import cast_report_types
from touchledger.sources.tables import MarketingData


def _load_deduplicated_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_touches(MarketingData(spark, data_dir).log)


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and distinct values in every column of the three raw sources."""
    data = MarketingData(spark, data_dir)
    return profiling.column_profile(
        {
            "web_touch_logs": data.log,
            "crm_conversions": data.orders,
            "ad_spend_summary": data.spend,
        }
    )


def clean_table_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns and missing cells in each of the three cleaned tables."""
    data = MarketingData(spark, data_dir)
    return profiling.table_completeness(
        cleaning.clean_sources(data.log, data.orders, data.spend)
    )


def touch_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the channel and campaign columns of the deduplicated touches."""
    return profiling.distinct_values(
        _load_deduplicated_touches(spark, data_dir), ["channel", "campaign"]
    )


def duplicate_touch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duplicated touch with its retained log ID and the number of rows removed."""
    return profiling.find_duplicate_touches(MarketingData(spark, data_dir).log)


def touch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of summary statistics for the touch log."""
    return profiling.touch_profile(MarketingData(spark, data_dir).log)


def channel_touch_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's touches and how many are first or last in a user's history."""
    sequenced_touches = cleaning.sequence_touches(MarketingData(spark, data_dir).log)
    return profiling.first_last_frequency(sequenced_touches)


def touches_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank campaigns by their share of touches."""
    return profiling.touches_by_campaign(_load_deduplicated_touches(spark, data_dir))


def journey_depth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by their total number of touches."""
    return profiling.journey_depth_histogram(
        _load_deduplicated_touches(spark, data_dir)
    ).orderBy("total_touches")


def daily_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conversions and revenue by local date."""
    daily_totals = profiling.daily_conversions(
        MarketingData(spark, data_dir).conversions
    )
    return cast_report_types(daily_totals).orderBy("date")
