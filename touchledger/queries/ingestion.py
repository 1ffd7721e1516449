"""Queries for ingesting raw exports and producing cleaned data."""

from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.times import localize_time
from touchledger.operators import cleaning
from touchledger.operators.frames import cast_report_types
from touchledger.plans.load_exports import attribute_exports, load_export
from touchledger.sources.layouts import CRM_EXPORT, TOUCH_EXPORT
from touchledger.sources.storage import new_work_dir
from touchledger.sources.tables import MarketingData
from touchledger.sources.warehouse import write_sorted_csv


def load_touch_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw touch exports and return a typed record or rejection reason for each line."""
    lines = MarketingData(spark, data_dir).touch_lines
    return load_export(
        lines, TOUCH_EXPORT, output_dir or new_work_dir(spark, "load")
    ).outcomes()


def load_conversion_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw CRM exports and return a typed record or rejection reason for each line."""
    lines = MarketingData(spark, data_dir).order_lines
    load_result = load_export(
        lines, CRM_EXPORT, output_dir or new_work_dir(spark, "load")
    )
    return cast_report_types(load_result.outcomes())


def attribute_raw_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute channel attribution for all three models from the parseable lines of raw exports."""
    data = MarketingData(spark, data_dir)
    output_dir = output_dir or new_work_dir(spark, "attribution")
    return cast_report_types(
        attribute_exports(data.touch_lines, data.order_lines, output_dir)
    )


def clean_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed orders with their UTC timestamp and local date."""
    return cast_report_types(
        cleaning.clean_conversions(MarketingData(spark, data_dir).orders)
    )


def localize_touch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each touch timestamp to UTC, interpreting it as Kolkata and as New York time.

    Local times that are ambiguous or nonexistent because of a clock change (e.g. DST) become null.
    """
    touch_times = (
        MarketingData(spark, data_dir)
        .log.select("log_id", "touch_timestamp")
        .distinct()
    )
    return touch_times.withColumns(
        {
            "kolkata_utc": localize_time("touch_timestamp", "Asia/Kolkata"),
            "new_york_utc": localize_time("touch_timestamp", "America/New_York"),
        }
    )


def ordered_touch_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the deduplicated touches to CSV and return them.

    Reading the files in filename order yields rows sorted by user and time.
    """
    touches = cleaning.dedupe_touches(MarketingData(spark, data_dir).log)
    output_dir = output_dir or new_work_dir(spark, "export")
    return write_sorted_csv(
        cleaning.order_touches(touches), output_dir, "export_position"
    )
