"""Reports on user journeys and channel credit under the three full-history attribution models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchledger.operators import attribution, journeys, orders
from touchledger.operators.cleaning import (
    clean_conversions,
    clean_touches,
    completed_conversions,
)
from touchledger.operators.credit import credit_by, credited_touches
from touchledger.operators.frames import cast_report_types
from touchledger.plans import attribute, sql_route
from touchledger.plans.clean import write_clean_data
from touchledger.plans.concurrency import run_concurrently
from touchledger.plans.refresh import OutputLayout
from touchledger.sources.storage import materialize, new_work_dir
from touchledger.sources.tables import MarketingData
from touchledger.sources.warehouse import Warehouse


def user_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join touches to each user's later conversions, add model weights and register the view."""
    data = MarketingData(spark, data_dir)
    journeys_df = journeys.journeys_from_log(data.log, data.conversions)
    return cast_report_types(attribute.register_journey_view(journeys_df))


def journey_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first eight journey rows to spot-check the weights."""
    data = MarketingData(spark, data_dir)
    return cast_report_types(journeys.journey_preview(data.log, data.conversions))


def attribution_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-touch, last-touch and linear revenue per channel without writing output."""
    data = MarketingData(spark, data_dir)
    credit = credit_by(data.log, data.conversions, "channel")
    return cast_report_types(attribution.attribution_models(credit))


def attribute_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the tables, run the attribution stage on the clean files, and return its output."""
    data = MarketingData(spark, data_dir)
    layout = OutputLayout(spark, output_dir or new_work_dir(spark, "attribution"))
    write_clean_data(data.log, data.orders, data.spend, layout.clean_dir)
    attribute.run_attribution(layout.clean_dir, layout.warehouse, layout.models_dir)
    return cast_report_types(attribute.read_models(spark, layout.models_dir))


def attribution_by_sql(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the clean tables, then use SQL to rank channels by revenue within each model."""
    data = MarketingData(spark, data_dir)
    warehouse = Warehouse(spark, output_dir or new_work_dir(spark, "warehouse"))
    tables = {
        "touchpoints": clean_touches(data.log),
        "conversions": clean_conversions(data.orders),
    }
    attribute.save_tables(warehouse, tables)
    return cast_report_types(sql_route.query_ranked_models(warehouse))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's share of credit across the three models."""
    data = MarketingData(spark, data_dir)
    return attribution.compare_models(credited_touches(data.log, data.conversions))


def _compute_restatement(
    data: MarketingData, log: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Compare monthly credit from the initial load with credit from the given inputs."""
    tasks = {
        "before": partial(attribution.monthly_credit, data.log, data.conversions),
        "after": partial(attribution.monthly_credit, log, conversions),
    }
    return cast_report_types(
        attribution.restatement(**run_concurrently(data.spark, tasks))
    )


def attribution_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving touches change published revenue per model, month and channel."""
    data = MarketingData(spark, data_dir)
    return _compute_restatement(
        data, data.log.unionByName(data.late_log), data.conversions
    )


def order_change_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how refunds, deletions and other order changes affect published revenue."""
    data = MarketingData(spark, data_dir)
    snapshot = orders.export_to_versions(data.orders)
    upserts = materialize(orders.get_newer_versions(snapshot, data.order_changes))
    current_orders = orders.drop_deleted_orders(
        orders.upsert_versions(snapshot, upserts)
    )
    return _compute_restatement(
        data, data.log, materialize(completed_conversions(current_orders))
    )
