"""Reports that merge incremental batches into stored tables and return the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators.frames import cast_report_types
from touchledger.operators.orders import drop_deleted_orders
from touchledger.plans import incremental
from touchledger.sources.storage import new_work_dir
from touchledger.sources.tables import MarketingData


def merge_late_touches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the clean touches, merge in the late-arriving batch, and return the table."""
    data = MarketingData(spark, data_dir)
    table = incremental.touch_table(spark, output_dir or new_work_dir(spark, "touches"))
    incremental.merge_touches(table, data.log)
    incremental.merge_touches(table, data.late_log)
    return incremental.numbered_touches(table.read())


def apply_crm_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the CRM export, apply the CDC events, and return the non-deleted orders."""
    data = MarketingData(spark, data_dir)
    table = incremental.order_table(spark, output_dir or new_work_dir(spark, "orders"))
    incremental.load_orders(table, data.orders)
    incremental.merge_order_changes(table, data.order_changes)
    return cast_report_types(drop_deleted_orders(table.read()))


def refresh_fact_incrementally(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the fact table, apply late touches and order changes, and return per-row credit."""
    data = MarketingData(spark, data_dir)
    store = incremental.FactStore.at(
        spark, output_dir or new_work_dir(spark, "fact-store")
    )
    store.build(data.log, data.orders)
    store.apply(data.late_log, data.order_changes)
    detail_cols = (
        "campaign",
        "touch_seq",
        "total_touches",
        "touch_position",
        "revenue",
    )
    return cast_report_types(store.fact.read().drop(*detail_cols))


def extend_dim_campaign(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the campaign dimension, then insert and flag new campaigns from the late batch."""
    data = MarketingData(spark, data_dir)
    table = incremental.campaign_table(
        spark, output_dir or new_work_dir(spark, "campaigns")
    )
    incremental.insert_new_campaigns(table, data.log)
    previous_max_key = incremental.insert_new_campaigns(table, data.late_log)
    return table.read().withColumn("is_new", F.col("campaign_key") > previous_max_key)
