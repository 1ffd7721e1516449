"""Apply a change data capture (CDC) feed to CRM orders.

An order *version* is an order row with the ``last_change_id`` and ``changed_at`` of the change that
produced it. Both are null for exported rows. Deleted orders are kept as tombstones (``is_deleted``)
so that an older change cannot restore them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger import schemas
from touchledger.operators.frames import (
    broadcast_if_small,
    conform_to_schema,
    union_by_name,
)


def export_to_versions(export: DataFrame) -> DataFrame:
    """Convert a CRM export to initial order versions with null change metadata."""
    versions = export.withColumns(
        {"last_change_id": F.lit(None), "changed_at": F.lit(None)}
    )
    return conform_to_schema(
        versions.withColumn("is_deleted", F.lit(False)), schemas.CURRENT_ORDERS
    )


def drop_deleted_orders(versions: DataFrame) -> DataFrame:
    """Filter out tombstones and drop the ``changed_at`` and ``is_deleted`` columns."""
    return versions.where(~F.col("is_deleted")).drop("changed_at", "is_deleted")


def get_newer_versions(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each order's latest change as a version, if it is newer than the current version."""
    value_columns = [
        name for name in schemas.CURRENT_ORDERS.names if name != "conversion_id"
    ]
    sequence_key = F.struct("changed_at", "last_change_id")
    latest_changes = (
        changes.withColumnRenamed("change_id", "last_change_id")
        .groupBy("conversion_id")
        .agg(F.max_by(F.struct(*value_columns), sequence_key).alias("latest"))
        .select("conversion_id", "latest.*")
    )
    applied_changes = versions.where(F.isnotnull("last_change_id")).select(
        "conversion_id", sequence_key.alias("applied")
    )
    is_newer = F.isnull("applied") | (sequence_key > F.col("applied"))
    return (
        latest_changes.join(applied_changes, "conversion_id", "left")
        .where(is_newer)
        .drop("applied")
    )


def upsert_versions(versions: DataFrame, stored_updates: DataFrame) -> DataFrame:
    """Upsert newer versions, replacing all existing rows with the same ``conversion_id``."""
    changed_ids = broadcast_if_small(stored_updates.select("conversion_id"))
    return union_by_name(
        [versions.join(changed_ids, "conversion_id", "anti"), stored_updates]
    )
