"""Incremental table updates from new batches.

Every merge commits atomically, rewrites only the affected keys, and is idempotent, so an
interrupted merge can be recovered by rerunning it.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger import schemas
from touchledger.functions.weights import touch_position
from touchledger.operators import star
from touchledger.operators.cleaning import (
    TOUCH_KEY,
    TOUCH_ORDER,
    completed_conversions,
    current_spend,
    dedupe_touches,
    number_histories,
    sequence_touches,
    touch_histories,
)
from touchledger.operators.frames import (
    broadcast_if_small,
    broadcast_or_salt,
    conform_to_schema,
    null_safe_join,
    union_by_name,
    filter_by_keys,
)
from touchledger.operators.journeys import wall_clock_journeys
from touchledger.operators.orders import (
    export_to_versions,
    drop_deleted_orders,
    get_newer_versions,
    upsert_versions,
)
from touchledger.operators.skew import lookup_join
from touchledger.operators.spend import spend_summary
from touchledger.operators.timeline import SUM, Timeline, running
from touchledger.plans.concurrency import run_concurrently
from touchledger.sources.keyed_table import KeyedTable
from touchledger.sources.storage import materialize, stage_as_parquet
from touchledger.sources.warehouse import write_data_set


def touch_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the clean touch table with ``touch_seq``; :func:`numbered_touches` adds totals."""
    return KeyedTable(spark, location, schemas.SEQUENCED_TOUCHES, TOUCH_KEY)


def numbered_touches(touches: DataFrame) -> DataFrame:
    """Add ``total_touches`` and ``touch_position`` to complete user histories.

    The total is the user's highest ``touch_seq``. It is derived on read because storing it on every
    row would force each new touch to rewrite the user's whole history. The input is staged as
    Parquet so that the table's changes are applied only once.
    """
    touches = stage_as_parquet(touches)
    totals = touches.groupBy("user_id").agg(F.max("touch_seq").alias("total_touches"))
    position = touch_position("touch_seq", "total_touches")
    with_totals = lookup_join(touches, totals, "user_id", "left")
    return with_totals.withColumn("touch_position", position).select(
        *schemas.NUMBERED_TOUCHES.names
    )


def _get_touch_upserts(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return a batch's new or changed touches plus the same users' later touches, resequenced."""
    incoming = materialize(dedupe_touches(batch))
    matched = filter_by_keys(existing, incoming.select(*TOUCH_KEY))
    matched = matched.select(*TOUCH_KEY, F.col("log_id").alias("held_id"))
    needs_upsert = F.coalesce(F.col("log_id") < F.col("held_id"), F.lit(True))
    changes = materialize(
        null_safe_join(incoming, matched, TOUCH_KEY, "left").where(needs_upsert)
    )
    known = changes.where(F.isnotnull("user_id"))
    anonymous = changes.where(F.isnull("user_id"))

    cutoffs = known.groupBy("user_id").agg(
        F.min("touch_timestamp").alias("changed_from")
    )
    affected, cutoffs, salt_cols = broadcast_or_salt(existing, cutoffs, "user_id")
    joined = affected.join(cutoffs, ["user_id", *salt_cols])
    in_tail = F.isnull("touch_timestamp") | (
        F.col("touch_timestamp") >= F.col("changed_from")
    )
    in_tail = F.coalesce(in_tail, F.lit(False))
    seq_offsets = (
        joined.where(~in_tail)
        .groupBy("user_id")
        .agg(F.max("touch_seq").alias("before"))
    )
    tails = materialize(
        union_by_name([joined.where(in_tail), known]).select(*schemas.TOUCH_LOG.names)
    )
    histories = touch_histories(tails).scan(touch_seq=running(SUM, F.lit(1)))
    resequenced = histories.slicing.salted_join(histories.rows, seq_offsets, "left")
    touch_seq = F.col("touch_seq") + F.zeroifnull("before")
    upserts = union_by_name([resequenced.withColumn("touch_seq", touch_seq), anonymous])
    return conform_to_schema(upserts, schemas.SEQUENCED_TOUCHES)


def merge_touches(table: KeyedTable, batch: DataFrame) -> None:
    """Merge raw log rows into the touch table, resequencing each user from their earliest change.

    The result matches cleaning all batches together. On a ``log_id`` tie, the existing row is kept.
    """
    if table.exists():
        table.upsert(_get_touch_upserts(table.read(), batch))
    else:
        table.overwrite(sequence_touches(batch))


def order_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table holding the current version of each CRM order.

    It is clustered by ID range because orders with nearby IDs are of similar age.
    """
    id_range = "shiftright(conversion_id, 16)"
    return KeyedTable(
        spark, location, schemas.CURRENT_ORDERS, ["conversion_id"], cluster=id_range
    )


def load_orders(table: KeyedTable, export: DataFrame) -> None:
    """Overwrite the order table with a full CRM export."""
    table.overwrite(export_to_versions(export))


def merge_order_changes(table: KeyedTable, changes: DataFrame) -> None:
    """Apply CDC inserts, updates and deletes, tolerating duplicate and out-of-order events."""
    table.upsert(get_newer_versions(table.read_near(changes), changes))


@dataclass(frozen=True)
class FactStore:
    """The attribution fact table and its two source tables."""

    touches: KeyedTable
    orders: KeyedTable
    fact: KeyedTable

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Self:
        """Return a store with all three tables under ``location``."""
        return cls(
            touch_table(spark, f"{location}/touches"),
            order_table(spark, f"{location}/orders"),
            KeyedTable(
                spark, f"{location}/fact", schemas.FACT_ATTRIBUTION, ["user_id"]
            ),
        )

    def build(self, log: DataFrame, export: DataFrame) -> None:
        """Rebuild all three tables from a full touch log and a full CRM export."""
        run_concurrently(
            self.fact.spark,
            {
                "touches": lambda: self.touches.overwrite(sequence_touches(log)),
                "orders": lambda: load_orders(self.orders, export),
            },
        )
        self.fact.overwrite(_build_fact_rows(self.touches.read(), self.orders.read()))

    def apply(self, touch_batch: DataFrame, order_changes: DataFrame) -> None:
        """Recompute facts for users with new touches and for old and new owners of changed orders.

        The fact table is committed first so that, if its write fails, a rerun still sees the
        touches and order changes as pending and can identify the previous owners.
        """
        existing_touches = self.touches.read()
        existing_orders = self.orders.read()
        touch_upserts = materialize(_get_touch_upserts(existing_touches, touch_batch))
        candidate_orders = self.orders.read_near(order_changes)
        order_upserts = materialize(get_newer_versions(candidate_orders, order_changes))
        old_orders = filter_by_keys(
            candidate_orders, order_upserts.select("conversion_id")
        )
        user_ids = union_by_name(
            df.select("user_id") for df in (touch_upserts, old_orders, order_upserts)
        )
        affected_users = materialize(user_ids.dropna().distinct())

        upsert_keys = broadcast_if_small(touch_upserts.select(*TOUCH_KEY))
        unchanged = null_safe_join(existing_touches, upsert_keys, TOUCH_KEY, "anti")
        histories = materialize(
            filter_by_keys(union_by_name([unchanged, touch_upserts]), affected_users)
        )
        orders = materialize(
            filter_by_keys(
                upsert_versions(existing_orders, order_upserts), affected_users
            )
        )
        self.fact.replace(affected_users, _build_fact_rows(histories, orders))
        self.touches.upsert(touch_upserts)
        self.orders.upsert(order_upserts)


def _build_fact_rows(touches: DataFrame, orders: DataFrame) -> DataFrame:
    histories = number_histories(Timeline.of(touches, "user_id", TOUCH_ORDER))
    conversions = completed_conversions(drop_deleted_orders(orders))
    return star.fact_attribution(wall_clock_journeys(histories, conversions))


def campaign_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the campaign dimension table."""
    return KeyedTable(spark, location, schemas.DIM_CAMPAIGN, star.CAMPAIGN_KEY)


def insert_new_campaigns(table: KeyedTable, batch: DataFrame) -> int:
    """Insert the batch's new campaigns with new surrogate keys and return the previous max key."""
    existing = table.read()
    max_key = existing.agg(F.zeroifnull(F.max("campaign_key"))).first()[0]
    incoming = dedupe_touches(batch).select(*star.CAMPAIGN_KEY).distinct()
    new_campaigns = null_safe_join(incoming, existing, star.CAMPAIGN_KEY, "anti")
    table.upsert(star.dim_campaign(new_campaigns, first_key=max_key + 1))
    return max_key


def spend_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table holding the latest platform report per ad and day, clustered by day."""
    key = ["ad_id", "spend_date"]
    return KeyedTable(
        spark, location, schemas.CURRENT_SPEND, key, cluster="unix_date(spend_date)"
    )


def merge_spend_reports(table: KeyedTable, batch: DataFrame) -> None:
    """Upsert platform reports, keeping the highest ``report_id`` per key across all batches."""
    first_report_id = F.min("first_report_id").alias("first_report_id")
    incoming = materialize(
        current_spend(batch, F.min("report_id").alias("first_report_id"))
    )
    existing = filter_by_keys(table.read_near(incoming), incoming.select(*table.key))
    table.upsert(current_spend(union_by_name([existing, incoming]), first_report_id))


def publish_spend_summary(table: KeyedTable, location: str) -> DataFrame:
    """Overwrite the per-channel spend summary and return the written data."""
    return write_data_set(spend_summary(table.read()), location)
