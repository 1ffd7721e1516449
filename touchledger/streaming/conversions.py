"""Streaming jobs over CRM records: daily totals, journey pairs, channel ROAS and status totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchledger import schemas
from touchledger.functions.kpis import average_order_value
from touchledger.functions.numbers import ratio, sum_or_zero
from touchledger.functions.times import DAY, SECOND, day_of, micros_between
from touchledger.operators.cleaning import (
    TOUCH_KEY,
    completed_conversions,
    dedupe_touches,
    filter_timed_conversions,
    filter_timed_touches,
)
from touchledger.operators.frames import (
    conform_to_schema,
    apply_bloom_filter,
    union_by_name,
    filter_by_keys,
)
from touchledger.operators.journey_models import journey_credit
from touchledger.operators.journeys import event_timeline
from touchledger.operators.orders import drop_deleted_orders, get_newer_versions
from touchledger.operators.profiling import daily_conversions
from touchledger.operators.skew import plan_slices
from touchledger.operators.timeline import Timeline
from touchledger.sources.keyed_table import KeyedTable
from touchledger.sources.storage import append_batch_idempotent, materialize
from touchledger.streaming.runner import StreamRunConfig

PAIR_LOOKBACK_DAYS = 30

_EVENT_KEY = ("user_id", "time", "is_conversion", "channel", "conversion_id")


def get_daily_conversions_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of conversions, revenue and average order value per local date."""
    return KeyedTable(spark, location, schemas.DAILY_CONVERSIONS, ["date"])


def track_daily_conversions(
    orders: DataFrame, table: KeyedTable, run_config: StreamRunConfig
) -> StreamingQuery:
    """Upsert the totals for each date affected by a micro-batch of CRM records."""
    avg_order_value = average_order_value("revenue").alias("avg_order_value")
    return run_config.upsert(
        daily_conversions(completed_conversions(orders), avg_order_value), table
    )


def _build_journey_events(touch_log: DataFrame, orders: DataFrame) -> DataFrame:
    touches = filter_timed_touches(touch_log).select(
        "user_id",
        F.col("touch_timestamp").alias("time"),
        F.lit(False).alias("is_conversion"),
        "channel",
    )
    conversions = filter_timed_conversions(completed_conversions(orders)).select(
        "user_id",
        F.col("conversion_timestamp").alias("time"),
        F.lit(True).alias("is_conversion"),
        "conversion_id",
    )
    return conform_to_schema(
        union_by_name([touches, conversions]), schemas.JOURNEY_EVENTS
    )


def _deduplicate_events(
    events: DataFrame, owner: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Deduplicate events, marking each as new only if it appeared in no earlier batch."""
    other_cols = events.drop(*owner, "is_new").columns
    return events.groupBy(*owner, *other_cols).agg(F.bool_and("is_new").alias("is_new"))


def _find_new_pairs(
    stored_events: DataFrame, batch_events: DataFrame, lookback_days: int
) -> DataFrame:
    """Return the touch-conversion pairs in which either event is first seen in this batch."""
    events = union_by_name(
        [
            stored_events.withColumn("is_new", F.lit(False)),
            batch_events.withColumn("is_new", F.lit(True)),
        ]
    )
    orders = apply_bloom_filter(
        events.where("is_conversion"), batch_events, "user_id"
    ).select(
        "conversion_id",
        "user_id",
        F.col("time").alias("conversion_timestamp"),
        "is_new",
    )
    conversions = materialize(
        _deduplicate_events(orders).withColumnRenamed("is_new", "is_new_order")
    )
    touch_log = events.where(~F.col("is_conversion")).select(
        "user_id", F.col("time").alias("touch_timestamp"), "channel", "is_new"
    )
    slice_plan = plan_slices(touch_log, "user_id", "touch_timestamp")
    buyer_touches = apply_bloom_filter(touch_log, conversions, "user_id")
    touches = Timeline.cut(
        buyer_touches, slice_plan, ["touch_timestamp"], _deduplicate_events
    )

    lookback_start = F.timestamp_add(
        "DAY", F.lit(-lookback_days), "conversion_timestamp"
    )
    lookback_windows = conversions.withColumn("since", lookback_start)
    conversion_slices = slice_plan.label_between(
        lookback_windows, "since", "conversion_timestamp"
    )
    lag_micros = micros_between("touch_timestamp", "conversion_timestamp")
    pairs = (
        plan_slices(conversions, "user_id")
        .salted_join(conversion_slices, touches.sliced, on=slice_plan.columns)
        .where(
            (F.col("is_new") | F.col("is_new_order"))
            & lag_micros.between(0, lookback_days * DAY)
        )
        .withColumn("lag_seconds", lag_micros / SECOND)
    )
    return conform_to_schema(pairs, schemas.JOURNEY_PAIRS)


def append_journey_pairs(
    touch_log: DataFrame,
    orders: DataFrame,
    location: str,
    run_config: StreamRunConfig,
    lookback_days: int = PAIR_LOOKBACK_DAYS,
) -> StreamingQuery:
    """Append each touch-conversion pair in the lookback window once, regardless of arrival order.

    Events never expire, so a state store would retain every row and require per-row lookups.
    Instead, both streams are stored in a date-clustered table under the checkpoint directory. Each
    batch reads only dates within the lookback range of its events and joins only its buyers' rows.
    """
    day_expr = "unix_date(date(time))"
    history_dir = f"{run_config.checkpoint}/history"
    history = KeyedTable(
        touch_log.sparkSession,
        history_dir,
        schemas.JOURNEY_EVENTS,
        _EVENT_KEY,
        cluster=day_expr,
    )
    day_offset = F.when(F.col("is_conversion"), -lookback_days).otherwise(lookback_days)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_events = materialize(batch_df)
        batch_days = batch_events.select(
            F.expr(day_expr).alias("day"), "is_conversion"
        ).distinct()
        stored_events = history.read(
            batch_days.select(F.explode(F.sequence("day", F.col("day") + day_offset)))
        )
        append_batch_idempotent(
            _find_new_pairs(stored_events, batch_events, lookback_days),
            location,
            batch_id,
        )
        history.append(batch_events, batch_id)

    return run_config.merge(
        _build_journey_events(touch_log, orders), history, process_batch
    )


def get_channel_roas_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of cumulative attribution and ROAS for each channel with a spend row."""
    return KeyedTable(spark, location, schemas.CHANNEL_ROAS, ["channel"])


def _compute_channel_roas(spend: DataFrame, attribution: DataFrame) -> DataFrame:
    metric_cols = ("attributed_conversions", "attributed_revenue")
    totals = attribution.groupBy("channel").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    channels = spend.select("channel", "total_spend").join(totals, "channel", "left")
    channel_metrics = channels.fillna(0.0, metric_cols)
    return channel_metrics.withColumn(
        "roas", ratio("attributed_revenue", "total_spend")
    )


def track_channel_roas(
    orders: DataFrame,
    touch_log: DataFrame,
    spend: DataFrame,
    table: KeyedTable,
    run_config: StreamRunConfig,
) -> StreamingQuery:
    """Attribute each incoming conversion linearly across its stored touches and update channel ROAS.

    The touch log is read once per start into a deduplicated history table, bucketed by user, under
    the checkpoint directory. Each batch reads only the buckets that contain its buyers.
    """
    touches = dedupe_touches(
        filter_timed_touches(touch_log).withColumn("campaign", F.lit(""))
    )
    history_dir = f"{run_config.checkpoint}/history"
    bucket_expr = "xxhash64(user_id)"
    history = KeyedTable(
        table.spark, history_dir, schemas.TOUCH_LOG, TOUCH_KEY, cluster=bucket_expr
    )
    history.overwrite(touches)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buyers = materialize(batch_df.select("user_id").distinct())
        events = event_timeline(
            materialize(filter_by_keys(history.read_near(buyers), buyers)), batch_df
        )
        attribution = journey_credit(events).select(
            "channel",
            F.col("linear_conversions").alias("attributed_conversions"),
            F.col("linear_revenue").alias("attributed_revenue"),
        )
        table.overwrite(
            _compute_channel_roas(spend, union_by_name([table.read(), attribution])),
            batch_id,
        )

    if not table.exists():
        table.overwrite(_compute_channel_roas(spend, table.read()))
    return run_config.merge(completed_conversions(orders), table, process_batch)


def get_status_totals_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of order counts and revenue per local date and status."""
    return KeyedTable(spark, location, schemas.STATUS_TOTALS, ["date", "status"])


def _build_status_deltas(orders: DataFrame, sign: int) -> DataFrame:
    return drop_deleted_orders(orders).select(
        day_of("conversion_timestamp").alias("date"),
        "status",
        F.lit(sign).alias("order_count"),
        (sign * F.col("revenue")).alias("revenue"),
    )


def _aggregate_status_totals(*dfs: DataFrame) -> DataFrame:
    totals = (
        union_by_name(dfs)
        .groupBy("date", "status")
        .agg(
            F.sum("order_count").alias("order_count"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    return totals.where(F.col("order_count") > 0)


def track_status_totals(
    changes: DataFrame,
    orders_table: KeyedTable,
    totals_table: KeyedTable,
    run_config: StreamRunConfig,
) -> StreamingQuery:
    """Apply the change feed to a preloaded orders table, retracting superseded rows from the totals.

    The totals are committed first. If the job stops between the two commits, the batch is replayed
    against the unchanged orders table and only that table is updated.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_orders = orders_table.read_near(batch_df)
        new_versions = materialize(get_newer_versions(stored_orders, batch_df))
        if not totals_table.has_batch(batch_id):
            old_versions = filter_by_keys(
                stored_orders, new_versions.select("conversion_id")
            )
            dfs = (
                totals_table.read(),
                _build_status_deltas(new_versions, 1),
                _build_status_deltas(old_versions, -1),
            )
            totals_table.overwrite(_aggregate_status_totals(*dfs), batch_id)
        orders_table.upsert(new_versions, batch_id)

    if not totals_table.exists():
        totals_table.overwrite(
            _aggregate_status_totals(_build_status_deltas(orders_table.read(), 1))
        )
    return run_config.merge(changes, orders_table, process_batch)
