"""Attribution within lookback windows.

Each conversion adds probe rows to its user's timeline: one at the conversion time (``edge`` 0) and
one at the start of each window. A channel's touch count in a window is the difference between its
running counts at two probes, so the cost per conversion scales with the user's distinct channels
rather than their touches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.numbers import ratio, sum_or_zero
from touchledger.functions.times import DAY, epoch_micros
from touchledger.operators.cleaning import (
    filter_timed_conversions,
    filter_timed_touches,
)
from touchledger.operators.frames import union_by_name
from touchledger.operators.journeys import prefilter_buyers
from touchledger.operators.skew import repartition_for_row_count, plan_slices
from touchledger.operators.timeline import NEAREST, SUM, Timeline, later, running
from touchledger.sources.storage import materialize

LOOKBACK_DAYS = (1, 7, 30, 90)


def _build_probes(
    touches: DataFrame, conversions: DataFrame, days: Sequence[int]
) -> DataFrame:
    """Build one probe per user, conversion time, channel seen by that time and window boundary.

    Probes sort after touches with the same timestamp, so window-start probes are placed one
    microsecond earlier to make the boundary inclusive.
    """
    conversion_totals = conversions.groupBy(
        "user_id", epoch_micros("conversion_timestamp").alias("converted")
    ).agg(
        F.count("*").alias("orders"),
        sum_or_zero("revenue").cast("double").alias("revenue"),
    )
    user_channels = touches.groupBy("user_id", "channel").agg(
        F.min("micros").alias("first_touched")
    )
    conversion_channels = materialize(
        plan_slices(conversions, "user_id")
        .salted_join(conversion_totals, user_channels)
        .where(F.col("first_touched") <= F.col("converted"))
        .drop("first_touched")
    )
    probes = conversion_channels.withColumn(
        "edge", F.explode(F.lit([0, *days]).cast("array<bigint>"))
    )
    offset_micros = F.when(F.col("edge") > 0, F.col("edge") * DAY + 1).otherwise(0)
    return probes.withColumn("micros", F.col("converted") - offset_micros)


def _deduplicate_touches(events: DataFrame, owner: Sequence[str]) -> DataFrame:
    """Deduplicate touches, keeping the lowest ``log_id``. Probes are unique and pass through."""
    min_aggs = (
        F.min(name).alias(name) for name in ("log_id", "converted", "orders", "revenue")
    )
    return events.groupBy(*owner, "micros", "channel", "edge").agg(*min_aggs)


def _evaluate_probes(touches: DataFrame, probes: DataFrame) -> DataFrame:
    """Add the channel's running touch count (``seen``) and adjacent touches to each probe.

    All probes for a conversion end up in the same partition.
    """
    is_touch = F.isnull("edge")
    touch_sort_key = F.when(is_touch, F.struct("micros", "log_id", "channel"))
    events = Timeline.of(
        union_by_name([touches, probes]),
        "user_id",
        ["micros", "log_id"],
        _deduplicate_touches,
    )
    scanned = events.scan(
        ["channel"],
        seen=running(SUM, is_touch.cast("int")),
        preceding=running(NEAREST, touch_sort_key),
        following=later(NEAREST, touch_sort_key),
    )
    return repartition_for_row_count(
        scanned.rows.where(~is_touch), events.slicing.total_rows, "user_id", "converted"
    )


def lookback_credit(
    log: DataFrame, conversions: DataFrame, days: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution per lookback window and channel."""
    touches = prefilter_buyers(filter_timed_touches(log), conversions).select(
        "user_id", epoch_micros("touch_timestamp").alias("micros"), "channel", "log_id"
    )
    probes = _evaluate_probes(
        touches, _build_probes(touches, filter_timed_conversions(conversions), days)
    )

    channel_window = Window.partitionBy("user_id", "converted", "channel").orderBy(
        "edge"
    )
    active_channels = probes.withColumns(
        {
            "touches": F.first("seen").over(channel_window) - F.col("seen"),
            "earliest": F.col("following"),
            "latest": F.first("preceding").over(channel_window),
        }
    ).where(F.col("touches") > 0)
    journey_window = Window.partitionBy("user_id", "converted", "edge")
    revenue = F.col("revenue")
    is_first_touch = F.col("earliest") == F.min("earliest").over(journey_window)
    is_last_touch = F.col("latest") == F.max("latest").over(journey_window)
    credit_columns = {
        "first_touch_revenue": F.when(is_first_touch, revenue),
        "last_touch_revenue": F.when(is_last_touch, revenue),
        "linear_revenue": revenue
        * ratio("touches", F.sum("touches").over(journey_window)),
    }
    return (
        active_channels.withColumns(credit_columns)
        .groupBy(F.col("edge").alias("lookback_days"), "channel")
        .agg(
            F.sum("orders").alias("conversions"),
            *(sum_or_zero(c).alias(c) for c in credit_columns)
        )
    )
