"""Build journeys: a user's touches at or before one of their conversions.

:func:`user_journeys` returns every touch-conversion pair, for outputs that need that grain.
Reports use :func:`journey_timeline` instead, whose size is O(touches + conversions) rather than
O(touches * conversions).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.times import localize_time
from touchledger.functions.weights import model_weights
from touchledger.operators.cleaning import (
    TOUCH_ORDER,
    dedupe_touches,
    number_histories,
    earliest_row_aggregates,
    filter_timed_conversions,
    filter_timed_touches,
)
from touchledger.operators.frames import apply_bloom_filter, union_by_name
from touchledger.operators.skew import SlicePlan, plan_slices
from touchledger.operators.timeline import Timeline
from touchledger.taxonomy import LOCAL_ZONE

JOURNEY_COLUMNS = (
    "log_id",
    "user_id",
    "touch_time",
    "channel",
    "campaign",
    "touch_seq",
    "total_touches",
    "touch_position",
    "conversion_id",
    "converted_at",
    "revenue",
    "linear_weight",
    "first_touch_weight",
    "last_touch_weight",
)

# Touches sort before a conversion with the same timestamp, so they are included in its journey.
EVENT_ORDER = ("time", "is_conversion", "log_id", "channel")


def is_touch() -> Column:
    """Return whether a timeline event is a touch."""
    return ~F.col("is_conversion")


def touch_struct(*columns: str) -> Column:
    """Return a struct of the given columns for touch events and null for conversion events."""
    return F.when(is_touch(), F.struct(*columns))


def touch_indicator() -> Column:
    """Return 1 for touch events and 0 for conversion events."""
    return is_touch().cast("int")


def journey_events(log: DataFrame, conversions: DataFrame) -> DataFrame:
    """Union known users' touches and timestamped conversions into one event table."""
    touch_events = log.where(F.isnotnull("user_id")).select(
        "user_id",
        F.col("touch_timestamp").alias("time"),
        F.lit(False).alias("is_conversion"),
        "channel",
        "log_id",
        "campaign",
    )
    conversion_events = filter_timed_conversions(conversions).select(
        "user_id",
        F.col("conversion_timestamp").alias("time"),
        F.lit(True).alias("is_conversion"),
        F.lit(1).alias("orders"),
        "revenue",
    )
    return union_by_name([touch_events, conversion_events])


def merge_events(events: DataFrame, owner: Sequence[str] = ("user_id",)) -> DataFrame:
    """Deduplicate touches and sum conversions with the same timestamp, which share a journey.

    If the events have a ``price`` column, it is included in the grouping key.
    """
    group_keys = (
        *owner,
        "time",
        "is_conversion",
        "channel",
        *{"price"}.intersection(events.columns),
    )
    sum_columns = (
        name
        for name in events.columns
        if name not in (*group_keys, "log_id", "campaign")
    )
    return events.groupBy(*group_keys).agg(
        *earliest_row_aggregates(), *(F.sum(c).alias(c) for c in sum_columns)
    )


def event_timeline(log: DataFrame, conversions: DataFrame) -> Timeline:
    """Build a timeline of each user's touches and conversions, with null timestamps last.

    Touch events have ``channel``, ``log_id`` and ``campaign``. Conversion events have ``orders``
    and their summed ``revenue``. The other columns are null.
    """
    events = journey_events(log, conversions)
    return Timeline.of(events, "user_id", EVENT_ORDER, merge_events)


def prefilter_buyers(log: DataFrame, conversions: DataFrame) -> DataFrame:
    """Drop most non-converting users with a Bloom filter before the shuffle.

    False positives are removed downstream, after the shuffle.
    """
    return apply_bloom_filter(log, conversions, "user_id")


def journey_timeline(
    log: DataFrame,
    conversions: DataFrame,
    *metric_dfs: DataFrame,
    by_price: bool = False
) -> Timeline:
    """Build a prefiltered :func:`event_timeline` for queries that ignore non-converting users.

    ``metric_dfs`` add extra metrics to conversion events, keyed by ``user_id`` and ``time``. With
    ``by_price``, conversion events are also grouped by per-order revenue, stored in ``price``.
    """
    slice_plan = plan_slices(journey_events(log, conversions), "user_id", "time")
    events = journey_events(prefilter_buyers(log, conversions), conversions)
    if by_price:
        events = events.withColumn("price", F.col("revenue"))
    metric_events = (df.withColumn("is_conversion", F.lit(True)) for df in metric_dfs)
    return Timeline.cut(
        union_by_name([events, *metric_events]), slice_plan, EVENT_ORDER, merge_events
    )


def first_touches(log: DataFrame) -> DataFrame:
    """Return the ``first_touched`` time and ``channel`` of each user's first timestamped touch."""
    first_touch = F.min(F.struct("touch_timestamp", "log_id", "channel"))
    return (
        filter_timed_touches(log)
        .groupBy("user_id")
        .agg(
            first_touch["touch_timestamp"].alias("first_touched"),
            first_touch["channel"].alias("channel"),
        )
    )


def acquisitions(log: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return users whose first touch is at or before their first conversion.

    ``channel`` and ``first_touched`` describe the touch, and ``won_at`` is the conversion time.
    """
    first_touch = F.min(touch_struct("time", "log_id", "channel"))
    users = (
        journey_events(filter_timed_touches(log), conversions)
        .groupBy("user_id")
        .agg(
            first_touch["channel"].alias("channel"),
            first_touch["time"].alias("first_touched"),
            F.min(F.when(F.col("is_conversion"), F.col("time"))).alias("won_at"),
        )
    )
    return users.where(F.col("first_touched") <= F.col("won_at"))


def _join_touches_to_conversions(
    touches: Timeline, conversions: DataFrame, time_column: str
) -> DataFrame:
    """Join touches to conversions at or after them, handling user skew on both sides.

    Each conversion is replicated only to its user's slices that start at or before it.
    """
    conversions = conversions.dropna(subset=["user_id", time_column])
    replicated_conversions = touches.slicing.label_up_to(conversions, time_column)
    weighted_touches = touches.sliced.withColumns(model_weights())
    slice_plan = plan_slices(conversions, "user_id")
    pairs = slice_plan.salted_join(
        replicated_conversions, weighted_touches, on=touches.slicing.columns
    )
    return pairs.where(F.col(touches.order[0]) <= F.col(time_column)).select(
        *JOURNEY_COLUMNS
    )


def plan_touchpoint_slices(touchpoints: DataFrame) -> SlicePlan:
    """Build a slice plan for the stored, cleaned touches of known users."""
    return plan_slices(
        touchpoints.where(F.isnotnull("user_id")), "user_id", "touch_time"
    )


def user_journeys(
    touchpoints: DataFrame, conversions: DataFrame, slice_plan: SlicePlan | None = None
) -> DataFrame:
    """Join stored clean touches to clean conversions at or after them and add model weights."""
    touches = Timeline.cut(
        touchpoints, slice_plan or plan_touchpoint_slices(touchpoints), ["touch_time"]
    )
    return _join_touches_to_conversions(touches, conversions, "converted_at")


def wall_clock_journeys(
    numbered_touches: Timeline, conversions: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Build :func:`user_journeys` from numbered touches and conversions in wall-clock time."""
    touches = numbered_touches.with_columns(
        touch_time=localize_time("touch_timestamp", zone)
    )
    localized = conversions.withColumn(
        "converted_at", localize_time("conversion_timestamp", zone)
    )
    return _join_touches_to_conversions(touches, localized, "conversion_timestamp")


def journeys_from_log(
    log: DataFrame, conversions: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Build :func:`user_journeys` from the raw log, shuffling buyers' rows only once."""
    known_user_log = log.where(F.isnotnull("user_id"))
    slice_plan = plan_slices(known_user_log, "user_id", "touch_timestamp")
    buyer_touches = Timeline.cut(
        prefilter_buyers(known_user_log, conversions),
        slice_plan,
        TOUCH_ORDER,
        dedupe_touches,
    )
    return wall_clock_journeys(number_histories(buyer_touches), conversions, zone)


def journey_preview(
    log: DataFrame, conversions: DataFrame, limit: int = 8
) -> DataFrame:
    """Return the first ``limit`` touch-conversion pairs, ordered by user, conversion and touch.

    These can only come from the first ``limit`` users with a journey and their first ``limit``
    touches, so no other pairs are built.
    """
    time_bounds = (
        journey_events(log, conversions)
        .groupBy("user_id")
        .agg(
            F.min(F.when(is_touch(), F.col("time"))).alias("first_touched"),
            F.max(F.when(F.col("is_conversion"), F.col("time"))).alias(
                "last_converted"
            ),
        )
    )
    eligible_users = time_bounds.where(
        F.col("first_touched") <= F.col("last_converted")
    )
    is_preview_user = F.col("user_id").isin(
        [row.user_id for row in eligible_users.orderBy("user_id").take(limit)]
    )
    sort_columns = ("user_id", "conversion_id", "touch_seq", "revenue")
    return (
        journeys_from_log(
            log.where(is_preview_user), conversions.where(is_preview_user)
        )
        .where(F.col("touch_seq") <= limit)
        .orderBy(*map(F.asc_nulls_last, sort_columns))
        .limit(limit)
        .drop("log_id", "touch_time", "conversion_id", "converted_at")
    )
