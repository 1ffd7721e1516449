"""Attribution models that weight touches within each conversion's journey.

The models use forward and backward timeline scans to avoid joining touches to conversions. The
forward scan computes each conversion's journey statistics and per-touch credit. The backward scan
sums the credit that each touch receives from subsequent conversions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.numbers import ratio, sum_or_zero
from touchledger.functions.times import DAY, SECOND, epoch_micros, micros_between
from touchledger.operators.attribution import explode_by_model
from touchledger.operators.cleaning import filter_timed_touches
from touchledger.operators.journeys import (
    is_touch,
    journey_timeline,
    touch_struct,
    touch_indicator,
)
from touchledger.operators.timeline import (
    MAX,
    NEAREST,
    SUM,
    Measure,
    Timeline,
    later,
    overall,
    running,
)
from touchledger.taxonomy import DIRECT_CHANNEL

HALF_LIFE_DAYS = 7.0
END_SHARE = 0.4

# Decay weights are computed relative to the start of a frame of this many half-lives to avoid
# overflowing a double. Touches near the end of a frame are also included in the next frame.
_FRAME = 768
_FRAME_OVERLAP = 100


def _revenue_or_zero() -> Column:
    return F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))


def _when_conversion(value: Column) -> Column:
    return F.when(F.col("is_conversion"), value)


def _total_by_campaign(
    df: DataFrame, conversions: Column, revenue: Column
) -> DataFrame:
    return df.groupBy("channel", "campaign").agg(
        sum_or_zero(conversions).alias("attributed_conversions"),
        sum_or_zero(revenue).alias("attributed_revenue"),
    )


def _with_latest_touch(
    events: Timeline, *touch_columns: str, **measures: Measure
) -> Timeline:
    """Add the running touch count (``depth``) and ``latest`` touch, keeping only journey events."""
    scanned = events.scan(
        depth=running(SUM, touch_indicator()),
        latest=running(NEAREST, touch_struct(*touch_columns)),
        last_converted=overall(MAX, _when_conversion(F.col("time"))),
        **measures,
    )
    return scanned.where(
        (F.col("depth") > 0) & (F.col("time") <= F.col("last_converted"))
    )


def journey_credit(events: Timeline) -> DataFrame:
    """Compute ``<model>_revenue`` and ``linear_conversions`` for each channel in any journey.

    In a single-touch journey the touch is both first and last, so all models have the same total.
    """
    journeys = _with_latest_touch(events, "channel").scan(
        later_revenue=later(SUM, "revenue"),
        owed_conversions=later(SUM, ratio("orders", "depth")),
        owed_revenue=later(SUM, ratio("revenue", "depth")),
    )
    is_first_touch = is_touch() & (F.col("depth") == 1)
    return journeys.rows.groupBy(F.col("latest.channel").alias("channel")).agg(
        sum_or_zero(F.when(is_first_touch, F.col("later_revenue"))).alias(
            "first_touch_revenue"
        ),
        sum_or_zero("revenue").alias("last_touch_revenue"),
        sum_or_zero(F.when(is_touch(), F.col("owed_revenue"))).alias("linear_revenue"),
        sum_or_zero(F.when(is_touch(), F.col("owed_conversions"))).alias(
            "linear_conversions"
        ),
    )


def conversion_scoped_models(log: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return unrounded attributed revenue and percentage of credit per model and channel."""
    credit = journey_credit(journey_timeline(filter_timed_touches(log), conversions))
    # All models have the same total. Use last touch, a decimal, so that a zero total is exact.
    total = F.sum("last_touch_revenue").over(Window.partitionBy())
    unpivoted = credit.withColumn("total", total).select(
        explode_by_model(
            attributed_revenue=lambda model: F.col(f"{model}_revenue").cast("double")
        ),
        "channel",
        "total",
    )
    pct_credit = 100 * ratio("attributed_revenue", "total")
    return unpivoted.select(
        "model", "channel", "attributed_revenue", pct_credit.alias("pct_credit")
    )


def position_based_credit(
    log: DataFrame, conversions: DataFrame, end_share: float = END_SHARE
) -> DataFrame:
    """Compute position-based (U-shaped) attribution per channel and campaign.

    The first and last touches each receive ``end_share``, and middle touches split the remainder.
    Journeys of one or two touches are split equally.
    """
    depth = F.col("depth")
    end_weight = F.when(depth > 2, end_share).otherwise(0.5)
    middle_weight = F.when(depth > 2, (1 - 2 * end_share) / (depth - 2)).otherwise(0.0)
    metrics = {
        "conversions": F.col("orders"),
        "revenue": _when_conversion(_revenue_or_zero()),
    }

    events = journey_timeline(filter_timed_touches(log), conversions)
    journeys = _with_latest_touch(events, "channel", "campaign").scan(
        **{
            f"opening_{name}": later(SUM, value * end_weight)
            for name, value in metrics.items()
        },
        **{
            f"middle_{name}": later(SUM, value * middle_weight)
            for name, value in metrics.items()
        },
    )

    def compute_credit(metric: str) -> Column:
        # Every touch after the first gets the middle weight. The conversion row adds the
        # difference needed to give its last touch the end weight.
        return (
            F.when(
                F.col("is_conversion"), metrics[metric] * (end_weight - middle_weight)
            )
            .when(depth == 1, F.col(f"opening_{metric}"))
            .otherwise(F.col(f"middle_{metric}"))
        )

    attributed = journeys.rows.withColumns(
        {"channel": F.col("latest.channel"), "campaign": F.col("latest.campaign")}
    )
    return _total_by_campaign(
        attributed, compute_credit("conversions"), compute_credit("revenue")
    )


def time_decay_credit(
    log: DataFrame, conversions: DataFrame, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Compute time-decay attribution per channel and campaign, halving weights every half-life.

    The conversion time cancels out when weights are normalized, so each touch has a fixed weight of
    ``2 ** t``, where ``t`` is its time in half-lives. A journey's total weight is a running sum.
    """
    half_lives = F.col("half_lives")
    frame = F.floor(F.col("latest.half_lives") / _FRAME)
    in_overlap = is_touch() & (half_lives - frame * _FRAME >= _FRAME - _FRAME_OVERLAP)
    frames = F.sequence(frame, frame + in_overlap.cast("int"))
    weight = F.when(is_touch(), F.pow(2.0, half_lives - F.col("frame") * _FRAME))

    events = journey_timeline(filter_timed_touches(log), conversions).with_columns(
        half_lives=epoch_micros("time") / (half_life_days * DAY)
    )
    touches = (
        _with_latest_touch(events, "half_lives")
        .with_columns(frame=F.explode(frames))
        .with_columns(weight=weight)
        .scan(["frame"], journey_weight=running(SUM, "weight"))
        .scan(
            ["frame"],
            owed_conversions=later(SUM, ratio("orders", "journey_weight")),
            owed_revenue=later(SUM, ratio("revenue", "journey_weight")),
        )
        .rows.where(is_touch())
    )
    return _total_by_campaign(
        touches,
        F.col("weight") * F.col("owed_conversions"),
        F.col("weight") * F.col("owed_revenue"),
    )


def repeat_purchases(log: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute linear attribution per channel for ``new`` and ``repeat`` purchases.

    Each purchase ends a journey, so only touches since the previous purchase receive credit.
    """
    purchase = _when_conversion(
        F.struct("depth", "orders", _revenue_or_zero().alias("revenue"))
    )
    touches = (
        journey_timeline(filter_timed_touches(log), conversions)
        .scan(depth=running(SUM, touch_indicator()))
        .scan(
            settled=running(NEAREST, _when_conversion(F.col("depth"))),
            purchase=later(NEAREST, purchase),
        )
        .rows.where(is_touch() & F.isnotnull("purchase"))
    )
    journey_length = F.col("purchase.depth") - F.coalesce("settled", F.lit(0))
    purchase_type = F.when(F.isnull("settled"), "new").otherwise("repeat")
    return touches.groupBy(purchase_type.alias("purchase_type"), "channel").agg(
        F.sum(ratio("purchase.orders", journey_length)).alias("attributed_conversions"),
        F.sum(ratio("purchase.revenue", journey_length)).alias("attributed_revenue"),
    )


def assisted_conversions(log: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute last-touch (closed) and assisted conversions and revenue per channel."""
    events = journey_timeline(filter_timed_touches(log), conversions)
    sliced_events = _with_latest_touch(
        events,
        "channel",
        later_orders=later(SUM, "orders"),
        later_revenue=later(SUM, "revenue"),
    ).sliced
    # A channel assists every conversion after its first touch, except those closed by that touch.
    assisted_agg = F.min(F.struct("depth", "later_orders", "later_revenue"))
    closed_aggs = [F.sum(name).alias(name) for name in ("orders", "revenue")]
    by_slice = sliced_events.groupBy(
        *events.slicing.columns, F.col("latest.channel").alias("channel")
    )
    user_totals = (
        events.slicing.gather(
            by_slice.agg(*closed_aggs, assisted_agg.alias("rest")), "channel"
        )
        .groupBy("user_id", "channel")
        .agg(*closed_aggs, F.min("rest").alias("rest"))
    )
    channel_totals = user_totals.groupBy("channel").agg(
        sum_or_zero("orders").alias("closed_conversions"),
        sum_or_zero("revenue").alias("closed_revenue"),
        sum_or_zero("rest.later_orders").alias("assisted_conversions"),
        sum_or_zero("rest.later_revenue").alias("assisted_revenue"),
    )
    return channel_totals.withColumn(
        "assist_ratio", ratio("assisted_conversions", "closed_conversions")
    )


def closing_channels(log: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return conversion ``time``, ``orders`` and ``revenue`` with the last-touch ``channel``."""
    events = journey_timeline(filter_timed_touches(log), conversions)
    scanned = events.scan(latest=running(NEAREST, touch_struct("channel"))).rows
    attributed = scanned.where(F.col("is_conversion") & F.isnotnull("latest"))
    return attributed.select("user_id", "time", "orders", "revenue", "latest.channel")


def last_non_direct_touch(
    log: DataFrame, conversions: DataFrame, direct_channel: str = DIRECT_CHANNEL
) -> DataFrame:
    """Return every conversion with its last non-direct touch, falling back to its last touch."""
    touch = touch_struct("log_id", "channel", "campaign", "time")
    events = journey_timeline(filter_timed_touches(log), conversions).scan(
        marketed=running(NEAREST, F.when(F.col("channel") != direct_channel, touch)),
        latest=running(NEAREST, touch),
    )
    last_touches = events.rows.where("is_conversion").select(
        "user_id",
        F.col("time").alias("conversion_timestamp"),
        F.coalesce("marketed", "latest").alias("touch"),
    )
    attributed = events.slicing.salted_join(
        conversions, last_touches, "left", on=["user_id", "conversion_timestamp"]
    )
    return attributed.select(
        "conversion_id",
        "user_id",
        "revenue",
        "touch.log_id",
        "touch.channel",
        "touch.campaign",
        (micros_between("touch.time", "conversion_timestamp") / SECOND).alias(
            "lag_seconds"
        ),
    )
