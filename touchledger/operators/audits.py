"""Audits that explain discrepancies between attributed revenue and CRM revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.numbers import MONEY_TOTAL, sum_or_zero, round_to_cents
from touchledger.functions.times import day_of
from touchledger.functions.weights import linear_weight
from touchledger.operators.attribution import explode_by_model
from touchledger.operators.cleaning import touch_histories
from touchledger.operators.credit import credited_touches
from touchledger.operators.frames import union_by_name
from touchledger.operators.journeys import journey_timeline, touch_indicator
from touchledger.operators.skew import lookup_join
from touchledger.operators.timeline import SUM, Timeline, overall, running

HYPERACTIVE_TOUCHES = 200
HYPERACTIVE_TOUCHES_PER_HOUR = 20


def revenue_leakage(log: DataFrame, conversions: DataFrame) -> DataFrame:
    """Split completed revenue into credit and four loss categories per whole-history model."""
    events = journey_timeline(log, conversions).scan(
        depth=running(SUM, touch_indicator()), total=overall(SUM, touch_indicator())
    )
    total_touches = F.col("total")
    revenue = F.col("revenue")
    # Aggregate by history length first so that division and rounding happen once per length.
    revenue_by_length = (
        events.rows.where(F.col("is_conversion") & (F.col("depth") > 0))
        .groupBy("total")
        .agg(
            F.sum(revenue).alias("revenue"),
            F.sum(F.when(F.col("depth") == total_touches, revenue)).alias(
                "after_all_touches"
            ),
            F.sum(revenue * F.col("depth")).cast(MONEY_TOTAL).alias("paired_revenue"),
        )
    )
    sum_exprs = {
        "reached": revenue,
        "closed": F.when(total_touches > 1, F.col("after_all_touches")),
        "lone": F.when(total_touches == 1, F.col("after_all_touches")),
        "linear": F.col("paired_revenue") * linear_weight(total_touches),
        "unrounded": F.col("paired_revenue") / total_touches,
    }
    # A scale of 9 keeps the weighted sums exact and rounds off precision error from the divisions.
    decimal_type = "decimal(36,9)"
    completed_revenue = conversions.agg(
        sum_or_zero("revenue").cast(decimal_type)
    ).scalar()
    totals = revenue_by_length.agg(
        *(
            sum_or_zero(expr).cast(decimal_type).alias(name)
            for name, expr in sum_exprs.items()
        )
    ).withColumn("completed", completed_revenue)

    attributable, last_touch, single_touch, linear, unrounded = map(F.col, sum_exprs)

    def amount_by_model(default: Column, **overrides: Column):
        return lambda model: round_to_cents(overrides.get(model, default))

    zero = F.lit(0)
    return totals.select(
        explode_by_model(
            completed_revenue=amount_by_model(F.col("completed")),
            credited=amount_by_model(
                attributable, last_touch=last_touch, linear=linear
            ),
            no_journey=amount_by_model(F.col("completed") - attributable),
            lost_to_later_touches=amount_by_model(
                zero,
                last_touch=attributable - last_touch - single_touch,
                linear=attributable - unrounded,
            ),
            lost_to_lone_touch=amount_by_model(zero, last_touch=single_touch),
            lost_to_rounding=amount_by_model(zero, linear=unrounded - linear),
        )
    )


def unattributed_conversions(log: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return conversions with no preceding touch, each labeled with a ``reason``."""
    user_stats = (
        log.where(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            F.min("touch_timestamp").alias("first_touched"),
            F.count("*").alias("log_rows"),
        )
    )
    orders = conversions.select(
        "conversion_id", "user_id", "conversion_timestamp", "revenue"
    )
    reason = (
        F.when(F.isnull("user_id"), "no_user")
        .when(F.isnull("conversion_timestamp"), "no_time")
        .when(F.isnull("log_rows"), "never_touched")
        .when(F.col("first_touched") <= F.col("conversion_timestamp"), None)
        .otherwise("no_earlier_touch")
    )
    return (
        lookup_join(orders, user_stats, "user_id", "left")
        .select(*orders.columns, reason.alias("reason"))
        .where(F.isnotnull("reason"))
    )


def channel_coverage(
    log: DataFrame, conversions: DataFrame, spend: DataFrame, channels: DataFrame
) -> DataFrame:
    """Report each known channel's revenue and its presence in the spend and dimension tables."""
    channel_sources = [
        touch_histories(log).rows.select("channel", F.lit(1).alias("touches")),
        credited_touches(log, conversions).select("channel", "pairs", "linear_revenue"),
        spend.select("channel", F.lit(True).alias("booked")),
        channels.select("channel", F.lit(True).alias("listed")),
    ]
    return (
        union_by_name(channel_sources)
        .groupBy("channel")
        .agg(
            (F.count("booked") > 0).alias("has_spend_row"),
            (F.count("listed") > 0).alias("in_dimension"),
            F.count("touches").alias("touches"),
            sum_or_zero("pairs").alias("fact_rows"),
            round_to_cents(sum_or_zero("linear_revenue")).alias("linear_revenue"),
        )
    )


def hyperactive_users(
    log: DataFrame,
    conversions: DataFrame,
    max_touches: int = HYPERACTIVE_TOUCHES,
    max_per_hour: int = HYPERACTIVE_TOUCHES_PER_HOUR,
) -> DataFrame:
    """Return users who reach either threshold (e.g. bots, shared devices) with purchase totals.

    Each touch emits +1 at its timestamp and -1 an hour later. The sliding-window peak is the
    maximum running sum of these deltas, which takes linear time regardless of burst density.
    """
    candidates = (
        touch_histories(log.where(F.isnotnull("user_id")))
        .scan(touches=overall(SUM, F.lit(1)))
        .where(F.col("touches") >= min(max_touches, max_per_hour))
    )
    entry_time = F.col("touch_timestamp")
    exit_time = F.timestamp_add("HOUR", F.lit(1), entry_time)
    delta = entry_time.isNotNull().cast("int")
    deltas = candidates.rows.select(
        "user_id",
        "touches",
        day_of(entry_time).alias("day"),
        F.stack(F.lit(2), entry_time, delta, exit_time, -delta).alias("time", "step"),
    )
    sliding_counts = Timeline.cut(deltas, candidates.slicing, ["time", "step"]).scan(
        in_hour=running(SUM, "step")
    )
    flagged_users = (
        sliding_counts.rows.groupBy("user_id")
        .agg(
            F.max("touches").alias("touches"),
            F.max("in_hour").alias("peak_hour_touches"),
            F.count_distinct("day").alias("active_days"),
        )
        .where(
            (F.col("touches") >= max_touches)
            | (F.col("peak_hour_touches") >= max_per_hour)
        )
    )
    purchases = conversions.groupBy("user_id").agg(
        F.count("*").alias("conversions"), F.sum("revenue").alias("revenue")
    )
    return flagged_users.join(purchases, "user_id", "left").fillna(
        0, ["conversions", "revenue"]
    )
