"""Audience analytics: channel transitions, funnels, cohorts and time to conversion."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.labels import funnel_stage
from touchledger.functions.numbers import ratio, sum_or_zero
from touchledger.functions.times import HOUR, SECOND, micros_between, month_of
from touchledger.operators.cleaning import (
    dedupe_touches,
    filter_timed_conversions,
    filter_timed_touches,
    touch_histories,
)
from touchledger.operators.frames import null_safe_join, union_by_name
from touchledger.operators.journeys import acquisitions, event_timeline, first_touches
from touchledger.operators.skew import lookup_join
from touchledger.operators.timeline import (
    MAX,
    MIN,
    NEAREST,
    SUM,
    Timeline,
    earlier,
    overall,
    running,
)
from touchledger.sources.storage import materialize

LAG_QUANTILES = {"median_hours": 0.5, "p90_hours": 0.9}

_SAMPLE_BUCKETS = 1_000_000


def channel_transitions(log: DataFrame) -> DataFrame:
    """Compute transition counts, probabilities and mean gaps between users' consecutive touches."""
    previous = earlier(NEAREST, F.struct("channel", "touch_timestamp"))
    timeline = touch_histories(filter_timed_touches(log)).scan(previous=previous)
    gap_micros = micros_between("previous.touch_timestamp", "touch_timestamp")
    slice_totals = (
        timeline.sliced.where(F.isnotnull("previous"))
        .withColumns(
            {"from_channel": F.col("previous.channel"), "to_channel": F.col("channel")}
        )
        .groupBy(*timeline.slicing.columns, "from_channel", "to_channel")
        .agg(
            F.count("*").alias("steps"), F.sum(gap_micros.cast("double")).alias("gaps")
        )
    )
    counts = (
        timeline.slicing.gather(slice_totals, "from_channel", "to_channel")
        .groupBy("from_channel", "to_channel")
        .agg(
            F.sum("steps").alias("transitions"),
            F.count_distinct("user_id").alias("users"),
            (F.sum("gaps") / F.sum("steps") / SECOND).alias("mean_gap_seconds"),
        )
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_channel"))
    return counts.select(
        "from_channel",
        "to_channel",
        "transitions",
        "users",
        ratio("transitions", total_outgoing).alias("probability"),
        "mean_gap_seconds",
    )


def audience_overlap(log: DataFrame) -> DataFrame:
    """Compute audience sizes and the Jaccard index for each pair of channels that share users.

    Users are pre-aggregated by channel set before the sets are exploded into pairs.
    """
    channel_sets = (
        log.dropna(subset=["user_id", "channel"])
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("channel")).alias("channels"))
        .groupBy("channels")
        .count()
    )
    remaining_channels = F.slice("channels", F.col("place") + 1, F.size("channels"))
    pair_counts = materialize(
        channel_sets.select("*", F.posexplode("channels").alias("place", "channel_a"))
        .select("channel_a", F.explode(remaining_channels).alias("channel_b"), "count")
        .groupBy("channel_a", "channel_b")
        .agg(F.sum("count").alias("shared_users"))
    )
    is_self_pair = F.col("channel_a") == F.col("channel_b")
    overlaps = pair_counts.where(~is_self_pair)
    for side in "ab":
        audience_sizes = pair_counts.where(is_self_pair).select(
            f"channel_{side}", F.col("shared_users").alias(f"users_{side}")
        )
        overlaps = overlaps.join(audience_sizes, f"channel_{side}")
    union_size = F.col("users_a") + F.col("users_b") - F.col("shared_users")
    return overlaps.select(
        "channel_a",
        "channel_b",
        "users_a",
        "users_b",
        "shared_users",
        ratio("shared_users", union_size).alias("jaccard"),
    )


def funnel_progression(log: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count users who reach awareness, consideration, offer and purchase, by entry channel."""
    time = F.col("time")

    def when_stage(stage: str, value: Column = time) -> Column:
        return F.when(F.col("stage") == stage, value)

    events = (
        event_timeline(filter_timed_touches(log), conversions)
        .with_columns(stage=funnel_stage())
        .scan(
            aware_at=overall(MIN, when_stage("Awareness")),
            last_bought=overall(MAX, F.when(F.col("is_conversion"), time)),
        )
    )
    # To detect an offer between consideration and purchase, it is enough to check the latest offer
    # at or before the last purchase.
    users = (
        events.rows.where(time >= F.col("aware_at"))
        .groupBy("user_id")
        .agg(
            F.min(when_stage("Awareness", F.struct("time", "log_id", "channel"))).alias(
                "entry"
            ),
            F.min(F.when(time > F.col("aware_at"), when_stage("Consideration"))).alias(
                "considered"
            ),
            F.max(when_stage("Conversion")).alias("last_offer"),
            F.max(F.when(time <= F.col("last_bought"), when_stage("Conversion"))).alias(
                "last_taken"
            ),
        )
    )
    return users.groupBy(F.col("entry.channel").alias("entry_channel")).agg(
        F.count("*").alias("aware_users"),
        F.count("considered").alias("considering_users"),
        F.count_if(F.col("last_offer") > F.col("considered")).alias("offered_users"),
        F.count_if(F.col("last_taken") > F.col("considered")).alias("buying_users"),
    )


def time_to_conversion(
    log: DataFrame,
    conversions: DataFrame,
    quantiles: Mapping[str, float] = LAG_QUANTILES,
) -> DataFrame:
    """Summarize the hours from first touch to first purchase, by first-touch channel.

    Returns the mean, exact quantiles and maximum. Quantiles are computed from ranks because
    Spark's ``percentile`` holds a whole group in one task.
    """
    lags = materialize(
        acquisitions(log, conversions).select(
            "channel", micros_between("first_touched", "won_at").alias("lag")
        )
    )
    ranked = Timeline.of(lags, "channel", ["lag"]).scan(
        rank=running(SUM, F.lit(1)), size=overall(SUM, F.lit(1))
    )
    hours = F.col("lag") / HOUR

    def interpolate_quantile(quantile: float) -> Column:
        distance = F.abs(F.col("rank") - 1 - quantile * (F.col("size") - 1))
        return F.sum(F.when(distance < 1, (1 - distance) * hours))

    return ranked.rows.groupBy("channel").agg(
        F.count("*").alias("converters"),
        F.avg(hours).alias("mean_hours"),
        *(
            interpolate_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
        F.max(hours).alias("max_hours"),
    )


def cohort_revenue(log: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute monthly buyers and revenue for cohorts defined by first-touch month and channel."""
    cohort_keys = ("cohort_month", "channel")
    users = materialize(
        first_touches(log).withColumn("cohort_month", month_of("first_touched"))
    )
    cohort_sizes = users.groupBy(*cohort_keys).agg(F.count("*").alias("cohort_users"))

    def to_month_index(time_col: str) -> Column:
        return F.year(time_col) * 12 + F.month(time_col)

    months_since = to_month_index("conversion_timestamp") - to_month_index(
        "cohort_month"
    )
    monthly_totals = (
        lookup_join(filter_timed_conversions(conversions), users, "user_id")
        .where(F.col("first_touched") <= F.col("conversion_timestamp"))
        .groupBy(*cohort_keys, months_since.alias("months_since"))
        .agg(
            F.count_distinct("user_id").alias("buyers"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy(*cohort_keys).orderBy("months_since")
    )
    return null_safe_join(monthly_totals, cohort_sizes, cohort_keys, "inner").select(
        *cohort_keys,
        "months_since",
        "cohort_users",
        "buyers",
        "revenue",
        ratio(cumulative_revenue, "cohort_users").alias("cumulative_revenue_per_user"),
    )


def sample_journeys(
    log: DataFrame, conversions: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all touches and conversions for a sampled fraction of users.

    Users are sampled by hashing their id before any shuffle, so selection never depends on other
    rows.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), "user_id"), F.lit(_SAMPLE_BUCKETS))
    is_sampled = F.isnotnull("user_id") & (bucket < fraction * _SAMPLE_BUCKETS)
    touches = dedupe_touches(log.where(is_sampled)).select(
        "user_id",
        F.lit("touch").alias("record_type"),
        F.col("touch_timestamp").alias("occurred_at"),
        "log_id",
        "channel",
    )
    purchases = conversions.where(is_sampled).select(
        "user_id",
        F.lit("conversion").alias("record_type"),
        F.col("conversion_timestamp").alias("occurred_at"),
        "conversion_id",
        "revenue",
    )
    return union_by_name([touches, purchases])
