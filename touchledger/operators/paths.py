"""Path analysis and sequential pattern mining.

A user's *path* is their timestamped touches, truncated at their first conversion if they have one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.numbers import ratio, sum_or_zero
from touchledger.operators.cleaning import filter_timed_touches
from touchledger.operators.frames import (
    repartition_by_key,
    union_by_name,
    filter_by_keys,
)
from touchledger.operators.journeys import (
    event_timeline,
    is_touch,
    journey_events,
    journey_timeline,
    touch_indicator,
)
from touchledger.operators.skew import SlicePlan, repartition_for_row_count
from touchledger.operators.timeline import (
    NEAREST,
    SUM,
    XOR,
    Measure,
    Timeline,
    earlier,
    overall,
    running,
)
from touchledger.sources.storage import materialize

STEP_SEPARATOR = " > "
NO_CHANNEL = "(none)"
MIN_PATTERN_SUPPORT_PCT = 1

_MAX_PATTERN_LENGTH = 4
_LONG_PATH_THRESHOLD = 256


def user_paths(log: DataFrame, conversions: DataFrame, **measures: Measure) -> Timeline:
    """Return the touches on each user's path, with a 1-based ``step`` and a ``converted`` flag.

    Additional ``measures`` are computed in the same scan, over the user's full event timeline.
    """
    events = event_timeline(filter_timed_touches(log), conversions).scan(
        step=running(SUM, touch_indicator()),
        orders_so_far=running(SUM, "orders"),
        all_orders=overall(SUM, "orders"),
        **measures,
    )
    return events.where(F.isnull("orders_so_far")).with_columns(
        converted=F.isnotnull("all_orders")
    )


def _count_paths(paths: DataFrame, group_key: Column | str) -> DataFrame:
    return paths.groupBy(group_key).agg(
        F.count("*").alias("users"), F.count_if("converted").alias("converters")
    )


def channel_sets(log: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count ``users`` and ``converters`` per sorted set of non-null ``channels`` on a path."""
    first_events = (
        journey_events(filter_timed_touches(log), conversions)
        .groupBy("user_id", "is_conversion", "channel")
        .agg(F.min("time").alias("time"))
    )
    users = first_events.groupBy("user_id").agg(
        F.collect_list(F.when(is_touch(), F.struct("channel", "time"))).alias("met"),
        F.min(F.when(F.col("is_conversion"), F.col("time"))).alias("won_at"),
    )
    path_touches = F.filter(
        "met", lambda touch: F.isnull("won_at") | (touch["time"] <= F.col("won_at"))
    )
    paths = users.select(
        path_touches.alias("met"), F.isnotnull("won_at").alias("converted")
    )
    channels = F.sort_array(F.array_compact("met.channel")).alias("channels")
    return _count_paths(paths.where(F.size("met") > 0), channels)


def path_lengths(log: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute users, converters and conversion rate per path length.

    Each row also includes the mean path length across all converters.
    """
    paths = (
        user_paths(log, conversions)
        .rows.groupBy("user_id", "converted")
        .agg(F.count("*").alias("path_length"))
    )
    global_window = Window.partitionBy()
    mean_length = ratio(
        F.sum(F.col("path_length") * F.col("converters")).over(global_window),
        F.sum("converters").over(global_window),
    )
    return _count_paths(paths, "path_length").withColumns(
        {
            "conversion_rate": ratio("converters", "users"),
            "mean_touches_to_convert": mean_length,
        }
    )


def _collect_in_step_order(column: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("step", column)))[column]


def common_paths(
    log: DataFrame, conversions: DataFrame, min_users: int = 2
) -> DataFrame:
    """Return journeys shared by at least ``min_users`` users, as sequences of channel names.

    Consecutive repeats of a channel are collapsed. Building every path string would take quadratic
    space and produce a very large string for a shared device. Instead, journeys are grouped by a
    running 128-bit hash of their text, and one string is built per reported group. The text is
    hashed word by word, so identical strings match even if a channel name contains the separator.
    """
    label = F.when(is_touch(), F.coalesce("channel", F.lit(NO_CHANNEL)))
    words = F.split(F.concat("label", F.lit(STEP_SEPARATOR.rstrip())), " ")

    def hash_words(seed: int) -> Column:
        offset = F.col("step") - F.array_size("words")
        hashes = F.transform(
            "words", lambda word, i: F.xxhash64(F.lit(seed), offset + i, word)
        )
        return F.aggregate(
            hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
        )

    events = (
        journey_timeline(filter_timed_touches(log), conversions)
        .with_columns(label=label)
        .scan(previous=earlier(NEAREST, "label"), all_orders=overall(SUM, "orders"))
        .where(
            F.isnotnull("all_orders") & ~F.col("label").eqNullSafe(F.col("previous"))
        )
        .with_columns(words=words)
        .scan(step=running(SUM, F.array_size("words")))
        .scan(high=running(XOR, hash_words(1)), low=running(XOR, hash_words(2)))
    )
    hashed_events = materialize(
        events.rows.select(
            "user_id", "label", "step", "high", "low", "orders", "revenue"
        )
    )
    shared_paths = (
        hashed_events.where(F.isnotnull("orders"))
        .groupBy("high", "low", F.col("step").alias("last_step"))
        .agg(
            F.min("user_id").alias("user_id"),
            F.count_distinct("user_id").alias("users"),
            F.sum("orders").alias("conversions"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .where(F.col("users") >= min_users)
    )
    steps = hashed_events.where(F.isnotnull("label")).select("user_id", "step", "label")
    return (
        events.slicing.salted_join(steps, shared_paths)
        .where(F.col("step") <= F.col("last_step"))
        .groupBy("high", "low", "users", "conversions", "revenue")
        .agg(
            F.array_join(_collect_in_step_order("label"), STEP_SEPARATOR).alias("path")
        )
        .select("path", "users", "conversions", "revenue")
    )


def _prune_paths(touches: DataFrame, slice_plan: SlicePlan) -> DataFrame:
    """Prune paths to a size that depends only on the channel count, preserving every pattern.

    A pattern of up to four channels can always be matched with its first two as early as possible
    and its last two as late as possible. A touch is therefore kept only if it is the first of its
    channel at or after some channel's first touch, or the last at or before some channel's last.
    """
    channel_bounds = touches.groupBy("user_id", F.col("channel").alias("other")).agg(
        F.min("step").alias("first_step"), F.max("step").alias("last_step")
    )
    step = F.col("step")
    boundary_steps = F.array(
        F.min(F.when(step == F.col("first_step"), step)),
        F.min(F.when(step > F.col("first_step"), step)),
        F.max(F.when(step < F.col("last_step"), step)),
        F.max(F.when(step == F.col("last_step"), step)),
    )
    return (
        slice_plan.salted_join(touches, channel_bounds)
        .groupBy("user_id", "converted", "channel", "other")
        .agg(F.array_compact(boundary_steps).alias("steps"))
        .select("user_id", "converted", "channel", F.explode("steps").alias("step"))
        .distinct()
    )


def _explode_subsequences(paths: DataFrame) -> DataFrame:
    """Return one row per path and distinct ``pattern`` in ``rest``, using leftmost matching."""
    expanded = paths.withColumn("pattern", F.array().cast("array<string>"))
    suffix, channel = F.col("rest"), F.col("channel")
    for prefix_length in range(_MAX_PATTERN_LENGTH):
        candidates = F.array_distinct(suffix)
        if prefix_length >= 2:
            # A null candidate terminates the pattern at its current length.
            candidates = F.array_append(candidates, F.lit(None).cast("string"))
        next_suffix = F.slice(
            suffix, F.array_position(suffix, channel) + 1, F.size(suffix)
        )
        expanded = expanded.withColumn("channel", F.explode(candidates)).withColumns(
            {
                "pattern": F.array_append("pattern", channel),
                "rest": F.coalesce(next_suffix, F.array()),
            }
        )
    return expanded


def frequent_sequences(
    log: DataFrame,
    conversions: DataFrame,
    min_support_pct: float = MIN_PATTERN_SUPPORT_PCT,
) -> DataFrame:
    """Find frequent sequential patterns of two to four channels, allowing gaps.

    A pattern must occur in at least ``min_support_pct`` percent of converters' paths.
    """
    paths = user_paths(log, conversions, length=overall(SUM, touch_indicator()))
    slice_plan = paths.slicing
    touches = materialize(
        paths.sliced.select(
            *slice_plan.columns, "converted", "channel", "step", "length"
        )
    )
    converter_touches = touches.where("converted")
    converter_count = converter_touches.where(F.col("step") == 1).count()
    is_frequent = F.col("converters") * 100 >= max(min_support_pct * converter_count, 1)

    # Apriori pruning: a pattern cannot be more frequent than any of its channels.
    slice_channels = slice_plan.spread(
        converter_touches.select(*slice_plan.columns, "channel")
    ).distinct()
    channel_support = (
        slice_plan.gather(slice_channels, "channel")
        .groupBy("channel")
        .agg(F.count_distinct("user_id").alias("converters"))
    )
    frequent_channels = materialize(
        channel_support.where(is_frequent).select("channel").dropna()
    )
    touches = filter_by_keys(touches, frequent_channels)

    is_long = F.col("length") > _LONG_PATH_THRESHOLD
    pruned_touches = union_by_name(
        [touches.where(~is_long), _prune_paths(touches.where(is_long), slice_plan)]
    )
    sequences = (
        repartition_for_row_count(pruned_touches, slice_plan.total_rows, "user_id")
        .groupBy("user_id", "converted")
        .agg(_collect_in_step_order("channel").alias("rest"))
    )
    distinct_paths = repartition_by_key(_count_paths(sequences, "rest"), "rest")
    return (
        _explode_subsequences(distinct_paths)
        .groupBy("pattern")
        .agg(F.sum("users").alias("users"), F.sum("converters").alias("converters"))
        .where(is_frequent)
        .select(
            F.array_join("pattern", STEP_SEPARATOR).alias("pattern"),
            F.size(F.array_compact("pattern")).alias("pattern_length"),
            "users",
            "converters",
            ratio("converters", "users").alias("conversion_rate"),
        )
    )
