"""Predict a user's next channel from their last two, using a smoothed Markov model."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.times import wall_clock
from touchledger.operators.audits import HYPERACTIVE_TOUCHES
from touchledger.operators.cleaning import filter_timed_touches, touch_histories
from touchledger.operators.frames import broadcast_if_small, null_safe_join
from touchledger.operators.timeline import NEAREST, SUM, earlier, running
from touchledger.sources.storage import materialize

# Shared devices switch channels differently from individual users, so they get separate contexts.
_SHORT_CONTEXT = ("is_shared", "previous")
_LONG_CONTEXT = (*_SHORT_CONTEXT, "before_previous")
# Number of observations at which a long context has the same weight as its short context.
_SMOOTHING = 50


def touch_contexts(log: DataFrame) -> DataFrame:
    """Return each complete touch with its user's previous two channels and a shared-device flag."""
    touches = (
        touch_histories(filter_timed_touches(log).where(F.isnotnull("channel")))
        .scan(previous=earlier(NEAREST, "channel"), step=running(SUM, F.lit(1)))
        .scan(before_previous=earlier(NEAREST, "previous"))
        .rows.withColumn("is_shared", F.col("step") > HYPERACTIVE_TOUCHES)
    )
    return touches.select(
        "log_id", "user_id", "touch_timestamp", "channel", *_LONG_CONTEXT
    )


def _most_likely_channel(
    probs: DataFrame, context_cols: tuple[str, ...], output_col: str
) -> DataFrame:
    return probs.groupBy(*context_cols).agg(
        F.max(F.struct("chance", "channel")).alias(output_col)
    )


def _channel_probabilities(
    counts: DataFrame, context_cols: tuple[str, ...]
) -> DataFrame:
    channel_counts = counts.groupBy(*context_cols, "channel").agg(
        F.sum("count").alias("seen")
    )
    probability = F.col("seen") / F.sum("seen").over(Window.partitionBy(*context_cols))
    return channel_counts.select(*context_cols, "channel", probability.alias("chance"))


def predict_next_channel(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on touches before the cutoff and predict each remaining touch that has a predecessor.

    A context unseen in training backs off to the previous channel alone, then to the most frequent
    channel. The model has one row per context, regardless of the number of touches.
    """
    touches = materialize(touch_contexts(log))
    is_training = F.col("touch_timestamp") < wall_clock(cutoff)
    counts = materialize(
        touches.where(is_training).groupBy(*_LONG_CONTEXT, "channel").count()
    )

    short_probs = _channel_probabilities(counts, _SHORT_CONTEXT)
    context_totals = counts.groupBy(*_LONG_CONTEXT).agg(F.sum("count").alias("total"))
    smoothed_count = F.zeroifnull("count") + _SMOOTHING * F.col("chance")
    smoothed_prob = smoothed_count / (F.col("total") + _SMOOTHING)
    long_probs = null_safe_join(
        context_totals.join(short_probs, list(_SHORT_CONTEXT)),
        counts,
        [*_LONG_CONTEXT, "channel"],
        "left",
    ).withColumn("chance", smoothed_prob)

    test_touches = touches.where(~is_training & F.isnotnull("previous"))
    for name, probs, context_cols in (
        ("long", long_probs, _LONG_CONTEXT),
        ("short", short_probs, _SHORT_CONTEXT),
    ):
        model = materialize(_most_likely_channel(probs, context_cols, name))
        test_touches = null_safe_join(
            test_touches, broadcast_if_small(model), context_cols, "left"
        )
    fallback = _most_likely_channel(
        _channel_probabilities(counts, ()), (), "commonest"
    ).scalar()
    return test_touches.withColumn(
        "guess", F.coalesce("long", "short", fallback)
    ).select(
        "log_id",
        "user_id",
        "channel",
        F.col("guess.channel").alias("predicted_channel"),
        F.col("guess.chance").alias("confidence"),
    )
