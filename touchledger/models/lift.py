"""Estimate incremental lift by exact matching of exposed and unexposed users.

Counting every touch would favour channels that users see because they are about to buy, and
truncating paths at the purchase would give buyers less exposure time. Exposure is therefore
measured in a fixed window after the first touch, and the outcome is a purchase in a later window.
Users who entered shortly before the data ends are right-censored, so they are compared only with
users who have the same number of follow-up days.
Matching only controls for observed confounders, so it is no substitute for an experiment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.numbers import ratio, sum_or_zero
from touchledger.functions.times import DAY, epoch_micros, micros_between, month_of
from touchledger.operators.cleaning import filter_timed_touches
from touchledger.operators.journeys import event_timeline, is_touch, journey_events
from touchledger.operators.timeline import MIN, overall
from touchledger.sources.storage import materialize

EXPOSURE_DAYS = 7
OUTCOME_DAYS = 28

# A null-channel touch is still an exposure, so users with one must not match users without one.
_STRATUM_KEY = ("month", "days_followed", "channels", "met_unnamed")


def _build_strata(
    touch_log: DataFrame, conversions: DataFrame, exposure_days: int, outcome_days: int
) -> DataFrame:
    """Count users and buyers by entry month, whole days of follow-up and set of channels seen.

    Users who convert within their exposure window are excluded, as they have no outcome to compare.
    The observation period is assumed to end at the latest touch or conversion.
    """
    (end_micros,) = (
        journey_events(touch_log, conversions).agg(F.max(epoch_micros("time"))).first()
    )
    days_observed = F.floor((F.lit(end_micros or 0) - epoch_micros("entered")) / DAY)
    events = event_timeline(filter_timed_touches(touch_log), conversions).scan(
        entered=overall(MIN, F.when(is_touch(), F.col("time"))),
        won_at=overall(MIN, F.when(F.col("is_conversion"), F.col("time"))),
    )

    def is_within_days(time_col: str, days: int) -> Column:
        return F.coalesce(
            micros_between("entered", time_col) < days * DAY, F.lit(False)
        )

    exposures = (
        events.sliced.where(is_touch() & is_within_days("time", exposure_days))
        .where(~is_within_days("won_at", exposure_days))
        .select(
            *events.slicing.columns,
            "channel",
            month_of("entered").alias("month"),
            F.least(days_observed, F.lit(exposure_days + outcome_days)).alias(
                "days_followed"
            ),
            is_within_days("won_at", exposure_days + outcome_days).alias("bought"),
        )
        .distinct()
    )
    users = (
        events.slicing.gather(exposures)
        .groupBy("user_id", "month", "days_followed", "bought")
        .agg(
            F.sort_array(F.collect_set("channel")).alias("channels"),
            F.bool_or(F.isnull("channel")).alias("met_unnamed"),
        )
    )
    return users.groupBy(*_STRATUM_KEY).agg(
        F.count("*").alias("users"), F.count_if("bought").alias("buyers")
    )


def incremental_lift(
    touch_log: DataFrame,
    conversions: DataFrame,
    exposure_days: int = EXPOSURE_DAYS,
    outcome_days: int = OUTCOME_DAYS,
) -> DataFrame:
    """Estimate each channel's conversion rate lift over matched controls, with a standard error.

    Controls have the same entry month, follow-up length and other channels, but were not exposed to
    this channel. Rates, lift and ``incremental_matched_conversions`` cover ``matched_users`` only.
    Users with no other exposure are unmatched, since users without touches never appear in the log.
    Users whose exposure window is still open are also unmatched. ``incomplete_users`` counts the
    exposed users whose combined exposure and outcome windows extend past the end of the data.
    """
    strata = materialize(
        _build_strata(touch_log, conversions, exposure_days, outcome_days)
    )
    exposed = strata.withColumn("channel", F.explode("channels")).withColumn(
        "channels", F.array_remove("channels", F.col("channel"))
    )
    days_followed = F.col("days_followed")
    controls = strata.where(days_followed >= exposure_days)
    controls = controls.toDF(*_STRATUM_KEY, "control_users", "control_buyers")
    is_incomplete = days_followed < exposure_days + outcome_days
    users = F.col("users")
    control_users = F.col("control_users")
    is_matched = control_users.isNotNull()
    pooled_rate = (F.col("buyers") + F.col("control_buyers")) / (users + control_users)
    channel_stats = (
        exposed.join(controls, list(_STRATUM_KEY), "left")
        .groupBy("channel")
        .agg(
            F.sum(users).alias("exposed_users"),
            sum_or_zero(F.when(is_incomplete, users)).alias("incomplete_users"),
            sum_or_zero(F.when(is_matched, users)).alias("matched_users"),
            F.sum(F.when(is_matched, F.col("buyers"))).alias("observed"),
            F.sum(users * ratio("control_buyers", control_users)).alias("expected"),
            F.sum(
                pooled_rate * (1 - pooled_rate) * users * (1 + users / control_users)
            ).alias("variance"),
        )
    )
    incremental_conversions = F.col("observed") - F.col("expected")
    return channel_stats.select(
        "channel",
        "exposed_users",
        "incomplete_users",
        "matched_users",
        ratio("observed", "matched_users").alias("exposed_rate"),
        ratio("expected", "matched_users").alias("control_rate"),
        ratio(incremental_conversions, "matched_users").alias("lift"),
        ratio(F.sqrt("variance"), "matched_users").alias("lift_standard_error"),
        incremental_conversions.alias("incremental_matched_conversions"),
    )
