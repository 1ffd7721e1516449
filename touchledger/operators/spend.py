"""Ad spend metrics by channel, campaign, customer and user.

``daily_spend`` always has one current row per ad and day, as returned by
:func:`touchledger.operators.cleaning.current_spend`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.kpis import cac, roas
from touchledger.functions.labels import default_campaign
from touchledger.functions.numbers import ratio, sum_or_zero, round_to_cents
from touchledger.functions.times import day_of, week_of
from touchledger.operators.cleaning import dedupe_touches, spend_rates
from touchledger.operators.credit import credit_by
from touchledger.operators.frames import broadcast_if_small, union_by_name
from touchledger.operators.journeys import acquisitions
from touchledger.sources.storage import materialize


def spend_summary(daily_spend: DataFrame) -> DataFrame:
    """Compute totals and rates per channel. The input must also include ``first_report_id``."""
    totals = daily_spend.groupBy("channel").agg(
        F.count("*").alias("ad_days"),
        F.count_if(F.col("first_report_id") != F.col("report_id")).alias(
            "restated_ad_days"
        ),
        sum_or_zero("spend").alias("total_spend"),
        sum_or_zero("impressions").alias("impressions"),
        sum_or_zero("clicks").alias("clicks"),
    )
    return spend_rates(totals)


def campaign_roas(
    touch_log: DataFrame, conversions: DataFrame, daily_spend: DataFrame
) -> DataFrame:
    """Compute ROAS and acquisition cost for each campaign with spend or linear credit."""
    credit = credit_by(touch_log, conversions, "channel", "campaign")
    spend = daily_spend.select("channel", default_campaign().alias("campaign"), "spend")
    campaigns = (
        union_by_name([credit, spend])
        .where(F.isnotnull("channel"))
        .groupBy("channel", "campaign")
        .agg(
            sum_or_zero("spend").alias("spend"),
            round_to_cents(sum_or_zero("linear_revenue")).alias("linear_revenue"),
            sum_or_zero("conversions").alias("conversions"),
        )
    )
    return campaigns.withColumns(
        {"roas": roas("linear_revenue", "spend"), "cac": cac("spend", "conversions")}
    )


def weekly_acquisition_cost(
    touch_log: DataFrame, conversions: DataFrame, daily_spend: DataFrame
) -> DataFrame:
    """Compute customer acquisition cost (CAC) by week and first-touch channel."""
    new_customers = acquisitions(touch_log, conversions).select(
        week_of("won_at").alias("week_start"), "channel", "user_id"
    )
    spend = daily_spend.select(
        week_of("spend_date").alias("week_start"), "channel", "spend"
    )
    return (
        union_by_name([new_customers, spend])
        .where(F.isnotnull("channel"))
        .groupBy("week_start", "channel")
        .agg(
            sum_or_zero("spend").alias("spend"),
            F.count("user_id").alias("new_customers"),
        )
        .withColumn("cac", cac("spend", "new_customers"))
    )


def user_economics(
    touch_log: DataFrame, conversions: DataFrame, daily_spend: DataFrame
) -> DataFrame:
    """Compute cost and revenue per user, allocating daily channel spend evenly over its touches."""
    touches = materialize(
        dedupe_touches(touch_log).select(
            "user_id", "channel", day_of("touch_timestamp").alias("day")
        )
    )
    channel_spend = daily_spend.groupBy(
        "channel", F.col("spend_date").alias("day")
    ).agg(F.sum("spend").alias("spend"))
    cost_per_touch = materialize(
        touches.groupBy("channel", "day")
        .count()
        .join(channel_spend, ["channel", "day"])
        .select("channel", "day", ratio("spend", "count").alias("cost"))
    )
    costs = touches.join(
        broadcast_if_small(cost_per_touch), ["channel", "day"], "left"
    ).select("user_id", F.lit(False).alias("is_conversion"), "cost")
    revenue = conversions.select(
        "user_id", F.lit(True).alias("is_conversion"), "revenue"
    )
    return (
        union_by_name([costs, revenue])
        .where(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            F.count_if(~F.col("is_conversion")).alias("touches"),
            sum_or_zero("cost").alias("allocated_cost"),
            F.count_if("is_conversion").alias("conversions"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
