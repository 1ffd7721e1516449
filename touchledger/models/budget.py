"""Reallocate a fixed budget across campaigns under diminishing returns.

Scaling a campaign's spend by ``f`` is assumed to scale its linear revenue by ``f ** elasticity``.
The optimal allocation equalizes marginal returns across campaigns, subject to bounds on ``f`` that
keep the proposed spend near the observed range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.labels import default_campaign
from touchledger.functions.numbers import sum_or_zero
from touchledger.functions.times import week_of
from touchledger.operators.frames import union_by_name
from touchledger.sources.storage import materialize

MIN_FACTOR = 0.5
MAX_FACTOR = 2.0

_PRIOR_ELASTICITY = 0.5
_PRIOR_WEIGHT = 10.0
_ELASTICITY_RANGE = (0.1, 0.9)
_LOG_RETURN_RANGE = (-60.0, 60.0)
_GRID_SIZE = 64
_REFINEMENTS = 3


def fit_response_curves(
    credited_touches: DataFrame, daily_spend: DataFrame
) -> DataFrame:
    """Return ``spend``, ``revenue`` and ``elasticity`` for each campaign in the spend reports.

    A channel's elasticity is the within-campaign slope of weekly log revenue on log spend, shrunk
    towards a square-root curve when spend has little variance. It is null for spend without a
    channel and for campaigns with non-positive net spend, which have no response curve.
    """
    revenue_df = credited_touches.withColumns(
        {"week": week_of("time"), "revenue": F.col("linear_revenue")}
    )
    spend_df = daily_spend.withColumns(
        {"week": week_of("spend_date"), "campaign": default_campaign()}
    )
    weekly_totals = (
        union_by_name([revenue_df, spend_df])
        .groupBy("channel", "campaign", "week")
        .agg(
            sum_or_zero("spend").alias("spend"),
            sum_or_zero("revenue").alias("revenue"),
            F.count("spend_date").alias("reports"),
        )
    )
    # The log of a non-positive amount is null, which excludes that week from the regression.
    log_revenue = F.log("revenue")
    log_spend = F.log("spend")
    campaigns = materialize(
        weekly_totals.groupBy("channel", "campaign")
        .agg(
            F.sum("spend").cast("double").alias("spend"),
            F.sum("revenue").cast("double").alias("revenue"),
            F.regr_sxy(log_revenue, log_spend).alias("covariation"),
            F.regr_sxx(log_revenue, log_spend).alias("variation"),
            F.sum("reports").alias("reports"),
        )
        .where(F.col("reports") > 0)
    )
    slope = (sum_or_zero("covariation") + _PRIOR_WEIGHT * _PRIOR_ELASTICITY) / (
        sum_or_zero("variation") + _PRIOR_WEIGHT
    )
    elasticity = _clip(slope, *_ELASTICITY_RANGE).alias("elasticity")
    is_paid = F.col("spend") > 0
    elasticities = campaigns.where(is_paid).groupBy("channel").agg(elasticity)
    curves = campaigns.join(elasticities, "channel", "left").drop(
        "covariation", "variation", "reports"
    )
    return curves.withColumn("elasticity", F.when(is_paid, F.col("elasticity")))


def _clip(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def reallocate_budget(
    curves: DataFrame, min_factor: float = MIN_FACTOR, max_factor: float = MAX_FACTOR
) -> DataFrame:
    """Return each campaign's revenue-maximizing spend and expected revenue at the same total spend.

    Campaigns without an elasticity keep their current spend.
    """
    curves = materialize(curves)
    spend = F.col("spend")
    revenue = F.col("revenue")
    elasticity = F.col("elasticity")

    def get_spend_factor(log_return: Column) -> Column:
        """Return the spend factor at which a campaign's marginal return is ``exp(log_return)``."""
        # Campaigns without revenue rank last and only receive budget the others cannot absorb.
        current_log_return = F.coalesce(
            F.log(elasticity * revenue / spend), F.lit(_LOG_RETURN_RANGE[0] + 5)
        )
        target_factor = _clip(
            F.exp((current_log_return - log_return) / (1 - elasticity)),
            min_factor,
            max_factor,
        )
        return F.when(elasticity.isNull(), 1.0).otherwise(target_factor)

    # Total spend falls as the required return rises, so grid-search for where it equals the budget.
    (low, high), interp_weight = _LOG_RETURN_RANGE, 0.0
    for _ in range(_REFINEMENTS):
        grid = [
            low + (high - low) * point / _GRID_SIZE for point in range(_GRID_SIZE + 1)
        ]
        overspend = dict(
            curves.withColumn("log_return", F.explode(F.lit(grid)))
            .groupBy("log_return")
            .agg(F.sum(spend * (get_spend_factor(F.col("log_return")) - 1)))
            .collect()
        )
        over_budget = [point for point, amount in overspend.items() if amount > 0]
        if not 0 < len(over_budget) < len(grid):
            break
        low, high = grid[len(over_budget) - 1], grid[len(over_budget)]
        interp_weight = overspend[low] / (overspend[low] - overspend[high])

    factor = (1 - interp_weight) * get_spend_factor(
        F.lit(low)
    ) + interp_weight * get_spend_factor(F.lit(high))
    expected_revenue = revenue * F.pow("factor", F.zeroifnull(elasticity))
    return curves.withColumn("factor", factor).select(
        "channel",
        "campaign",
        spend.alias("current_spend"),
        (spend * F.col("factor")).alias("proposed_spend"),
        revenue.alias("current_revenue"),
        expected_revenue.alias("expected_revenue"),
        "elasticity",
        (elasticity * expected_revenue / (spend * F.col("factor"))).alias(
            "marginal_roas"
        ),
    )
