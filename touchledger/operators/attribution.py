"""First-touch, last-touch and linear attribution with whole-history weights.

A touch's weights depend on its position in the user's whole history and are the same for every
conversion that follows it. Touches after a conversion therefore reduce the weight of its journey,
and the models' totals differ. See :mod:`touchledger.operators.journey_models` for variants that
always attribute all revenue.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger import schemas
from touchledger.functions.numbers import percentage, sum_or_zero, round_to_cents
from touchledger.functions.times import month_of
from touchledger.operators.credit import credit_by
from touchledger.operators.frames import union_by_name
from touchledger.operators.ranking import channel_rank, share_of_total
from touchledger.taxonomy import MODELS


def explode_by_model(**column_builders: Callable[[str], Column]) -> Column:
    """Return a generator expression that produces one row per attribution model.

    Each row has the model name and the result of calling each builder with its column prefix.
    """
    rows = (
        F.struct(
            F.lit(label).alias("model"),
            *(
                build_column(prefix).alias(name)
                for name, build_column in column_builders.items()
            ),
        )
        for prefix, label in MODELS.items()
    )
    return F.inline(F.array(*rows))


def attribution_models(channel_credit: DataFrame) -> DataFrame:
    """Return revenue, conversions touched and credit percentage per model and channel."""
    unpivoted = channel_credit.select(
        "channel",
        "conversions",
        explode_by_model(credit=lambda model: F.col(f"{model}_revenue")),
    )
    return unpivoted.withColumns(
        {
            "attributed_revenue": round_to_cents("credit"),
            "pct_credit": share_of_total("credit", ["model"]),
        }
    ).select(*schemas.ATTRIBUTION_MODELS.names)


def rank_by_revenue(models: DataFrame) -> DataFrame:
    """Add each channel's ``revenue_rank`` within its model, highest revenue first."""
    revenue_desc = F.desc_nulls_last("attributed_revenue")
    return models.withColumn("revenue_rank", channel_rank(revenue_desc, ["model"]))


def single_model(channel_credit: DataFrame, model: str) -> DataFrame:
    """Return the ranked channels for one model: ``first_touch``, ``last_touch`` or ``linear``."""
    ranked = rank_by_revenue(attribution_models(channel_credit))
    return ranked.where(F.col("model") == MODELS[model]).drop("model")


def compare_models(credited: DataFrame) -> DataFrame:
    """Return each channel's credit percentage under every model, with an equal-share baseline."""
    channels = credited.groupBy("channel").agg(
        *(sum_or_zero(f"{model}_revenue").alias(model) for model in MODELS)
    )
    shares = (
        F.coalesce(share_of_total(m), F.lit(0.0)).alias(f"{m}_pct") for m in MODELS
    )
    equal_share = percentage(F.lit(1), F.count("*").over(Window.partitionBy()), 1)
    return channels.select("channel", *shares, equal_share.alias("equal_share_pct"))


def monthly_credit(log: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return unrounded attributed ``revenue`` per model, conversion month and channel."""
    return credit_by(log, conversions, "channel", period=month_of).select(
        F.col("period").alias("month_start"),
        "channel",
        explode_by_model(revenue=lambda model: F.col(f"{model}_revenue")),
    )


def restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two :func:`monthly_credit` results, returning both revenues and their difference."""
    runs = {"revenue_before": before, "revenue_after": after}
    return (
        union_by_name(
            credit.withColumnRenamed("revenue", name) for name, credit in runs.items()
        )
        .groupBy("model", "month_start", "channel")
        .agg(*(round_to_cents(sum_or_zero(name)).alias(name) for name in runs))
        .withColumn("revenue_change", F.col("revenue_after") - F.col("revenue_before"))
    )
