"""Estimate each channel's effect on conversion probability from the channel sets of paths."""

from collections.abc import Sequence
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.numbers import ratio, sum_or_zero
from touchledger.models.newton import ChannelDesign, Loss, ChannelSetBatch
from touchledger.operators.frames import create_local_dataframe, union_by_name
from touchledger.operators.paths import channel_sets
from touchledger.taxonomy import CHANNELS

OTHER_CHANNELS = "Other"


def _log_loss(score: np.ndarray, sets: ChannelSetBatch) -> Loss:
    softplus = np.logaddexp(0, score)
    probability = np.exp(score - softplus)
    return Loss(
        sets.users * softplus - sets.converters * score,
        sets.users * probability - sets.converters,
        sets.users * probability * (1 - probability),
    )


def conversion_odds(touch_log: DataFrame, conversions: DataFrame) -> DataFrame:
    """Estimate channel odds ratios with a ridge logistic regression of conversion on exposure.

    The odds are null if all paths convert or none do.
    """
    design = ChannelDesign.of(channel_sets(touch_log, conversions))
    users, converters = design.sets.agg(
        sum_or_zero("users"), sum_or_zero("converters")
    ).first()
    odds = np.full(design.size, None)
    if 0 < converters < users:
        initial_coefs = np.r_[
            np.log(converters / (users - converters)), np.zeros(design.size - 1)
        ]
        odds = np.exp(design.minimize(_log_loss, initial_coefs, ridge=1.0))
    return design.with_values(
        odds_ratio=odds, baseline_odds=np.full(design.size, odds[0])
    )


def _rate_loss(score: np.ndarray, sets: ChannelSetBatch) -> Loss:
    non_converters = sets.users - sets.converters
    probability = -np.expm1(-np.maximum(score, 1e-100))
    odds_against = (1 - probability) / probability
    return Loss(
        non_converters * score - sets.converters * np.log(probability),
        non_converters - sets.converters * odds_against,
        sets.converters * odds_against / probability,
    )


def data_driven_credit(touch_log: DataFrame, conversions: DataFrame) -> DataFrame:
    """Fit a ``rate`` for each channel and attribute conversions in proportion to it.

    A path converts with probability ``1 - exp(-s)``, where ``s`` is the sum of its channels' rates.
    """
    design = ChannelDesign.of(
        channel_sets(touch_log.where(F.isnotnull("channel")), conversions)
    )
    users = design.total(lambda sets: sets.per_feature(sets.users))
    converters = design.total(lambda sets: sets.per_feature(sets.converters))
    initial_rates = np.r_[0.0, ((converters + 0.5) / (users + 1) / 3)[1:]]
    rates = design.minimize(_rate_loss, initial_rates, ridge=2.0, positive=True)
    credit = design.total(
        lambda sets: sets.per_feature(sets.converters / sets.per_set(rates))
    )
    return design.with_values(rate=rates, attributed_conversions=rates * credit).drop(
        "converters"
    )


def shapley_values(
    touch_log: DataFrame,
    conversions: DataFrame,
    channels: Sequence[str] = tuple(CHANNELS),
) -> DataFrame:
    """Compute exact Shapley values for ``channels``, treating all other channels as one player.

    A coalition's value is the conversion rate of the paths that use only its members. Coalitions
    are bitmasks, so after the first aggregation the cost depends only on the number of players.
    """
    players = [*channels, OTHER_CHANNELS]
    num_players = len(players)
    player_label = F.when(F.col("channel").isin(*channels), F.col("channel")).otherwise(
        OTHER_CHANNELS
    )
    player_mask = sum(
        F.array_contains("channels", player).cast("int") * (1 << bit)
        for bit, player in enumerate(players)
    )
    coalition = F.col("coalition")
    coalition_values = (
        channel_sets(touch_log.withColumn("channel", player_label), conversions)
        .withColumn("used", player_mask)
        .withColumn(
            "coalition", F.explode(F.sequence("used", F.lit((1 << num_players) - 1)))
        )
        .where(coalition.bitwiseAND(F.col("used")) == F.col("used"))
        .groupBy("coalition")
        .agg(
            ratio(F.sum("converters"), F.sum("users")).alias("worth"),
            F.sum(F.when(coalition == F.col("used"), F.col("users"))).alias(
                "exact_users"
            ),
        )
    )
    # The probability that a player joins one specific coalition of k other players.
    shapley_weights = F.lit(
        [1 / (num_players * comb(num_players - 1, k)) for k in range(num_players)]
    )
    is_member = F.bit_get(coalition, F.col("bit")) == 1
    weight = F.when(
        is_member, F.get(shapley_weights, F.bit_count(coalition) - 1)
    ).otherwise(-F.get(shapley_weights, F.bit_count(coalition)))
    terms = coalition_values.select(
        "*", F.posexplode(F.lit(players)).alias("bit", "channel")
    ).select(
        "channel",
        F.when(is_member, F.col("exact_users")).alias("users"),
        (weight * F.col("worth")).alias("term"),
    )
    players_df = create_local_dataframe(
        touch_log.sparkSession, {"channel": players}, "channel string"
    )
    return (
        union_by_name([terms, players_df])
        .groupBy("channel")
        .agg(
            sum_or_zero("users").alias("users"),
            sum_or_zero("term").alias("shapley_value"),
        )
    )
