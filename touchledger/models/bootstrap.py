"""Bootstrap confidence intervals for each channel's share of linear credit.

Each replicate resamples whole users with replacement, keeping the original sample size. Users are
numbered and partitioned into blocks. A block's number of draws is found by bisecting the block
range with seeded binomial splits, which are identical in every task, and those draws are then
distributed among its users. The result is one exact multinomial sample, and only the block totals
need to be shuffled.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.numbers import ratio, sum_or_zero
from touchledger.operators.frames import repartition_by_key
from touchledger.operators.ranking import add_row_numbers
from touchledger.sources.storage import materialize
from touchledger.workers import distribute_package

_BLOCK_USERS = 2048
_OBSERVED_REPLICATE = 0


def draw_block_counts(block: int, users: int, replicates: int, seed: int) -> np.ndarray:
    """Return how many times each replicate (rows) samples each user in a block (columns)."""
    low = 0
    high = -(-users // _BLOCK_USERS)
    draws = np.full(replicates, users)
    while True:
        rng = np.random.default_rng([seed, low, high])
        size = min(users, high * _BLOCK_USERS) - low * _BLOCK_USERS
        if high - low == 1:
            return rng.multinomial(draws, np.full(size, 1 / size))
        mid = (low + high) // 2
        left_draws = rng.binomial(draws, (mid - low) * _BLOCK_USERS / size)
        low, high, draws = (
            (low, mid, left_draws) if block < mid else (mid, high, draws - left_draws)
        )


def _replicate_totals(user_credits: DataFrame, replicates: int, seed: int) -> DataFrame:
    """Sum each channel's ``credit`` for the observed data and for every ``replicate``."""
    distribute_package(user_credits.sparkSession)
    credits = F.collect_list(F.struct("channel", "credit")).alias("credits")
    per_user = materialize(user_credits.groupBy("user_id").agg(credits))
    num_users = per_user.count()

    def resample(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        draws = np.insert(
            draw_block_counts(int(key[0]), num_users, replicates, seed),
            _OBSERVED_REPLICATE,
            1,
            axis=0,
        )
        channel_groups = block.sort_values("place").groupby("channel", dropna=False)
        return pd.concat(
            pd.DataFrame(
                {"credit": draws[:, group["place"]] @ group["credit"].to_numpy()}
            ).assign(channel=group["channel"].iloc[0], replicate=range(len(draws)))
            for _, group in channel_groups
        )

    indexed = add_row_numbers(per_user, "number", ["user_id"], start=0).select(
        F.floor(F.col("number") / _BLOCK_USERS).alias("block"),
        (F.col("number") % _BLOCK_USERS).alias("place"),
        F.inline("credits"),
    )
    blocks = repartition_by_key(indexed, "block").groupBy("block")
    totals = blocks.applyInPandas(
        resample, "channel string, replicate int, credit double"
    )
    # Credit has eight decimal places, so the cast removes floating-point error and zeros are exact.
    exact_sum = F.sum(F.col("credit").cast("decimal(28,8)")).cast("decimal(28,8)")
    return totals.groupBy("channel", "replicate").agg(exact_sum.alias("credit"))


def credit_intervals(
    credited_touches: DataFrame,
    confidence: float = 0.95,
    replicates: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute each channel's percentage of linear credit with a bootstrap percentile interval.

    Replicates with a zero total are ignored. If the observed total is zero, the percentage and both
    bounds are null.
    """
    user_credits = credited_touches.groupBy("user_id", "channel").agg(
        sum_or_zero("linear_revenue").cast("double").alias("credit")
    )
    total = F.sum("credit").over(Window.partitionBy("replicate"))
    credits = _replicate_totals(user_credits, replicates, seed)
    shares = credits.withColumn("pct", 100 * ratio("credit", total))

    is_observed = F.col("replicate") == _OBSERVED_REPLICATE
    observed = F.max(F.when(is_observed, F.col("pct")))
    tail_prob = (1 - confidence) / 2
    bounds = F.when(
        observed.isNotNull(),
        F.percentile(F.when(~is_observed, F.col("pct")), [tail_prob, 1 - tail_prob]),
    )
    return shares.groupBy("channel").agg(
        observed.alias("pct_credit"),
        bounds[0].alias("ci_low"),
        bounds[1].alias("ci_high"),
    )
