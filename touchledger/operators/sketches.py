"""Approximate metrics from bounded-size sketches, for cases that don't need exact counts."""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.labels import default_campaign
from touchledger.functions.times import day_of
from touchledger.operators.cleaning import (
    filter_timed_conversions,
    filter_timed_touches,
)
from touchledger.operators.frames import union_by_name
from touchledger.operators.journeys import first_touches
from touchledger.operators.skew import lookup_join
from touchledger.workers import Batches, Columns, map_batches

REACH_WINDOWS = (1, 7, 28)
ORDER_VALUE_PERCENTILES = (25, 50, 75, 90, 99)
HEAVY_SHARE = 0.001

# 2^14 HyperLogLog registers give a standard error of 0.8% using at most 16 KiB.
_HLL_LG_CONFIG_K = 14
_RANK_ACCURACY = 2000


def _user_sketch() -> Column:
    return F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("sketch")


def campaign_reach(touch_log: DataFrame) -> DataFrame:
    """Count log rows and estimate distinct users per campaign, per channel and in total.

    One HLL sketch is built per campaign; the coarser grains merge those sketches.
    """
    campaign_sketches = (
        touch_log.where(F.isnotnull("user_id"))
        .groupBy("channel", default_campaign().alias("campaign"))
        .agg(F.count("*").alias("log_rows"), _user_sketch())
    )
    grain = F.when(F.grouping("channel") == 1, "total").when(
        F.grouping("campaign") == 1, "channel"
    )
    return (
        campaign_sketches.rollup("channel", "campaign")
        .agg(
            grain.otherwise("campaign").alias("grain"),
            F.sum("log_rows").alias("log_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reach"),
        )
        .select("grain", "channel", "campaign", "log_rows", "reach")
    )


def daily_reach_sketches(touch_log: DataFrame) -> DataFrame:
    """Build one mergeable HLL ``sketch`` of distinct users per channel and day."""
    grouped = filter_timed_touches(touch_log).groupBy(
        "channel", day_of("touch_timestamp").alias("date")
    )
    return grouped.agg(_user_sketch())


def rolling_reach(
    sketches: DataFrame, window_days: Sequence[int] = REACH_WINDOWS
) -> DataFrame:
    """Estimate distinct users per trailing window, as ``reach_<days>d``, from daily sketches."""
    window = Window.partitionBy("channel").orderBy(F.unix_date("date"))

    def estimate_reach(days: int) -> Column:
        merged = F.hll_union_agg("sketch").over(window.rangeBetween(1 - days, 0))
        return F.hll_sketch_estimate(merged).alias(f"reach_{days}d")

    return sketches.select("channel", "date", *map(estimate_reach, window_days))


def order_value_quantiles(
    touch_log: DataFrame,
    conversions: DataFrame,
    percentiles: Sequence[int] = ORDER_VALUE_PERCENTILES,
) -> DataFrame:
    """Estimate order value percentiles by the buyer's first-touch channel."""
    valid_conversions = filter_timed_conversions(conversions).where(
        F.isnotnull("revenue")
    )
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        F.col("revenue").cast("double"), fractions, _RANK_ACCURACY
    )
    return (
        lookup_join(valid_conversions, first_touches(touch_log), "user_id")
        .where(F.col("first_touched") <= F.col("conversion_timestamp"))
        .groupBy("channel")
        .agg(F.count("*").alias("conversions"), estimates.alias("order_value"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "channel",
            "conversions",
            F.inline(F.arrays_zip("percentile", "order_value")),
        )
        .select("channel", "percentile", "conversions", "order_value")
    )


def _find_heavy_hitter_candidates(batches: Batches, share: float) -> Iterator[Columns]:
    for batch in batches:
        values, counts = batch["value"].drop_null().value_counts().flatten()
        is_frequent = counts.to_numpy() >= share * batch.num_rows
        yield {"value": values.filter(is_frequent), "rows": counts.filter(is_frequent)}


def heavy_hitters(touch_log: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Find the users and campaigns that account for at least ``share`` of the raw log's rows.

    Each batch emits counts only for values that make up at least ``share / 2`` of it. This
    undercounts a value by less than ``share / 2`` of the log, so values whose partial counts sum to
    at least ``share / 2`` become candidates, which a second pass counts. There are at most
    ``2 / share`` candidates, so they are broadcast.
    """
    values = touch_log.select("user_id", default_campaign().alias("campaign"))
    row_count = touch_log.count()

    def count_candidates(dimension: str, col_name: str) -> DataFrame:
        batch_counts = map_batches(
            values.select(F.col(col_name).alias("value")),
            partial(_find_heavy_hitter_candidates, share=share / 2),
            f"value {dict(values.dtypes)[col_name]}, rows bigint",
        )
        totals = batch_counts.groupBy(F.col("value").alias(col_name)).agg(
            F.sum("rows").alias("rows")
        )
        candidates = totals.where(F.col("rows") >= row_count * share / 2)
        return (
            values.join(F.broadcast(candidates), col_name, "semi")
            .groupBy(F.lit(dimension).alias("dimension"), col_name)
            .agg(F.count("*").alias("estimated_rows"))
        )

    total_rows = F.lit(row_count).cast("bigint").alias("total_rows")
    return (
        union_by_name(
            [
                count_candidates("user", "user_id"),
                count_candidates("campaign", "campaign"),
            ]
        )
        .where(F.col("estimated_rows") / total_rows >= share)
        .select("dimension", "user_id", "campaign", "estimated_rows", total_rows)
    )
