"""Rollups of linear revenue that dashboards read directly."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.labels import funnel_stage
from touchledger.functions.numbers import round_to_cents
from touchledger.functions.times import day_of, localize_time, month_of
from touchledger.operators.credit import credit_by, fact_revenue_by
from touchledger.operators.frames import union_by_name
from touchledger.sources.storage import materialize

# Each dimension's bit in the ``rolled_up`` bitmask, set in rows that aggregate over it.
_CUBE_CODES = {"channel": 4, "funnel_stage": 2, "month_start": 1}


def _expand_grouping_sets(cells: DataFrame) -> DataFrame:
    """Replicate each row once per grouping set, setting the rolled-up dimensions to null."""
    grouping_ids = F.explode(F.sequence(F.lit(0), F.lit(sum(_CUBE_CODES.values()))))
    return cells.withColumn("rolled_up", grouping_ids).withColumns(
        {
            name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
            for name, bit in _CUBE_CODES.items()
        }
    )


def revenue_cube(log: DataFrame, conversions: DataFrame) -> DataFrame:
    """Aggregate linear revenue and conversions by channel, funnel stage and month, with subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for channel, 2 for stage and 1 for
    month. The cube matches the fact table to the cent without materializing it.
    """
    dimensions = {
        "channel": F.col("channel"),
        "funnel_stage": funnel_stage(),
        "month_start": month_of(localize_time("time")),
    }
    cube = fact_revenue_by(
        log, conversions, dimensions, _expand_grouping_sets, ["rolled_up", *dimensions]
    )
    return cube.withColumn("linear_revenue", F.zeroifnull("linear_revenue"))


def daily_revenue_trend(log: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return gap-filled daily linear revenue per channel, with current and prior 7-day totals."""
    daily_revenue = materialize(
        credit_by(log, conversions, "channel", period=day_of).select(
            "channel", F.col("period").alias("date"), "linear_revenue"
        )
    )
    date_range = daily_revenue.agg(F.sequence(F.min("date"), F.max("date"))).scalar()
    date_spine = (
        daily_revenue.select("channel")
        .distinct()
        .withColumn("calendar", date_range)
        .select("channel", F.explode("calendar").alias("date"))
    )
    series = (
        union_by_name([daily_revenue, date_spine])
        .repartition("channel")
        .groupBy("channel", "date")
        .agg(F.sum("linear_revenue").alias("credit"))
    )

    def rolling_sum(start_offset: int, end_offset: int) -> Column:
        window = (
            Window.partitionBy("channel")
            .orderBy("date")
            .rowsBetween(start_offset, end_offset)
        )
        return round_to_cents(F.coalesce(F.sum("credit").over(window), F.lit(0)))

    return series.select(
        "channel",
        "date",
        rolling_sum(0, 0).alias("linear_revenue"),
        rolling_sum(-6, 0).alias("last_7_days"),
        rolling_sum(-13, -7).alias("previous_7_days"),
    )


def top_campaigns(log: DataFrame, conversions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` campaigns by linear revenue for each channel and conversion month."""
    monthly_revenue = credit_by(
        log, conversions, "channel", "campaign", period=month_of
    ).withColumns(
        {
            "month_start": F.col("period"),
            "linear_revenue": round_to_cents(F.zeroifnull("linear_revenue")),
        }
    )
    rank_window = Window.partitionBy("month_start", "channel").orderBy(
        F.desc("linear_revenue"), "campaign"
    )
    ranked = monthly_revenue.withColumn(
        "revenue_rank", F.row_number().over(rank_window)
    )
    return ranked.where(F.col("revenue_rank") <= top_n).select(
        "month_start",
        "channel",
        "revenue_rank",
        "campaign",
        "linear_revenue",
        "conversions",
    )
