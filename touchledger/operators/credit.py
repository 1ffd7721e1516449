"""Aggregate whole-history attribution credit without materializing the journey pairs.

A touch has the same weights in every journey it belongs to. Its credit is therefore its weight times
the revenue of all the user's later conversions, computed as a running sum over the timeline.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.numbers import (
    MONEY,
    MONEY_TOTAL,
    sum_or_zero,
    round_to_cents,
)
from touchledger.functions.weights import linear_weight, model_weights, touch_position
from touchledger.operators.cleaning import filter_timed_conversions
from touchledger.operators.frames import union_by_name
from touchledger.operators.journeys import (
    is_touch,
    journey_timeline,
    prefilter_buyers,
    touch_indicator,
)
from touchledger.operators.skew import SlicePlan, repartition_for_row_count
from touchledger.operators.timeline import SUM, Measure, Timeline, later, overall
from touchledger.sources.storage import materialize
from touchledger.taxonomy import MODELS

# Truncates a timestamp column to its day, week or month.
Period = Callable[[str], Column]

# A user's weights under one model sum to at most 2, even if every weight was rounded up.
_WEIGHT_TOTAL_TYPE = "decimal(8,6)"


def _weighted_touches(
    events: Timeline, period: Period | None, **measures: Measure
) -> Timeline:
    """Return touches with model weights and the ``later_revenue`` in the rest of their period."""
    count_measures = {
        "later_touches": later(SUM, touch_indicator()),
        "total_touches": overall(SUM, touch_indicator()),
        "pairs": later(SUM, "orders"),
    }
    period_measures = {"later_revenue": later(SUM, "revenue"), **measures}
    if period is None:
        scanned = events.scan(**count_measures, **period_measures)
    else:
        numbered = events.scan(**count_measures).with_columns(own_period=period("time"))
        scanned = numbered.scan(["own_period"], **period_measures)
    touch_seq = F.col("total_touches") - F.zeroifnull("later_touches")
    return _add_model_weights(
        scanned.with_columns(touch_position=touch_position(touch_seq, "total_touches"))
    )


def _add_model_weights(events: Timeline) -> Timeline:
    """Keep touches that precede a conversion and add model weights based on their positions."""
    return events.where(is_touch() & (F.col("pairs") > 0)).with_columns(
        **model_weights(), later_revenue=F.col("later_revenue").cast(MONEY_TOTAL)
    )


def _attributed_revenue(model: str) -> Column:
    return F.col("later_revenue") * F.col(f"{model}_weight")


def credited_touches(log: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return touches that precede a conversion, with their ``pairs`` count and ``<model>_revenue``.

    Revenue is unrounded, and null if all later conversions have null revenue.
    """
    touches = _weighted_touches(journey_timeline(log, conversions), None).rows
    revenue_cols = (
        _attributed_revenue(model).alias(f"{model}_revenue") for model in MODELS
    )
    return touches.select(
        "user_id", "time", "channel", "campaign", "pairs", *revenue_cols
    )


def _prepare_orders(conversions: DataFrame, period: Period) -> DataFrame:
    return (
        filter_timed_conversions(conversions)
        .withColumnRenamed("conversion_timestamp", "time")
        .select(
            "user_id",
            period("time").alias("period"),
            "time",
            "revenue",
            "conversion_id",
        )
    )


def _all_time(_time: str) -> Column:
    return F.lit(0)


def _split_ids_by_ownership(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each period's conversion ids into single-user and shared, keeping the latest time."""
    single_user = F.when(F.min("user_id") == F.max("user_id"), F.min("user_id"))
    conversion_ids = materialize(
        orders.where(F.isnotnull("conversion_id"))
        .groupBy("conversion_id", "period")
        .agg(single_user.alias("user_id"), F.max("time").alias("time"))
    )
    single_user_ids = conversion_ids.where(F.isnotnull("user_id")).withColumn(
        "ids", F.lit(1)
    )
    return single_user_ids, conversion_ids.where(F.isnull("user_id"))


def _aggregate_touches(touches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate weights, same-period revenue and conversion counts by group and touch period."""
    return touches.groupBy(*group_cols, "own_period").agg(
        F.min("time").alias("first_touched"),
        F.max("later_ids").alias("sole_ids"),
        *(
            F.sum(f"{m}_weight").cast(_WEIGHT_TOTAL_TYPE).alias(f"{m}_weight")
            for m in MODELS
        ),
        *(F.sum(_attributed_revenue(m)).alias(f"{m}_revenue") for m in MODELS),
    )


def _user_period_totals(
    orders: DataFrame, single_user_ids: DataFrame, shared_ids: DataFrame
) -> DataFrame:
    """Return totals per user and period, plus a row with null totals for each ``shared_id``."""
    shared_orders = orders.join(shared_ids, ["conversion_id", "period"], "semi").select(
        "user_id", "period", "time", F.col("conversion_id").alias("shared_id")
    )
    return (
        union_by_name([orders, single_user_ids, shared_orders])
        .groupBy("user_id", "period", "shared_id")
        .agg(
            F.max("time").alias("last_converted"),
            F.sum("revenue").alias("period_revenue"),
            F.sum("ids").alias("period_ids"),
        )
    )


def _join_later_periods(
    touch_totals: DataFrame, period_totals: DataFrame, slicing: SlicePlan
) -> DataFrame:
    """Join touch totals to later :func:`_user_period_totals` rows and compute credit per row."""

    def period_amount(name: str, later_value: Column) -> Column:
        when_later = F.when(F.col("period") > F.col("own_period"), later_value)
        return F.when(F.isnull("shared_id"), when_later.otherwise(F.col(name)))

    later_amounts = {
        "sole_ids": F.col("period_ids"),
        **{
            f"{m}_revenue": F.col("period_revenue") * F.col(f"{m}_weight")
            for m in MODELS
        },
    }
    return (
        touch_totals.join(
            slicing.label_up_to(period_totals, "last_converted"), slicing.columns
        )
        .where(F.col("first_touched") <= F.col("last_converted"))
        .withColumns(
            {name: period_amount(name, value) for name, value in later_amounts.items()}
        )
    )


def _sum_credit(
    touch_totals: DataFrame, group_cols: Sequence[str], models: Iterable[str] = MODELS
) -> DataFrame:
    revenue_aggs = [
        F.sum(f"{model}_revenue").alias(f"{model}_revenue") for model in models
    ]
    # Use max: a user's earliest row in a group already counts every conversion their later rows do.
    user_totals = touch_totals.groupBy("user_id", *group_cols, "shared_id").agg(
        *revenue_aggs, F.max("sole_ids").alias("sole_ids")
    )
    conversion_count = sum_or_zero("sole_ids") + F.count_distinct("shared_id")
    return user_totals.groupBy(*group_cols).agg(
        *revenue_aggs, conversion_count.alias("conversions")
    )


def _aggregate_credit(
    touches: Timeline,
    orders: DataFrame,
    split_ids: tuple[DataFrame, DataFrame],
    by: Sequence[str],
    period: Period | None = None,
) -> DataFrame:
    single_user_ids, shared_ids = split_ids
    period_touches = touches.sliced.withColumn(
        "own_period", (period or _all_time)("time")
    )
    touch_totals = _aggregate_touches(period_touches, [*touches.slicing.columns, *by])
    if period is None and shared_ids.count() == 0:
        return _sum_credit(
            touches.slicing.gather(touch_totals, *by).withColumn(
                "shared_id", F.lit(None)
            ),
            by,
        )
    joined = _join_later_periods(
        touch_totals,
        _user_period_totals(orders, single_user_ids, shared_ids),
        touches.slicing,
    )
    group_cols = [*by, "period"] if period else by
    return _sum_credit(
        touches.slicing.gather(joined, *group_cols, "shared_id"), group_cols
    )


def credit_by(
    log: DataFrame, conversions: DataFrame, *by: str, period: Period | None = None
) -> DataFrame:
    """Aggregate credit by touch columns, equivalent to grouping the journey pairs.

    Returns the exact ``<model>_revenue`` and distinct ``conversions`` count per group. If
    ``period`` is given, groups are also split by conversion period.

    Touches are pre-aggregated by user, group and period. Running sums give the credit within that
    period, and each later period adds its revenue times the summed weight. Conversion ids that
    belong to a single user are counted the same way. Only shared ids can be double-counted across
    users, so only those are tracked individually.
    """
    orders = _prepare_orders(conversions, period or _all_time)
    single_user_ids, _ = split_ids = _split_ids_by_ownership(orders)
    events = journey_timeline(
        log, conversions, single_user_ids.select("user_id", "time", "ids")
    )
    touches = _weighted_touches(events, period, later_ids=later(SUM, "ids"))
    return _aggregate_credit(touches, orders, split_ids, by, period)


def credit_from_touchpoints(
    touchpoints: DataFrame, conversions: DataFrame, *by: str, slicing: SlicePlan
) -> DataFrame:
    """Compute :func:`credit_by` from cleaned tables with deduplicated, numbered touches."""
    renamed_conversions = conversions.withColumnRenamed(
        "converted_at", "conversion_timestamp"
    )
    orders = _prepare_orders(renamed_conversions, _all_time)
    single_user_ids, _ = split_ids = _split_ids_by_ownership(orders)
    touches = prefilter_buyers(
        touchpoints.where(F.isnotnull("user_id")), orders
    ).select(
        "user_id",
        F.col("touch_time").alias("time"),
        "total_touches",
        "touch_position",
        *by,
    )
    order_amounts = orders.select(
        "user_id", "time", "revenue", F.lit(1).alias("orders")
    )
    purchases = (
        union_by_name([order_amounts, single_user_ids.select("user_id", "time", "ids")])
        .groupBy("user_id", "time", F.lit(True).alias("is_conversion"))
        .agg(*(F.sum(name).alias(name) for name in ("revenue", "orders", "ids")))
    )
    events = union_by_name(
        [touches.withColumn("is_conversion", F.lit(False)), purchases]
    )
    scanned = Timeline.cut(events, slicing, ("time", "is_conversion")).scan(
        pairs=later(SUM, "orders"),
        later_revenue=later(SUM, "revenue"),
        later_ids=later(SUM, "ids"),
    )
    return _aggregate_credit(_add_model_weights(scanned), orders, split_ids, by)


def fact_revenue_by(
    log: DataFrame,
    conversions: DataFrame,
    dimensions: Mapping[str, Column],
    roll_up: Callable[[DataFrame], DataFrame],
    by: Sequence[str],
) -> DataFrame:
    """Aggregate the fact table's ``linear_revenue`` (rounded per pair) and distinct ``conversions``.

    All fact rows of a conversion have the same whole-cent amount, so it is computed once on the
    timeline. Touches are pre-aggregated per user at the grain of ``dimensions`` before ``roll_up``
    expands those totals into the groups identified by the ``by`` columns.
    """
    orders = _prepare_orders(conversions, _all_time)
    single_user_ids, shared_ids = _split_ids_by_ownership(orders)
    id_counts = single_user_ids.select("user_id", "time", "ids")
    events = journey_timeline(log, conversions, id_counts, by_price=True)
    revenue_per_pair = round_to_cents(
        F.col("price") * linear_weight("total_touches")
    ).cast(MONEY)
    touches = (
        events.scan(total_touches=overall(SUM, touch_indicator()))
        .where(F.col("total_touches") > 0)
        .scan(
            pairs=later(SUM, "orders"),
            earned=later(SUM, (revenue_per_pair * F.col("orders")).cast(MONEY_TOTAL)),
            later_ids=later(SUM, "ids"),
        )
        .where(is_touch() & (F.col("pairs") > 0))
    )
    touch_totals = (
        touches.sliced.withColumns(dimensions)
        .groupBy(*events.slicing.columns, *dimensions)
        .agg(
            F.min("time").alias("first_touched"),
            F.max("later_ids").alias("sole_ids"),
            F.sum("earned").alias("earned"),
        )
    )
    period_totals = events.slicing.label_up_to(
        _user_period_totals(orders, single_user_ids, shared_ids), "last_converted"
    )
    joined = (
        touch_totals.join(period_totals, events.slicing.columns)
        .where(F.col("first_touched") <= F.col("last_converted"))
        .withColumn("linear_revenue", F.when(F.isnull("shared_id"), F.col("earned")))
        .withColumn("sole_ids", F.when(F.isnull("shared_id"), F.col("sole_ids")))
    )
    # Repartition before the rollup expands rows, so the per-user aggregation needs no extra shuffle.
    repartitioned = repartition_for_row_count(
        joined, events.slicing.total_rows, "user_id", "shared_id"
    )
    return _sum_credit(roll_up(repartitioned), by, ["linear"])


def credit_from_journeys(journeys: DataFrame, *by: str) -> DataFrame:
    """Aggregate ``<model>_revenue`` and distinct ``conversions`` from existing journey pairs."""
    return journeys.groupBy(*by).agg(
        *(
            F.sum(F.col("revenue") * F.col(f"{m}_weight")).alias(f"{m}_revenue")
            for m in MODELS
        ),
        F.count_distinct("conversion_id").alias("conversions"),
    )
