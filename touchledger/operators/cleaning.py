"""Cleaning transformations for the three sources: touches, conversions and spend."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger import schemas
from touchledger.functions.columns import nulls_last_key
from touchledger.functions.kpis import cpc, ctr
from touchledger.functions.labels import default_campaign
from touchledger.functions.times import day_of, localize_time
from touchledger.functions.weights import touch_position
from touchledger.operators.ranking import add_row_numbers
from touchledger.operators.timeline import SUM, Timeline, overall, running
from touchledger.taxonomy import COMPLETED, LOCAL_ZONE

# Deduplication key for the touch log. Campaign is not part of the key.
TOUCH_KEY = ("user_id", "touch_timestamp", "channel")
TOUCH_ORDER = ("touch_timestamp", "log_id", "channel")


def earliest_row_aggregates(tie_break: Sequence[str] = ()) -> list[Column]:
    """Build aggregates that select the ``log_id`` and ``campaign`` of a touch's earliest log row.

    The id is aggregated separately so that plans that never read the campaign use hash aggregation.
    """
    earliest_row = F.min(nulls_last_key("log_id", *tie_break, "campaign"))
    return [
        F.min("log_id").alias("log_id"),
        default_campaign(earliest_row["campaign"]).alias("campaign"),
        *(earliest_row[name].alias(name) for name in tie_break),
    ]


def dedupe_touches(
    log: DataFrame, owner: Sequence[str] = ("user_id",), tie_break: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by ``owner``, timestamp and channel (null-safe), and fill in missing campaigns.

    Keeps the row with the lowest ``log_id``, breaking ties by the lowest ``tie_break`` values.
    """
    touches = log.groupBy(*owner, "touch_timestamp", "channel").agg(
        *earliest_row_aggregates(tie_break)
    )
    return touches.select(
        "log_id", *owner, "touch_timestamp", "channel", "campaign", *tie_break
    )


def filter_timed_touches(log: DataFrame) -> DataFrame:
    """Keep touches with a non-null user id and timestamp."""
    return log.where(F.isnotnull("user_id") & F.isnotnull("touch_timestamp"))


def filter_timed_conversions(conversions: DataFrame) -> DataFrame:
    """Keep conversions with a non-null user id and timestamp."""
    return conversions.where(
        F.isnotnull("user_id") & F.isnotnull("conversion_timestamp")
    )


def touch_histories(log: DataFrame, tie_break: Sequence[str] = ()) -> Timeline:
    """Build each user's deduplicated touch timeline. Deduplication and scans share one shuffle."""
    dedupe = partial(dedupe_touches, tie_break=tie_break)
    touches = log.select(*schemas.TOUCH_LOG.names, *tie_break)
    return Timeline.of(touches, "user_id", TOUCH_ORDER, dedupe)


def number_histories(histories: Timeline) -> Timeline:
    """Add ``touch_seq``, ``total_touches`` and ``touch_position`` over each user's whole history.

    Touches with a null user id are left unnumbered and get the position ``middle``.
    """
    has_user = F.when(F.isnotnull("user_id"), 1)
    numbered = histories.scan(
        touch_seq=running(SUM, has_user), total_touches=overall(SUM, has_user)
    )
    return numbered.with_columns(
        touch_position=touch_position("touch_seq", "total_touches")
    )


def sequence_touches(log: DataFrame, tie_break: Sequence[str] = ()) -> DataFrame:
    """Deduplicate and number touches, leaving timestamps in wall-clock time."""
    return number_histories(touch_histories(log, tie_break)).rows


def clean_touches(log: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Deduplicate and number touches, and add ``touch_time`` in UTC."""
    extra_cols = schemas.extra_columns(log.schema)
    localized = sequence_touches(log, tie_break=extra_cols).withColumn(
        "touch_time", localize_time("touch_timestamp", zone)
    )
    return localized.select(*schemas.TOUCHPOINTS.names, *extra_cols)


def order_touches(touches: DataFrame) -> DataFrame:
    """Sort touches by user and time, and add a 1-based ``export_position``."""
    sort_cols = [F.asc_nulls_last(name) for name in ("user_id", *TOUCH_ORDER)]
    return add_row_numbers(touches, "export_position", sort_cols)


def completed_conversions(orders: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Keep orders that match ``status`` exactly. Duplicates are preserved."""
    return orders.where(F.col("status") == status)


def clean_conversions(orders: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return completed orders with ``converted_at`` in UTC and the local ``date``."""
    return (
        completed_conversions(orders)
        .withColumn("converted_at", localize_time("conversion_timestamp", zone))
        .withColumn("converted", F.lit(1).cast("bigint"))
        .withColumn(
            "date", F.when(F.isnotnull("converted_at"), day_of("conversion_timestamp"))
        )
        .select(*schemas.CONVERSIONS.names, *schemas.extra_columns(orders.schema))
    )


def spend_rates(spend: DataFrame) -> DataFrame:
    """Add cost per click and click-through rate to per-channel spend."""
    return spend.withColumns(
        {"cpc": cpc("total_spend", "clicks"), "ctr": ctr("clicks", "impressions")}
    )


def clean_sources(
    log: DataFrame, orders: DataFrame, spend: DataFrame, zone: str = LOCAL_ZONE
) -> dict[str, DataFrame]:
    """Return the three cleaned tables keyed by name, in input order."""
    return {
        "touchpoints": clean_touches(log, zone),
        "conversions": clean_conversions(orders, zone),
        "ad_spend": spend_rates(spend),
    }


def current_spend(reports: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest report per ad and day, plus any extra aggregates over all its reports."""
    key_cols = ("ad_id", "spend_date")
    value_cols = (name for name in schemas.SPEND_REPORTS.names if name not in key_cols)
    latest_values = (F.max_by(name, "report_id").alias(name) for name in value_cols)
    return reports.groupBy(*key_cols).agg(*latest_values, *extra_aggs)
