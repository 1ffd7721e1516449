"""The star schema: a fact table of journey touches with channel, campaign and date dimensions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchledger import schemas
from touchledger.functions.labels import calendar_attributes, funnel_stage
from touchledger.functions.numbers import round_to_cents
from touchledger.functions.times import day_in_zone
from touchledger.operators.frames import (
    broadcast_if_small,
    conform_to_schema,
    create_local_dataframe,
    null_safe_join,
)
from touchledger.operators.ranking import add_row_numbers
from touchledger.taxonomy import CHANNELS, FUNNEL_STAGES, MODELS

CAMPAIGN_KEY = ("channel", "campaign")


def dim_channel(
    spark: SparkSession, channels: Mapping[str, tuple[str, str]] = CHANNELS
) -> DataFrame:
    """Build the dimension of reported channels with type and group, keyed in display order."""
    columns = {
        "channel_key": range(1, len(channels) + 1),
        "channel": list(channels),
        "channel_type": [channel_type for channel_type, _ in channels.values()],
        "channel_group": [channel_group for _, channel_group in channels.values()],
    }
    return create_local_dataframe(spark, columns, schemas.DIM_CHANNEL)


def align_channels(
    channel_metrics: DataFrame, channels: DataFrame, fill: int | None = None
) -> DataFrame:
    """Join per-channel metrics to the channel dimension, dropping channels that aren't in it.

    Channels without metrics are dropped too, unless ``fill`` provides a default for numeric nulls.
    """
    if fill is None:
        aligned = channels.join(channel_metrics, "channel")
    else:
        aligned = channels.join(channel_metrics, "channel", "left").fillna(fill)
    return aligned.select(*channels.columns, *channel_metrics.drop("channel").columns)


def dim_campaign(
    touches: DataFrame, stages: Mapping[str, str] = FUNNEL_STAGES, first_key: int = 1
) -> DataFrame:
    """Build one row per distinct channel and campaign, with a surrogate key and funnel stage."""
    campaigns = touches.select(*CAMPAIGN_KEY).distinct()
    keyed = add_row_numbers(campaigns, "campaign_key", CAMPAIGN_KEY, first_key)
    return keyed.withColumn("funnel_stage", funnel_stage("campaign", stages))


def dim_date(touches: DataFrame, date_zone: str = "UTC") -> DataFrame:
    """Build one row per ``touch_time`` date, with a surrogate key and calendar attributes."""
    dates = touches.select(
        day_in_zone("touch_time", date_zone).alias("date_value")
    ).distinct()
    # An unpartitioned window is safe here because there is only one row per day.
    date_key = F.row_number().over(Window.orderBy(F.asc_nulls_last("date_value")))
    keyed = dates.withColumns(
        {"date_key": date_key, **calendar_attributes("date_value")}
    )
    return conform_to_schema(keyed.where(F.isnotnull("date_value")), schemas.DIM_DATE)


def fact_attribution(journeys: DataFrame, date_zone: str = "UTC") -> DataFrame:
    """Build the fact table of touch-conversion pairs, dated by touch time.

    Each model's attributed revenue is rounded to cents. ``revenue`` repeats on every touch of a
    conversion, so only the three model columns are additive.
    """
    attributed_revenue = {
        f"{model}_revenue": round_to_cents(F.col("revenue") * F.col(f"{model}_weight"))
        for model in MODELS
    }
    fact = journeys.withColumns(
        {"date_value": day_in_zone("touch_time", date_zone), **attributed_revenue}
    )
    id_type = journeys.schema["user_id"].dataType
    return conform_to_schema(
        fact, schemas.with_id_type(schemas.FACT_ATTRIBUTION, id_type)
    )


def star_join(
    fact: DataFrame, channels: DataFrame, campaigns: DataFrame, dates: DataFrame
) -> DataFrame:
    """Left join the fact table to its three stored dimensions, preserving its grain.

    A dimension is broadcast if its measured size allows, to avoid shuffling the fact table. If the
    campaign dimension is too large, adaptive query execution splits the skewed fact partitions.
    """
    dimensions = (
        (channels, ["channel"]),
        (dates, ["date_value"]),
        (campaigns, CAMPAIGN_KEY),
    )
    for dimension, join_keys in dimensions:
        fact = null_safe_join(fact, broadcast_if_small(dimension), join_keys, "left")
    return fact
