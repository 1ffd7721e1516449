"""Column expressions for campaign labels and calendar attributes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchledger.functions.columns import ColumnOrName, as_column
from touchledger.taxonomy import FUNNEL_STAGES, UNKNOWN_CAMPAIGN, UNKNOWN_STAGE


def is_untagged(campaign: ColumnOrName = "campaign") -> Column:
    """Return whether the campaign is null or empty. Whitespace-only values count as tagged."""
    campaign = as_column(campaign)
    return campaign.isNull() | (campaign == "")


def default_campaign(
    campaign: ColumnOrName = "campaign", default: str = UNKNOWN_CAMPAIGN
) -> Column:
    """Replace a null or empty campaign with ``default``."""
    return F.when(is_untagged(campaign), default).otherwise(as_column(campaign))


def funnel_stage(
    campaign: ColumnOrName = "campaign", stages: Mapping[str, str] = FUNNEL_STAGES
) -> Column:
    """Map a campaign to its funnel stage, or ``Unknown`` if it is not in ``stages``."""
    lookup = F.create_map(*(F.lit(text) for pair in stages.items() for text in pair))
    return F.coalesce(
        F.try_element_at(lookup, as_column(campaign)), F.lit(UNKNOWN_STAGE)
    )


def calendar_attributes(date: ColumnOrName) -> dict[str, Column]:
    """Return the English day and month names, ISO week number and weekend flag for a date."""
    return {
        "day_of_week": F.date_format(date, "EEEE"),
        "week_number": F.weekofyear(date).cast("bigint"),
        "month": F.date_format(date, "MMMM"),
        "is_weekend": F.weekday(date) >= 5,
    }
