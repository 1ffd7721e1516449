"""Channel-level and overall KPIs comparing spend with revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger import schemas
from touchledger.functions.kpis import (
    BREAK_EVEN_ROAS,
    TARGET_ROAS,
    average_order_value,
    cac,
    conversion_rate,
    roas,
    roas_band,
)
from touchledger.functions.numbers import sum_or_zero, round_to_cents
from touchledger.operators.cleaning import spend_rates
from touchledger.operators.ranking import channel_rank

# Scale factors for bubble sizes in the dashboard scatter charts.
IMPRESSIONS_PER_BUBBLE_UNIT = 2000
BUBBLE_UNITS_PER_CONVERSION = 5


def spend_efficiency(spend: DataFrame) -> DataFrame:
    """Add rate metrics, chart bubble size, and spend and CPC ranks to the spend data."""
    return spend_rates(spend).withColumns(
        {
            "bubble_size": F.col("impressions") / IMPRESSIONS_PER_BUBBLE_UNIT,
            "spend_rank": channel_rank(F.desc_nulls_last("total_spend")),
            "cpc_rank": channel_rank(F.asc_nulls_last("cpc")),
        }
    )


def linear_channel_revenue(channel_credit: DataFrame) -> DataFrame:
    """Return ``linear_attributed_revenue`` and ``attributed_conversions`` per channel."""
    return channel_credit.select(
        "channel",
        round_to_cents("linear_revenue").alias("linear_attributed_revenue"),
        F.col("conversions").alias("attributed_conversions"),
    )


def kpi_master(spend: DataFrame, channel_credit: DataFrame) -> DataFrame:
    """Compute all KPIs for each spend row. Channels without a spend row are excluded."""
    return (
        spend_rates(spend)
        .join(linear_channel_revenue(channel_credit), "channel", "left")
        .withColumns(
            {
                "ctr_pct": F.col("ctr"),
                "roas": roas("linear_attributed_revenue", "total_spend"),
                "cac": cac("total_spend", "attributed_conversions"),
                "conv_rate": conversion_rate("attributed_conversions", "clicks"),
            }
        )
        .select(*schemas.KPI_MASTER.names)
    )


def channel_scorecard(kpis: DataFrame) -> DataFrame:
    """Rank channels by ROAS and CAC, and compare them with the break-even and target ROAS."""
    revenue = F.col("linear_attributed_revenue")
    spend = F.col("total_spend")
    return kpis.select(
        "channel",
        "total_spend",
        revenue.alias("linear_revenue"),
        "roas",
        "cac",
        (revenue - BREAK_EVEN_ROAS * spend).alias("above_break_even"),
        (revenue - TARGET_ROAS * spend).alias("above_target"),
        roas_band("roas", spend).alias("roas_band"),
        channel_rank(F.desc_nulls_last("roas")).alias("roas_rank"),
        F.when(F.isnotnull("cac"), channel_rank(F.asc_nulls_last("cac"))).alias(
            "cac_rank"
        ),
    )


def spend_vs_revenue(kpis: DataFrame) -> DataFrame:
    """Return attributed, break-even and target revenue for channels with non-null revenue."""
    return kpis.where(F.isnotnull("linear_attributed_revenue")).select(
        "channel",
        "total_spend",
        "linear_attributed_revenue",
        (F.col("total_spend") * BREAK_EVEN_ROAS).alias("break_even_revenue"),
        (F.col("total_spend") * TARGET_ROAS).alias("target_revenue"),
        (F.col("attributed_conversions") * BUBBLE_UNITS_PER_CONVERSION).alias(
            "bubble_size"
        ),
    )


def conversion_kpis(conversions: DataFrame) -> DataFrame:
    """Return one row with the conversion count and total, minimum, maximum and mean revenue."""
    return conversions.agg(
        F.count("*").alias("total_conversions"),
        sum_or_zero("revenue").alias("total_revenue"),
        F.min("revenue").alias("min_revenue"),
        F.max("revenue").alias("max_revenue"),
        average_order_value("revenue").alias("avg_order_value"),
    )


def total_spend(spend: DataFrame) -> DataFrame:
    """Return one row with the total spend across all channels."""
    return spend.agg(sum_or_zero("total_spend").alias("total_spend"))


def overall_kpis(spend: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return one row of overall KPIs. Overall ROAS includes unattributed revenue."""
    summary = conversion_kpis(conversions).select(
        total_spend(spend).scalar().alias("total_spend"), "*"
    )
    return summary.withColumn("overall_roas", roas("total_revenue", "total_spend"))
