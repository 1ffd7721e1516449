"""Profile raw and cleaned data to check its quality before modeling."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from touchledger.functions.labels import default_campaign
from touchledger.functions.numbers import percentage, ratio, sum_or_zero
from touchledger.functions.times import day_of
from touchledger.operators.cleaning import TOUCH_KEY
from touchledger.operators.frames import union_by_name, filter_by_keys
from touchledger.operators.ranking import add_row_numbers
from touchledger.sources.storage import materialize


def count_missing_cells(schema: StructType) -> Column:
    """Return an aggregate expression that counts null or NaN cells across all columns."""

    def is_missing(field: StructField) -> Column:
        is_float = isinstance(field.dataType, FloatType | DoubleType)
        return (
            F.isnull(field.name) | F.isnan(field.name)
            if is_float
            else F.isnull(field.name)
        )

    return reduce(add, (F.count_if(is_missing(field)) for field in schema))


def _summarize_tables(
    tables: Mapping[str, DataFrame], summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_by_name(
        summarize(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def _shape_aggregates(df: DataFrame) -> list[Column]:
    column_count = F.lit(len(df.columns)).cast("bigint")
    return [F.count("*").alias("row_count"), column_count.alias("column_count")]


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and ``column_count`` of each table."""
    return _summarize_tables(tables, lambda df: df.agg(*_shape_aggregates(df)))


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return row counts by table name, computed in a single job."""
    return {row.table_name: row.row_count for row in table_shapes(tables).collect()}


def table_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the shape and ``missing_cells`` count of each table."""
    return _summarize_tables(
        tables,
        lambda df: df.agg(
            *_shape_aggregates(df),
            count_missing_cells(df.schema).alias("missing_cells"),
        ),
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column with its null count and exact distinct count."""

    def profile_columns(df: DataFrame) -> DataFrame:
        column_stats = (
            F.struct(
                F.lit(name).alias("column_name"),
                *_shape_aggregates(df),
                F.count_if(F.isnull(name)).alias("null_count"),
                F.count_distinct(name).alias("distinct_count"),
            )
            for name in df.columns
        )
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return _summarize_tables(tables, profile_columns)


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each distinct ``value`` in the given columns, including null."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count")
    )


def find_duplicate_touches(log: DataFrame) -> DataFrame:
    """Report duplicate touches with the ``log_id`` kept by deduplication and how the rows differ.

    A count over the key columns finds the few duplicate keys, and only their rows are aggregated
    further. Rows with the same ``log_id`` are exact copies, so distinct IDs can be counted per
    campaign and summed.
    """
    duplicate_keys = (
        log.groupBy(*TOUCH_KEY).count().where(F.col("count") > 1).drop("count")
    )
    duplicates = filter_by_keys(log, materialize(duplicate_keys))
    campaign_stats = duplicates.groupBy(
        *TOUCH_KEY, default_campaign().alias("campaign")
    ).agg(
        F.min("log_id").alias("log_id"),
        F.count("*").alias("log_rows"),
        F.count_distinct("log_id").alias("log_ids"),
    )
    return campaign_stats.groupBy(*TOUCH_KEY).agg(
        F.min("log_id").alias("kept_log_id"),
        (F.sum("log_rows") - 1).alias("removed_rows"),
        F.sum("log_ids").alias("distinct_log_ids"),
        F.count("*").alias("distinct_campaigns"),
    )


def touch_profile(log: DataFrame) -> DataFrame:
    """Summarize the touch log in one row.

    Includes raw and clean row counts, user count, time range, mean depth and missing cells.
    """
    touches = log.groupBy(*TOUCH_KEY).agg(F.count("*").alias("raw_rows"))
    user_stats = touches.groupBy("user_id").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.count("*").alias("touches"),
        F.min("touch_timestamp").alias("earliest"),
        F.max("touch_timestamp").alias("latest"),
        (
            F.count_if(F.isnull("touch_timestamp")) + F.count_if(F.isnull("channel"))
        ).alias("gaps"),
    )
    depth = F.when(F.isnotnull("user_id"), F.col("touches").cast("double"))
    # An anonymous touch has three more null cells: user_id, touch_seq and total_touches.
    anonymous_nulls = F.when(F.isnull("user_id"), 3 * F.col("touches")).otherwise(0)
    return user_stats.agg(
        sum_or_zero("raw_rows").alias("raw_rows"),
        sum_or_zero("touches").alias("clean_rows"),
        F.count("user_id").alias("users"),
        F.min("earliest").alias("earliest_touch"),
        F.max("latest").alias("latest_touch"),
        F.avg(depth).alias("mean_depth_by_user"),
        ratio(F.sum(depth * depth), F.sum(depth)).alias("mean_depth_by_row"),
        sum_or_zero(F.col("gaps") + anonymous_nulls).alias("missing_cells"),
    )


def touches_by_channel(touches: DataFrame) -> DataFrame:
    """Count ``touches`` per non-null channel."""
    with_channel = touches.where(F.isnotnull("channel"))
    return with_channel.groupBy("channel").agg(F.count("*").alias("touches"))


def first_last_frequency(numbered_touches: DataFrame) -> DataFrame:
    """Count total, first and last touches in user histories per non-null channel."""
    position = F.col("touch_position")
    return (
        numbered_touches.where(F.isnotnull("channel"))
        .groupBy("channel")
        .agg(
            F.count("*").alias("touches"),
            F.count_if(position == "first").alias("first_touches"),
            F.count_if(position == "last").alias("last_touches"),
        )
    )


def touches_by_campaign(touches: DataFrame) -> DataFrame:
    """Return each campaign's touch count, percentage of all touches and rank by count."""
    counts = touches.groupBy("campaign").agg(F.count("*").alias("touches"))
    ranked = add_row_numbers(counts, "size_rank", [F.desc("touches"), "campaign"])
    share = percentage("touches", ranked.agg(F.sum("touches")).scalar(), 1)
    return ranked.select(
        "campaign", "touches", share.alias("pct_of_touches"), "size_rank"
    )


def journey_depth_histogram(touches: DataFrame) -> DataFrame:
    """Count ``users`` for each value of ``total_touches``."""
    depths = touches.where(F.isnotnull("user_id")).groupBy("user_id").count()
    return depths.groupBy(F.col("count").alias("total_touches")).agg(
        F.count("*").alias("users")
    )


def daily_conversions(conversions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate conversions, revenue and any ``extra_aggs`` by local date. Supports streaming."""
    return (
        conversions.where(F.isnotnull("conversion_timestamp"))
        .groupBy(day_of("conversion_timestamp").alias("date"))
        .agg(
            F.count("*").alias("conversions"),
            sum_or_zero("revenue").alias("revenue"),
            *extra_aggs,
        )
    )
