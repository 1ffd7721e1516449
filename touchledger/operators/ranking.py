"""Ranks, percentages of total and row numbers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.columns import ColumnOrName
from touchledger.functions.numbers import percentage
from touchledger.sources.storage import materialize


def channel_rank(order_by: Column, partition_by: Sequence[str] = ()) -> Column:
    """Return the 1-based rank in a table with one row per channel, breaking ties by name."""
    window = Window.partitionBy(*partition_by).orderBy(
        order_by, F.asc_nulls_last("channel")
    )
    return F.row_number().over(window).cast("bigint")


def share_of_total(
    value: ColumnOrName, partition_by: Sequence[str] = (), scale: int = 2
) -> Column:
    """Return each row's percentage of the column total, in a table with one row per channel."""
    return percentage(
        value, F.sum(value).over(Window.partitionBy(*partition_by)), scale
    )


def add_row_numbers(
    df: DataFrame, col_name: str, order_by: Sequence[ColumnOrName], start: int = 1
) -> DataFrame:
    """Sort a table of any size and prepend consecutive row numbers, for ranks or surrogate keys.

    Rows are numbered within each range partition, then offset by the row count of the preceding
    partitions. The sort is checkpointed, so the numbers are stable if an executor is lost. The
    offsets, one row per partition, are broadcast, which preserves the sort order.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_place").alias("last_place")
    )
    last_row_number = F.sum("size").over(Window.orderBy("_range")) + (start - 1)
    offsets = partition_stats.select(
        "_range", (last_row_number - F.col("last_place")).alias("_shift")
    )
    row_number = (F.col("_place") + F.col("_shift")).alias(col_name)
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        row_number, *df.columns
    )
