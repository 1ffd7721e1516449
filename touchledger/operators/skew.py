"""Data skew handling: split hot keys that have too many rows for one task.

A small sample identifies the hot keys and the boundaries that split them into slices of similar
size. The sample only affects how work is distributed: any boundaries give the same results. They
are embedded in the query plan as literals, so row assignment is deterministic across task retries.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

from touchledger.functions.times import epoch_micros, time_literal

MIN_SLICE_ROWS = "spark.touchledger.minSliceRows"
TASK_ROWS = "spark.touchledger.taskRows"
SLICE_COLUMN = "_slice"

_SALT_COLUMN = "_salt"
_FIRST_SLICE_COLUMN = "_first_slice"
_DEFAULT_MIN_SLICE_ROWS = 32_000
_DEFAULT_TASK_ROWS = 400_000
_MAX_SLICE_ROWS = 16_000_000
_MAX_PARTITIONS = 20_000
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 64
_SAMPLE_SEED = 17


def _required_partition_count(spark: SparkSession, total_rows: int) -> int:
    rows_per_task = int(spark.conf.get(TASK_ROWS, str(_DEFAULT_TASK_ROWS)))
    return min(ceil(total_rows / rows_per_task), _MAX_PARTITIONS)


def repartition_for_row_count(df: DataFrame, total_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``total_rows`` to keep tasks small.

    Adaptive query execution (AQE) sizes tasks by compressed bytes. With narrow rows that means
    millions of rows per task, which every sort and aggregate in the stage then holds at once. AQE
    therefore chooses the partition count only for small inputs.
    """
    spark = df.sparkSession
    required_partitions = _required_partition_count(spark, total_rows)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    return df.repartition(max(required_partitions, shuffle_partitions), *keys)


@dataclass(frozen=True)
class SlicePlan:
    """A plan for splitting one column's hot keys into slices. Other keys have only slice 0.

    A position is a bigint or, with ``by_time``, a timestamp stored here as microseconds. Nulls sort
    last. ``cuts`` maps each hot key's hash to its boundaries: the start of every slice after the
    first. ``crowds`` lists hot positions, at which a single key exceeds the target slice size.
    ``total_rows`` is the row count of the table the plan was built from.
    """

    key: str
    key_type: DataType
    cuts: Mapping[int, Sequence[int | None]]
    crowds: Sequence[int | None] = ()
    by_time: bool = False
    total_rows: int = 0

    @property
    def columns(self) -> list[str]:
        """The columns that identify a slice in labelled rows."""
        return [self.key, SLICE_COLUMN] if self.cuts else [self.key]

    @cached_property
    def is_hot(self) -> Column:
        """Whether a row's key is split into multiple slices."""
        return self._key_hash.isin(list(self.cuts))

    @cached_property
    def slice_count(self) -> Column:
        """The number of slices for a row's key."""
        if not self.cuts:
            return F.lit(1)
        return F.when(self.is_hot, F.size(self._own_cuts) + 1).otherwise(1)

    def is_crowded(self, position_col: str) -> Column:
        """Return whether a row has both a hot key and a hot position, as listed in ``crowds``."""
        is_listed = F.array_contains(
            F.expr(self._array_literal(self.crowds)), F.col(position_col)
        )
        is_hot_null = F.isnull(position_col) & F.lit(None in self.crowds)
        return self.is_hot & F.coalesce(is_listed, is_hot_null)

    def label(self, df: DataFrame, position_col: str) -> DataFrame:
        """Label each row with its position's slice index, by binary search over the boundaries."""
        if not self.cuts:
            return df
        labelled = df.withColumn(SLICE_COLUMN, F.lit(0))
        slice_index = F.col(SLICE_COLUMN)
        for bit in reversed(range(max(map(len, self.cuts.values())).bit_length())):
            candidate = slice_index + (1 << bit)
            reached = F.when(
                F.isnull(position_col), candidate <= F.size(self._own_cuts)
            ).otherwise(F.get(self._own_cuts, candidate - 1) <= F.col(position_col))
            next_index = F.when(self.is_hot & reached, candidate).otherwise(slice_index)
            labelled = labelled.withColumn(SLICE_COLUMN, next_index)
        return labelled

    def spread(self, labelled: DataFrame) -> DataFrame:
        """Repartition by key and slice, scaling the partition count with the table's row count."""
        return repartition_for_row_count(labelled, self.total_rows, *self.columns)

    def gather(self, totals: DataFrame, *group_cols: str) -> DataFrame:
        """Repartition per-slice ``totals`` by key and ``group_cols`` if any key is split.

        Unsplit keys have nearly as many totals as rows, so these tasks are also sized by row count.
        """
        return (
            repartition_for_row_count(totals, self.total_rows, self.key, *group_cols)
            if self.cuts
            else totals
        )

    def label_up_to(self, df: DataFrame, position_col: str) -> DataFrame:
        """Replicate each row to its own slice and every earlier one."""
        if not self.cuts:
            return df
        return self.label(df, position_col).withColumn(
            SLICE_COLUMN, F.explode(F.sequence(F.lit(0), SLICE_COLUMN))
        )

    def label_between(self, df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        """Replicate each row to every slice overlapping the range ``start_col`` to ``end_col``."""
        if not self.cuts:
            return df
        labelled = self.label(
            self.label(df, start_col).withColumnRenamed(
                SLICE_COLUMN, _FIRST_SLICE_COLUMN
            ),
            end_col,
        )
        return labelled.withColumn(
            SLICE_COLUMN, F.explode(F.sequence(_FIRST_SLICE_COLUMN, SLICE_COLUMN))
        ).drop(_FIRST_SLICE_COLUMN)

    def salted(
        self, skewed: DataFrame, lookup: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt the hot keys in ``skewed`` and replicate their ``lookup`` rows for each salt value.

        Return both sides and the extra join keys. The salt includes the source partition ID, so
        exact duplicates are distributed as well.
        """
        if not self.cuts:
            return skewed, lookup, []
        salt = F.pmod(F.hash(*skewed.columns, F.spark_partition_id()), self.slice_count)
        replicated = lookup.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), self.slice_count - 1))
        )
        return skewed.withColumn(_SALT_COLUMN, salt), replicated, [_SALT_COLUMN]

    def salted_join(
        self,
        skewed: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        on: Sequence[str] = (),
    ) -> DataFrame:
        """Perform an inner or left join after salting both sides with :meth:`salted`."""
        skewed, lookup, salt_cols = self.salted(skewed, lookup)
        return skewed.join(lookup, [*(on or [self.key]), *salt_cols], how).drop(
            *salt_cols
        )

    @cached_property
    def _key_hash(self) -> Column:
        return F.xxhash64(F.col(self.key).cast(self.key_type))

    @cached_property
    def _own_cuts(self) -> Column:
        entries = (
            f"{key_hash}L, {self._array_literal(boundaries)}"
            for key_hash, boundaries in self.cuts.items()
        )
        return F.try_element_at(F.expr(f"map({', '.join(entries)})"), self._key_hash)

    def _array_literal(self, positions: Iterable[int | None]) -> str:
        literals = ("bigint(NULL)" if pos is None else f"{pos}L" for pos in positions)
        return f"array({', '.join(map(time_literal, literals) if self.by_time else literals)})"


def plan_slices(df: DataFrame, key: str, position_col: str | None = None) -> SlicePlan:
    """Sample ``df`` to find hot keys and their slice boundaries along ``position_col``.

    Salting needs no position column. This runs a count and reads two columns, so pass a stored
    table or a checkpoint. A slice holds at most about 16 million rows. Only the samples of hot
    keys, 64 rows per slice, are collected to the driver.
    """
    conf = df.sparkSession.conf
    key_type = df.schema[key].dataType
    total_rows = df.count()
    shuffle_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    target_slices = _SLICES_PER_PARTITION * max(
        _required_partition_count(df.sparkSession, total_rows), shuffle_partitions
    )
    min_slice_rows = int(conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS)))
    slice_rows = max(min_slice_rows, min(total_rows // target_slices, _MAX_SLICE_ROWS))
    if total_rows < 2 * slice_rows:
        return SlicePlan(key, key_type, {}, total_rows=total_rows)

    by_time = (
        position_col is not None
        and df.schema[position_col].dataType == TimestampNTZType()
    )
    numeric_position = (
        epoch_micros(position_col)
        if by_time
        else F.col(position_col) if position_col else F.lit(0)
    )
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    sample = df.sample(samples_per_slice / slice_rows, _SAMPLE_SEED)
    key_samples = sample.groupBy(F.xxhash64(key))
    key_samples = key_samples.agg(
        F.count("*").alias("rows"), F.collect_list(numeric_position)
    )

    boundaries, hot_positions = {}, set()
    for key_hash, num_samples, non_null in key_samples.where(
        F.col("rows") >= 2 * samples_per_slice
    ).collect():
        positions, num_slices = (
            sorted(non_null) + [None] * (num_samples - len(non_null)),
            num_samples // samples_per_slice,
        )
        boundaries[key_hash] = [
            positions[num_samples * i // num_slices] for i in range(1, num_slices)
        ]
        hot_positions.update(
            pos
            for pos, count in Counter(positions).items()
            if count > samples_per_slice
        )
    return SlicePlan(
        key, key_type, boundaries, list(hot_positions), by_time, total_rows
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized DataFrame to a lookup table with few rows per key, salting hot keys."""
    return plan_slices(df, key).salted_join(df, lookup, how)
