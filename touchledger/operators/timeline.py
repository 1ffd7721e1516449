"""Skew-aware window functions for groups that may be too large for one task.

A plain ``Window.partitionBy("user_id")`` sends all rows of a shared device or a bot to one task,
and adaptive query execution cannot split it. A :class:`Timeline` instead evaluates the window per
slice of a key and combines the result with a carry: the partial aggregate of the key's other
slices. The carry has only one row per hot-key slice, so it is broadcast. Hot-key rows are
materialized on the first scan, and all carries are computed from them. Without hot keys the query
plan is a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchledger.functions.columns import ColumnOrName, as_column, nulls_last_key
from touchledger.operators.frames import broadcast_if_small, null_safe_join
from touchledger.operators.skew import SLICE_COLUMN, SlicePlan, plan_slices
from touchledger.sources.storage import materialize

# Deduplicates rows that share a position. Its grouping keys include the given columns.
Merge = Callable[[DataFrame, Sequence[str]], DataFrame]


class Aggregator(NamedTuple):
    """An associative aggregate and a function that combines two partial results.

    ``combine`` takes the result farther from the current row first, then the nearer one.
    """

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda acc, x: F.coalesce(acc + x, x, acc))
XOR = Aggregator(F.bit_xor, lambda acc, x: F.coalesce(acc.bitwiseXOR(x), x, acc))
MIN = Aggregator(F.min, F.least)
MAX = Aggregator(F.max, F.greatest)
NEAREST = Aggregator(
    lambda value: F.last(value, True), lambda acc, x: F.coalesce(x, acc)
)


class _WindowFrame(Enum):
    RUNNING = auto()
    EARLIER = auto()
    LATER = auto()
    OVERALL = auto()


class Measure(NamedTuple):
    """An aggregate of the non-null values in a window frame; null if there are none."""

    fold: Aggregator
    value: Column
    span: _WindowFrame


def running(fold: Aggregator, value: ColumnOrName) -> Measure:
    """Aggregate the rows up to and including the current row."""
    return Measure(fold, as_column(value), _WindowFrame.RUNNING)


def earlier(fold: Aggregator, value: ColumnOrName) -> Measure:
    """Aggregate the rows preceding the current row."""
    return Measure(fold, as_column(value), _WindowFrame.EARLIER)


def later(fold: Aggregator, value: ColumnOrName) -> Measure:
    """Aggregate the rows following the current row."""
    return Measure(fold, as_column(value), _WindowFrame.LATER)


def overall(fold: Aggregator, value: ColumnOrName) -> Measure:
    """Aggregate all rows of the group, in no particular order."""
    return Measure(fold, as_column(value), _WindowFrame.OVERALL)


def _windows(
    partition_by: Sequence[str], order_by: Sequence[str], frames: set[_WindowFrame]
) -> dict[_WindowFrame, WindowSpec]:
    window = Window.partitionBy(*partition_by)
    forward = window.orderBy(*map(F.asc_nulls_last, order_by))
    # Spark recomputes an unbounded following frame per row; reversing the sort makes it incremental.
    backward = (
        window.orderBy(*map(F.desc_nulls_first, order_by))
        if _WindowFrame.LATER in frames
        else forward
    )
    frame_specs = {
        _WindowFrame.RUNNING: (forward, Window.currentRow),
        _WindowFrame.EARLIER: (forward, -1),
        _WindowFrame.LATER: (backward, -1),
        _WindowFrame.OVERALL: (backward, Window.unboundedFollowing),
    }
    return {
        frame: ordered_window.rowsBetween(Window.unboundedPreceding, end)
        for frame, (ordered_window, end) in frame_specs.items()
        if frame in frames
    }


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by a key and ordered within it. Successive scans share one shuffle."""

    sliced: DataFrame
    slicing: SlicePlan
    order: Sequence[str]
    hot: DataFrame | None = None
    is_spread: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        order_by: Sequence[str],
        dedupe: Merge | None = None,
    ) -> Self:
        """Group materialized rows by ``key``, including null, and sort by ``order_by``, nulls last.

        The first sort column, a bigint or a timestamp, is the position along which hot keys are
        split. ``dedupe`` merges duplicates and must accept its own output: it runs after the
        shuffle, and also before it for hot positions with many duplicates.
        """
        return cls.cut(rows, plan_slices(rows, key, order_by[0]), order_by, dedupe)

    @classmethod
    def cut(
        cls,
        rows: DataFrame,
        slicing: SlicePlan,
        order_by: Sequence[str],
        dedupe: Merge | None = None,
    ) -> Self:
        """Build a timeline like :meth:`of`, reusing a slice plan computed from similar data."""
        position_col = order_by[0]
        if dedupe is None:
            return cls(slicing.label(rows, position_col), slicing, order_by)
        if slicing.crowds:
            is_hot_position = slicing.is_crowded(position_col)
            rows = rows.where(~is_hot_position).unionByName(
                dedupe(rows.where(is_hot_position), [slicing.key])
            )
        repartitioned = slicing.spread(slicing.label(rows, position_col))
        return cls(
            dedupe(repartitioned, slicing.columns), slicing, order_by, is_spread=True
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, excluding the internal slice column."""
        return self.sliced.drop(SLICE_COLUMN)

    def where(self, condition: Column) -> Self:
        """Keep the rows that meet the condition."""
        return self._apply(lambda rows: rows.where(condition))

    def with_columns(self, **columns: Column) -> Self:
        """Add or replace columns other than the key and the first sort column."""
        return self._apply(lambda rows: rows.withColumns(columns))

    def scan(self, partition_by: Sequence[str] = (), **measures: Measure) -> Self:
        """Add one column per measure, over windows partitioned by the key and ``partition_by``."""
        timeline, hot = self, self.hot
        if self.slicing.cuts and hot is None:
            hot = materialize(self.sliced.where(self.slicing.is_hot))
            # The first carry needs no repartitioning; later ones run windows over the hot-key rows.
            timeline = replace(timeline, hot=self.slicing.spread(hot))
        if not self.is_spread:
            timeline = replace(
                timeline, sliced=self.slicing.spread(self.sliced), is_spread=True
            )

        group_cols = [*self.slicing.columns, *partition_by]
        windows = _windows(
            group_cols, self.order, {measure.span for measure in measures.values()}
        )
        slice_aggs = {
            name: aggregator.aggregate(value).over(windows[frame])
            for name, (aggregator, value, frame) in measures.items()
        }
        if not self.slicing.cuts:
            return timeline.with_columns(**slice_aggs)

        carry = self._carry(hot, partition_by, measures)
        # The slice count bounds the carry's size, unless extra partition columns multiply it.
        carry = broadcast_if_small(carry) if partition_by else F.broadcast(carry)
        combined_aggs = {}
        for name, (aggregator, _, frame) in measures.items():
            # An overall carry includes the row's own slice, so it replaces the per-slice result.
            combine = (
                F.coalesce if frame is _WindowFrame.OVERALL else aggregator.combine
            )
            combined_aggs[name] = combine(F.col(f"_carried_{name}"), F.col(name))

        def apply_carry(rows: DataFrame) -> DataFrame:
            joined = null_safe_join(rows, carry, group_cols, "left")
            return joined.withColumns(combined_aggs).select(*rows.columns)

        return timeline.with_columns(**slice_aggs)._apply(apply_carry)

    def _apply(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        hot = None if self.hot is None else transform(self.hot)
        return replace(self, sliced=transform(self.sliced), hot=hot)

    def _carry(
        self,
        hot: DataFrame,
        partition_by: Sequence[str],
        measures: Mapping[str, Measure],
    ) -> DataFrame:
        """Compute the partial aggregates carried into each slice of a hot key from the others.

        The result is checkpointed; otherwise each subsequent scan would double the query plan.
        """
        group_cols = [*self.slicing.columns, *partition_by]
        slice_totals = hot.groupBy(*group_cols).agg(
            *(
                self._slice_total(measure).alias(name)
                for name, measure in measures.items()
            )
        )
        frames = {
            name: (
                _WindowFrame.EARLIER
                if measure.span is _WindowFrame.RUNNING
                else measure.span
            )
            for name, measure in measures.items()
        }
        windows = _windows(
            [self.slicing.key, *partition_by], [SLICE_COLUMN], set(frames.values())
        )
        carry_cols = (
            measure.fold.aggregate(F.col(name))
            .over(windows[frames[name]])
            .alias(f"_carried_{name}")
            for name, measure in measures.items()
        )
        return materialize(slice_totals.select(*group_cols, *carry_cols))

    def _slice_total(self, measure: Measure) -> Column:
        if measure.fold is not NEAREST:
            return measure.fold.aggregate(measure.value)
        agg_func = F.min_by if measure.span is _WindowFrame.LATER else F.max_by
        return agg_func(
            measure.value,
            F.when(measure.value.isNotNull(), nulls_last_key(*self.order)),
        )
