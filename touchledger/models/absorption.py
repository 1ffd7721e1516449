"""Distributed solver for expected total rewards in an absorbing Markov chain of any size.

States are partitioned into blocks. In each sweep, a block solves its own subsystem exactly for its
pending (residual) reward and propagates the increment to predecessor states in other blocks. Cycles
and long paths within a block therefore take one sweep, and numbering the most visited states first
keeps most transitions within one block. Multiple rewards are solved together as the columns of a
*panel*.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.sources.storage import materialize
from touchledger.workers import distribute_package

BLOCK_STATES = 1024

_TOLERANCE = 1e-11
_LANE_MOVES = 200_000
_SWEEPS_PER_CHECKPOINT = 6
_GROUP_KEY = ("block", "panel", "lane")
_ENTRY_SCHEMA = "id bigint, panel bigint, values array<double>, is_total boolean"


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _make_block_sweep(
    block_states: int,
) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    def sweep_block(key: tuple, entries: pa.Table, transitions: pa.Table) -> pa.Table:
        """Return a block's updated totals and the residuals to propagate to its predecessors."""
        if not entries.num_rows:
            return entries.drop_columns(["block", "lane"])
        offset = key[0].as_py() * block_states
        ids = entries["id"].to_numpy() - offset
        is_total = entries["is_total"].to_numpy()
        values = (
            entries["values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(ids), -1)
        )
        sources, targets = (
            transitions[name].to_numpy() - offset for name in ("source", "target")
        )
        probs = transitions["share"].to_numpy()
        is_internal = (sources >= 0) & (sources < block_states)

        system = np.eye(np.r_[ids, targets, sources[is_internal]].max() + 1)
        system[sources[is_internal], targets[is_internal]] -= probs[is_internal]
        residuals = np.zeros((len(system), values.shape[1]))
        np.add.at(residuals, ids[~is_total], values[~is_total])
        deltas = np.linalg.solve(system, residuals) if residuals.any() else residuals

        predecessors, inverse_idx = np.unique(
            sources[~is_internal], return_inverse=True
        )
        contributions = (
            probs[~is_internal] * delta[targets[~is_internal]] for delta in deltas.T
        )
        propagated = np.stack(
            [
                np.bincount(inverse_idx, weights, len(predecessors))
                for weights in contributions
            ],
            axis=1,
        )
        total_ids = ids[is_total]
        is_pending = propagated.any(axis=1)
        ids = np.r_[total_ids, predecessors[is_pending]] + offset
        columns = {
            "id": ids,
            "panel": np.full(len(ids), key[1].as_py()),
            "values": _to_list_array(
                np.vstack(
                    [values[is_total] + deltas[total_ids], propagated[is_pending]]
                )
            ),
            "is_total": np.arange(len(ids)) < len(total_ids),
        }
        return pa.table(columns)

    return sweep_block


def solve_expected_rewards(
    transitions: DataFrame,
    rewards: DataFrame,
    num_panels: int = 1,
    block_states: int = BLOCK_STATES,
    max_sweeps: int = 1000,
) -> DataFrame:
    """For each row of ``rewards``, compute the expected total ``values`` starting from its state.

    ``transitions`` must be materialized and have ``source``, ``target`` and ``share`` columns.
    ``rewards`` holds the ``values``, from 0 to 1, earned per visit to state ``id`` in a ``panel``.
    One reward column must be 1 for every state: its residual times its largest total bounds the
    error in all columns. Raise :class:`ArithmeticError` if the solver has not converged after
    ``max_sweeps``.
    """
    distribute_package(transitions.sparkSession)

    def get_block_id(name: str) -> Column:
        return F.floor(F.col(name) / block_states)

    def make_range(count: int) -> Column:
        return F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1))

    # Salt each block's incoming transitions into lanes; each lane solves the block independently.
    num_lanes = transitions.count() // _LANE_MOVES + 1
    internal_lanes = F.when(
        get_block_id("source") == get_block_id("target"), make_range(num_lanes)
    )
    salted = (
        transitions.withColumn(
            "lane",
            F.explode(internal_lanes.otherwise(F.array(F.col("source") % num_lanes))),
        )
        .withColumn("panel", F.explode(make_range(num_panels)))
        .withColumn("block", get_block_id("target"))
    )
    lane = F.explode(
        F.when(F.col("is_total"), make_range(1)).otherwise(make_range(num_lanes))
    )
    initial_totals = rewards.withColumn(
        "values", F.transform("values", lambda value: 0 * value)
    )
    entries = rewards.withColumn("is_total", F.lit(False)).union(
        initial_totals.select("*", F.lit(True))
    )
    max_residual, max_total = (
        F.max(F.when(F.col("is_total") == flag, F.array_max("values")))
        for flag in (False, True)
    )
    for sweep in range(max_sweeps):
        blocks = entries.select(
            "id",
            "panel",
            "values",
            "is_total",
            get_block_id("id").alias("block"),
            lane.alias("lane"),
        )
        grouped = blocks.groupBy(*_GROUP_KEY).cogroup(
            salted.toDF(*salted.columns).groupBy(*_GROUP_KEY)
        )
        entries = grouped.applyInArrow(_make_block_sweep(block_states), _ENTRY_SCHEMA)
        if sweep % _SWEEPS_PER_CHECKPOINT == 0:
            entries = materialize(entries)
            if (
                entries.agg(F.zeroifnull(max_residual * max_total)).first()[0]
                <= _TOLERANCE
            ):
                return entries.where("is_total").drop("is_total")
    raise ArithmeticError(f"the chain has not settled after {max_sweeps} sweeps")
