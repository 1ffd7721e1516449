"""Select rare segments as blocking keys for lines that share a template.

k edits leave at least one of any k + 1 disjoint segments intact, regardless of their positions.
Evenly spaced segments mostly fall in a template's fixed text, which all its lines share. Each line
is instead indexed by its k + 1 least frequent short segments, which cover names, numbers and dates.

Two 8 MiB tables are broadcast: hashed segment counts and a membership filter of the selected
segments. Hash collisions in either only add work; they never cause false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import byte_view, code_points, run_offsets, mix64
from touchledger.llm.documents import text_chunks
from touchledger.sources.storage import ScratchDirectory
from touchledger.workers import Batches, Columns, map_batches

_SEGMENT_WIDTHS = (1, 2, 3, 5, 8)
_LENGTH_CLASS_CHARS = 8
_HASH_SLOTS = 1 << 20
_MEMBER_SCHEMA = "key bigint, line_id bigint"


class LineGrid:
    """Segments of equal-length lines, keyed by text, line length class and position class."""

    def __init__(self, lines: pa.Array, max_edits: int):
        chars = code_points(byte_view(lines)[0]).reshape(len(lines), -1)
        self._count, self._length = chars.shape
        self._max_edits = max_edits
        self._class_chars = max(_LENGTH_CLASS_CHARS, 2 * max_edits)
        self._hashes, hashes = {}, np.ones((self._count, self._length + 1), np.uint64)
        for width in range(1, min(_SEGMENT_WIDTHS[-1], self._length) + 1):
            hashes = mix64(hashes[:, :-1] + chars[:, width - 1 :])
            if width in _SEGMENT_WIDTHS:
                self._hashes[width] = hashes

    def probes(self) -> Iterator[np.ndarray]:
        """Yield every key these segments could have in a similar line, with one row per line."""
        max_shift = self._max_edits
        size = self._class_chars
        for hashes in self._hashes.values():
            offsets = np.arange(hashes.shape[1])
            low = np.maximum(offsets - max_shift, 0) // size
            high = (offsets + max_shift) // size
            for length_class in {
                (self._length + shift) // size for shift in (-max_shift, max_shift)
            }:
                yield _keys(hashes, length_class, low)
                yield _keys(hashes[:, high > low], length_class, high[high > low])

    def rarest(self, counts: np.ndarray) -> np.ndarray:
        """Return the keys of each line's k + 1 disjoint segments with the lowest total count."""
        size = self._class_chars
        rows = np.arange(self._count)
        keys = np.zeros((len(self._hashes), self._count, self._length + 1), np.int64)
        costs = np.full(keys.shape, np.inf)
        for i, (width, hashes) in enumerate(self._hashes.items()):
            seg_keys = _keys(
                hashes, self._length // size, np.arange(hashes.shape[1]) // size
            )
            keys[i, :, width:], costs[i, :, width:] = (
                seg_keys,
                counts[seg_keys & (_HASH_SLOTS - 1)],
            )

        # Dynamic programming: step j finds the lowest-cost j segments for each end position.
        steps, best_costs = [], np.zeros(keys.shape[1:])
        for _ in range(self._max_edits + 1):
            totals = costs + np.stack(
                [np.roll(best_costs, width, axis=1) for width in self._hashes]
            )
            steps.append((totals.min(axis=0), totals.argmin(axis=0)))
            best_costs = np.minimum.accumulate(steps[-1][0], axis=1)

        selected_keys = []
        max_ends = np.full(self._count, self._length)
        for totals, width_indices in reversed(steps):
            in_bounds = np.arange(self._length + 1) <= max_ends[:, None]
            ends = np.where(in_bounds, totals, np.inf).argmin(axis=1)
            selected_keys.append(keys[width_indices[rows, ends], rows, ends])
            max_ends = ends - np.take(_SEGMENT_WIDTHS, width_indices[rows, ends])
        return np.stack(selected_keys, axis=1)


def _keys(
    hashes: np.ndarray, length_class: int, position_classes: np.ndarray
) -> np.ndarray:
    return (
        hashes ^ mix64((length_class << 32 | position_classes).view(np.uint64))
    ).view(np.int64)


def _iter_grids(
    batches: Batches, max_edits: int
) -> Iterator[tuple[np.ndarray, LineGrid]]:
    for chunk in text_chunks(batches, "line"):
        for start, end in pairwise(
            run_offsets(pc.utf8_length(chunk["line"]).to_numpy())
        ):
            same_length = chunk[start:end]
            yield same_length["line_id"].to_numpy(), LineGrid(
                same_length["line"], max_edits
            )


def _count_probes(batches: Batches, max_edits: int) -> Iterator[Columns]:
    counts = np.zeros(_HASH_SLOTS, np.int64)
    for _, grid in _iter_grids(batches, max_edits):
        for keys in grid.probes():
            np.add.at(counts, keys.ravel() & (_HASH_SLOTS - 1), 1)
    yield {"key": np.flatnonzero(counts), "probes": counts[counts > 0]}


def _index(batches: Batches, max_edits: int, counts: Broadcast) -> Iterator[Columns]:
    for line_ids, grid in _iter_grids(batches, max_edits):
        yield {
            "key": grid.rarest(counts.value).ravel(),
            "line_id": line_ids.repeat(max_edits + 1),
        }


def _probe(batches: Batches, max_edits: int, chosen: Broadcast) -> Iterator[Columns]:
    for line_ids, grid in _iter_grids(batches, max_edits):
        for keys in grid.probes():
            rows, columns = np.nonzero(
                chosen.value[keys & (_HASH_SLOTS - 1)] >> (keys >> 32 & 63) & 1
            )
            yield {"key": keys[rows, columns], "line_id": line_ids[rows]}


def _broadcast_slot_aggregates(keys: DataFrame, aggregate: Column) -> Broadcast:
    """Aggregate rows by the hash slot of ``key`` and broadcast the result as a fixed-size array."""
    slots, values = (
        keys.groupBy(F.pmod("key", F.lit(_HASH_SLOTS))).agg(aggregate).toArrow().columns
    )
    table = np.zeros(_HASH_SLOTS, np.int64)
    table[slots.to_numpy()] = values.to_numpy()
    return keys.sparkSession.sparkContext.broadcast(table)


def rare_segment_members(
    query_lines: DataFrame, lines: DataFrame, max_edits: int, scratch: ScratchDirectory
) -> DataFrame:
    """Assign buckets so that each query line shares one with every line within ``max_edits``.

    Both inputs must be materialized tables of ``line_id`` and ``line``, with lines longer than
    ``max_edits`` and ideally sorted by length. The result has the bucket ``key``, the ``line_id``
    and ``asks``, which is true if the line is a query in that bucket.
    """

    def scan(
        df: DataFrame, func, schema: str = _MEMBER_SCHEMA, **tables: Broadcast
    ) -> DataFrame:
        func = partial(func, max_edits=max_edits, **tables)
        return map_batches(df.select("line_id", "line"), func, schema)

    partial_counts = scan(lines, _count_probes, "key bigint, probes bigint")
    counts = _broadcast_slot_aggregates(partial_counts, F.sum("probes"))
    index = scratch.store(
        scan(query_lines, _index, counts=counts).withColumn("asks", F.lit(True))
    )
    key_filter = _broadcast_slot_aggregates(
        index, F.expr("bit_or(shiftleft(1L, key >> 32 & 63))")
    )
    probes = scan(lines, _probe, chosen=key_filter).withColumn("asks", F.lit(False))
    return (
        index.union(probes).groupBy("key", "line_id").agg(F.max("asks").alias("asks"))
    )
