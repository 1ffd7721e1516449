"""Remove duplicate byte substrings from a corpus, using distributed prefix doubling.

Suffixes are ranked by their first block of bytes. Each round then pairs a position's rank with the
rank 1, 2, 4, ... blocks ahead, sorts and reranks, dropping positions whose rank is unique (Manber
and Myers 1993; with discarding, Dementiev et al. 2008). Positions that remain once the ranks cover
the length threshold are duplicates. Ranks are based on byte comparisons, never hashes.

One row per byte would be many times larger than the corpus, so the suffix array is sparse: it only
includes positions that are block-aligned with a window's minimiser. Equal windows have these
positions at equal offsets. The final round extends the ranks over the partial blocks on both sides,
so every window between sampled positions is also checked individually.

Equal windows also share a minimiser, so all rounds for unsalted buckets reuse one shuffle. Hot
buckets are salted and shuffle pre-aggregated ranks in every round.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.llm import stretches
from touchledger.llm.arrays import (
    binary_array,
    byte_view,
    merge_spans,
    lengths_to_offsets,
    sliding_min,
)
from touchledger.llm.buckets import rebatch_by_bucket
from touchledger.llm.documents import (
    KEY,
    bytes_or_empty,
    chunked_udf,
    join_findings,
    key_columns,
    text_chunks,
    expand_struct,
)
from touchledger.llm.stretches import SPAN_LIST_TYPE, SPAN_SCHEMA
from touchledger.operators.skew import lookup_join, plan_slices
from touchledger.sources.storage import ScratchDirectory
from touchledger.workers import Batches, Columns, map_batches

Reranker = Callable[[DataFrame, list[str]], DataFrame]

_BLOCKS_PER_WINDOW = 8
_MINIMISER_BYTES = 64
_BLOCK_ROWS = 8192
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOCATED_SCHEMA = f"{SPAN_SCHEMA}, minimiser bigint, phase int"
_EXTENDED_SCHEMA = f"{SPAN_SCHEMA}, window binary, alone boolean"
_RESULT_SCHEMA = f"n_bytes bigint, n_removed bigint, removed_spans {SPAN_LIST_TYPE}, kept_bytes binary"


@dataclass(frozen=True)
class _WindowLayout:
    """Layout of a window: a core of whole blocks plus the flanking bytes on either side."""

    window: int

    @property
    def block(self) -> int:
        return max(1, self.window // _BLOCKS_PER_WINDOW)

    @property
    def core_blocks(self) -> int:
        return (self.window - self.block + 1) // self.block

    @property
    def core(self) -> int:
        return self.core_blocks * self.block

    @property
    def flanks(self) -> int:
        return self.window - self.core


def _ngram_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    hashes = (data + np.uint64(1)) * _HASH_MULTIPLIER
    prefix_len = 1
    while prefix_len < ngram_size:
        step = min(prefix_len, ngram_size - prefix_len)
        head = hashes[:-step]
        hashes = (head ^ head >> 29) * _HASH_MULTIPLIER + hashes[step:]
        prefix_len += step
    return hashes


def _locate_candidate_spans(batches: Batches, grid: _WindowLayout) -> Iterator[Columns]:
    """Yield each stretch with its ``phase``, the offset of its first block.

    Periodic text produces a run of identical stretches, one per period. Only the first is emitted
    as a candidate. The whole run is a known duplicate, so its span is emitted with a null minimiser.
    """
    ngram_size = min(_MINIMISER_BYTES, (grid.window + 1) // 2)
    for batch in text_chunks(batches):
        data, bounds = byte_view(batch["text"])
        hashes = _ngram_hashes(data, ngram_size)
        # Store the position in the low 32 bits so that ties resolve to the leftmost n-gram.
        indexed_hashes = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        minima = sliding_min(indexed_hashes, grid.window - ngram_size + 1)
        rows, starts, ends = stretches.find_stretches(minima, bounds, grid.window)
        positions = minima[starts].astype(np.uint32)
        minimisers = hashes[positions].view(np.int64)

        is_repeat = np.zeros(len(rows), bool)
        for i in np.flatnonzero((np.diff(rows) == 0) & (np.diff(minimisers) == 0)):
            is_repeat[i + 1] = (
                data[starts[i] : ends[i]].data == data[starts[i + 1] : ends[i + 1]].data
            )
        phases = (positions - starts) % grid.block
        starts = starts - bounds[rows]
        ends = ends - bounds[rows]
        spans = stretches.build_span_columns(
            batch, rows[~is_repeat], starts[~is_repeat], ends[~is_repeat]
        )
        yield spans | {"minimiser": minimisers[~is_repeat], "phase": phases[~is_repeat]}

        periodic_spans = merge_spans(
            rows[is_repeat], np.roll(starts, 1)[is_repeat], ends[is_repeat]
        )
        null_columns = dict.fromkeys(
            ("minimiser", "phase"), pa.nulls(len(periodic_spans[0]))
        )
        yield stretches.build_span_columns(batch, *periodic_spans) | null_columns


def _pack_candidate_spans(batches: Batches) -> Iterator[Columns]:
    """Explode ``stretches`` to one row per stretch, with its bytes in ``packed``."""
    for batch in text_chunks(batches):
        data, bounds = byte_view(batch["text"])
        rows, fields = stretches.flatten_struct_lists(batch["stretches"])
        slices = map(
            slice, bounds[rows] + fields["start"], bounds[rows] + fields["end"]
        )
        packed = pa.array(map(data.tobytes().__getitem__, slices), pa.binary())
        spans = stretches.build_span_columns(
            batch, rows, fields["start"], fields["end"]
        )
        yield fields | spans | {"packed": packed}


def _block_positions(packed: DataFrame, grid: _WindowLayout) -> DataFrame:
    """Explode stretches to one row per full block, with the flanks of the core starting there."""
    size = F.col("end") - F.col("start")
    offsets = F.sequence("phase", size - grid.block, F.lit(grid.block))
    offset = F.col("offset")
    left_len = F.least(offset, F.lit(grid.block - 1))

    def extract_flank(start: Column, length: Column | int) -> Column:
        return F.when(
            offset + grid.core <= size, F.substring("packed", start + 1, length)
        )

    return packed.withColumn("offset", F.explode(offsets)).select(
        *("minimiser", "lane", "split", "stretch", *KEY),
        (F.col("start") + offset).alias("position"),
        F.substring("packed", offset + 1, grid.block).alias("block"),
        extract_flank(offset - left_len, left_len).alias("left"),
        extract_flank(offset + grid.core, grid.flanks).alias("right"),
    )


def _rerank_within_buckets(positions: DataFrame, order: list[str]) -> DataFrame:
    """Rank positions by the ``order`` columns within each bucket, dropping unique ranks."""
    bucket_window = Window.partitionBy("minimiser", "lane").orderBy(*order)
    ranked = positions.withColumns(
        {
            "first": F.rank().over(bucket_window).cast("bigint"),
            "last": F.count("*").over(bucket_window),
        }
    )
    duplicates = ranked.where(F.col("last") > F.col("first"))
    return duplicates.drop(*order, "last").withColumnRenamed("first", "rank")


def _rerank_across_partitions(
    positions: DataFrame, order: list[str], scratch: ScratchDirectory
) -> DataFrame:
    """Rerank buckets that span partitions: aggregate by key, rank duplicate keys and join back."""
    positions = scratch.store(positions)
    join_keys = ["minimiser", *order]
    duplicates = (
        positions.groupBy(*join_keys)
        .count()
        .where(F.col("count") > 1)
        .sortWithinPartitions(*join_keys)
    )
    ranks = scratch.store(
        duplicates.select(*join_keys, F.monotonically_increasing_id().alias("first"))
    )
    ranked = plan_slices(positions, order[0]).salted_join(
        positions, ranks, on=join_keys
    )
    return ranked.drop(*order).withColumnRenamed("first", "rank")


def _rank_by_prefix_doubling(
    positions: DataFrame, grid: _WindowLayout, rerank: Reranker
) -> DataFrame:
    """Return the positions whose entire core also occurs elsewhere, with the core's ``rank``."""
    by_stretch = Window.partitionBy("minimiser", "lane", "stretch").orderBy("position")
    ranked, depth = rerank(positions, ["block"]), 1
    while depth < grid.core_blocks:
        step = min(depth, grid.core_blocks - depth)
        # A missing position means this prefix contains a unique substring, so it is unique too.
        is_contiguous = (
            F.lead("position", step).over(by_stretch)
            == F.col("position") + step * grid.block
        )
        paired = ranked.withColumn(
            "ahead", F.when(is_contiguous, F.lead("rank", step).over(by_stretch))
        )
        ranked = rerank(paired.where(F.isnotnull("ahead")), ["rank", "ahead"])
        depth += step
    return ranked


class _FlankRanker:
    """Ranks flanks at any depth from an LCP array, sorted by core and then bytes read outward."""

    def __init__(
        self, core_ids: np.ndarray, flanks: pa.Array, width: int, leftward: bool
    ):
        data, offsets = byte_view(flanks)
        self.lengths = np.diff(offsets)
        self.bytes = np.zeros((len(core_ids), width), np.uint8)
        direction = slice(None, None, -1 if leftward else 1)
        self.bytes[:, direction][
            (np.arange(width) < self.lengths[:, None])[:, direction]
        ] = data
        keys = np.hstack([core_ids.astype(">u4")[:, None].view(np.uint8), self.bytes])
        order = np.argsort(keys.view(f"S{width + 4}").ravel())
        mismatches = np.pad(
            np.diff(keys[order], axis=0) != 0, ((1, 0), (0, 1)), constant_values=1
        )
        self._common = mismatches.argmax(axis=1) - 4
        self._places = np.argsort(order)

    def ranks(self, depth: int) -> np.ndarray:
        return np.cumsum(self._common < depth)[self._places]


def _extend_matches(batches: Batches, grid: _WindowLayout) -> Iterator[Columns]:
    """Run the final round: rank each window by both flanks and yield the duplicate spans.

    Salted buckets also emit a ``window`` key (core, shift and flanks) for each distinct window.
    ``alone`` flags locally unique windows, which must still be checked against other tasks.
    """
    for batch in rebatch_by_bucket(
        batches, "minimiser", _BLOCK_ROWS, divisible="split"
    ):
        core_keys = np.stack(
            [batch["minimiser"].to_numpy(), batch["rank"].to_numpy()], axis=1
        )
        core_ids = np.cumsum(np.diff(core_keys, axis=0, prepend=0).any(axis=1))
        left = _FlankRanker(core_ids, batch["left"], grid.block - 1, leftward=True)
        right = _FlankRanker(core_ids, batch["right"], grid.flanks, leftward=False)
        positions = batch["position"].to_numpy()
        is_salted = batch["split"].to_numpy(zero_copy_only=False)
        is_duplicate = np.zeros((len(core_ids), grid.block), bool)
        for left_len in range(grid.block):
            right_len = grid.flanks - left_len
            rows = np.flatnonzero(
                (left.lengths >= left_len) & (right.lengths >= right_len)
            )
            rank_pairs = (left.ranks(left_len) << 32 | right.ranks(right_len))[rows]
            distinct = np.unique_all(rank_pairs)
            is_duplicate[rows, left_len] = distinct.counts[distinct.inverse_indices] > 1

            rows = rows[distinct.indices][is_salted[rows[distinct.indices]]]
            key_prefixes = np.insert(core_keys[rows], 0, left_len, axis=1).view(
                np.uint8
            )
            window_keys = np.hstack(
                [
                    key_prefixes,
                    left.bytes[rows, :left_len],
                    right.bytes[rows, :right_len],
                ]
            )
            offsets = np.arange(len(rows) + 1) * window_keys.shape[1]
            starts = positions[rows] - left_len
            spans = stretches.build_span_columns(
                batch, rows, starts, starts + grid.window
            )
            locally_unique = ~is_duplicate[rows, left_len]
            yield spans | {
                "window": binary_array(window_keys.ravel(), offsets),
                "alone": locally_unique,
            }

        rows = np.flatnonzero(is_duplicate.any(axis=1))
        starts = positions[rows] - (
            grid.block - 1 - is_duplicate[rows, ::-1].argmax(axis=1)
        )
        ends = positions[rows] - is_duplicate[rows].argmax(axis=1) + grid.window
        stretch_ids = np.unique_all(batch["stretch"].to_numpy())
        merged = merge_spans(
            stretch_ids.indices[stretch_ids.inverse_indices][rows], starts, ends
        )
        null_columns = dict.fromkeys(("window", "alone"), pa.nulls(len(merged[0])))
        yield stretches.build_span_columns(batch, *merged) | null_columns


def _find_duplicate_windows(
    packed: DataFrame, grid: _WindowLayout, rerank: Reranker
) -> DataFrame:
    ranked = _rank_by_prefix_doubling(
        _block_positions(stretches.repartition_stretches(packed), grid), grid, rerank
    )
    ordered = ranked.drop("lane").sortWithinPartitions("minimiser", "rank")
    return map_batches(ordered, partial(_extend_matches, grid=grid), _EXTENDED_SCHEMA)


def _find_hot_bucket_spans(
    packed: DataFrame, grid: _WindowLayout, scratch: ScratchDirectory
) -> DataFrame:
    """Find duplicate spans in salted buckets, both within and across tasks.

    Duplicates within a task have already been emitted. They count as matches for locally unique
    windows in other tasks, but are excluded from the lookup join themselves.
    """
    rerank = partial(_rerank_across_partitions, scratch=scratch)
    local_results = scratch.store(_find_duplicate_windows(packed, grid, rerank))
    by_window = local_results.where(F.isnotnull("window")).groupBy("window")
    window_flags = by_window.agg(
        ((F.count("*") > 1) & F.bool_or("alone")).alias("was_missed")
    )
    missed_keys = scratch.store(window_flags.where("was_missed").select("window"))
    cross_task_duplicates = lookup_join(
        local_results.where("alone"), missed_keys, "window"
    )
    return local_results.where(F.isnull("window")).unionByName(cross_task_duplicates)


def _find_repeated_spans(
    docs: DataFrame, grid: _WindowLayout, lane_rows: int
) -> DataFrame:
    texts = docs.select(*key_columns(), bytes_or_empty().alias("text"))
    with ScratchDirectory(docs.sparkSession, "suffixes") as scratch:
        candidates = scratch.store(
            map_batches(
                texts, partial(_locate_candidate_spans, grid=grid), _LOCATED_SCHEMA
            )
        )
        candidate_texts = stretches.with_shared_stretches(
            texts,
            candidates.where(F.isnotnull("minimiser")),
            F.count("*") > 1,
            lane_rows,
            scratch,
        )
        packed = map_batches(
            candidate_texts,
            _pack_candidate_spans,
            f"{_LOCATED_SCHEMA}, lanes int, packed binary",
        )
        packed = scratch.store(
            packed.withColumn("stretch", F.monotonically_increasing_id())
        )

        unsalted = packed.where(F.col("lanes") == 1)
        salted = packed.where(F.col("lanes") > 1)
        spans = _find_duplicate_windows(unsalted, grid, _rerank_within_buckets)
        if not salted.isEmpty():
            spans = spans.unionByName(_find_hot_bucket_spans(salted, grid, scratch))
        periodic_spans = candidates.where(F.isnull("minimiser")).drop(
            "minimiser", "phase"
        )
        spans = periodic_spans.unionByName(spans.drop("window", "alone"))
        return scratch.keep(stretches.spans_per_document(spans))


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> dict:
    data, bounds = byte_view(texts)
    rows, starts, ends, merged = stretches.merge_row_spans(spans)
    bytes_removed = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    kept_bytes = data[
        stretches.outside_spans_mask(
            len(data), bounds[rows] + starts, bounds[rows] + ends
        )
    ]
    return {
        "n_bytes": np.diff(bounds),
        "n_removed": bytes_removed,
        "removed_spans": merged,
        "kept_bytes": binary_array(
            kept_bytes, lengths_to_offsets(np.diff(bounds) - bytes_removed)
        ),
    }


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, lane_rows: int = 256
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Adds or replaces ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal, half-open byte ranges)
    and ``kept_bytes``, which is binary because a span boundary can split a multi-byte character.
    Substrings never cross document boundaries and are always matched against the original input.

    All occurrences are removed, including overlapping ones and those within one document. Ids do
    not affect matching and may be null; duplicate rows count as separate occurrences. Null text is
    treated as empty, and text shorter than ``min_bytes`` is unchanged. ``lane_rows`` controls the
    salting of hot buckets and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    joined, findings_col = join_findings(
        docs, _find_repeated_spans(docs, _WindowLayout(min_bytes), lane_rows), "left"
    )
    remove_spans = chunked_udf(_remove_byte_spans, _RESULT_SCHEMA)
    return expand_struct(
        joined, remove_spans(bytes_or_empty(), F.col(findings_col)["spans"])
    ).drop(findings_col)
