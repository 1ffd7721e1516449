"""Line-level deduplication: remove exact and near duplicates of earlier lines.

Exact duplicates are first reduced to their earliest occurrence. The distinct lines then go through
a segment-partition join (Li, Deng, Wang and Feng, "Pass-Join", 2011): k edits cannot affect all
k + 1 segments, so a similar line contains one of them at a nearby offset. Segments are indexed by
number and length class, each line probes the classes that it could match, and candidate pairs are
verified with a banded bit-parallel edit distance.

Templated lines share their fixed text and form hot buckets, which skip the pairwise comparison.
Their lines are sorted and compared with their neighbours, which catches counters and dates. The
rest are bucketed again by their rarest segments (see :mod:`touchledger.llm.rare_segments`).

Candidate pairs are never materialized as rows. Buckets are split into tiles of bounded size, and
each tile emits a line at most once.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import (
    byte_view,
    char_offsets,
    code_points,
    lengths_to_offsets,
    run_offsets,
    substring_hashes,
)
from touchledger.llm.buckets import iter_candidate_pairs, salt_count, rebatch_by_bucket
from touchledger.llm.documents import (
    KEY,
    chunked_udf,
    join_findings,
    key_columns,
    text_chunks,
    text_or_empty,
    expand_struct,
)
from touchledger.llm.edit_distance import within_edit_distance
from touchledger.llm.rare_segments import rare_segment_members
from touchledger.operators.frames import broadcast_if_small, repartition_by_key
from touchledger.operators.skew import lookup_join
from touchledger.sources.storage import ScratchDirectory
from touchledger.workers import Batches, Columns, map_batches, distribute_package

_POSITION_COLUMNS = (*KEY, "number")
_LENGTH_CLASS_CHARS = 16
_HISTOGRAM_BINS = 64
_BLOCK_ROWS = 4096
_HOT_BUCKET_SALTS = 4


def _segment_keys(lines: pa.Array, max_edits: int, min_chars: int) -> dict:
    """Compute each line's index keys (``segments``) and additional probe keys (``shifted``).

    All lines in a length class use the segment boundaries of its minimum length. A line probes for
    lines no longer than itself; some segment i matches with at most i edits before and k - i after.
    """
    data, offsets = byte_view(lines)
    char_starts = char_offsets(data)
    line_starts = np.searchsorted(char_starts, offsets)[:, None]
    lengths = np.diff(line_starts, axis=0)
    width = max(_LENGTH_CLASS_CHARS, max_edits)
    class_offset, segment, shift = np.transpose(
        [
            (class_offset, segment, shift)
            for class_offset in (0, 1)
            for segment in range(max_edits + 1)
            for shift in range(-min(segment, max_edits - segment), segment + 1)
        ]
    )
    min_len = min_chars + ((lengths - min_chars) // width - class_offset) * width
    starts, ends = (
        min_len * bound // (max_edits + 1) + shift for bound in (segment, segment + 1)
    )
    valid = (
        (min_len >= min_chars)
        & (lengths - max_edits < min_len + width)
        & (ends <= lengths)
    )
    valid &= ~pc.ascii_is_space(lines).to_numpy(zero_copy_only=False)[:, None]

    keys = (min_len * (max_edits + 1) + segment).astype(np.int64)
    spans = (char_starts[(line_starts[:-1] + bound)[valid]] for bound in (starts, ends))
    keys[valid] ^= substring_hashes(data, *spans).view(np.int64)
    is_index_key = (class_offset == 0) & (shift == 0)
    return {
        name: pa.ListArray.from_arrays(lengths_to_offsets(mask.sum(axis=1)), keys[mask])
        for name, mask in (
            ("segments", valid & is_index_key),
            ("shifted", valid & ~is_index_key),
        )
    }


def _char_histograms(lines: pa.Array) -> np.ndarray:
    """Compute a binned character histogram for each line, with counts modulo 256."""
    rows = np.repeat(np.arange(len(lines)), pc.utf8_length(lines))
    flat_bins = (
        rows * _HISTOGRAM_BINS + code_points(byte_view(lines)[0]) % _HISTOGRAM_BINS
    )
    counts = np.bincount(flat_bins, minlength=len(lines) * _HISTOGRAM_BINS)
    return counts.astype(np.int8).reshape(-1, _HISTOGRAM_BINS)


def _verify_tiles(batches: Batches, max_edits: int) -> Iterator[Columns]:
    """Yield the ids of probe lines (``asks``) that have a similar earlier line in their tile.

    The input must be sorted by tile and position.
    """
    for block in rebatch_by_bucket(batches, "tile", _BLOCK_ROWS):
        lines, lengths = (
            block["line"].to_pylist(),
            pc.utf8_length(block["line"]).to_numpy(),
        )
        histograms = np.vstack(
            [_char_histograms(chunk["line"]) for chunk in text_chunks([block], "line")]
        )
        is_duplicate = np.zeros(block.num_rows, bool)
        is_probe = block["asks"].to_numpy(zero_copy_only=False)
        for later, earlier in iter_candidate_pairs(block["tile"].to_numpy(), is_probe):
            mask = np.abs(lengths[later] - lengths[earlier]) <= max_edits
            later, earlier = later[mask], earlier[mask]
            # A single edit changes at most two histogram bins, each by one.
            mask = (
                np.abs(histograms[later] - histograms[earlier]).sum(axis=1)
                <= 2 * max_edits
            )
            later, earlier = later[mask], earlier[mask]
            for start, end in pairwise(run_offsets(later)):
                line, candidates = lines[later[start]], (
                    lines[row] for row in earlier[start:end]
                )
                is_duplicate[later[start]] = any(
                    within_edit_distance(line, other, max_edits) for other in candidates
                )
        yield {"line_id": block["line_id"].filter(is_duplicate)}


def _bucket_members(lines: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return the (``key``, ``line_id``) pairs for segment keys where one line matches another."""
    segments = lines.select("line_id", F.explode("segments").alias("key"))
    index = scratch.store(segments.groupBy("key").agg(F.min("line_id").alias("owner")))
    probes = lines.select(
        "line_id", F.explode(F.concat("segments", "shifted")).alias("key")
    )
    matches = lookup_join(probes, index, "key").where(
        F.col("line_id") != F.col("owner")
    )
    member_id = F.explode(F.array("line_id", "owner")).alias("line_id")
    return scratch.store(matches.select("key", member_id).distinct()).withColumn(
        "asks", F.lit(True)
    )


def _salt_counts(members: DataFrame, lane_rows: int) -> DataFrame:
    """Return each bucket's salt count for all lines (``lanes``) and for probe lines (``asking``).

    Buckets with nothing to compare are dropped.
    """
    row_count = F.count("*")
    probe_count = F.count_if("asks")
    counts = members.groupBy("key").agg(
        salt_count(row_count, lane_rows),
        salt_count(probe_count, lane_rows).alias("asking"),
        ((row_count > 1) & (probe_count > 0)).alias("needed"),
    )
    return counts.where("needed").drop("needed")


def _find_similar_in_tiles(tiles: DataFrame, max_edits: int) -> DataFrame:
    sorted_df = tiles.sortWithinPartitions("tile", *_POSITION_COLUMNS).select(
        "tile", "line_id", "line", "asks"
    )
    return map_batches(
        sorted_df, partial(_verify_tiles, max_edits=max_edits), "line_id bigint"
    )


def _find_similar_in_buckets(
    members: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Find probe lines with a similar earlier line in a bucket; ``members`` needs salt counts."""
    # A tile is a pair of salts. Probe lines get the lowest salts, and only those pair with all others.
    own_salts = F.when(F.col("asks"), F.col("asking")).otherwise(F.col("lanes"))
    other_salts = F.col("lanes") + F.col("asking") - own_salts
    paired_salt = F.explode(F.sequence(F.lit(0), other_salts - 1))
    salt = F.pmod(F.hash("line_id"), own_salts)
    tile = F.xxhash64("key", F.least(salt, "other"), F.greatest(salt, "other")).alias(
        "tile"
    )
    replicated = members.join(lines, "line_id").withColumn("other", paired_salt)
    tiles = repartition_by_key(
        replicated.select(tile, "line_id", "line", "asks", *_POSITION_COLUMNS), "tile"
    )
    return _find_similar_in_tiles(tiles, max_edits)


def _find_similar_in_hot_buckets(
    hot_lines: DataFrame, max_edits: int, lane_rows: int, scratch: ScratchDirectory
) -> DataFrame:
    """Find near duplicates among hot-bucket lines, which equal-length segments cannot separate."""
    sort_cols = F.length("line"), "line"
    sorted_df = scratch.store(
        hot_lines.select("line_id", "line", *_POSITION_COLUMNS)
    ).orderBy(*sort_cols)
    tile = F.expr(f"monotonically_increasing_id() DIV {lane_rows}")
    hot_lines = scratch.store(sorted_df.withColumn("tile", tile))
    matched = scratch.store(
        _find_similar_in_tiles(hot_lines.withColumn("asks", F.lit(True)), max_edits)
    )

    unmatched = hot_lines.join(matched, "line_id", "anti").sortWithinPartitions(
        *sort_cols
    )
    members = scratch.store(
        rare_segment_members(unmatched, hot_lines, max_edits, scratch)
    )
    members = lookup_join(
        members, scratch.store(_salt_counts(members, lane_rows)), "key"
    )
    return matched.union(
        _find_similar_in_buckets(members, hot_lines.drop("tile"), max_edits)
    )


def _find_near_duplicates(
    lines: DataFrame, max_edits: int, lane_rows: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return the ``line_id`` of each distinct line within ``max_edits`` of an earlier line."""
    members = _bucket_members(lines, scratch)
    salt_counts = scratch.store(_salt_counts(members, lane_rows))
    members = lookup_join(members, salt_counts, "key")
    is_hot = F.col("lanes") > _HOT_BUCKET_SALTS
    duplicates = _find_similar_in_buckets(members.where(~is_hot), lines, max_edits)
    if salt_counts.where(is_hot).isEmpty():
        return duplicates
    hot_line_ids = scratch.store(members.where(is_hot).select("line_id").distinct())
    hot_lines = lines.join(broadcast_if_small(hot_line_ids), "line_id", "semi")
    return duplicates.union(
        _find_similar_in_hot_buckets(hot_lines, max_edits, lane_rows, scratch)
    )


def _find_first_occurrences(
    docs: DataFrame, max_edits: int, min_chars: int, lane_rows: int
) -> DataFrame:
    """Return, per document, the ``numbers`` of the lines that do not duplicate an earlier line."""
    distribute_package(docs.sparkSession)
    texts = docs.select(*key_columns(), text_or_empty().alias("text"))
    occurrences = texts.select(
        *KEY, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    distinct = occurrences.groupBy("line").agg(
        F.min(F.struct(*_POSITION_COLUMNS)).alias("first")
    )
    segment_keys_udf = chunked_udf(
        partial(_segment_keys, max_edits=max_edits, min_chars=min_chars),
        "segments array<bigint>, shifted array<bigint>",
    )
    with ScratchDirectory(docs.sparkSession, "lines") as scratch:
        lines = scratch.store(
            distinct.withColumn("keys", segment_keys_udf("line")).select(
                F.monotonically_increasing_id().alias("line_id"),
                "line",
                "first.*",
                "keys.*",
            )
        )
        duplicates = scratch.store(
            _find_near_duplicates(lines, max_edits, lane_rows, scratch)
        )
        deduped = lines.join(duplicates, "line_id", "anti")
        return scratch.keep(
            deduped.groupBy(*KEY).agg(F.collect_list("number").alias("numbers"))
        )


def _keep_lines(texts: pa.Array, numbers: pa.Array) -> dict:
    line_counts = []
    removed_counts = []
    kept_texts = []
    for text, line_numbers in zip(
        texts.cast(pa.binary()).to_pylist(), numbers.to_pylist()
    ):
        lines, keep_indices = text.split(b"\n") if text else [], set(line_numbers or ())
        kept_lines = [
            line
            for i, line in enumerate(lines)
            if i in keep_indices or not line.strip()
        ]
        line_counts.append(len(lines))
        removed_counts.append(len(lines) - len(kept_lines))
        kept_texts.append(b"\n".join(kept_lines))
    return {
        "n_lines": line_counts,
        "n_removed": removed_counts,
        "kept_text": kept_texts,
    }


def _deduplicate_lines(
    docs: DataFrame, max_edits: int, min_chars: int, lane_rows: int
) -> tuple[DataFrame, str, Column]:
    """Return the documents with a findings column, that column's name, and the result struct."""
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars")
    first_occurrences = _find_first_occurrences(docs, max_edits, min_chars, lane_rows)
    joined, findings_col = join_findings(docs, first_occurrences, "left")
    keep_lines_udf = chunked_udf(
        _keep_lines, "n_lines bigint, n_removed bigint, kept_text string"
    )
    return (
        joined,
        findings_col,
        keep_lines_udf(text_or_empty(), F.col(findings_col)["numbers"]),
    )


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 3, min_chars: int = 32, lane_rows: int = 512
) -> DataFrame:
    """Remove each line that equals an earlier line or is within ``max_edits`` edits of one.

    Adds or replaces the ``n_lines``, ``n_removed`` and ``kept_text`` columns. Lines are split on
    line feeds and ordered by ``doc_id`` (nulls last), then by position in the text. Comparisons use
    the input, so the earlier line may itself be removed. Fuzzy matching applies only between lines
    of at least ``min_chars``; shorter lines must match exactly. Blank lines are always kept.

    Null or empty text has no lines, and a document whose lines are all removed is kept with empty
    text. Duplicate rows get the same result; different texts with the same id are ordered by hash.
    ``lane_rows`` affects only how the work is partitioned.
    """
    joined, findings_col, result = _deduplicate_lines(
        docs, max_edits, min_chars, lane_rows
    )
    return expand_struct(joined, result).drop(findings_col)


def without_repeated_lines(
    docs: DataFrame, max_edits: int = 3, min_chars: int = 32, lane_rows: int = 512
) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but overwrite ``text`` instead of adding columns."""
    joined, findings_col, result = _deduplicate_lines(
        docs, max_edits, min_chars, lane_rows
    )
    return joined.withColumn("text", result["kept_text"]).drop(findings_col)
