"""Remove passages duplicated from earlier documents, using super-k-mer partitioning.

Consecutive windows with the same minimiser are packed into one string, a super-k-mer, and shuffled
to that minimiser's bucket (Deorowicz et al., "KMC 2", 2015). Each bucket's windows are then
unpacked and sorted to find duplicates by exact word comparison.

Hot buckets, shared by many documents, are salted. Each salted group is deduplicated locally and
emits SHA-256 digests only for its earliest occurrences, which are then compared across groups.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm import stretches
from touchledger.llm.arrays import (
    Words,
    binary_array,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sliding_min,
)
from touchledger.llm.buckets import rebatch_by_bucket
from touchledger.llm.documents import (
    chunked_udf,
    join_findings,
    key_columns,
    text_chunks,
    text_or_empty,
    expand_struct,
)
from touchledger.llm.stretches import SPAN_LIST_TYPE, SPAN_SCHEMA
from touchledger.operators.skew import lookup_join
from touchledger.sources.storage import ScratchDirectory
from touchledger.workers import Batches, Columns, map_batches

_MINIMISER_WORDS = 8
_BLOCK_ROWS = 1024
_RESULT_SCHEMA = f"n_words bigint, n_removed bigint, removed_spans {SPAN_LIST_TYPE}, kept_text string"


def _locate_super_kmers(batches: Batches, window: int) -> Iterator[Columns]:
    """Yield the word span and minimiser of each super-k-mer."""
    ngram_size = min(_MINIMISER_WORDS, (window + 1) // 2)
    for batch in text_chunks(batches):
        words = Words.of(batch["text"])
        minima = sliding_min(words.hashes(ngram_size), window - ngram_size + 1)
        rows, starts, ends = stretches.find_stretches(minima, words.bounds, window)
        text_starts = words.bounds[rows]
        spans = stretches.build_span_columns(
            batch, rows, starts - text_starts, ends - text_starts
        )
        yield spans | {"minimiser": minima[starts].view(np.int64)}


def _pack_super_kmers(batches: Batches) -> Iterator[Columns]:
    """Explode ``stretches`` to one row per super-k-mer, with its words packed into one string."""
    for batch in text_chunks(batches):
        words = Words.of(batch["text"])
        rows, fields = stretches.flatten_struct_lists(batch["stretches"])
        text_starts = words.bounds[rows]
        packed = map(
            words.phrase, text_starts + fields["start"], text_starts + fields["end"]
        )
        spans = stretches.build_span_columns(
            batch, rows, fields["start"], fields["end"]
        )
        yield fields | spans | {"packed": pa.array(packed, pa.binary())}


def _window_ranks(words: Words, window_starts: np.ndarray, window: int) -> np.ndarray:
    """Return each window's 1-based dense rank, comparing dictionary-encoded words."""
    word_ids = sliding_window_view(words.dictionary()[0].astype(np.int32), window)[
        window_starts
    ]
    offsets = np.arange(len(window_starts) + 1) * window * word_ids.itemsize
    windows = binary_array(word_ids.view(np.uint8).ravel(), offsets)
    return pc.rank(windows, tiebreaker="dense").to_numpy()


def _count_windows(batches: Batches, window: int) -> Iterator[Columns]:
    """Yield spans found in an earlier document, and a ``digest`` for each unresolved window."""
    for batch in rebatch_by_bucket(
        batches, "minimiser", _BLOCK_ROWS, divisible="split"
    ):
        words = Words.of(batch["packed"])
        counts = np.diff(words.bounds) - window + 1
        rows, offsets = np.repeat(np.arange(len(counts)), counts), concat_ranges(
            words.bounds[:-1], counts
        )
        ranks = _window_ranks(words, offsets, window)

        doc_ids = batch["doc"].to_numpy()[rows]
        order = np.lexsort((doc_ids, ranks))
        min_doc_ids = doc_ids[order[run_offsets(ranks[order])[:-1]]]
        is_duplicate = doc_ids > min_doc_ids[ranks - 1]

        starts = concat_ranges(batch["start"].to_numpy(), counts)
        merged = merge_spans(
            rows[is_duplicate], starts[is_duplicate], starts[is_duplicate] + window
        )
        yield stretches.build_span_columns(batch, *merged) | {
            "digest": pa.nulls(len(merged[0]))
        }

        unresolved = ~is_duplicate & batch["split"].to_numpy(zero_copy_only=False)[rows]
        digests = [
            hashlib.sha256(words.phrase(i, i + window)).digest()
            for i in offsets[unresolved]
        ]
        spans = stretches.build_span_columns(
            batch, rows[unresolved], starts[unresolved], starts[unresolved] + window
        )
        yield spans | {"digest": digests}


def _find_repeated_spans(docs: DataFrame, window: int, lane_rows: int) -> DataFrame:
    texts = docs.select(*key_columns(), text_or_empty().alias("text"))
    kmer_schema = f"{SPAN_SCHEMA}, minimiser bigint"
    with ScratchDirectory(docs.sparkSession, "passages") as scratch:
        super_kmers = scratch.store(
            map_batches(texts, partial(_locate_super_kmers, window=window), kmer_schema)
        )
        in_multiple_docs = F.min("doc") < F.max("doc")
        candidate_texts = stretches.with_shared_stretches(
            texts, super_kmers, in_multiple_docs, lane_rows, scratch
        )
        packed = map_batches(
            candidate_texts,
            _pack_super_kmers,
            f"{kmer_schema}, lanes int, packed binary",
        )
        buckets = stretches.repartition_stretches(packed).sortWithinPartitions(
            "minimiser"
        )
        count_fn = partial(_count_windows, window=window)
        local_results = scratch.store(
            map_batches(buckets, count_fn, f"{SPAN_SCHEMA}, digest binary")
        )

        unresolved = local_results.where(F.isnotnull("digest"))
        min_doc_ids = scratch.store(
            unresolved.groupBy("digest").agg(F.min("doc").alias("earliest"))
        )
        duplicates = lookup_join(unresolved, min_doc_ids, "digest").where(
            F.col("doc") > F.col("earliest")
        )
        spans = local_results.where(F.isnull("digest")).unionByName(
            duplicates.drop("earliest")
        )
        return scratch.keep(stretches.spans_per_document(spans))


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> dict:
    words = Words.of(texts)
    rows, starts, ends, merged = stretches.merge_row_spans(spans)
    byte_starts, byte_ends = (
        words.starts[words.bounds[rows] + edge] for edge in (starts, ends)
    )
    bytes_removed = np.bincount(rows, byte_ends - byte_starts, len(texts)).astype(
        np.int64
    )
    kept_bytes = binary_array(
        words.data[
            stretches.outside_spans_mask(len(words.data), byte_starts, byte_ends)
        ],
        lengths_to_offsets(np.diff(words.starts[words.bounds]) - bytes_removed),
    )
    return {
        "n_words": np.diff(words.bounds),
        "n_removed": np.bincount(rows, ends - starts, len(texts)),
        "removed_spans": merged,
        "kept_text": pc.ascii_rtrim(kept_bytes.cast(pa.large_string()), " "),
    }


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, lane_rows: int = 256
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Adds or replaces ``n_words``, ``n_removed``, ``removed_spans`` (half-open word offsets) and
    ``kept_text`` (the remaining words joined by single spaces). Words are split on ASCII whitespace
    and matched exactly, always against the original input.

    Null text has no words, and nothing is removed from a text shorter than ``window``. Duplicates
    within a document, or across rows with the same id, are retained. Null ids sort last.
    ``lane_rows`` controls the salting of hot buckets and does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    joined, findings_col = join_findings(
        docs, _find_repeated_spans(docs, window, lane_rows), "left"
    )
    remove_spans = chunked_udf(_remove_word_spans, _RESULT_SCHEMA)
    return expand_struct(
        joined, remove_spans(text_or_empty(), F.col(findings_col)["spans"])
    ).drop(findings_col)
