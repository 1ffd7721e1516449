"""Utilities for stretches (super-k-mers): runs of consecutive windows with the same minimiser.

A window's minimiser is its smallest n-gram hash. Equal windows have equal minimisers, and each
window belongs to exactly one stretch, so duplicates can be detected per minimiser bucket, and the
text of a stretch whose minimiser occurs nowhere else never has to be shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import merge_spans, run_offsets
from touchledger.llm.buckets import salt_count
from touchledger.llm.documents import KEY, KEY_SCHEMA
from touchledger.operators.skew import lookup_join
from touchledger.sources.storage import ScratchDirectory
from touchledger.workers import Columns

SPAN_SCHEMA = f"{KEY_SCHEMA}, start int, end int"
SPAN_LIST_TYPE = "array<struct<start: int, end: int>>"

_MAX_WINDOWS = 512


def find_stretches(
    minima: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each stretch, given each window's minimum hash.

    Positions are byte or word offsets into concatenated texts that start at ``bounds``.
    """
    stops = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    interval_starts = np.arange(0, len(minima), _MAX_WINDOWS)
    forced_splits = interval_starts[1:][
        minima[interval_starts[1:]] == minima[interval_starts[:-1]]
    ]
    splits = np.unique(
        np.concatenate([run_offsets(minima), forced_splits, bounds, stops])
    )
    text_indices = np.searchsorted(bounds, splits[:-1], "right") - 1
    in_bounds = splits[:-1] < stops[text_indices]
    return (
        text_indices[in_bounds],
        splits[:-1][in_bounds],
        splits[1:][in_bounds] + window - 1,
    )


def build_span_columns(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Build the :data:`SPAN_SCHEMA` columns, taking document keys from the given batch rows."""
    return {name: batch[name].take(rows) for name in KEY} | {
        "start": starts,
        "end": ends,
    }


def with_shared_stretches(
    texts: DataFrame,
    stretches: DataFrame,
    is_shared: Column,
    rows_per_salt: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Inner-join texts to their ``stretches`` in buckets that satisfy the aggregate ``is_shared``.

    Each stretch gains a ``lanes`` field: the number of salt values for its bucket.
    """
    buckets = stretches.groupBy("minimiser").agg(
        salt_count(F.count("*"), rows_per_salt), is_shared.alias("shared")
    )
    buckets = scratch.store(buckets.where("shared").drop("shared"))
    shared_stretches = lookup_join(stretches, buckets, "minimiser")
    stretch_struct = F.struct(
        *(name for name in shared_stretches.columns if name not in KEY)
    )
    per_text = shared_stretches.groupBy(*KEY).agg(
        F.collect_set(stretch_struct).alias("stretches")
    )
    return texts.join(per_text, list(KEY))


def repartition_stretches(packed: DataFrame) -> DataFrame:
    """Repartition stretches by minimiser and salt (``lane``); ``split`` flags salted buckets."""
    salt = F.pmod(F.xxhash64(*KEY, "start"), "lanes")
    salted = packed.withColumns({"lane": salt, "split": F.col("lanes") > 1}).drop(
        "lanes"
    )
    return salted.repartition("minimiser", "lane")


def spans_per_document(spans: DataFrame) -> DataFrame:
    """Collect each document's distinct ``spans``. Its window count bounds the array size."""
    return spans.groupBy(*KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten lists of numeric structs to row indices and field arrays, skipping null lists."""
    structs = lists.flatten()
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0))
    return rows, {
        field.name: structs.field(field.name).to_numpy() for field in structs.type
    }


def merge_row_spans(
    span_lists: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Merge each row's spans and return their row indices, starts, ends and per-row lists."""
    rows, fields = flatten_struct_lists(span_lists)
    rows, starts, ends = merge_spans(rows, fields["start"], fields["end"])
    offsets = np.searchsorted(rows, np.arange(len(span_lists) + 1))
    merged = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return rows, starts, ends, pa.ListArray.from_arrays(offsets, merged)


def outside_spans_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true outside the sorted, disjoint spans."""
    edges = np.concatenate([[0], np.stack([starts, ends], axis=1).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
