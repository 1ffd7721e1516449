"""Bucketing and salting helpers that group rows by key while bounding the work per task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from touchledger.llm.arrays import (
    chunk_slices,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from touchledger.workers import Batches, rebatch

_MAX_PAIRS_PER_BATCH = 1 << 17


def salt_count(row_count: Column, rows_per_salt: int) -> Column:
    """Return the number of salts that splits a bucket into groups of about ``rows_per_salt``."""
    return F.ceil(row_count / rows_per_salt).cast("int").alias("lanes")


def rebatch_by_bucket(
    batches: Batches, key: str, size: int, divisible: str | None = None
) -> Batches:
    """Rebatch rows sorted by a numeric key into batches of about ``size``, keeping buckets intact.

    The caller must bound bucket sizes. Buckets flagged in the ``divisible`` column may be split.
    """
    pending = []
    for batch in rebatch(batches, size):
        batch = pa.concat_batches([*pending, batch])
        can_split = divisible and batch[divisible][-1].as_py()
        end = batch.num_rows if can_split else run_offsets(batch[key].to_numpy())[-2]
        if end:
            yield batch[:end]
        pending = [] if can_split else [batch[end:]]
    yield from pending


def iter_candidate_pairs(
    keys: np.ndarray, is_probe: np.ndarray | bool = True
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each probe row with the earlier rows in its bucket, yielding bounded index arrays."""
    offsets = run_offsets(keys)
    bucket_starts = np.repeat(offsets[:-1], np.diff(offsets))
    pair_counts = (np.arange(len(keys)) - bucket_starts) * is_probe
    for rows in chunk_slices(lengths_to_offsets(pair_counts), _MAX_PAIRS_PER_BATCH):
        probe_indices = np.repeat(np.arange(rows.start, rows.stop), pair_counts[rows])
        yield probe_indices, concat_ranges(bucket_starts[rows], pair_counts[rows])
