"""Near-duplicate document detection using SimHash fingerprints and pigeonring filtering.

Split the bits into a ring of m segments. If two fingerprints differ in at most k bits, the ring has
a start from which every chain of l consecutive segments differs in at most l * k / m bits (Qin and
Xiao, "Pigeonring", 2018). Short chains must therefore match exactly and serve as shuffle keys;
longer ones prune a bucket's candidate pairs before the full Hamming distance is computed.

Identical fingerprints are deduplicated first. Fingerprints in an oversized bucket share their key
bits, so the remaining bits form a smaller ring that is used to split the bucket recursively.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import Words, lengths_to_offsets, concat_ranges
from touchledger.llm.buckets import iter_candidate_pairs, rebatch_by_bucket
from touchledger.llm.documents import (
    KEY,
    chunked_udf,
    key_columns,
    select_one_row_per_key,
    text_or_empty,
)
from touchledger.operators.components import (
    connected_components,
    label_local_components,
)
from touchledger.operators.skew import lookup_join
from touchledger.sources.storage import ScratchDirectory
from touchledger.workers import Batches, Columns, map_batches, distribute_package

BITS = 64
HASH_SEED = 42

_BLOCK_ROWS = 50_000
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_ENTRY_SCHEMA = "bucket bigint, fingerprint bigint, ring bigint, start int, rest bigint"


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, return the bits that are set in more than half of them."""
    # Count eight bit positions at once, one per byte, in chunks of up to 255 to avoid overflow.
    n_chunks = -(-counts // 255)
    starts = np.repeat(lengths_to_offsets(counts)[:-1], n_chunks) + 255 * concat_ranges(
        0, n_chunks
    )
    sums = np.stack(
        [np.add.reduceat(hashes >> bit & _BYTE_LSB_MASK, starts) for bit in range(8)], 1
    )
    bit_counts = sums.astype("<u8").view(np.uint8).reshape(-1, 8, 8).transpose(0, 2, 1)
    prefix_sums = np.zeros((len(starts) + 1, BITS), np.int64)
    np.cumsum(bit_counts.reshape(-1, BITS), axis=0, dtype=np.int64, out=prefix_sums[1:])
    majority = (
        2 * np.diff(prefix_sums[lengths_to_offsets(n_chunks)], axis=0) > counts[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = starts + np.repeat(np.minimum(lengths, shingle_words), counts)
    slices = map(
        slice, words.starts[starts].tolist(), (words.starts[ends] - 1).tolist()
    )
    shingles = map(words.data.tobytes().__getitem__, slices)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    return pa.array(_majority_bits(np.fromiter(hashes, np.uint64, len(starts)), counts))


def fingerprint_to_hex(column: str) -> Column:
    """Format a fingerprint column as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(column), BITS // 4, "0"))


@dataclass(frozen=True)
class Pigeonring:
    """Candidate filter for a maximum Hamming distance. A ring is a mask of bits not yet matched."""

    max_distance: int

    @property
    def segments(self) -> int:
        """The minimum number of segments for which chains of length two must match exactly."""
        return 2 * self.max_distance + 1

    def chains(self, ring: int, start: int) -> list[tuple[np.uint64, int]]:
        """Return the bit mask and distance limit of each chain from ``start``, shortest first."""
        bits = [1 << bit for bit in range(BITS) if ring >> bit & 1]
        bounds = [
            len(bits) * segment // self.segments for segment in range(self.segments + 1)
        ]
        masks = [sum(bits[low:high]) for low, high in zip(bounds, bounds[1:])]
        return [
            (np.uint64(chain), length * self.max_distance // self.segments)
            for length, chain in enumerate(accumulate(masks[start:] + masks[:start]), 1)
        ]

    def entries(self, batches: Batches) -> Iterator[Columns]:
        """Assign each fingerprint one bucket per start, keyed by its longest exact-match chain."""
        for batch in batches:
            rings = batch["ring"].to_numpy()
            for ring in np.unique(rings).tolist():
                fingerprints = batch["fingerprint"].to_numpy()[rings == ring]
                for start in range(self.segments):
                    key_mask = max(
                        mask for mask, limit in self.chains(ring, start) if not limit
                    )
                    key_mask = key_mask.view(np.int64)
                    yield {
                        "bucket": fingerprints & key_mask,
                        "fingerprint": fingerprints,
                        "ring": np.full(len(fingerprints), ring),
                        "start": np.full(len(fingerprints), start),
                        "rest": np.full(len(fingerprints), ring & ~key_mask),
                    }

    def links(self, batches: Batches) -> Iterator[Columns]:
        """Yield a spanning forest of pairs within ``max_distance``. Input must be sorted by bucket."""
        for block in rebatch_by_bucket(batches, "bucket", _BLOCK_ROWS):
            for (ring, start), rows in block.to_pandas().groupby(["ring", "start"]):
                fingerprints = rows["fingerprint"].to_numpy()
                roots = np.arange(len(fingerprints))
                *chains, _whole_ring = self.chains(int(ring), int(start))
                for later, earlier in iter_candidate_pairs(rows["bucket"].to_numpy()):
                    diff_bits = (fingerprints[later] ^ fingerprints[earlier]).view(
                        np.uint64
                    )
                    matches = np.arange(len(diff_bits))
                    for mask, limit in chains:
                        matches = matches[
                            np.bitwise_count(diff_bits[matches] & mask) <= limit
                        ]
                    matches = matches[
                        np.bitwise_count(diff_bits[matches]) <= self.max_distance
                    ]
                    edges = roots[np.stack([later[matches], earlier[matches]])]
                    roots = label_local_components(len(fingerprints), edges)[roots]
                is_linked = fingerprints != fingerprints[roots]
                yield {
                    "a": fingerprints[is_linked],
                    "b": fingerprints[roots][is_linked],
                }


def link_fingerprints(df: DataFrame, max_distance: int, bucket_rows: int) -> DataFrame:
    """Link distinct ``fingerprint`` values; return each linked ``node`` and its component ``root``."""
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {BITS // 2 - 1}")
    pigeonring = Pigeonring(max_distance)
    # A bucket with fewer remaining bits than segments can't be split, but is necessarily small.
    needs_split = (F.col("size") > bucket_rows) & (
        F.bit_count("rest") >= pigeonring.segments
    )
    with ScratchDirectory(df.sparkSession, "pigeonring") as scratch:
        pending, small_buckets = (
            df.select("fingerprint", F.lit(-1).cast("bigint").alias("ring")),
            [],
        )
        while True:
            entries = map_batches(pending, pigeonring.entries, _ENTRY_SCHEMA)
            bucket = F.xxhash64("ring", "start", "bucket")
            entries = scratch.store(entries.withColumn("bucket", bucket))
            sizes = entries.groupBy("bucket").agg(F.count("*").alias("size"))
            sizes = scratch.store(sizes.where(F.col("size") > 1))
            candidates = scratch.store(lookup_join(entries, sizes, "bucket"))
            small_buckets.append(candidates.where(~needs_split))
            if candidates.where(needs_split).isEmpty():
                break
            pending = candidates.where(needs_split).select(
                "fingerprint", F.col("rest").alias("ring")
            )
            pending = pending.distinct()
        partitioned = reduce(DataFrame.union, small_buckets).repartition("bucket")
        sorted_entries = partitioned.sortWithinPartitions("bucket", "fingerprint")
        edges = scratch.store(
            map_batches(sorted_entries, pigeonring.links, "a bigint, b bigint")
        )
        return connected_components(edges)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return each row's id, key and ``fingerprint``, plus its component's ``leader`` id and key."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    distribute_package(docs.sparkSession)
    simhash = chunked_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )
    with ScratchDirectory(docs.sparkSession, "simhash") as scratch:
        fingerprints = scratch.store(
            docs.select(
                "doc_id", *key_columns(), simhash(text_or_empty()).alias("fingerprint")
            )
        )
        deduped = scratch.store(
            fingerprints.groupBy("fingerprint").agg(
                F.min(F.struct(*KEY, "doc_id")).alias("leader")
            )
        )
        roots = link_fingerprints(deduped, max_distance, bucket_rows).toDF(
            "fingerprint", "root"
        )
        joined = scratch.store(deduped.join(roots, "fingerprint", "left"))
        linked = joined.where(F.isnotnull("root"))
        isolated = joined.where(F.isnull("root"))
        leaders = scratch.store(
            linked.groupBy("root").agg(F.min("leader").alias("leader"))
        )
        mapping = (
            lookup_join(linked.drop("leader"), leaders, "root")
            .unionByName(isolated)
            .drop("root")
        )
        return scratch.keep(lookup_join(fingerprints, mapping, "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    shingles, after ASCII lower-casing. A text shorter than a shingle counts as one shingle; a null
    text or one with no words has fingerprint zero. Fingerprints within ``max_distance`` bits are
    linked, and each component is identified by its smallest ``doc_id``, which is null only if all
    its ids are null. Duplicate rows are preserved, and other columns are not returned.
    ``bucket_rows`` only affects how the work is partitioned.
    """
    grouped = _assign_components(docs, shingle_words, max_distance, bucket_rows)
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Return the full row with the smallest id from each of the :func:`near_duplicate_groups`.

    If several rows in a group share that id, such as duplicate rows, only one is kept.
    """
    grouped = _assign_components(docs, shingle_words, max_distance, bucket_rows)
    return select_one_row_per_key(docs, grouped.select("leader.*"))
