"""Audience segmentation using k-means over each user's channel mix.

MLlib's k-means samples its initial centroids from the partitions, so segments would depend on how
the input is partitioned. This implementation initializes by grouping users by top channel, which
makes it deterministic and never worse than that baseline.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.operators.cleaning import touch_histories
from touchledger.operators.ranking import add_row_numbers
from touchledger.operators.skew import lookup_join
from touchledger.sources.storage import materialize
from touchledger.workers import distribute_package

SEGMENTS = 5


def channel_mixes(log: DataFrame) -> DataFrame:
    """Return each user's ``touches``, ``top_channel`` and ``mix`` (sorted channel-share pairs)."""
    touches = touch_histories(log.dropna(subset=["user_id", "channel"])).rows
    users = (
        touches.groupBy("user_id", "channel")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("touches"),
            F.min_by("channel", F.struct(-F.col("count"), "channel")).alias(
                "top_channel"
            ),
            F.sort_array(F.collect_list(F.struct("channel", "count"))).alias("mix"),
        )
    )

    def normalize_count(entry: Column) -> Column:
        share = entry["count"] / F.col("touches")
        return F.struct(entry["channel"].alias("channel"), share.alias("share"))

    return users.withColumn("mix", F.transform("mix", normalize_count))


@dataclass(frozen=True)
class _Centroids:
    """Mean channel shares, indexed by segment and channel index (``place``)."""

    means: np.ndarray

    def _squared_distances(self, mixes: pa.Array) -> np.ndarray:
        """Compute squared distances between centroids (rows) and mixes (columns).

        Mixes are sparse, so only the channels present in each one are visited.
        """
        mix_indices = mixes.value_parent_indices().to_numpy()
        channel_indices, shares = (
            field.to_numpy() for field in mixes.flatten().flatten()
        )
        distances = []
        for centroid in self.means:
            terms = (
                (shares - centroid[channel_indices]) ** 2,
                centroid[channel_indices] ** 2,
                centroid[channel_indices] > 0,
            )
            present_sq_dist, present_sq_norm, overlap = (
                np.bincount(mix_indices, term, len(mixes)) for term in terms
            )
            absent_sq_dist = np.maximum(centroid @ centroid - present_sq_norm, 0) * (
                overlap < np.count_nonzero(centroid)
            )
            distances.append(present_sq_dist + absent_sq_dist)
        return np.array(distances)

    def nearest(self) -> Column:
        """Return the segment whose centroid is nearest to ``parts``; ties use the lowest index."""

        def assign_segments(mixes: pa.Array) -> pa.Array:
            return pa.array(self._squared_distances(mixes).argmin(axis=0))

        return F.arrow_udf(assign_segments, "bigint")("parts")

    def distance(self) -> Column:
        """Return the Euclidean distance from ``parts`` to the centroid of the row's ``segment``."""

        def compute_distances(mixes: pa.Array, segments: pa.Array) -> pa.Array:
            squared_distances = self._squared_distances(mixes)[
                segments.to_numpy(), np.arange(len(mixes))
            ]
            return pa.array(np.sqrt(squared_distances))

        return F.arrow_udf(compute_distances, "double")("parts", "segment")


def _compute_centroids(assignments: DataFrame, shape: tuple[int, int]) -> _Centroids:
    """Compute each segment's mean mix, or zeros if the segment is empty.

    Sums use decimals so that the result doesn't depend on row order.
    """
    weighted_share = (F.col("share") * F.col("users")).cast("decimal(28,12)")
    share_totals = (
        assignments.select("segment", "users", F.inline("parts"))
        .groupBy("segment", "place")
        .agg(F.sum(weighted_share).cast("double"))
        .toArrow()
    )
    segments, channel_indices, totals = (
        column.to_numpy() for column in share_totals.columns
    )
    sums = np.zeros(shape)
    sums[segments, channel_indices] = totals
    return _Centroids(sums / np.maximum(sums.sum(axis=1, keepdims=True).round(), 1))


def _distinct_mixes(users: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct mixes and the number of channels.

    Each ``mix`` has a user count (``users``), a sparse share vector (``parts``) and the index of
    its top channel (``lead``). Channels are indexed in descending order of how many users have
    them as their top channel.
    """
    mixes = users.groupBy("mix", "top_channel").agg(F.count("*").alias("users"))
    mixes = materialize(mixes.withColumn("id", F.monotonically_increasing_id()))
    exploded = mixes.select("id", "top_channel", "users", F.inline("mix"))
    is_top_channel = F.col("channel") == F.col("top_channel")
    top_counts = exploded.groupBy("channel").agg(
        F.sum(F.when(is_top_channel, F.col("users"))).alias("led")
    )
    channel_indices = materialize(
        add_row_numbers(top_counts, "place", [F.desc("led"), "channel"], start=0)
    )
    vectors = lookup_join(exploded, channel_indices, "channel").groupBy("id")
    vectors = vectors.agg(
        F.sort_array(F.collect_list(F.struct("place", "share"))).alias("parts"),
        F.min(F.when(is_top_channel, F.col("place"))).alias("lead"),
    )
    return materialize(mixes.join(vectors, "id")), channel_indices.count()


def segment_users(
    log: DataFrame, num_segments: int = SEGMENTS, tolerance: float = 1e-6
) -> DataFrame:
    """Assign each user a zero-based ``segment`` and compute their ``distance`` to its centroid.

    Users are reassigned until no centroid coordinate changes by more than ``tolerance``.
    """
    distribute_package(log.sparkSession)
    users = materialize(channel_mixes(log))
    mixes, num_channels = _distinct_mixes(users)
    shape = (num_segments, max(num_channels, 1))
    assignments = mixes.withColumn("segment", F.least("lead", F.lit(num_segments - 1)))
    centroids = _compute_centroids(assignments, shape)
    max_shift = np.inf
    while max_shift > tolerance:
        assignments = mixes.withColumn("segment", centroids.nearest())
        previous = centroids
        centroids = _compute_centroids(assignments, shape)
        max_shift = np.abs(centroids.means - previous.means).max()
    mix_segments = assignments.select(
        "mix", "segment", centroids.distance().alias("distance")
    )
    return lookup_join(users, mix_segments, "mix").select(
        "user_id", "touches", "top_channel", "segment", "distance"
    )
