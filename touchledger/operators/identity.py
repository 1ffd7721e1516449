"""Identity resolution: group user ids linked by sign-ins into persons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.cleaning import filter_timed_touches
from touchledger.operators.components import BLOCK_EDGES, connected_components
from touchledger.operators.frames import fits_broadcast, union_by_name
from touchledger.operators.journey_models import journey_credit
from touchledger.operators.journeys import (
    EVENT_ORDER,
    journey_events,
    journey_timeline,
    merge_events,
)
from touchledger.operators.skew import (
    repartition_for_row_count,
    lookup_join,
    plan_slices,
)
from touchledger.operators.timeline import Timeline
from touchledger.sources.storage import materialize


def resolve_persons(links: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Map each linked ``user_id`` to its ``person_id`` (lowest id) and ``person_size`` (id count)."""
    components = connected_components(
        links.select("user_id", "linked_user_id"), block_edges
    )
    nodes = links.select(
        F.explode(F.array("user_id", "linked_user_id")).alias("node")
    ).dropna()
    members = materialize(
        nodes.distinct()
        .join(components, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    persons = members.groupBy("root").agg(
        F.min("node").alias("person_id"), F.count("*").alias("person_size")
    )
    resolved = lookup_join(members, persons, "root")
    return resolved.select(F.col("node").alias("user_id"), "person_id", "person_size")


def _with_person_id(events: DataFrame, persons: DataFrame) -> DataFrame:
    """Add ``person_id`` to each event, leaving it null for unlinked users."""
    person_lookup = materialize(persons.select("user_id", "person_id"))
    if fits_broadcast(person_lookup):
        return events.join(F.broadcast(person_lookup), "user_id", "left")
    slicing = plan_slices(events, "user_id")
    events, person_lookup, salt_cols = slicing.salted(events, person_lookup)
    join_keys = ["user_id", *salt_cols]
    return (
        repartition_for_row_count(events, slicing.total_rows, *join_keys)
        .join(person_lookup, join_keys, "left")
        .drop(*salt_cols)
    )


def cross_device_credit(
    log: DataFrame, conversions: DataFrame, persons: DataFrame
) -> DataFrame:
    """Compute credit per channel for both ``user``-level and ``person``-level journeys."""
    touches = filter_timed_touches(log)
    enriched_events = _with_person_id(journey_events(touches, conversions), persons)
    events = materialize(
        enriched_events.withColumn("person_id", F.coalesce("person_id", "user_id"))
    )

    def merge_events_per_user(df: DataFrame, owner: Sequence[str]) -> DataFrame:
        return merge_events(df, [*owner, "user_id"])

    timelines_by_scope = {
        "user": journey_timeline(touches, conversions),
        "person": Timeline.of(events, "person_id", EVENT_ORDER, merge_events_per_user),
    }
    return union_by_name(
        journey_credit(timeline)
        .select(F.lit(scope).alias("scope"), "*")
        .drop("linear_conversions")
        for scope, timeline in timelines_by_scope.items()
    )
