"""Check that hot keys are split into bounded slices without changing results."""

from collections import Counter
from functools import reduce
from operator import xor
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import rows_by_key, collect_tuples
from touchledger.functions.numbers import MONEY
from touchledger.functions.times import from_epoch_micros
from touchledger.operators import timeline
from touchledger.operators.credit import credit_by
from touchledger.operators.ranking import add_row_numbers
from touchledger.operators.skew import SLICE_COLUMN, lookup_join, plan_slices
from touchledger.session import settings

AGGREGATES = {
    "sum": (timeline.SUM, sum),
    "min": (timeline.MIN, min),
    "max": (timeline.MAX, max),
    "xor": (timeline.XOR, lambda values: reduce(xor, values)),
    "nearest": (timeline.NEAREST, lambda values: values[-1]),
}
WINDOW_FRAMES = {
    "running": lambda values, i: values[: i + 1],
    "earlier": lambda values, i: values[:i],
    "later": lambda values, i: values[:i:-1],
    "overall": lambda values, i: values,
}
NO_BROADCAST_OR_COALESCE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_skewed_df(spark, hot_key, num_rows=600_000):
    """Create a DataFrame in which ``hot_key`` accounts for a third of the rows."""
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    return spark.range(num_rows).select(key.alias("key"), F.col("id").alias("position"))


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("within", [[], ["part"]])
def test_scan_matches_python_reference(spark, within):
    rng = Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", None, f"user {rng.randrange(40)}"]),
            rng.choice([None, rng.randrange(-20, 20), rng.randrange(-20, 20)]),
            serial,
            rng.choice([None, 1, 2]),
            rng.choice([None, None, None, rng.randrange(-99, 99)]),
        )
        for serial in range(600)
    ]
    schema = "key string, position bigint, serial int, part int, value int"
    df = spark.createDataFrame(rows, schema)
    measures = {
        f"{frame}_{agg}": getattr(timeline, frame)(AGGREGATES[agg][0], "value")
        for frame in WINDOW_FRAMES
        for agg in AGGREGATES
        if (frame, agg) != ("overall", "nearest")
    }
    sliced = timeline.Timeline.of(df, "key", ["position", "serial"])
    actual = rows_by_key(sliced.scan(within, **measures).rows, "serial")

    assert len(sliced.slicing.cuts) == 2
    groups = {}
    for key, _, serial, part, value in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2])
    ):
        groups.setdefault((key, part if within else None), []).append((serial, value))
    for group_rows in groups.values():
        values = [value for _, value in group_rows]
        for index, (serial, _) in enumerate(group_rows):
            for name in measures:
                frame, agg = name.split("_")
                non_null = [
                    value
                    for value in WINDOW_FRAMES[frame](values, index)
                    if value is not None
                ]
                assert actual[serial][name] == (
                    AGGREGATES[agg][1](non_null) if non_null else None
                ), name


@pytest.mark.parametrize("hot_key", [-1, None])
def test_hot_key_is_split_into_bounded_slices(spark, hot_key):
    df = create_skewed_df(spark, hot_key)
    slicing = plan_slices(df, "key", "position")
    slice_sizes_df = slicing.label(df, "position").groupBy("key", SLICE_COLUMN).count()
    assert len(slicing.cuts) == 1
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 60_000


def test_uniformly_distributed_keys_are_not_sliced(spark):
    assert plan_slices(create_skewed_df(spark, -1), "position").columns == ["position"]


def test_detects_heavily_duplicated_positions(spark):
    df = create_skewed_df(spark, -1).withColumn("position", F.col("key"))
    slicing = plan_slices(df, "key", "position")
    assert df.where(slicing.is_crowded("position")).count() == 200_000
    assert df.where(~slicing.is_crowded("position")).count() == 400_000


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    df = create_skewed_df(spark, -1).drop("position")
    lookup_df = spark.createDataFrame(
        [(-1, "hot"), (1, "cold")], "key bigint, name string"
    )
    with settings(spark, NO_BROADCAST_OR_COALESCE):
        joined_df = lookup_join(df, lookup_df, "key", "left")
        rows = collect_tuples(joined_df.select("name", F.spark_partition_id()))
    assert Counter(name for name, _ in rows) == {
        "hot": 200_000,
        "cold": 1,
        None: 399_999,
    }
    assert (
        max(
            Counter(
                partition_id for name, partition_id in rows if name == "hot"
            ).values()
        )
        <= 100_000
    )


def test_rows_are_numbered_in_order_across_partitions(spark):
    with settings(spark, NO_BROADCAST_OR_COALESCE):
        numbered_df = add_row_numbers(
            spark.range(5000), "number", [F.desc("id")], start=11
        )
        rows = collect_tuples(numbered_df.withColumn("task", F.spark_partition_id()))
    assert [row[:2] for row in rows] == [(11 + i, 4999 - i) for i in range(5000)]
    assert len({partition_id for *_, partition_id in rows}) > 1


def test_attribution_scales_linearly_for_user_with_billions_of_pairs(spark):
    num_events, num_campaigns = 100_000, 5000
    events_df = spark.range(num_events).withColumns(
        {"user_id": F.lit(1).cast("bigint"), "time": from_epoch_micros("id")}
    )
    touches_df = events_df.withColumnsRenamed(
        {"id": "log_id", "time": "touch_timestamp"}
    ).withColumns(
        {
            "channel": F.lit("Email"),
            "campaign": (F.col("log_id") % num_campaigns).cast("string"),
        }
    )
    conversions_df = events_df.withColumnsRenamed(
        {"id": "conversion_id", "time": "conversion_timestamp"}
    ).withColumn("revenue", F.lit(1).cast(MONEY))

    actual = rows_by_key(credit_by(touches_df, conversions_df, "campaign"), "campaign")
    for campaign in range(num_campaigns):
        num_pairs = sum(
            num_events - log_id for log_id in range(campaign, num_events, num_campaigns)
        )
        row = actual[str(campaign)]
        assert (row.conversions, row.linear_revenue * num_events) == (
            num_events - campaign,
            num_pairs,
        )
