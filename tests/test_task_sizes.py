"""Check that larger inputs increase task count rather than task size, without changing results."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_tuples
from touchledger.operators.skew import TASK_ROWS
from touchledger.operators.timeline import SUM, Timeline, running
from touchledger.queries import (
    attribution,
    audiences,
    audits,
    journey_models,
    models,
    profiling,
    star,
)
from touchledger.session import settings

TIMELINE_REPORTS = [
    star.star_revenue_cube,
    journey_models.lookback_window_attribution,
    journey_models.assisted_conversions,
    models.markov_removal_attribution,
    audiences.channel_transitions,
    attribution.attribution_restatement,
    attribution.order_change_restatement,
    star.top_campaigns_per_channel,
    star.daily_channel_revenue_trend,
    profiling.channel_touch_frequency,
    audits.hyperactive_users,
    journey_models.cross_device_attribution,
    models.channel_incremental_lift,
    audits.channel_coverage_audit,
    models.next_channel_prediction,
    audiences.frequent_channel_sequences,
    journey_models.conversion_scoped_attribution,
]


def drop_copies(rows, _owner):
    return rows.distinct()


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(("size", "merge"), [(20_000, None), (60_000, drop_copies)])
def test_scan_partition_size_stays_bounded_as_input_grows(spark, size, merge):
    df = spark.range(size).selectExpr(
        "if(id % 10 = 0, -1, id div 4) AS key", "id AS position"
    )
    with settings(spark, {TASK_ROWS: "1000"}):
        scanned = Timeline.of(df, "key", ["position"], merge).scan(
            seen=running(SUM, F.lit(1))
        )
    partition_stats_df = scanned.rows.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("seen")
    )
    _, partition_sizes, max_running_counts = zip(*collect_tuples(partition_stats_df))
    assert (sum(partition_sizes), max(max_running_counts)) == (size, size // 10)
    assert max(partition_sizes) < 2000


@pytest.mark.parametrize("report", TIMELINE_REPORTS)
def test_report_output_is_unchanged_with_small_partitions(
    spark, small_dir, monkeypatch, report
):
    expected = report(spark, small_dir).toArrow()
    original_scan = Timeline.scan
    partition_counts = []

    def scan_spy(timeline, *args, **kwargs):
        scanned = original_scan(timeline, *args, **kwargs)
        partition_counts.append(scanned.sliced.rdd.getNumPartitions())
        return scanned

    monkeypatch.setattr(Timeline, "scan", scan_spy)
    with settings(spark, {TASK_ROWS: "400"}):
        assert_same_rows(report(spark, small_dir), expected)
    assert min(partition_counts) > int(spark.conf.get("spark.sql.shuffle.partitions"))
