"""Check that timeline shuffles, and those upstream and downstream, are sized by row count."""

from collections.abc import Iterator
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support import assert_same_rows
from tests.tables import NEW_YEAR, write_tables
from touchledger.operators.frames import MAX_BROADCAST_BYTES
from touchledger.operators.skew import MIN_SLICE_ROWS, TASK_ROWS
from touchledger.queries import (
    attribution,
    audiences,
    audits,
    journey_models,
    models,
    star,
)
from touchledger.session import settings

ROWS_PER_TASK = 400
# With these settings, a shuffle that isn't sized by row count sends all its rows to one task.
SMALL_TASKS = {
    TASK_ROWS: str(ROWS_PER_TASK),
    MIN_SLICE_ROWS: "200",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.enabled": "false",
}
NO_BROADCASTS = {
    MAX_BROADCAST_BYTES: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

REPORTS = [
    journey_models.assisted_conversions,
    audiences.channel_transitions,
    attribution.attribution_restatement,
    attribution.order_change_restatement,
    star.top_campaigns_per_channel,
    star.daily_channel_revenue_trend,
    journey_models.cross_device_attribution,
    models.channel_incremental_lift,
    audits.channel_coverage_audit,
    models.next_channel_prediction,
    audiences.frequent_channel_sequences,
    journey_models.conversion_scoped_attribution,
]


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write a synthetic dataset of 1,000 users with four touches each, plus user 0 as a hot key."""
    hour = timedelta(hours=1)
    visits = [
        (user_id, user_id // 10 + step)
        for user_id in range(1, 1001)
        for step in range(4)
    ]
    visits += [(0, hours) for hours in range(2400)]
    touches = [
        (
            log_id,
            user_id,
            NEW_YEAR + hours * hour,
            f"Channel {hours % 4}",
            "Winter Sale",
        )
        for log_id, (user_id, hours) in enumerate(visits)
    ]
    orders = [
        (
            user_id,
            user_id,
            NEW_YEAR + (user_id // 10 + 250) * hour,
            Decimal(user_id + 10),
            "Completed",
        )
        for user_id in range(300)
    ]
    links = [(user_id, user_id, user_id + 1, NEW_YEAR) for user_id in range(0, 100, 2)]
    tables = {
        "web_touch_logs": touches,
        "crm_conversions": orders,
        "identity_links": links,
    }
    return write_tables(tmp_path_factory.mktemp("busy"), **tables)


def shuffle_rows_per_task(plan) -> Iterator[float]:
    """Yield the mean number of rows per partition for each shuffle in an executed plan."""
    if plan.nodeName() == "Exchange":
        yield plan.metrics().apply(
            "shuffleRecordsWritten"
        ).value() / plan.numPartitions()
    children = plan.children()
    for index in range(children.size()):
        yield from shuffle_rows_per_task(children.apply(index))


@pytest.fixture
def assert_small_shuffles(spark, busy_dir, monkeypatch):
    """Return a helper that checks a report's shuffle sizes, including those of its checkpoints.

    The helper also compares the report's output with an unsliced baseline run.
    """
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    checkpointed_dfs = []

    def checkpoint_spy(rows):
        checkpointed_dfs.append(rows)
        return original_checkpoint(rows)

    def check_report(report):
        expected = report(spark, busy_dir).toArrow()
        monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
        with settings(spark, SMALL_TASKS):
            result_df = report(spark, busy_dir)
            assert_same_rows(result_df, expected)
        plans = (
            df._jdf.queryExecution().executedPlan()
            for df in (*checkpointed_dfs, result_df)
        )
        assert expected.num_rows > 0
        assert (
            0
            < max(size for plan in plans for size in shuffle_rows_per_task(plan))
            < 2 * ROWS_PER_TASK
        )

    return check_report


@pytest.mark.parametrize("report", REPORTS)
def test_report_shuffle_partition_sizes_are_bounded(assert_small_shuffles, report):
    assert_small_shuffles(report)


def test_identity_join_partition_sizes_are_bounded_without_broadcast(
    spark, assert_small_shuffles
):
    with settings(spark, NO_BROADCASTS):
        assert_small_shuffles(journey_models.cross_device_attribution)
