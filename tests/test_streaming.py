"""Check that streaming jobs match batch results regardless of arrival order and restarts."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, rows_by_key, run_sql, stop, collect_tuples
from tests.tables import TABLE_SCHEMAS
from touchledger.operators.frames import cast_report_types
from touchledger.plans.incremental import load_orders, order_table
from touchledger.queries import journey_models_sql, profiling_sql, shared_sql
from touchledger.sources.storage import append_batch_idempotent
from touchledger.sources.tables import MarketingData
from touchledger.streaming import conversions
from touchledger.streaming.runner import StreamRunConfig, read_parquet_stream


class StreamFeeder:
    """Feeds source tables to a streaming job in two halves, stopping the job after each."""

    def __init__(self, spark, data_dir: str, folder: Path):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.location = str(folder / "table")
        self.run = StreamRunConfig(str(folder / "progress"))
        self.tables = []

    def stream(self, table_name: str):
        self.tables.append(table_name)
        (self.folder / table_name).mkdir()
        return read_parquet_stream(
            self.spark, str(self.folder / table_name), TABLE_SCHEMAS[table_name]
        )

    def deliver(self, batch_index: int) -> None:
        for table_name in self.tables:
            rows = pq.read_table(f"{self.data_dir}/{table_name}.parquet")
            batch = rows[len(rows) // 2 :] if batch_index else rows[: len(rows) // 2]
            pq.write_table(batch, self.folder / table_name / f"{batch_index}.parquet")

    def play(self, start_query) -> None:
        """Run the job on both halves, simulating a crash before the first batch is committed."""
        self.deliver(0)
        start_query().awaitTermination()
        for commit_file in (self.folder / "progress" / "commits").iterdir():
            commit_file.unlink()
        self.deliver(1)
        start_query().awaitTermination()


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    return StreamFeeder(spark, awkward_dir, tmp_path)


def read_touch_histories(data_dir):
    """Return each user's ordered [timestamp, channel] touches, excluding null timestamps."""
    query = f"""WITH {shared_sql.TOUCHES} SELECT user_id, touch_timestamp, channel FROM numbered
                    WHERE user_id IS NOT NULL AND touch_timestamp IS NOT NULL ORDER BY touch_seq"""
    touches_by_user = defaultdict(list)
    for user_id, *touch in collect_tuples(run_sql(data_dir, query)):
        touches_by_user[user_id].append(touch)
    return touches_by_user


def test_daily_conversions_match_batch_report(spark, feed):
    orders_df = feed.stream("crm_conversions")
    table = conversions.get_daily_conversions_table(spark, feed.location)
    feed.play(lambda: conversions.track_daily_conversions(orders_df, table, feed.run))
    daily_df = cast_report_types(table.read())
    expected = run_sql(feed.data_dir, profiling_sql.DAILY_CONVERSIONS)
    assert_same_rows(daily_df.drop("avg_order_value"), expected)
    averages_query = f"""WITH {shared_sql.CONVERSIONS_CTE}
                SELECT conversion_timestamp::DATE, avg(revenue) FROM conversions GROUP BY 1"""
    expected_averages = dict(collect_tuples(run_sql(feed.data_dir, averages_query)))
    for row in daily_df.collect():
        assert row.avg_order_value == pytest.approx(
            expected_averages[row.date], abs=0.00501
        )


def test_journey_pairs_are_appended_exactly_once_in_any_arrival_order(spark, feed):
    touches_df = feed.stream("web_touch_logs")
    orders_df = feed.stream("crm_conversions")
    feed.play(
        lambda: conversions.append_journey_pairs(
            touches_df, orders_df, feed.location, feed.run
        )
    )
    query = f"""
        WITH {shared_sql.PAIRS_CTE}
        SELECT DISTINCT conversion_id, user_id, conversion_timestamp, touch_timestamp, channel,
               epoch(conversion_timestamp - touch_timestamp) AS lag_seconds
        FROM pairs WHERE touch_timestamp + INTERVAL 30 DAY >= conversion_timestamp"""
    assert_same_rows(spark.read.parquet(feed.location), run_sql(feed.data_dir, query))


def test_retry_completes_partially_committed_append(spark, tmp_path):
    append_batch_idempotent(spark.range(10, numPartitions=2), str(tmp_path), 0)
    (staging_dir,) = (
        path for path in (tmp_path / "_batches").iterdir() if path.is_dir()
    )
    part_file = max(tmp_path.glob("part-*"))
    part_file.rename(staging_dir / part_file.name)
    append_batch_idempotent(spark.range(10, numPartitions=3), str(tmp_path), 0)
    assert sorted(collect_tuples(spark.read.parquet(str(tmp_path)))) == [
        (n,) for n in range(10)
    ]


def test_streaming_attribution_matches_linear_model(spark, feed):
    data = MarketingData(spark, feed.data_dir)
    orders_df = feed.stream("crm_conversions")
    table = conversions.get_channel_roas_table(spark, feed.location)
    feed.play(
        lambda: conversions.track_channel_roas(
            orders_df, data.log, data.spend, table, feed.run
        )
    )
    model_rows = collect_tuples(
        run_sql(feed.data_dir, journey_models_sql.CONVERSION_SCOPED_ATTRIBUTION)
    )
    linear_revenue = {
        channel: revenue
        for model, channel, revenue, _ in model_rows
        if model == "Linear"
    }
    conversions_query = f"""WITH {shared_sql.JOURNEYS_CTE}
                    SELECT channel, sum(1 / length) FROM journeys GROUP BY channel"""
    expected_conversions = dict(
        collect_tuples(run_sql(feed.data_dir, conversions_query))
    )
    actual = rows_by_key(cast_report_types(table.read()), "channel")
    assert actual.keys() == rows_by_key(data.spend, "channel").keys()
    for channel, row in actual.items():
        revenue = linear_revenue.get(channel, 0)
        assert row.attributed_conversions == pytest.approx(
            expected_conversions.get(channel, 0)
        )
        assert row.attributed_revenue == pytest.approx(revenue)
        assert row.roas == pytest.approx(
            revenue / row.total_spend if row.total_spend else None
        )
