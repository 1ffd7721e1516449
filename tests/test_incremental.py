"""Incremental merges into stored tables: replayed, out of order, and interrupted."""

from collections import Counter
from datetime import timedelta
from itertools import product
from pathlib import Path

import pytest

from tests.support import assert_same_rows, run_sql, stop, collect_tuples
from tests.tables import HOT_USER_ID, NEW_YEAR
from touchledger import schemas
from touchledger.operators.cleaning import current_spend
from touchledger.operators.frames import MAX_BROADCAST_BYTES, cast_report_types
from touchledger.operators.orders import drop_deleted_orders
from touchledger.plans import incremental
from touchledger.queries import incremental_sql
from touchledger.session import settings
from touchledger.sources.storage import (
    CHECKPOINT_DIR,
    materialize,
    write_text_atomic,
    read_text,
    new_work_dir,
)
from touchledger.sources.tables import MarketingData


@pytest.fixture
def data(spark, awkward_dir):
    return MarketingData(spark, awkward_dir)


def read_row_multiset(table):
    return Counter(collect_tuples(table.read()))


def read_latest_write(table):
    return table.spark.read.parquet(str(max(Path(table.location, "data").iterdir())))


def test_touch_merge_matches_sql_when_keys_exceed_broadcast_limit(
    spark, data, tmp_path
):
    table = incremental.touch_table(spark, str(tmp_path))
    with settings(spark, {MAX_BROADCAST_BYTES: "64"}):
        for batch_df in (data.log, data.late_log):
            incremental.merge_touches(table, batch_df)
        merged_df = incremental.numbered_touches(table.read())
    assert_same_rows(merged_df, run_sql(data.folder, incremental_sql.MERGED_TOUCHES))


def test_intermediate_data_uses_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {CHECKPOINT_DIR: str(tmp_path)}
    ):
        assert str(tmp_path) in new_work_dir(spark, "test")
        materialize(spark.range(3))
    assert list(tmp_path.rglob("part-*"))


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    write_text_atomic(spark, f"{tmp_path}/marker", "first")
    with pytest.raises(FileExistsError):
        write_text_atomic(spark, f"{tmp_path}/marker", "second")
    assert read_text(spark, f"{tmp_path}/marker") == "first"


def test_touch_merge_writes_only_rows_from_earliest_change_onward(spark, tmp_path):
    def make_touch_log(*touches):
        rows = [
            (n, user, NEW_YEAR + timedelta(hours=n), "Email", "Sale")
            for user, n in touches
        ]
        return spark.createDataFrame(rows, schemas.TOUCH_LOG)

    table = incremental.touch_table(spark, str(tmp_path))
    incremental.merge_touches(
        table, make_touch_log(*product([HOT_USER_ID, None], range(0, 200, 2)))
    )
    incremental.merge_touches(
        table, make_touch_log((HOT_USER_ID, 0), (HOT_USER_ID, 197), (None, 5))
    )
    written_rows = collect_tuples(
        read_latest_write(table).select("log_id", "user_id", "touch_seq")
    )
    assert sorted(written_rows) == [
        (5, None, None),
        (197, HOT_USER_ID, 100),
        (198, HOT_USER_ID, 101),
    ]


def test_clustered_table_read_prunes_unaffected_clusters(spark, data, tmp_path, capsys):
    table = incremental.spend_table(spark, str(tmp_path))
    incremental.merge_spend_reports(table, data.spend_reports)
    day = data.spend_reports.first().spend_date
    pruned_df = table.read_near(data.spend_reports.where(f"spend_date = '{day}'"))
    assert {row.spend_date for row in pruned_df.collect()} == {day}
    pruned_df.explain("formatted")
    assert "In(_cluster" in capsys.readouterr().out


def test_order_merge_handles_out_of_order_and_replayed_changes(spark, data, tmp_path):
    table = incremental.order_table(spark, str(tmp_path))
    incremental.load_orders(table, data.orders)
    for day in (3, 1, 2, 1):
        incremental.merge_order_changes(
            table, data.order_changes.where(f"day(changed_at) = {day}")
        )
    orders_df = cast_report_types(drop_deleted_orders(table.read()))
    assert_same_rows(orders_df, run_sql(data.folder, incremental_sql.CHANGED_ORDERS))


def test_inserting_campaigns_preserves_existing_surrogate_keys(spark, data, tmp_path):
    table = incremental.campaign_table(spark, str(tmp_path))
    incremental.insert_new_campaigns(table, data.log)
    before = read_row_multiset(table)
    incremental.insert_new_campaigns(table, data.late_log)
    after = read_row_multiset(table)
    incremental.insert_new_campaigns(table, data.late_log)
    assert before < after == read_row_multiset(table)
    assert sorted(row[0] for row in after) == list(range(1, len(after) + 1))


def test_older_spend_report_does_not_overwrite_newer_report(spark, data, tmp_path):
    table = incremental.spend_table(spark, f"{tmp_path}/table")
    for batch_filter in ("report_id >= 500", "report_id < 500", "report_id < 700"):
        incremental.merge_spend_reports(table, data.spend_reports.where(batch_filter))
    expected_df = current_spend(data.spend_reports)
    assert_same_rows(table.read().select(*expected_df.columns), expected_df.toArrow())

    summary = incremental.publish_spend_summary(table, f"{tmp_path}/summary").collect()
    restated_sql = """SELECT ad_id, spend_date FROM ad_spend_daily
                  GROUP BY ALL HAVING count(DISTINCT report_id) > 1"""
    assert (
        sum(row.restated_ad_days for row in summary)
        == run_sql(data.folder, restated_sql).num_rows
    )
