"""Physical plan properties required to run at scale."""

import re
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, run_sql, collect_tuples
from tests.tables import NEW_YEAR, write_tables
from touchledger.operators import timeline
from touchledger.operators.cleaning import clean_touches
from touchledger.operators.frames import MAX_BROADCAST_BYTES
from touchledger.operators.journeys import prefilter_buyers
from touchledger.queries import (
    attribution,
    attribution_sql,
    audits,
    journey_models,
    kpis,
    profiling,
)
from touchledger.session import settings
from touchledger.sources.storage import materialize
from touchledger.sources.tables import MarketingData


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable size-based broadcasts to simulate large inputs."""
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", MAX_BROADCAST_BYTES: "-1"}
    ):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_cleaning_shuffles_log_once(spark, small_dir, plan_of):
    assert (
        plan_of(clean_touches(MarketingData(spark, small_dir).log)).count("Exchange")
        == 1
    )


@pytest.mark.usefixtures("tiny_slices")
def test_journeys_shuffle_each_input_once_partitioned_by_slice(
    spark, small_dir, tmp_path, plan_of
):
    orders = [
        (n, n if n < 50 else None, NEW_YEAR, Decimal(1), "Completed")
        for n in range(500)
    ]
    touches = collect_tuples(run_sql(small_dir, "FROM web_touch_logs"))
    null_skew_dir = write_tables(
        tmp_path, web_touch_logs=touches, crm_conversions=orders
    )
    for data_dir in (small_dir, null_skew_dir):
        plan = plan_of(attribution.user_journeys(spark, data_dir))
        shuffles = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
        assert len(shuffles) == 2
        assert all("_slice" in keys for keys in shuffles)


@pytest.mark.parametrize(("limit", "most_others"), [(16, 1), (2**20, 0.01)])
def test_buyer_prefilter_has_no_false_negatives_at_any_broadcast_limit(
    spark, small_dir, limit, most_others
):
    data = MarketingData(spark, small_dir)
    with settings(spark, {MAX_BROADCAST_BYTES: str(limit)}):
        filtered_df = prefilter_buyers(data.log, data.conversions)
    retained_ids, user_ids, buyer_ids = (
        {row.user_id for row in df.collect()}
        for df in (filtered_df, data.log, data.conversions)
    )
    assert user_ids & buyer_ids <= retained_ids
    assert len(retained_ids - buyer_ids) <= most_others * len(user_ids - buyer_ids)


@pytest.mark.usefixtures("tiny_slices")
def test_only_first_timeline_scan_reads_source_files(spark, small_dir, monkeypatch):
    has_input_files = []

    def spy_materialize(df):
        has_input_files.append(bool(df.inputFiles()))
        return materialize(df)

    monkeypatch.setattr(timeline, "materialize", spy_materialize)
    journey_models.time_decay_attribution(spark, small_dir)
    assert has_input_files == [True, False, False, False]


@pytest.mark.parametrize(
    "report",
    [
        attribution.compare_models,
        audits.revenue_leakage_audit,
        journey_models.conversion_scoped_attribution,
        journey_models.time_decay_attribution,
        journey_models.position_based_attribution,
        journey_models.repeat_purchase_attribution,
        journey_models.assisted_conversions,
    ],
)
def test_models_never_join_touches_to_conversions(spark, small_dir, plan_of, report):
    plan = plan_of(report(spark, small_dir))
    assert "Join" not in plan and "Python" not in plan
    assert plan.count("Exchange hashpartitioning(user_id") == 1


def test_overall_kpis_combine_totals_without_cross_join(spark, small_dir, plan_of):
    plan = plan_of(kpis.overall_kpis(spark, small_dir))
    assert "Join" not in plan and "Cartesian" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    daily_plan = plan_of(profiling.daily_conversions(spark, small_dir), "formatted")
    assert "EqualTo(status,Completed)" in daily_plan and "user_id" not in daily_plan
    assert "campaign" not in plan_of(
        attribution.attribution_models(spark, small_dir), "formatted"
    )


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (attribution.attribution_models, attribution_sql.ATTRIBUTION_MODELS),
        (attribution.user_journeys, attribution_sql.USER_JOURNEYS),
    ],
    ids=["models", "journeys"],
)
def test_large_input_plans_match_sql_results(spark, awkward_dir, report, statement):
    assert_same_rows(report(spark, awkward_dir), run_sql(awkward_dir, statement))
