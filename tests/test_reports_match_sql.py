"""Check every report that has a SQL equivalent against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from touchledger.operators.skew import MIN_SLICE_ROWS
from touchledger.queries import (
    attribution,
    attribution_sql,
    audiences,
    audiences_sql,
    audits,
    audits_sql,
    incremental,
    incremental_sql,
    ingestion,
    ingestion_sql,
    journey_models,
    journey_models_sql,
    kpis,
    kpis_sql,
    profiling,
    profiling_sql,
    star,
    star_sql,
)
from touchledger.session import settings

STATEMENTS = {
    attribution.attribute_revenue: attribution_sql.ATTRIBUTION_MODELS,
    attribution.attribution_by_sql: attribution_sql.RANKED_ATTRIBUTION_MODELS,
    attribution.user_journeys: attribution_sql.USER_JOURNEYS,
    attribution.journey_preview: attribution_sql.JOURNEY_PREVIEW,
    attribution.compare_models: attribution_sql.MODEL_COMPARISON,
    attribution.attribution_restatement: attribution_sql.ATTRIBUTION_RESTATEMENT,
    attribution.order_change_restatement: attribution_sql.ORDER_CHANGE_RESTATEMENT,
    attribution.attribution_models: attribution_sql.ATTRIBUTION_MODELS,
    audiences.touches_before_conversion: audiences_sql.TOUCHES_BEFORE_CONVERSION,
    audiences.time_to_conversion: audiences_sql.TIME_TO_CONVERSION,
    audiences.common_conversion_paths: audiences_sql.COMMON_CONVERSION_PATHS,
    audiences.channel_transitions: audiences_sql.CHANNEL_TRANSITIONS,
    audiences.channel_audience_overlap: audiences_sql.CHANNEL_AUDIENCE_OVERLAP,
    audiences.funnel_stage_progression: audiences_sql.FUNNEL_STAGE_PROGRESSION,
    audiences.acquisition_cohort_revenue: audiences_sql.ACQUISITION_COHORT_REVENUE,
    audiences.frequent_channel_sequences: audiences_sql.FREQUENT_CHANNEL_SEQUENCES,
    audits.revenue_leakage_audit: audits_sql.REVENUE_LEAKAGE,
    audits.unattributed_conversions: audits_sql.UNATTRIBUTED_CONVERSIONS,
    audits.hyperactive_users: audits_sql.HYPERACTIVE_USERS,
    audits.channel_coverage_audit: audits_sql.CHANNEL_COVERAGE,
    incremental.merge_late_touches: incremental_sql.MERGED_TOUCHES,
    incremental.apply_crm_changes: incremental_sql.CHANGED_ORDERS,
    incremental.refresh_fact_incrementally: incremental_sql.REFRESHED_FACT,
    incremental.extend_dim_campaign: incremental_sql.EXTENDED_DIM_CAMPAIGN,
    ingestion.clean_conversions: ingestion_sql.CLEAN_CONVERSIONS,
    ingestion.ordered_touch_export: ingestion_sql.ORDERED_TOUCHES,
    journey_models.conversion_scoped_attribution: journey_models_sql.CONVERSION_SCOPED_ATTRIBUTION,
    journey_models.lookback_window_attribution: journey_models_sql.LOOKBACK_WINDOW_ATTRIBUTION,
    journey_models.repeat_purchase_attribution: journey_models_sql.REPEAT_PURCHASE_ATTRIBUTION,
    journey_models.time_decay_attribution: journey_models_sql.TIME_DECAY_ATTRIBUTION,
    journey_models.position_based_attribution: journey_models_sql.POSITION_BASED_ATTRIBUTION,
    journey_models.last_non_direct_touch: journey_models_sql.LAST_NON_DIRECT_TOUCH,
    journey_models.assisted_conversions: journey_models_sql.ASSISTED_CONVERSIONS,
    journey_models.identity_clusters: journey_models_sql.IDENTITY_CLUSTERS,
    journey_models.cross_device_attribution: journey_models_sql.CROSS_DEVICE_ATTRIBUTION,
    kpis.publish_kpis_and_star: kpis_sql.KPI_MASTER,
    kpis.spend_rates: kpis_sql.SPEND_RATES,
    kpis.overall_kpis: kpis_sql.OVERALL_KPIS,
    kpis.channel_scorecard: kpis_sql.CHANNEL_SCORECARD,
    kpis.campaign_roas: kpis_sql.CAMPAIGN_ROAS,
    kpis.weekly_new_customer_cac: kpis_sql.WEEKLY_NEW_CUSTOMER_CAC,
    kpis.user_cost_and_revenue: kpis_sql.USER_COST_AND_REVENUE,
    kpis.spend_vs_revenue: kpis_sql.SPEND_VS_REVENUE,
    profiling.source_column_profile: profiling_sql.SOURCE_COLUMN_PROFILE,
    profiling.duplicate_touch_report: profiling_sql.DUPLICATE_TOUCHES,
    profiling.touch_profile: profiling_sql.TOUCH_PROFILE,
    profiling.channel_touch_frequency: profiling_sql.CHANNEL_TOUCH_FREQUENCY,
    profiling.touches_by_campaign: profiling_sql.TOUCHES_BY_CAMPAIGN,
    profiling.journey_depth_histogram: profiling_sql.JOURNEY_DEPTH_HISTOGRAM,
    profiling.daily_conversions: profiling_sql.DAILY_CONVERSIONS,
    profiling.clean_table_completeness: profiling_sql.CLEAN_TABLE_COMPLETENESS,
    profiling.touch_vocabulary: profiling_sql.TOUCH_VOCABULARY,
    star.fact_attribution: star_sql.FACT_ATTRIBUTION,
    star.dim_channel_touches: star_sql.DIM_CHANNEL_TOUCHES,
    star.dim_campaign: star_sql.DIM_CAMPAIGN,
    star.dim_date: star_sql.DIM_DATE,
    star.star_join: star_sql.STAR_JOIN,
    star.star_revenue_cube: star_sql.REVENUE_CUBE,
    star.daily_channel_revenue_trend: star_sql.DAILY_CHANNEL_REVENUE_TREND,
    star.top_campaigns_per_channel: star_sql.TOP_CAMPAIGNS_PER_CHANNEL,
}

# Use tiny slices for the edge-case dataset so that its most active users count as hot keys.
SETTINGS_BY_DATA = {
    "small_dir": {},
    "awkward_dir": {MIN_SLICE_ROWS: "8"},
    "empty_dir": {},
}


def compare(spark, report, data, data_dir):
    """Run a report in an isolated session and database, and assert it matches its reference SQL."""
    session = spark.newSession()
    database = f"{report.__name__}_{data}"
    session.sql(f"CREATE DATABASE {database}")
    session.catalog.setCurrentDatabase(database)
    with settings(session, SETTINGS_BY_DATA[data]):
        assert_same_rows(
            report(session, data_dir), run_sql(data_dir, STATEMENTS[report])
        )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield futures for the selected comparisons, run concurrently as each leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["report"], case["data"]): pool.submit(
            compare, spark, **case, data_dir=request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SETTINGS_BY_DATA)
@pytest.mark.parametrize("report", STATEMENTS, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(comparisons, report, data):
    comparisons[report, data].result()
