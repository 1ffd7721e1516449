"""Invariants between results that hold for any input."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import rows_by_key, collect_tuples
from tests.tables import generate_edge_case_tables, write_tables
from touchledger.operators.attribution import attribution_models
from touchledger.operators.audits import revenue_leakage, unattributed_conversions
from touchledger.operators.cleaning import (
    clean_conversions,
    clean_touches,
    dedupe_touches,
    sequence_touches,
)
from touchledger.operators.credit import (
    credit_by,
    credit_from_journeys,
    credit_from_touchpoints,
)
from touchledger.operators.journey_models import (
    conversion_scoped_models,
    position_based_credit,
    time_decay_credit,
)
from touchledger.operators.journeys import journeys_from_log, plan_touchpoint_slices
from touchledger.operators.profiling import find_duplicate_touches
from touchledger.operators.skew import MIN_SLICE_ROWS
from touchledger.session import settings
from touchledger.sources.storage import stage_as_parquet
from touchledger.sources.tables import MarketingData


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("invariants"), **generate_edge_case_tables(seed=11)
    )
    return MarketingData(spark, data_dir)


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_deduplication_reconciles_row_counts_and_is_idempotent(data):
    deduped_df = dedupe_touches(data.log)
    assert (
        deduped_df.count() + total(find_duplicate_touches(data.log), "removed_rows")
        == data.log.count()
    )
    assert Counter(collect_tuples(dedupe_touches(deduped_df))) == Counter(
        collect_tuples(deduped_df)
    )


@pytest.mark.usefixtures("tiny_slices")
def test_touch_sequence_has_no_gaps_with_string_user_ids(data):
    identified_df = data.log.where(F.isnotnull("user_id"))
    log_df = identified_df.withColumn("user_id", F.concat(F.lit("user "), "user_id"))
    histories = defaultdict(list)
    for row in sequence_touches(log_df).orderBy("touch_seq").collect():
        histories[row.user_id].append(
            (row.touch_seq, row.total_touches, row.touch_position)
        )
    for history in histories.values():
        size = len(history)
        positions = ["first", *["middle"] * (size - 2), "last"][:size]
        assert history == [
            (seq, size, position) for seq, position in enumerate(positions, 1)
        ]


def test_credit_matches_journey_credit_regardless_of_row_order_and_partitioning(data):
    journey_credit_df = credit_from_journeys(
        journeys_from_log(data.log, data.conversions), "channel"
    )
    expected = Counter(collect_tuples(attribution_models(journey_credit_df)))
    with settings(
        data.spark, {"spark.sql.shuffle.partitions": "3", MIN_SLICE_ROWS: "1"}
    ):
        log_df = data.log.orderBy("campaign")
        conversions_df = data.conversions.repartition(5)
        actual = collect_tuples(
            attribution_models(credit_by(log_df, conversions_df, "channel"))
        )
    assert Counter(actual) == expected


@pytest.mark.usefixtures("tiny_slices")
def test_credit_from_stored_touchpoints_matches_credit_from_raw_log(data):
    touchpoints_df = stage_as_parquet(clean_touches(data.log))
    conversions_df = clean_conversions(data.orders)
    slicing = plan_touchpoint_slices(touchpoints_df)
    actual_df = credit_from_touchpoints(
        touchpoints_df, conversions_df, "channel", slicing=slicing
    )
    expected_df = credit_by(data.log, data.conversions, "channel")
    assert slicing.cuts
    assert Counter(collect_tuples(actual_df)) == Counter(collect_tuples(expected_df))


def test_journey_model_credit_sums_to_attributable_revenue(data):
    inputs = (data.log, data.conversions)
    unattributed_revenue = total(unattributed_conversions(*inputs), "revenue")
    attributable_revenue = total(data.conversions, "revenue") - unattributed_revenue
    first_touch = rows_by_key(revenue_leakage(*inputs), "model")["First Touch"]
    assert (first_touch.credited, first_touch.no_journey) == (
        attributable_revenue,
        unattributed_revenue,
    )
    for credit_df in (
        conversion_scoped_models(*inputs).where("model = 'Linear'"),
        position_based_credit(*inputs, end_share=0.3),
        time_decay_credit(*inputs, half_life_days=0.01),
    ):
        assert total(credit_df, "attributed_revenue") == pytest.approx(
            float(attributable_revenue)
        )
