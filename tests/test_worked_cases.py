"""Check attribution against hand-calculated values for one user with four touches and two orders."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import rows_by_key
from tests.tables import write_tables
from touchledger.queries import journey_models, star

PURCHASE_TIME = datetime(2025, 2, 8, 12)
# (days before the second order, channel, campaign). The first order and touch share a timestamp.
TOUCHES = [
    (21, "Email", "Winter Sale"),
    (14, "Referral", "Retargeting"),
    (7, "Social Media", "Retargeting"),
    (0, "Search Ads", "Retargeting"),
]
ORDERS = [(21, "10.00"), (0, "150.02")]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    touches = [
        (n, 1, PURCHASE_TIME - timedelta(days), *labels)
        for n, (days, *labels) in enumerate(TOUCHES)
    ]
    orders = [
        (n, 1, PURCHASE_TIME - timedelta(days), Decimal(amount), "Completed")
        for n, (days, amount) in enumerate(ORDERS)
    ]
    tmp_dir = tmp_path_factory.mktemp("worked")
    return write_tables(tmp_dir, web_touch_logs=touches, crm_conversions=orders)


@pytest.mark.parametrize(
    ("report", "shares"),
    [
        (journey_models.time_decay_attribution, (1 / 15, 2 / 15, 4 / 15, 8 / 15)),
        (journey_models.position_based_attribution, (0.4, 0.1, 0.1, 0.4)),
    ],
)
def test_attributes_first_order_to_email_and_splits_second(
    spark, data_dir, report, shares
):
    actual = rows_by_key(report(spark, data_dir), "channel")
    for (_, channel, _), share in zip(TOUCHES, shares):
        is_email = channel == "Email"
        assert actual[channel][2:] == pytest.approx(
            (share + is_email, 150.02 * share + 10 * is_email)
        )


def test_lookback_window_boundary_is_inclusive(spark, data_dir):
    report_df = journey_models.lookback_window_attribution(spark, data_dir)
    actual = rows_by_key(report_df, "lookback_days", "channel")
    assert {key: row[2:] for key, row in actual.items() if key[0] <= 7} == {
        (1, "Email"): (1, 10, 10, 10),
        (1, "Search Ads"): pytest.approx((1, 150.02, 150.02, 150.02)),
        (7, "Email"): (1, 10, 10, 10),
        (7, "Social Media"): pytest.approx((1, 150.02, 0, 75.01)),
        (7, "Search Ads"): pytest.approx((1, 0, 150.02, 75.01)),
    }
    assert actual[30, "Email"][2:] == pytest.approx((2, 160.02, 10, 47.505))


def test_revenue_cube_rounds_per_pair_and_counts_distinct_orders(spark, data_dir):
    # A quarter of the first order is 2.50; a quarter of the second, 37.505, rounds to 37.51.
    key_columns = ("rolled_up", "channel", "funnel_stage", "month_start")
    cube = rows_by_key(star.star_revenue_cube(spark, data_dir), *key_columns)
    actual = {key: row[4:] for key, row in cube.items()}
    assert actual[7, None, None, None] == (152.54, 2)
    assert actual[3, "Email", None, None] == (40.01, 2)
    assert actual[5, None, "Conversion", None] == (112.53, 1)
    assert actual[6, None, None, date(2025, 1, 1)] == (77.52, 2)
    assert actual[4, None, "Conversion", date(2025, 2, 1)] == (75.02, 1)
