"""Tests for sketch-based estimates and sampling against exact counts."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.support import rows_by_key, run_sql, collect_tuples
from touchledger.operators.audiences import sample_journeys
from touchledger.queries import audiences, estimates, shared_sql
from touchledger.sources.tables import MarketingData


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def log_rows(data_dir):
    rows = collect_tuples(run_sql(data_dir, "FROM web_touch_logs"))
    return [(*touch, campaign or "unknown") for _, *touch, campaign in rows]


def test_approx_reach_is_within_tolerance_at_every_grain(spark, data_dir):
    groups = defaultdict(list)
    for user, _, channel, campaign in log_rows(data_dir):
        if user is not None:
            groups["campaign", channel, campaign].append(user)
            groups["channel", channel, None].append(user)
            groups["total", None, None].append(user)
    actual = rows_by_key(
        estimates.approx_campaign_reach(spark, data_dir), "grain", "channel", "campaign"
    )
    assert actual.keys() == groups.keys()
    for key, users in groups.items():
        assert actual[key].log_rows == len(users)
        assert actual[key].reach == pytest.approx(len(set(users)), rel=0.04, abs=1)


def test_rolling_reach_counts_distinct_users_per_window(spark, data_dir):
    daily_users = defaultdict(set)
    for user, timestamp, channel, _ in log_rows(data_dir):
        if user is not None and timestamp:
            daily_users[channel, timestamp.date()].add(user)
    actual = rows_by_key(
        estimates.approx_rolling_reach(spark, data_dir), "channel", "date"
    )
    assert actual.keys() == daily_users.keys()
    for (channel, day), row in actual.items():
        for window in (1, 7, 28):
            window_keys = [(channel, day - timedelta(lag)) for lag in range(window)]
            users = {user for key in window_keys for user in daily_users.get(key, ())}
            assert row[f"reach_{window}d"] == pytest.approx(len(users), rel=0.04, abs=1)


def test_order_value_quantiles_are_within_rank_error_bound(spark, data_dir):
    query = f"""WITH {shared_sql.PAIRS_CTE} SELECT channel, list(revenue::DOUBLE) FROM pairs
                    WHERE touch_seq = 1 AND revenue IS NOT NULL GROUP BY channel"""
    order_values = dict(collect_tuples(run_sql(data_dir, query)))
    actual = rows_by_key(
        estimates.approx_order_value_quantiles(spark, data_dir), "channel", "percentile"
    )
    assert actual.keys() == {
        (channel, p) for channel in order_values for p in (25, 50, 75, 90, 99)
    }
    for (channel, percentile), row in actual.items():
        values = np.array(order_values[channel])
        assert row.conversions == len(values)
        assert (values < row.order_value).sum() <= (percentile / 100 + 0.002) * len(
            values
        ) + 1
        assert (values <= row.order_value).sum() >= (percentile / 100 - 0.002) * len(
            values
        ) - 1


def test_heavy_hitters_match_exact_counts_meeting_threshold(spark, data_dir):
    rows = log_rows(data_dir)
    counts = Counter(("user", user, None) for user, *_ in rows if user is not None)
    counts += Counter(("campaign", None, campaign) for *_, campaign in rows)
    expected = [
        (*key, count, len(rows))
        for key, count in counts.items()
        if count * 1000 >= len(rows)
    ]
    assert Counter(
        collect_tuples(estimates.approx_heavy_hitters(spark, data_dir))
    ) == Counter(expected)


def test_sample_contains_complete_journeys_for_ten_percent_of_users(spark, data_dir):
    query = f"""
        WITH {shared_sql.TOUCHES}, {shared_sql.CONVERSIONS_CTE}
        SELECT user_id, 'touch', touch_timestamp, log_id, channel, NULL, NULL FROM touches UNION ALL
        SELECT user_id, 'conversion', conversion_timestamp, NULL, NULL, conversion_id,
               revenue::DOUBLE
        FROM conversions"""
    records = [
        row for row in collect_tuples(run_sql(data_dir, query)) if row[0] is not None
    ]
    sample = collect_tuples(audiences.sample_user_journeys(spark, data_dir))
    sampled_users = {row[0] for row in sample}
    user_count = len({row[0] for row in records})
    assert Counter(sample) == Counter(row for row in records if row[0] in sampled_users)
    assert abs(len(sampled_users) - user_count / 10) <= 1.5 * user_count**0.5 + 1

    data = MarketingData(spark, data_dir)
    odd_user_filter = "user_id % 2 != 0"
    subset_sample_df = sample_journeys(
        data.log.where(odd_user_filter), data.conversions.where(odd_user_filter)
    )
    assert {row[0] for row in collect_tuples(subset_sample_df)} == {
        user for user in sampled_users if user % 2
    }
