"""Validate fitted models against brute-force solutions, optimality conditions, or held-out data."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, rows_by_key, run_sql, collect_tuples
from tests.tables import NEW_YEAR, write_path_tables, write_tables
from touchledger.models import absorption
from touchledger.models.bootstrap import draw_block_counts
from touchledger.models.markov import conversion_outlook
from touchledger.operators.identity import resolve_persons
from touchledger.queries import journey_models_sql, models, shared_sql
from touchledger.session import settings
from touchledger.sources.tables import MarketingData
from touchledger.taxonomy import CHANNELS


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_paths(data_dir):
    """Return each path as a list of (channel, campaign) pairs and a conversion flag."""
    query = f"""WITH {shared_sql.PATHS_CTE}
                    SELECT list([channel, campaign] ORDER BY touch_seq), converted
                    FROM paths GROUP BY user_id, converted"""
    return [
        (list(map(tuple, steps)), converted)
        for steps, converted in collect_tuples(run_sql(data_dir, query))
    ]


def write_tables_before_cutoff(data_dir, cutoff, folder):
    """Copy the touches and orders from before the cutoff, dropping rows with null timestamps."""
    timestamp_cols = {
        "web_touch_logs": "touch_timestamp",
        "crm_conversions": "conversion_timestamp",
    }
    queries = {
        table: f"FROM {table} WHERE {column} < '{cutoff}'"
        for table, column in timestamp_cols.items()
    }
    return write_tables(
        folder,
        **{t: collect_tuples(run_sql(data_dir, sql)) for t, sql in queries.items()},
    )


def to_sorted_pandas(df, key):
    return df.toArrow().sort_by(key).to_pandas()


def design_matrix(paths, channels):
    indicators = [
        [channel in dict(steps) for channel in channels] for steps, _ in paths
    ]
    return np.array(indicators, dtype=float), np.array(
        [converted for _, converted in paths], dtype=float
    )


def solve_markov_chain(paths, removed_states=()):
    """Return the visit count, conversion probability and expected path length for each state.

    Transitions into ``removed_states`` count as non-conversions.
    """
    visits = Counter(state for steps, _ in paths for state in steps)
    state_index = {state: i for i, state in enumerate(visits)}
    system = np.eye(len(state_index))
    direct_conversion_probs = np.zeros(len(state_index))
    for steps, converted in paths:
        direct_conversion_probs[state_index[steps[-1]]] += converted / visits[steps[-1]]
        for source, target in zip(steps, steps[1:]):
            system[state_index[source], state_index[target]] -= (
                target not in removed_states
            ) / visits[source]
    solution = np.linalg.solve(
        system, np.c_[direct_conversion_probs, np.ones(len(state_index))]
    )
    return {state: (visits[state], *solution[i]) for state, i in state_index.items()}


def test_shapley_values_average_marginal_contributions_over_all_permutations(
    spark, data_dir
):
    paths = [
        (
            {channel if channel in CHANNELS else "Other" for channel, _ in steps},
            converted,
        )
        for steps, converted in read_paths(data_dir)
    ]

    @cache
    def compute_value(coalition):
        return np.mean(
            [converted for channels, converted in paths if channels <= coalition] or [0]
        )

    contributions = defaultdict(list)
    for permutation in permutations([*CHANNELS, "Other"]):
        for i, channel in enumerate(permutation):
            predecessors = frozenset(permutation[:i])
            contributions[channel].append(
                compute_value(predecessors | {channel}) - compute_value(predecessors)
            )
    actual = rows_by_key(models.shapley_channel_values(spark, data_dir), "channel")
    assert actual.keys() == contributions.keys()
    for channel, row in actual.items():
        assert row.users == sum(channel in channels for channels, _ in paths)
        assert row.shapley_value == pytest.approx(
            np.mean(contributions[channel]), abs=1e-12
        )


def test_removal_effects_match_markov_solution_without_each_channel(spark, data_dir):
    start = object()
    paths = [
        ([start, *(step[0] for step in steps)], converted)
        for steps, converted in read_paths(data_dir)
    ]
    full_solution = solve_markov_chain(paths)
    base_prob = full_solution.pop(start)[1]
    effects = {
        channel: 1 - solve_markov_chain(paths, [channel])[start][1] / base_prob
        for channel in full_solution
    }
    conversions_per_effect = sum(converted for _, converted in paths) / sum(
        effects.values()
    )
    actual = rows_by_key(models.markov_removal_attribution(spark, data_dir), "channel")
    assert actual.keys() == effects.keys()
    for channel, effect in effects.items():
        assert actual[channel][1:] == pytest.approx(
            (base_prob, effect, effect * conversions_per_effect), abs=1e-9
        )


def assert_outlook_matches_markov_solution(spark, data_dir, **options):
    data = MarketingData(spark, data_dir)
    expected = solve_markov_chain(read_paths(data_dir))
    actual = rows_by_key(
        conversion_outlook(data.log, data.conversions, **options), "channel", "campaign"
    )
    assert actual.keys() == expected.keys()
    for state, row in actual.items():
        assert row[2:] == pytest.approx(expected[state], rel=1e-10, abs=1e-10)


def test_conversion_outlook_matches_markov_solution(spark, data_dir):
    assert_outlook_matches_markov_solution(spark, data_dir)


def test_conversion_outlook_handles_long_cyclic_and_linear_paths(spark, tmp_path):
    cyclic_path = ["a", "b", "c"] * 500
    linear_path = [f"step {n}" for n in range(300)]
    paths = [(cyclic_path, True), (linear_path, True), (["a"], False)]
    assert_outlook_matches_markov_solution(spark, write_path_tables(tmp_path, paths))


def test_partitioned_markov_chain_matches_dense_solution(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(absorption, "_LANE_MOVES", 4000)
    assert_outlook_matches_markov_solution(spark, medium_dir, block_states=400)


def test_markov_solver_raises_on_non_convergence(spark):
    transitions_df = spark.createDataFrame(
        [(0, 1, 1.0), (1, 0, 0.999)], ["source", "target", "share"]
    )
    rewards_df = spark.createDataFrame(
        [(0, 0, [1.0]), (1, 0, [1.0])], ["id", "panel", "values"]
    )
    with pytest.raises(ArithmeticError, match="not settled"):
        absorption.solve_expected_rewards(
            transitions_df, rewards_df, block_states=1, max_sweeps=2
        )


def test_identity_resolution_matches_sql_with_many_edge_blocks(spark, awkward_dir):
    persons_df = resolve_persons(
        MarketingData(spark, awkward_dir).identity_links, block_edges=8
    )
    assert_same_rows(
        persons_df, run_sql(awkward_dir, journey_models_sql.IDENTITY_CLUSTERS)
    )


def assert_odds_are_optimal(spark, data_dir):
    fit = models.channel_conversion_odds(spark, data_dir).toArrow().to_pandas()
    paths = read_paths(data_dir)
    assert set(fit.channel) == {
        channel for steps, _ in paths for channel, _ in steps
    } - {None}
    x, y = design_matrix(paths, fit.channel)
    weights = np.log(fit.odds_ratio.to_numpy())
    errors = 1 / (1 + np.exp(-x @ weights) / fit.baseline_odds[0]) - y
    assert (fit.users == x.sum(axis=0)).all() and (fit.converters == y @ x).all()
    assert np.r_[errors.sum(), errors @ x + weights] == pytest.approx(0, abs=1e-8)


def test_fitted_odds_have_zero_penalized_log_loss_gradient(spark, data_dir):
    assert_odds_are_optimal(spark, data_dir)


def assert_rates_are_optimal(spark, data_dir):
    fit = models.data_driven_attribution(spark, data_dir).toArrow().to_pandas()
    x, y = design_matrix(read_paths(data_dir), fit.channel)
    x_positive = x[(y == 1) & x.any(axis=1)]
    x_negative = x[y == 0]
    rates = fit.rate.to_numpy()
    gradient = (
        (1 / np.expm1(x_positive @ rates)) @ x_positive
        - x_negative.sum(axis=0)
        - 2 * rates
    )
    assert (fit.users == x.sum(axis=0)).all() and (rates >= 0).all()
    assert (gradient < 1e-3).all() and (np.abs(gradient[rates > 1e-6]) < 1e-3).all()
    credit = rates * ((1 / (x_positive @ rates)) @ x_positive)
    assert fit.attributed_conversions.to_numpy() == pytest.approx(credit)


def test_fitted_rates_satisfy_optimality_conditions(spark, data_dir):
    assert_rates_are_optimal(spark, data_dir)


def test_models_handle_high_cardinality_channels(spark, tmp_path):
    paths = [
        ([f"typo {n}", "Email", f"typo {n}"][: 1 + n % 3], n % 7 < 2)
        for n in range(2500)
    ]
    data_dir = write_path_tables(tmp_path, paths)
    assert_odds_are_optimal(spark, data_dir)
    assert_rates_are_optimal(spark, data_dir)
    assert models.channel_mix_segments(spark, data_dir).count() == len(paths)

    actual = rows_by_key(models.markov_removal_attribution(spark, data_dir), "channel")
    paths_with_start = [(["start", *steps], converted) for steps, converted in paths]
    assert len(actual) == len(paths) + 1
    for row in (actual["Email"], actual["typo 2"], actual["typo 2494"]):
        prob_after_removal = solve_markov_chain(paths_with_start, [row.channel])[
            "start"
        ][1]
        assert row.removal_effect == pytest.approx(
            1 - prob_after_removal / row.base_probability, abs=1e-9
        )


@pytest.mark.parametrize("buys", [True, False])
def test_models_handle_single_class_outcomes(spark, tmp_path, buys):
    data_dir = write_path_tables(
        tmp_path, [(["a", "b"], buys), (["a", "b", "c"], buys), ([None], buys)]
    )
    assert_rates_are_optimal(spark, data_dir)
    odds = collect_tuples(models.channel_conversion_odds(spark, data_dir))
    assert {row[3:] for row in odds} == {(None, None)}
    effects = rows_by_key(models.markov_removal_attribution(spark, data_dir), "channel")
    assert effects["c"].removal_effect == (pytest.approx(1 / 3) if buys else None)


def test_confidence_intervals_match_user_level_bootstrap(spark, data_dir):
    actual = rows_by_key(
        models.attribution_confidence_intervals(spark, data_dir), "channel"
    )
    query = f"""WITH {shared_sql.PAIRS_CTE}
                    SELECT user_id, channel, coalesce(sum(revenue * linear_weight), 0)::DOUBLE
                    FROM pairs GROUP BY ALL ORDER BY ALL"""
    user_credit = defaultdict(lambda: np.zeros(len(actual)))
    for user, channel, amount in collect_tuples(run_sql(data_dir, query)):
        user_credit[user][list(actual).index(channel)] = amount
    credit = np.array(list(user_credit.values()))
    draws = np.random.default_rng(5).multinomial(
        len(user_credit), [1 / len(user_credit)] * len(user_credit), 20_000
    )
    shares = 100 * draws @ credit / (draws @ credit).sum(axis=1, keepdims=True)
    for i, row in enumerate(actual.values()):
        ci_low_min, ci_low_max, ci_high_min, ci_high_max = np.percentile(
            shares[:, i], [0.5, 6, 94, 99.5]
        )
        assert row.pct_credit == pytest.approx(100 * credit[:, i].sum() / credit.sum())
        assert (
            ci_low_min <= row.ci_low <= ci_low_max
            and ci_high_min <= row.ci_high <= ci_high_max
        )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            rows_by_key(
                models.attribution_confidence_intervals(spark, data_dir), "channel"
            )
            == actual
        )


def test_bootstrap_replicates_preserve_sample_size():
    draws = np.hstack(
        [draw_block_counts(n, users=9000, replicates=200, seed=1) for n in range(5)]
    )
    assert draws.shape == (200, 9000) and (draws.sum(axis=1) == 9000).all()
    assert draws[:, -800:].mean() == pytest.approx(1, abs=0.02)
    assert draws.var() == pytest.approx(1, abs=0.02)


def roc_auc(scores, labels):
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def log_loss(probabilities, labels):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_propensity_outperforms_recency_baseline_without_data_leakage(
    spark, medium_dir, tmp_path
):
    def score_users(data_dir):
        return to_sorted_pandas(
            models.conversion_propensity(spark, data_dir), "user_id"
        )

    query = f"""
        WITH {shared_sql.CONVERSIONS_CTE}
        SELECT user_id, max(touch_timestamp) AS latest, user_id IN (
            SELECT user_id FROM conversions WHERE user_id IS NOT NULL
            AND conversion_timestamp >= '2025-03-01' AND conversion_timestamp < '2025-03-31'
        ) AS buys
        FROM web_touch_logs WHERE touch_timestamp < '2025-03-01' AND user_id IS NOT NULL
        GROUP BY user_id ORDER BY user_id"""
    users = run_sql(medium_dir, query).to_pandas()
    predictions = score_users(medium_dir)
    assert predictions.user_id.equals(users.user_id) and predictions.converted.equals(
        users.buys
    )
    assert predictions.score.between(0, 1, inclusive="neither").all()
    assert roc_auc(predictions.score, users.buys) > roc_auc(users.latest, users.buys)
    assert log_loss(predictions.score, users.buys) < log_loss(
        users.buys.mean(), users.buys
    )
    assert score_users(
        write_tables_before_cutoff(medium_dir, models.HOLDOUT_START, tmp_path)
    ).score.equals(predictions.score)


def test_propensity_scores_users_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, web_touch_logs=[(1, 1, datetime(2025, 2, 27), None, None)]
    )
    ((user, converted, score),) = collect_tuples(
        models.conversion_propensity(spark, data_dir)
    )
    assert (user, converted) == (1, False) and 0 < score < 1


def test_segment_inertia_does_not_exceed_top_channel_baseline(spark, data_dir):
    def segment_users():
        return to_sorted_pandas(models.channel_mix_segments(spark, data_dir), "user_id")

    touches = run_sql(
        data_dir, f"WITH {shared_sql.TOUCHES} SELECT user_id, channel FROM touches"
    )
    touches = touches.drop_null().to_pandas()
    counts = pd.crosstab(touches.user_id, touches.channel)
    channel_mix = counts.div(counts.sum(axis=1), axis=0)
    top_channel = counts.idxmax(axis=1)

    def compute_centroid_distances(labels):
        return np.linalg.norm(
            channel_mix - channel_mix.groupby(labels.to_numpy()).transform("mean"),
            axis=1,
        )

    actual = segment_users()
    assert list(zip(actual.user_id, actual.touches, actual.top_channel)) == list(
        zip(counts.index, counts.sum(axis=1), top_channel)
    )
    assert set(actual.segment) == set(range(5))
    assert actual.distance.to_numpy() == pytest.approx(
        compute_centroid_distances(actual.segment), abs=1e-9
    )
    centroids = channel_mix.groupby(actual.segment.to_numpy()).mean().to_numpy()
    min_distances = np.linalg.norm(
        channel_mix.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    assert actual.distance.to_numpy() == pytest.approx(min_distances, abs=1e-9)
    baseline = top_channel.where(
        top_channel.isin(top_channel.value_counts().sort_index().nlargest(4).index),
        "others",
    )
    assert (actual.distance**2).sum() <= (
        compute_centroid_distances(baseline) ** 2
    ).sum()
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert segment_users().equals(actual)


def held_out_touches(data_dir):
    query = f"""
        WITH {shared_sql.TOUCHES}
        SELECT log_id, channel,
               lag(channel) OVER (PARTITION BY user_id ORDER BY touch_seq) AS previous
        FROM numbered WHERE user_id IS NOT NULL AND channel IS NOT NULL
        QUALIFY previous IS NOT NULL AND touch_timestamp >= '2025-03-01' ORDER BY log_id"""
    return run_sql(data_dir, query).to_pandas()


def test_next_channel_is_as_accurate_as_previous_channel_baseline_and_calibrated(
    spark, medium_dir
):
    predictions = to_sorted_pandas(
        models.next_channel_prediction(spark, medium_dir), "log_id"
    )
    touches = held_out_touches(medium_dir)
    assert predictions.log_id.equals(touches.log_id) and predictions.channel.equals(
        touches.channel
    )
    accuracy = (predictions.predicted_channel == predictions.channel).mean()
    assert accuracy >= (touches.previous == touches.channel).mean() - 0.005
    assert accuracy == pytest.approx(predictions.confidence.mean(), abs=0.03)


def test_next_channel_predicts_only_channels_seen_in_training(spark, tmp_path):
    data_dir = write_path_tables(tmp_path, [(["old", "new", None, "new"], False)])
    trained_df = models.next_channel_prediction(
        spark, data_dir, NEW_YEAR + timedelta(seconds=1)
    )
    assert [row.predicted_channel for row in trained_df.collect()] == ["old", "old"]
    untrained_df = models.next_channel_prediction(spark, data_dir, NEW_YEAR)
    assert [row[3:] for row in collect_tuples(untrained_df)] == [(None, None)] * 2


def test_media_mix_matches_ridge_regression_via_augmented_least_squares(
    spark, data_dir
):
    actual = rows_by_key(models.media_mix_regression(spark, data_dir), "channel")
    spend_sql = f"WITH {shared_sql.DAILY_AD_SPEND_CTE} SELECT spend_date, channel, spend::DOUBLE FROM ad_days"
    revenue_sql = f"""WITH {shared_sql.CONVERSIONS_CTE}
                  SELECT conversion_timestamp::DATE, sum(revenue)::DOUBLE
                  FROM conversions GROUP BY 1"""
    spend_rows = collect_tuples(run_sql(data_dir, spend_sql))
    daily_revenue = dict(collect_tuples(run_sql(data_dir, revenue_sql)))
    assert actual.keys() == {channel for _, channel, _ in spend_rows} - {None}
    days = pd.date_range(
        min(row[0] for row in spend_rows), max(row[0] for row in spend_rows)
    ).date

    def compute_adstock(channel, day):
        lagged_spend = (
            (amount or 0, (day - spend_date).days)
            for spend_date, name, amount in spend_rows
            if name == channel
        )
        return sum(amount * 0.5**lag for amount, lag in lagged_spend if lag >= 0)

    adstock = np.array(
        [[compute_adstock(channel, day) for channel in actual] for day in days]
    )
    x = np.c_[adstock, np.eye(7)[[day.weekday() for day in days]]]
    y = np.array([daily_revenue.get(day) or 0 for day in days])
    penalty = np.c_[np.diag(adstock.std(axis=0)), np.zeros((len(actual), 7))]
    weights = np.linalg.lstsq(np.r_[x, penalty], np.r_[y, np.zeros(len(actual))])[0]
    r_squared = 1 - ((y - x @ weights) ** 2).mean() / y.var()
    for weight, (channel, row) in zip(weights, actual.items()):
        total_spend = sum(
            amount or 0 for _, name, amount in spend_rows if name == channel
        )
        assert row[1:] == pytest.approx((total_spend, 2 * weight, r_squared), abs=1e-8)


def test_forecast_is_as_accurate_as_weekday_mean_baseline_without_data_leakage(
    spark, medium_dir, tmp_path
):
    query = f"""WITH {shared_sql.JOURNEYS_CTE}
                    SELECT channel, conversion_timestamp::DATE, sum(revenue)::DOUBLE
                    FROM journeys WHERE touch_seq = length AND channel IS NOT NULL GROUP BY ALL"""
    actual_revenue = {
        row[:2]: row[2] for row in collect_tuples(run_sql(medium_dir, query))
    }
    start = models.FORECAST_START
    forecast = rows_by_key(
        models.daily_revenue_forecast(spark, medium_dir), "channel", "date"
    )
    training_channels = {channel for channel, day in actual_revenue if day < start}
    assert forecast.keys() == {
        (channel, start + timedelta(n))
        for channel in training_channels
        for n in range(14)
    }

    pre_cutoff_dir = write_tables_before_cutoff(medium_dir, start, tmp_path)
    pre_cutoff_forecast = rows_by_key(
        models.daily_revenue_forecast(spark, pre_cutoff_dir), "channel", "date"
    )
    forecast_error = naive_error = 0
    for (channel, day), row in forecast.items():
        assert row.actual_revenue == pytest.approx(
            actual_revenue.get((channel, day), 0)
        )
        assert (
            0
            <= row.forecast_revenue
            == pre_cutoff_forecast[channel, day].forecast_revenue
        )
        same_weekdays = [
            start + timedelta((day - start).days % 7 - 7 * lag) for lag in (1, 2, 3, 4)
        ]
        naive_forecast = np.mean(
            [actual_revenue.get((channel, prior_day), 0) for prior_day in same_weekdays]
        )
        naive_error += abs(naive_forecast - row.actual_revenue)
        forecast_error += abs(row.forecast_revenue - row.actual_revenue)
    assert forecast_error <= naive_error


def test_lift_separates_causal_effect_from_confounding(spark, tmp_path):
    # Search lifts conversion by 40 percentage points. Display has no effect, but mostly reaches
    # users who are also exposed to Search.
    cohorts = [
        (["Email"], 100, 10),
        (["Email", "Display"], 10, 1),
        (["Email", "Search"], 10, 5),
        (["Email", "Search", "Display"], 100, 50),
    ]
    paths = [
        (channels, user < n_buyers)
        for channels, n_users, n_buyers in cohorts
        for user in range(n_users)
    ]
    data_dir = write_path_tables(tmp_path, paths, days_to_buy=10)
    actual = rows_by_key(models.channel_incremental_lift(spark, data_dir), "channel")
    assert actual["Display"].lift == pytest.approx(0)
    assert actual["Search"].lift == pytest.approx(0.4)
    assert actual["Search"].incremental_matched_conversions == pytest.approx(44)
    assert 0 < actual["Search"].lift_standard_error < 0.2
    assert (actual["Email"].exposed_users, actual["Email"].matched_users) == (220, 0)


def test_lift_does_not_use_late_entrants_as_controls_for_longer_observed_users(
    spark, tmp_path
):
    # In the early cohort, half are exposed to Display on day 3 and half convert on day 10
    # regardless of exposure; the data ends on 31 March.
    touches, orders = [], []
    for user in range(800):
        first_touch_time = datetime(2025, 3, 1 if user < 400 else 30)
        touches.append((2 * user, user, first_touch_time, "Email", None))
        if user < 400 and user % 2:
            touches.append(
                (2 * user + 1, user, first_touch_time + timedelta(3), "Display", None)
            )
        if user < 400 and user % 4 < 2:
            orders.append(
                (user, user, first_touch_time + timedelta(10), Decimal(1), "Completed")
            )
    data_dir = write_tables(tmp_path, web_touch_logs=touches, crm_conversions=orders)
    display = rows_by_key(models.channel_incremental_lift(spark, data_dir), "channel")[
        "Display"
    ]
    assert (display.lift, display.incremental_matched_conversions) == (0, 0)
    assert (display.matched_users, display.incomplete_users) == (200, 200)


def test_budget_reallocation_recovers_known_elasticity(spark, tmp_path):
    touches, orders, reports = [], [], []
    for n in range(400):
        channel, elasticity = (("Email", 0.25), ("Search", 0.75))[n % 2]
        timestamp = NEW_YEAR + timedelta(weeks=n // 2)
        spend = 10 ** (1 + n // 2 % 4)
        touches.append((n, n, timestamp, channel, "Sale"))
        orders.append(
            (n, n, timestamp, round(Decimal(50 * spend**elasticity), 2), "Completed")
        )
        reports.append((n, n, timestamp.date(), channel, "Sale", Decimal(spend), 1, 1))
    tables = {
        "web_touch_logs": touches,
        "crm_conversions": orders,
        "ad_spend_daily": reports,
    }
    plan = rows_by_key(
        models.budget_reallocation(spark, write_tables(tmp_path, **tables)), "channel"
    )
    assert plan["Email"].elasticity == pytest.approx(0.25, abs=0.01)
    assert plan["Search"].elasticity == pytest.approx(0.75, abs=0.01)
    assert plan["Search"].proposed_spend > plan["Search"].current_spend


def test_budget_reallocation_preserves_total_spend_and_is_optimal(spark, data_dir):
    plan = models.budget_reallocation(spark, data_dir).toArrow().to_pandas()
    total_spend_sql = (
        f"WITH {shared_sql.DAILY_AD_SPEND_CTE} SELECT sum(spend)::DOUBLE FROM ad_days"
    )
    ((budget,),) = collect_tuples(run_sql(data_dir, total_spend_sql))
    assert plan.current_spend.sum() == pytest.approx(budget, abs=1e-6)
    assert plan.proposed_spend.sum() == pytest.approx(budget, abs=1e-6)
    is_fixed = plan.channel.isna() | (plan.current_spend <= 0)
    assert plan.proposed_spend[is_fixed].equals(plan.current_spend[is_fixed])

    plan = plan[~is_fixed]
    spend_ratio = plan.proposed_spend / plan.current_spend
    assert spend_ratio.between(0.5 - 1e-9, 2 + 1e-9).all()
    assert plan.expected_revenue.sum() > plan.current_revenue.sum()
    max_marginal_gain = plan.marginal_roas[spend_ratio < 1.99].max()
    assert max_marginal_gain <= plan.marginal_roas[spend_ratio > 0.51].min() * 1.001


@pytest.mark.parametrize(
    "report",
    [
        models.markov_removal_attribution,
        models.campaign_conversion_probability,
        models.channel_conversion_odds,
        models.data_driven_attribution,
        models.attribution_confidence_intervals,
        models.conversion_propensity,
        models.channel_mix_segments,
        models.next_channel_prediction,
        models.media_mix_regression,
        models.daily_revenue_forecast,
        models.channel_incremental_lift,
        models.budget_reallocation,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, report):
    assert report(spark, empty_dir).collect() == []


def test_shapley_values_are_zero_for_empty_input(spark, empty_dir):
    rows = collect_tuples(models.shapley_channel_values(spark, empty_dir))
    assert [row[1:] for row in rows] == [(0, 0)] * 7
