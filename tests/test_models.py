"""Tests for estimates and models: holdout accuracy, synthetic effects, and brute-force optima."""

import math
import random
from itertools import product

import numpy as np
import pytest

from headroom.analysis.performance import approx_active_campaigns, approx_roas_quantiles
from headroom.crosscheck import duckdb_sql
from headroom.models.budget_plan import (
    budget_plan,
    campaign_curves,
    optimal_budget_plan,
    optimise,
)
from headroom.models.forecast import forecast_next_week, weekly_spend_forecast
from headroom.models.limits import (
    PROFILE_COLUMNS,
    predict_recommendation_scores,
    budget_limit_classifier,
    campaign_segments,
    build_budget_limit_features,
    cluster_profiles,
)
from headroom.sources.tables import InputFolder, read_table
from tests.support import (
    EXAMPLE_CONFIG,
    date_days_ago,
    assert_same_rows,
    budget_row,
    campaign_row,
    make_input_df,
    make_inputs,
    rate_row,
    result_row,
    rows_of,
    run_sql,
    values,
)


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_close_to_exact_counts(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        """SELECT ifnull(shard, 'ALL') AS shard, ifnull(monday::VARCHAR, 'ALL') AS week,
               sum(metrics_impressions) AS impressions,
               count(DISTINCT campaign_id) AS campaigns, count(DISTINCT customer_id) AS accounts
           FROM (SELECT *, date_trunc('week', segments_date)::DATE AS monday FROM campaign_stats)
           WHERE metrics_impressions > 0 GROUP BY CUBE (shard, monday)""",
    )
    estimates = {
        row[:2]: row for row in approx_active_campaigns(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for exact in exact_rows:
        approx = estimates[exact["shard"], exact["week"]]
        assert approx.impressions == exact["impressions"]
        assert approx[3:] == pytest.approx(
            (exact["campaigns"], exact["accounts"]), rel=0.05, abs=2
        )


def test_roas_percentiles_are_within_rank_tolerance(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        f"""SELECT ifnull(campaignType, 'UNKNOWN') AS channel,
                date_trunc('month', segments_date)::DATE AS month_start,
                list_sort(list(worth / cost)) AS ordered
            FROM ({duckdb_sql("result_days")}) LEFT JOIN ({duckdb_sql("active_campaigns")})
                ON customerId = customer_id AND campaignId = campaign_id
            WHERE cost > 0 AND worth > 0 GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row for row in approx_roas_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for exact in exact_rows:
        approx = estimates[exact["channel"], exact["month_start"]]
        sorted_roas = exact["ordered"]
        assert approx.day_count == len(sorted_roas)
        for percentile in (10, 50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * len(sorted_roas)), 1)
            max_rank = math.ceil((percentile + 0.5) / 100 * len(sorted_roas))
            assert sorted_roas[min_rank - 1] * (1 - 1e-12) <= approx[f"p{percentile}"]
            assert approx[f"p{percentile}"] <= sorted_roas[max_rank - 1] * (1 + 1e-12)


def test_forecasts_cover_previous_week_campaigns_and_are_non_negative(spark, data_dir):
    weekly_cost_sql = f"""
        SELECT customer_id, campaign_id,
            sum(cost) FILTER (segments_date <= '2025-06-18') AS previous_cost,
            ifnull(sum(cost) FILTER (segments_date > '2025-06-18'), 0) AS actual_cost
        FROM ({duckdb_sql("result_days")}) WHERE segments_date BETWEEN '2025-06-12' AND '2025-06-25'
        GROUP BY ALL HAVING previous_cost IS NOT NULL"""
    forecasts = rows_of(weekly_spend_forecast(spark, data_dir))
    assert all(0 <= row.pop("forecast_cost") < math.inf for row in forecasts)
    assert_same_rows(forecasts, run_sql(data_dir, weekly_cost_sql))


def test_forecast_beats_naive_baseline_without_data_leakage(spark, large_sample_dir):
    stats_df = read_table(spark, large_sample_dir, "campaign_stats")
    forecasts_df = forecast_next_week(stats_df, date_days_ago(8))
    pdf = forecasts_df.toPandas()

    def smape(predicted) -> float:
        errors = (predicted - pdf.actual_cost).abs() / (
            predicted.abs() + pdf.actual_cost.abs()
        )
        return errors.fillna(0).mean()

    assert smape(pdf.forecast_cost) < smape(pdf.previous_cost)
    history_only_df = forecast_next_week(
        stats_df.where(f"segments_date <= '{date_days_ago(8)}'"), date_days_ago(8)
    )
    assert values(history_only_df.drop("actual_cost")) == values(
        forecasts_df.drop("actual_cost")
    )


def test_forecast_fits_constant_growth_rate(spark):
    rows = [
        result_row(
            7 * week + 1, 1000 * campaign_id / 1.25**week, campaign_id=campaign_id
        )
        for campaign_id in range(1, 21)
        for week in range(13)
    ]
    for row in forecast_next_week(
        make_input_df(spark, "campaign_stats", rows), date_days_ago(8)
    ).collect():
        assert row.forecast_cost == pytest.approx(row.actual_cost)


def make_growing_cost_rows(campaign_id: int, weeks: range, factor: float) -> list[dict]:
    return [
        result_row(7 * week + 1, 1e6 / factor**week, campaign_id=campaign_id)
        for week in weeks
    ]


def compute_forecast_ratios(spark, rows: list[dict]) -> dict[int, float]:
    forecasts = forecast_next_week(
        make_input_df(spark, "campaign_stats", rows), date_days_ago(8)
    ).collect()
    return {row.campaign_id: row.forecast_cost / row.previous_cost for row in forecasts}


@pytest.mark.parametrize("factor", [0.8, 1.25])
def test_forecast_trains_on_full_history(spark, factor):
    rows = make_growing_cost_rows(1, range(40, 50), factor) + make_growing_cost_rows(
        2, range(1, 2), 1
    )
    assert compute_forecast_ratios(spark, rows) == pytest.approx({2: factor})


def test_forecast_fits_small_classes_and_falls_back_for_unseen_classes(spark):
    steady = [
        row
        for campaign_id in range(10, 20)
        for row in make_growing_cost_rows(campaign_id, range(1, 13), 1)
    ]
    declining = [
        row
        for campaign_id in range(20, 50)
        for row in make_growing_cost_rows(campaign_id, range(1, 3), 0.8)
    ]
    ratios = compute_forecast_ratios(
        spark, steady + declining + make_growing_cost_rows(1, range(1, 2), 1)
    )
    assert (ratios[1], ratios[10]) == pytest.approx((0.8, 1))
    assert compute_forecast_ratios(spark, declining)[20] == pytest.approx(0.8)


def test_classifier_labels_and_scores_every_campaign(spark, data_dir):
    labels_sql = """
        SELECT DISTINCT campaign_id, campaign_id % 5 = 0 AS held_out, EXISTS (
            FROM recommendations
            WHERE recommendation_type = 'CAMPAIGN_BUDGET' AND ingest_date >= '2025-05-27'
                AND string_split(recommendation_campaign, '/')[4] = campaign_id::VARCHAR
        ) AS has_advice FROM campaigns"""
    scored_rows = rows_of(budget_limit_classifier(spark, data_dir))
    assert all(0 <= row.pop("score") <= 1 for row in scored_rows)
    assert_same_rows(scored_rows, run_sql(data_dir, labels_sql))


def test_scores_rank_holdout_campaigns_without_label_leakage(spark, large_sample_dir):
    inputs = dict(InputFolder(spark, large_sample_dir))
    holdout = (
        predict_recommendation_scores(inputs, EXAMPLE_CONFIG)
        .where("held_out")
        .orderBy("campaign_id")
        .toPandas()
    )
    margins = np.subtract.outer(
        *(holdout.score[holdout.has_advice == y].values for y in (1, 0))
    )
    assert (np.sign(margins).mean() + 1) / 2 > 0.65

    train_filter = (
        "try_cast(get(split(recommendation_campaign, '/'), 3) AS BIGINT) % 5 != 0"
    )
    inputs["recommendations"] = inputs["recommendations"].where(train_filter)
    masked = (
        predict_recommendation_scores(inputs, EXAMPLE_CONFIG)
        .where("held_out")
        .orderBy("campaign_id")
        .toPandas()
    )
    assert not masked.has_advice.any()
    assert masked.score.values == pytest.approx(holdout.score.values, abs=1e-6)


def test_shared_budget_utilization_sums_spend_across_campaigns(spark):
    inputs = make_inputs(
        spark,
        campaigns=[campaign_row(1, budget=7), campaign_row(2, budget=7)],
        budgets=[budget_row(7, 10)],
        campaign_stats=[result_row(1, 30), result_row(1, 240, campaign_id=2)],
    )
    assert values(
        build_budget_limit_features(inputs, EXAMPLE_CONFIG), "campaign_id", "use"
    ) == [(1, 0.9), (2, 0.9)]


def test_campaigns_are_scored_without_positive_labels(spark):
    scores_df = predict_recommendation_scores(
        make_inputs(spark, campaigns=map(campaign_row, (1, 2, 5))), EXAMPLE_CONFIG
    )
    assert values(scores_df, "score") == [(0.25,)] * 3


def test_segments_have_low_variance_and_are_ordered_by_budget_loss(spark, data_dir):
    profiles_sql = f"""
        SELECT campaign_id, avg(budget_lost) AS budget_lost, avg(rank_lost) AS rank_lost,
            avg((budget_lost >= 0.1)::INT) AS limited_fraction
        FROM ({duckdb_sql("metric_rows")})
        WHERE budget_lost BETWEEN 0 AND 1 AND rank_lost BETWEEN 0 AND 1 GROUP BY ALL"""
    segments_df = campaign_segments(spark, data_dir)
    assert_same_rows(
        rows_of(segments_df.drop("segment")), run_sql(data_dir, profiles_sql)
    )

    pdf = segments_df.toPandas()
    points = pdf[PROFILE_COLUMNS].values
    centroids = pdf.groupby("segment")[PROFILE_COLUMNS].mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.budget_lost.is_monotonic_increasing
    )
    distances = ((points[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.98
    inertia = distances[np.arange(len(pdf)), pdf.segment].sum()
    assert inertia <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()


def test_clustering_handles_fewer_distinct_profiles_than_segments(spark):
    profiles_df = spark.createDataFrame(
        [(0.9, 0.0, 1.0)] * 3 + [(0.0, 0.5, 0.0)], PROFILE_COLUMNS
    )
    assert values(cluster_profiles(profiles_df), "segment") == [(0,), (1,), (1,), (1,)]


def test_budget_plan_preserves_manager_spend_without_losing_conversions(
    spark, data_dir
):
    plan = optimal_budget_plan(spark, data_dir).toPandas()
    assert len(plan) == len(run_sql(data_dir, duckdb_sql("latest_budgets")))
    assert plan.multiplier.between(0.5 - 1e-9, 2 + 1e-9).all()
    assert (plan.multiplier[plan.status != "planned"] == 1).all()
    totals = plan.groupby("mccId").sum(numeric_only=True)
    assert totals.planned_spend_eur.values == pytest.approx(
        totals.daily_spend_eur.values
    )
    assert (totals.planned_conversions >= totals.daily_conversions - 1e-6).all()


def test_budget_plan_matches_or_beats_grid_search(spark):
    rng = random.Random(4)
    curves = [
        (
            manager,
            rng.uniform(5, 50),
            rng.choice([0.0, 1.0, 9.0]),
            rng.uniform(0.05, 0.95),
            cap,
        )
        for manager in "abcdefghijkl"
        for cap in (1.0, 1.3, 2.0)
    ]
    columns = ["mccId", "daily_spend", "daily_conversions", "elasticity", "ceiling"]
    single_budget = [("lone", 10.0, 1.0, 0.5, 2.0)]
    adjustable_df = spark.createDataFrame(curves + single_budget, columns).selectExpr(
        "*", "'planned' AS status"
    )
    plans = dict(iter(optimise(adjustable_df).toPandas().groupby("mccId")))
    assert plans.pop("lone").multiplier.item() == pytest.approx(1)

    for plan in plans.values():
        spend, conversions, elasticity, ceiling = (
            plan[name].values for name in columns[1:]
        )
        grid = np.array(
            list(product(*(np.linspace(0.5, cap, 201) for cap in ceiling[:2])))
        )
        candidates = np.column_stack(
            [grid, (spend.sum() - grid @ spend[:2]) / spend[2]]
        )
        feasible = candidates[
            (candidates[:, 2] >= 0.5) & (candidates[:, 2] <= ceiling[2])
        ]
        multipliers = plan.multiplier.values
        assert (
            multipliers @ spend == pytest.approx(spend.sum())
            and (multipliers <= ceiling + 1e-9).all()
        )
        assert (
            multipliers**elasticity @ conversions
            >= (feasible**elasticity @ conversions).max() - 1e-6
        )


def test_budget_plan_respects_targets_shared_budgets_and_demand_limits(spark):
    shared = 1
    on_target = 3
    over_target = 4
    underused = 5
    inefficient = 6
    budget_by_campaign = {
        1: shared,
        2: shared,
        3: on_target,
        4: over_target,
        5: underused,
        6: inefficient,
    }
    amounts = {
        shared: 20,
        on_target: 10,
        over_target: 10,
        underused: 100,
        inefficient: 1000,
    }
    cpa_column = "campaign_target_cpa_target_cpa_micros"
    inputs = make_inputs(
        spark,
        ad_accounts=[{"customer_currency_code": "EUR"}],
        fx_rates=[rate_row(1, "EUR", 1)],
        campaigns=[
            campaign_row(campaign_id, budget_id)
            for campaign_id, budget_id in budget_by_campaign.items()
        ],
        budgets=[
            budget_row(budget_id, amount) for budget_id, amount in amounts.items()
        ],
        campaign_metrics=[
            {"campaign_id": 3, cpa_column: "2200000"},
            {"campaign_id": 4, cpa_column: "1000000"},
        ],
        campaign_stats=[
            result_row(
                days_ago,
                cost,
                campaign_id=campaign_id,
                metrics_conversions=5.0,
                shard=shard,
            )
            for campaign_id, cost in zip(budget_by_campaign, (10, 10, 10, 10, 10, 1000))
            for days_ago in range(1, 31)
            for shard in ("m1", "m2")
        ],
    )
    plan = dict(
        values(budget_plan(inputs, EXAMPLE_CONFIG), "budget_id", "proposed_amount")
    )
    expected = {
        shared: 40,
        on_target: 12.1,
        over_target: 10,
        underused: 100,
        inefficient: 977.9,
    }
    assert plan == pytest.approx(expected)


def test_applying_proposed_amounts_preserves_manager_spend(spark):
    """Budgets 1 and 3 have few conversions and 10% utilization; 2 and 4 are fully spent."""
    amounts = {1: 100, 2: 10, 3: 400, 4: 50}
    spend = {1: 10, 2: 10, 3: 40, 4: 50}
    account_keys = {
        budget_id: {"customer_id": (budget_id + 1) // 2} for budget_id in amounts
    }
    inputs = make_inputs(
        spark,
        ad_accounts=[
            {"customer_id": n, "shard": f"m{n}", "customer_currency_code": "JPY"}
            for n in (1, 2)
        ],
        fx_rates=[rate_row(1, "JPY", 160)],
        campaigns=[campaign_row(n, n, **account_keys[n]) for n in amounts],
        budgets=[
            budget_row(n, amount, **account_keys[n]) for n, amount in amounts.items()
        ],
        campaign_stats=[
            result_row(
                days_ago,
                cost,
                campaign_id=n,
                metrics_conversions=(9.0, 0.1)[n % 2],
                **account_keys[n],
            )
            for n, cost in spend.items()
            for days_ago in range(1, 31)
        ],
    )
    proposed = dict(
        values(budget_plan(inputs, EXAMPLE_CONFIG), "budget_id", "proposed_amount")
    )
    demand = {1: spend[1], 2: math.inf, 3: spend[3], 4: math.inf}
    projected_spend = {
        budget_id: min(amount, demand[budget_id])
        for budget_id, amount in proposed.items()
    }
    assert projected_spend == pytest.approx({1: 5, 2: 15, 3: 20, 4: 70})


def test_response_curves_are_fitted_on_full_history(spark):
    def fit_elasticity(exponent: float) -> float:
        old_rows = [
            result_row(300 + n, 2**n, metrics_conversions=2.0 ** (n * exponent))
            for n in range(20)
        ]
        stats_df = make_input_df(
            spark,
            "campaign_stats",
            [*old_rows, result_row(1, 1, metrics_conversions=1.0)],
        )
        return campaign_curves(stats_df, EXAMPLE_CONFIG).first().elasticity

    assert [fit_elasticity(0.2), fit_elasticity(0.8)] == pytest.approx(
        [0.2, 0.8], abs=0.01
    )
