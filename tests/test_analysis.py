"""Test time series analyses, currency conversion and audits against hand-calculated results."""

from dataclasses import replace
from datetime import date

import pytest
from headroom.analysis.currencies import daily_converted_spend
from headroom.analysis.demand import limited_streaks, missed_demand
from headroom.analysis.links import campaign_groups, move_chains
from headroom.analysis.pooled import month_pacing, shared_budgets
from headroom.analysis.targets import limited_by_target
from headroom.analysis.trends import unusual_days
from headroom.audits.results import shard_overlaps
from headroom.plans.results import aggregate_campaign_days
from tests.support import (
    EXAMPLE_CONFIG,
    recommendation_row,
    date_days_ago,
    budget_row,
    campaign_row,
    make_input_df,
    make_inputs,
    rate_row,
    result_row,
    values,
)


def lost_share_row(
    days_ago: int, budget_lost_share: str, rank_lost_share: str = "0"
) -> dict:
    return {
        "segments_date": date_days_ago(days_ago),
        "metrics_search_budget_lost_impression_share": budget_lost_share,
        "metrics_search_rank_lost_impression_share": rank_lost_share,
    }


def test_streak_has_no_max_length_and_ends_at_unparseable_share(spark):
    rows = [lost_share_row(age, "0.1") for age in range(5, 204)] + [
        lost_share_row(4, "0.3"),
        lost_share_row(3, "< 10%"),
    ]
    streaks_df = limited_streaks(
        make_input_df(
            spark,
            "campaign_metrics",
            [*rows, lost_share_row(2, "1"), lost_share_row(1, "1")],
        )
    )
    assert values(streaks_df) == [
        (1, date_days_ago(203), date_days_ago(4), 200, pytest.approx(0.101), 0.3)
    ]


def test_missed_demand_scales_metrics_by_lost_to_won_share_ratio(spark):
    stats = [
        result_row(age, metrics_impressions=100, metrics_conversions=3.0)
        for age in (1, 2, 3)
    ]
    metrics_df = make_input_df(
        spark,
        "campaign_metrics",
        [lost_share_row(1, "0.5", "0.25"), lost_share_row(2, "0.5", "0.5")],
    )
    missed_df = missed_demand(make_input_df(spark, "campaign_stats", stats), metrics_df)
    assert values(missed_df) == [(1, 1, 1, 100, 3, 200, 6)]


def test_outlier_does_not_skew_its_own_baseline(spark):
    costs = [9, 11] * 6 + [10, 1000]
    stats_df = make_input_df(
        spark, "campaign_stats", [result_row(*day) for day in enumerate(costs)]
    )
    (outlier,) = unusual_days(aggregate_campaign_days(stats_df)).collect()
    assert (outlier.cost, outlier.median_cost, outlier.deviation) == (1000, 10.5, 1)
    assert unusual_days(
        aggregate_campaign_days(
            stats_df.filter(f"segments_date < '{date_days_ago(0)}'")
        )
    ).isEmpty()


def test_spend_uses_as_of_rate_even_for_extreme_dates(spark):
    extreme_date_rows = [
        result_row(0, 8, segments_date=day) for day in (date(1970, 1, 1), date.max)
    ]
    inputs = make_inputs(
        spark,
        ad_accounts=[{"customer_currency_code": "PLN"}],
        campaign_stats=[
            result_row(6, 8),
            result_row(4, 8),
            result_row(3, 8),
            *extreme_date_rows,
        ],
        fx_rates=[
            rate_row(6, "PLN", 2),
            rate_row(5, "PLN", 1, into="USD"),
            rate_row(3, "PLN", 4),
        ],
    )
    spend = values(
        daily_converted_spend(inputs, EXAMPLE_CONFIG), "segments_date", "cost_eur"
    )
    assert [cost_eur for _, cost_eur in spend] == [None, 4, 4, 2, 2]


def test_campaigns_group_by_budget_within_account_and_by_strategy_across_accounts(
    spark,
):
    rows = [
        campaign_row(1, budget=7),
        campaign_row(2, budget=7, ingest_date=date_days_ago(30)),
        campaign_row(2, budget=8, strategy=9),
        campaign_row(3, strategy=9, customer_id=2),
        campaign_row(4, budget=7, customer_id=2),
        campaign_row(5, strategy=7),
        campaign_row(6),
    ]
    groups_df = campaign_groups(make_input_df(spark, "campaigns", rows))
    assert values(groups_df) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ]


def test_budget_move_cycle_has_no_origin(spark):
    moves_df = spark.createDataFrame(
        [(2, 3), (1, 3), (3, 4), (8, 9), (9, 8)], ["source", "target"]
    )
    assert values(move_chains(moves_df), "budget_id", "hops", "origin_id") == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 1, 1),
        (4, 2, 1),
        (8, None, None),
        (9, None, None),
    ]


@pytest.fixture(scope="module")
def one_shared_budget(spark):
    return make_inputs(
        spark,
        campaigns=[campaign_row(1, budget=7), campaign_row(3, budget=7)],
        budgets=[budget_row(7, 10)],
        campaign_stats=[
            result_row(age, c, campaign_id=c) for age in range(1, 31) for c in (1, 3)
        ],
    )


def test_shared_budget_is_counted_once(one_shared_budget):
    shared_df = shared_budgets(one_shared_budget, EXAMPLE_CONFIG)
    metric_columns = ("cost_30_days", "budget_used_30_days", "top_campaign_share")
    assert values(shared_df, *metric_columns) == [(120, 0.4, 0.75)]


@pytest.mark.parametrize(
    ("today", "expected"),
    [
        (date(2025, 6, 26), (300, 100, 120, 40)),
        (date(2025, 7, 1), (310, 0, 31 * 8 / 7, 10)),
    ],
)
def test_pacing_mid_month_and_at_month_start(one_shared_budget, today, expected):
    pacing_df = month_pacing(one_shared_budget, replace(EXAMPLE_CONFIG, as_of=today))
    (row,) = values(
        pacing_df, "month_budget", "cost_to_date", "projected_cost", "daily_room"
    )
    assert row == pytest.approx(expected)


def test_limited_by_target_requires_target_rank_loss_and_unspent_budget(spark):
    with_rec, without_rec, high_utilization, without_target, budget_limited = (
        campaign_ids
    ) = range(1, 6)
    target = {"campaign_target_roas_target_roas": "4"}
    metrics = {
        campaign: lost_share_row(1, "0", "0.4") | target
        for campaign in (with_rec, without_rec, high_utilization)
    }
    metrics[without_target] = lost_share_row(1, "0", "0.4")
    metrics[budget_limited] = lost_share_row(1, "0.5", "0.4") | target
    inputs = make_inputs(
        spark,
        campaigns=[
            campaign_row(campaign, budget=campaign) for campaign in campaign_ids
        ],
        budgets=[
            budget_row(campaign, 1 if campaign == high_utilization else 10)
            for campaign in campaign_ids
        ],
        campaign_stats=[
            result_row(1, 30, campaign_id=campaign) for campaign in campaign_ids
        ],
        campaign_metrics=[
            row | {"campaign_id": campaign} for campaign, row in metrics.items()
        ],
        recommendations=[
            recommendation_row("a", with_rec, "LOWER_TARGET_ROAS"),
            recommendation_row("b", without_rec),
        ],
    )
    limited_df = limited_by_target(inputs, EXAMPLE_CONFIG)
    assert values(limited_df, "campaign_id", "has_advice") == [
        (with_rec, True),
        (without_rec, False),
    ]


def test_shard_overlaps_count_only_second_shard_of_a_day_as_duplicate(spark):
    rows = [
        result_row(1, 5, shard="10"),
        result_row(1, 6, shard="9"),
        result_row(2, 7, shard="9"),
    ]
    overlaps_df = shard_overlaps(
        make_input_df(spark, "campaign_stats", [*rows, result_row(1, customer_id=2)])
    )
    assert values(overlaps_df) == [(1, "10,9", 1, 18, 12, 6)]
