"""Tests for the report's business rules and upstream transformations, using hand-computed cases."""

import json
from datetime import datetime, timezone

import pytest

from headroom.config import CustomRange, RunConfig
from headroom.plans.campaigns import FLAGS, get_campaigns_with_flags
from headroom.plans.metrics import get_current_targets
from headroom.plans.recommendations import RESOURCE_NAME_COLUMN, parse_payloads
from headroom.plans.results import aggregate_results_by_period
from headroom.plans.strategies import get_current_strategies
from headroom.report import pages
from headroom.report.build import build_report, build_sections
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
    rows_of,
    values,
)

TARGET_CPA_COLUMN = "campaign_target_cpa_target_cpa_micros"
PERIODS = {"30Days": EXAMPLE_CONFIG.recent, "Custom": EXAMPLE_CONFIG.custom_period}


def collect_period_totals(spark, rows, *columns):
    totals_df = aggregate_results_by_period(
        make_input_df(spark, "campaign_stats", rows), EXAMPLE_CONFIG, PERIODS
    )
    return values(totals_df, "campaign_id", *columns)


def test_window_bounds_are_inclusive_and_recent_windows_are_open_ended(spark):
    day_offsets = (38, 37, 31, 30, 8, 7, 6, 0, -1)
    rows = [
        result_row(days_ago, 10**exponent)
        for exponent, days_ago in enumerate(reversed(day_offsets))
    ]
    assert collect_period_totals(
        spark, rows, "cost7Days", "cost30Days", "costCustom"
    ) == [(1, 1111, 111111, 11111000)]


def test_period_total_is_zero_for_empty_window_and_null_if_unknown(spark):
    rows = [
        result_row(100, campaign_id=1),
        result_row(101, campaign_id=2),
        result_row(3, None, campaign_id=3),
        result_row(3, None, campaign_id=4),
        result_row(50, None, campaign_id=4),
    ]
    assert collect_period_totals(spark, rows, "cost30Days") == [
        (1, 0),
        (3, None),
        (4, 0),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_yesterday_cost_uses_last_complete_day_per_account(
    spark, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rows = [
        *[result_row(2, 5, campaign_id=1)] * 2,
        result_row(0, 70, campaign_id=1),
        result_row(3, 9, campaign_id=2),
        result_row(40, 4, campaign_id=3, customer_id=2),
        result_row(0, 8, campaign_id=4, customer_id=3),
        result_row(1, None, campaign_id=5, customer_id=4),
    ]
    assert collect_period_totals(spark, rows, "yesterdayCost") == [
        (1, 10),
        (2, 0),
        (3, 4),
        (4, 0),
        (5, None),
    ]


def test_current_targets_ignore_days_without_targets(spark):
    fallback = {
        TARGET_CPA_COLUMN: "0",
        "campaign_maximize_conversions_target_cpa_micros": "2000000",
    }
    rows = [
        {"segments_date": date_days_ago(300), "campaign_target_roas_target_roas": "4"},
        {"segments_date": date_days_ago(200), **fallback},
        {"segments_date": date_days_ago(1), TARGET_CPA_COLUMN: "0"},
        {"campaign_id": 2, TARGET_CPA_COLUMN: "n/a"},
    ]
    targets_df = get_current_targets(make_input_df(spark, "campaign_metrics", rows))
    assert values(targets_df) == [(1, date_days_ago(200), 2, None)]


def test_manager_report_is_optional_and_ties_prefer_local_strategies(spark):
    def make_strategies_df(*entries):
        rows = [
            {"bidding_strategy_id": id_, "segments_date": date_days_ago(days_ago)}
            for id_, days_ago in entries
        ]
        return make_input_df(spark, "bid_strategies", rows)

    local_df = make_strategies_df((1, 1), (2, 2))
    manager_df = make_strategies_df((1, 1), (2, 1))
    assert values(get_current_strategies(local_df), "ownership") == [
        ("LOCAL",),
        ("LOCAL",),
    ]
    combined_df = get_current_strategies(local_df, manager_df)
    assert values(combined_df, "strategy_id", "ownership") == [
        (1, "LOCAL"),
        (2, "MANAGER"),
    ]


def test_automation_flags_and_their_defaults(spark):
    url_opt_out = {
        "type": "FINAL_URL_EXPANSION_TEXT_ASSET_AUTOMATION",
        "status": "OPTED_OUT",
    }
    text_opt_in = {"type": "TEXT_ASSET_AUTOMATION", "status": "OPTED_IN"}
    cases = {
        1: ("TRUE", [text_opt_in, url_opt_out]),
        2: ("yes", [url_opt_out, text_opt_in]),
        3: (None, []),
    }
    settings_rows = [
        {
            "campaign_id": campaign_id,
            "campaign_ai_max_setting_enable_ai_max": enable_ai_max,
            "campaign_asset_automation_settings": json.dumps(automations),
        }
        for campaign_id, (enable_ai_max, automations) in cases.items()
    ]
    campaigns_df = make_input_df(spark, "campaigns", map(campaign_row, (1, 2, 3, 4)))
    flagged_df = get_campaigns_with_flags(
        campaigns_df, make_input_df(spark, "campaign_settings", settings_rows)
    )
    assert values(flagged_df, "campaign_id", *FLAGS) == [
        (1, True, False, True),
        (2, False, False, False),
        (3, False, True, False),
        (4, False, False, False),
    ]


def make_budget_proposal(amount_micros) -> dict:
    return {"recommendedBudgetAmountMicros": amount_micros}


def test_proposed_budget_uses_first_payload_with_valid_amount(spark):
    weekly_impact = {"potentialMetrics": {"costMicros": "28000000"}}
    move_payload = {"budgetRecommendation": make_budget_proposal(3e6)}
    payloads = {
        "a": {
            "campaign_budget": make_budget_proposal("0"),
            "forecasting_campaign_budget": make_budget_proposal(2e6),
        },
        "b": {
            "campaign_budget": make_budget_proposal("n/a"),
            "forecasting_campaign_budget": make_budget_proposal(2e6),
        },
        "c": {"move_unused_budget": move_payload},
        "d": {"marginal_roi_campaign_budget": make_budget_proposal(9e6)},
    }
    rows = [
        recommendation_row(name, 1, impact=weekly_impact, **fields)
        for name, fields in payloads.items()
    ]
    proposals_df = parse_payloads(make_input_df(spark, "recommendations", rows))
    expected = [("a", 0), ("b", 2), ("c", 3), ("d", 4)]
    assert (
        values(proposals_df, RESOURCE_NAME_COLUMN, "recommendationNewBudgetAmount")
        == expected
    )


def test_recommendations_are_numbered_before_deduplication(spark):
    recommendations = [
        recommendation_row("replaced", 1, days_ago=9),
        recommendation_row(
            "budget", 1, days_ago=5, campaign_budget=make_budget_proposal(1)
        ),
        recommendation_row("twice", 1, "RAISE_TARGET_CPA", days_ago=2),
        recommendation_row("twice", 2, "RAISE_TARGET_CPA", days_ago=1),
        recommendation_row("oldest", 2, "LOWER_TARGET_ROAS", days_ago=30),
        recommendation_row("too old", 2, days_ago=31),
        recommendation_row("other type", 2, "KEYWORD"),
        recommendation_row("misspelt campaign", "02"),
        recommendation_row("unknown campaign", 3),
    ]
    campaigns = [campaign_row(1), campaign_row(1, customer_id=5), campaign_row(2)]
    inputs = make_inputs(spark, recommendations=recommendations, campaigns=campaigns)
    sections_df = build_sections(inputs, EXAMPLE_CONFIG)
    assert values(
        sections_df,
        "campaignId",
        "recommendationNumber",
        "recommendationId",
        "accountId",
    ) == [
        (1, 1, "budget", 1),
        (1, 3, "twice", 1),
        (2, 2, "oldest", 1),
    ]


@pytest.fixture(scope="module")
def one_move(spark):
    impact = {
        "baseMetrics": {"costMicros": 70e6, "conversions": 7, "conversionsValue": 280},
        "potentialMetrics": {
            "costMicros": "168000000",
            "conversions": 14,
            "conversionsValue": 504,
        },
    }
    move_payload = {"excessCampaignBudget": "customers/1/campaignBudgets/20"}
    actuals = {"metrics_conversions": 6.0, "metrics_conversions_value": 360.0}
    return make_inputs(
        spark,
        recommendations=[
            recommendation_row(
                "c/1/r/",
                1,
                "MOVE_UNUSED_BUDGET",
                impact=impact,
                move_unused_budget=move_payload,
            )
        ],
        ad_accounts=[{"customer_currency_code": "PLN"}],
        campaigns=[
            campaign_row(1, budget=10, strategy=7),
            *(
                campaign_row(n, budget=20, campaign_name=name)
                for n, name in enumerate("bBa", 2)
            ),
        ],
        budgets=[
            budget_row(10, 9, ingest_date=date_days_ago(5)),
            budget_row(10, 10),
            budget_row(20, 50),
        ],
        bid_strategies=[
            {
                "bidding_strategy_id": 7,
                "from_manager_report": True,
                "bidding_strategy_target_roas_target_roas": "2.5",
            }
        ],
        campaign_metrics=[
            {TARGET_CPA_COLUMN: "15000000", "campaign_target_roas_target_roas": "9"}
        ],
        campaign_stats=[
            result_row(1, 8),
            result_row(10, 112, metrics_impressions=400, **actuals),
        ],
        fx_rates=[
            rate_row(9, "PLN", 5),
            rate_row(2, "PLN", 4),
            rate_row(1, "PLN", 2, into="USD"),
        ],
    )


def test_report_respects_run_config(one_move):
    run_time = datetime(2025, 7, 2, 5, 30, tzinfo=timezone.utc)
    config = RunConfig(
        date_days_ago(-21), "USD", CustomRange(31, 24), run_time=run_time
    )
    report_df = build_report(one_move, config)
    (row,) = rows_of(report_df)
    assert row["timestamp"] == run_time
    assert (row["campaign30DaysCost"], row["campaignCustomRangeCost"]) == (8, 112)
    assert row["campaignCalculatedCustomRangePotentialConversionValue"] == 840
    assert (row["currencyCodeGlobal"], row["weeklyCostIncreaseGlobal"]) == ("USD", 49)
    assert "extra_cost_usd" in pages.account_rollup(report_df, config).columns
