"""Test catalog queries on small synthetic datasets against hand-calculated expected values."""

import math
from datetime import date, datetime, time

import pytest

from headroom.catalog import QUERIES
from tests.support import (
    recommendation_row,
    date_days_ago,
    assert_same_rows,
    budget_row,
    campaign_row,
    rate_row,
    response_row,
    result_row,
    rows_of,
    write_tables,
)


def make_impact(base: tuple, potential: tuple) -> dict:
    """Build an impact payload from base and potential weekly (cost, conversions, value) tuples."""
    metrics = {"baseMetrics": base, "potentialMetrics": potential}
    return {
        key: {
            "costMicros": cost * 1e6,
            "conversions": conversions,
            "conversionsValue": value,
        }
        for key, (cost, conversions, value) in metrics.items()
    }


def make_budget_increase(current: float, recommended: float) -> dict:
    return {
        "currentBudgetAmountMicros": current * 1e6,
        "recommendedBudgetAmountMicros": recommended * 1e6,
    }


def conversion_result_row(
    days_ago: int, cost: float, conversions: float, value: float = 0, **columns
) -> dict:
    metrics = {"metrics_conversions": conversions, "metrics_conversions_value": value}
    return result_row(days_ago, cost, **metrics, **columns)


# Account 1 uses USD at 2 USD per EUR. Account 2 has an exchange rate of 0, account 3 is missing
# from ad_accounts, and account 4 has no campaigns. Campaign 1 has three recommendations, numbered
# in the order listed.
AGENCY_TABLES = {
    "ad_accounts": [
        {
            "customer_id": 1,
            "customer_currency_code": "USD",
            "customer_descriptive_name": "Shop",
        },
        {"customer_id": 2, "customer_currency_code": "JPY", "shard": "m2"},
        {"customer_id": 4, "customer_currency_code": "GBP"},
        {"customer_id": 5},
    ],
    "fx_rates": [
        rate_row(9, "USD", 5),
        rate_row(4, "USD", 2),
        rate_row(1, "JPY", 0),
        rate_row(5, "GBP", 1),
    ],
    "campaigns": [
        campaign_row(
            1, 1, 7, campaign_name="One", campaign_advertising_channel_type="SEARCH"
        ),
        campaign_row(2, 2, 7, campaign_name="Two"),
        campaign_row(3, 1, 8, customer_id=2),
        campaign_row(4, customer_id=3),
    ],
    "budgets": [budget_row(1, 10), budget_row(2, 6, campaign_budget_name="Idle")],
    "budget_settings": [{"campaign_budget_id": 1}],
    "campaign_settings": [{"campaign_id": n} for n in (1, 2, 3)],
    "campaign_metrics": [
        {"campaign_id": campaign_id, "segments_date": date_days_ago(age)}
        for campaign_id, age in {1: 1, 2: 100, 3: 1, 4: 101}.items()
    ],
    "bid_strategies": [
        {
            "bidding_strategy_id": 7,
            "bidding_strategy_target_cpa_target_cpa_micros": "4000000",
            "from_manager_report": False,
        }
    ],
    "campaign_stats": [
        conversion_result_row(1, 60, 3, 120, segments_device="MOBILE"),
        conversion_result_row(2, 18, 3, 9, campaign_id=2),
        conversion_result_row(40, 8, 1, campaign_id=2),
        conversion_result_row(1, 500, 2, campaign_id=3, customer_id=2),
    ],
    "recommendations": [
        recommendation_row(
            "raise", 1, impact=make_impact((70, 7, 100), (110, 10, 160))
        ),
        recommendation_row(
            "season",
            1,
            "FORECASTING_CAMPAIGN_BUDGET",
            2,
            make_impact((70, 7, 100), (90, 9, 300)),
        ),
        recommendation_row(
            "move",
            1,
            "MOVE_UNUSED_BUDGET",
            days_ago=3,
            move_unused_budget={
                "excessCampaignBudget": "customers/1/campaignBudgets/2",
                "budgetRecommendation": make_budget_increase(10, 18),
            },
        ),
        recommendation_row(
            "cpa",
            2,
            "RAISE_TARGET_CPA",
            impact=make_impact((14, 2, 10), (20, 3, 30)),
            raise_target_cpa={"recommendedTargetMultiplier": 1.25},
        ),
        recommendation_row("yen", 3, impact=make_impact((100, 1, 100), (800, 6, 900))),
        recommendation_row("roas", 4, "LOWER_TARGET_ROAS"),
    ],
}

# Maps each query name to the subset of columns to compare and the complete set of expected rows.
EXPECTED_AGENCY_RESULTS = {
    "page_limited_by_budget": (
        "mccId accountName campaign_count extra_conversions extra_value_eur extra_cost_eur",
        [("m1", "Shop", 1, 3, 30, 20), ("m2", None, 1, 5, None, None)],
    ),
    "page_spend_vs_budget": (
        "campaignId campaign30DaysCost dailyBudget30Days dailyBudgetDelta budget_used_30_days",
        [
            (1, 60, 300, 240, 0.2),
            (2, 18, 180, 162, 0.1),
            (3, 500, None, None, None),
            (4, None, None, None, None),
        ],
    ),
    "page_budget_reallocation": (
        "moveBudgetSourceBudgetName moveBudgetSourceCampaigns daily_move_eur source_overdrawn",
        [("Idle", "Two", 4, True)],
    ),
    "page_target_adjustment": (
        "recommendationId current_target new_target target_change actual_30_days gap_to_target",
        [("cpa", 4, 5, 1, 6, 2), ("roas", None, None, None, None, None)],
    ),
    "page_account_rollup": (
        "manager account recommendation_count campaign_count extra_conversions extra_cost_eur",
        [
            *(("m1", account, 4, 2, 4, 23) for account in ("1", "ALL")),
            *(("m2", account, 1, 1, 5, None) for account in ("2", "ALL")),
            *(("UNKNOWN", account, 1, 1, None, None) for account in ("3", "ALL")),
            ("ALL", "ALL", 6, 4, 9, 23),
        ],
    ),
    "page_currency_totals": (
        "currency campaign_count rate cost_30_days weekly_increase weekly_increase_eur",
        [
            ("USD", 2, 2, 78, 46, 23),
            ("JPY", 1, 0, 500, 700, None),
            ("UNKNOWN", 1, *[None] * 4),
        ],
    ),
    "top_opportunities": (
        "mccId place recommendationId extra_value_eur weeklyCostIncreaseGlobal",
        [("m1", 1, "season", 100, 10), ("m1", 2, "cpa", 10, 3)],
    ),
    "portfolio_performance": (
        "strategyId currency campaign_count account_count cost conversions cpa_gap roas_gap",
        [(7, "USD", 2, 1, 78, 6, 13 - 4, None)],
    ),
    "budget_move_efficiency": (
        "source_budget_id source_cpa destination_cpa source_roas destination_roas roas_gain",
        [(2, 6, 20, 0.5, 2, 1.5)],
    ),
    "rate_coverage_audit": (
        "currency status age_days account_count cost_30_days",
        [
            ("USD", "fresh", 4, 1, 78),
            ("GBP", "stale", 5, 1, 0),
            ("JPY", "zero", 1, 1, 500),
            ("UNKNOWN", "missing", None, 1, 0),
        ],
    ),
    "broken_reference_audit": (
        "campaignId problem",
        [
            (2, "no_budget_period"),
            *((3, f"no_{ref}") for ref in ("rate", "budget", "strategy")),
            *(
                (4, f"no_{ref}")
                for ref in ("account", "budget", "settings", "stats", "metrics")
            ),
        ],
    ),
}


def assert_rows(result_df, columns: str, expected: list[tuple]) -> None:
    names = columns.split()
    dtypes = dict(result_df.dtypes)

    def coerce(name: str, value):
        return float(value) if dtypes[name] == "double" and value is not None else value

    rows = [
        {name: coerce(name, v) for name, v in zip(names, row, strict=True)}
        for row in expected
    ]
    assert_same_rows(rows_of(result_df.select(*names)), rows)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, tables))


@pytest.mark.parametrize("name", EXPECTED_AGENCY_RESULTS)
def test_query_returns_expected_rows_for_sample_agency(run, name):
    assert_rows(run(name, **AGENCY_TABLES), *EXPECTED_AGENCY_RESULTS[name])


def test_performance_cube_converts_cost_and_counts_unconverted_rows(run):
    cube_df = run("performance_cube", **AGENCY_TABLES)
    assert cube_df.count() == 3 + 3 + 3 + 2 + 2 + 2 + 2 + 1
    assert_rows(
        cube_df.filter("left_out IN (0, 7)"),
        "stat_month channel device campaign_count cost_eur conversions unconverted_rows",
        [
            ("2025-06", "SEARCH", "MOBILE", 1, 30, 3, 0),
            ("2025-06", "UNKNOWN", "UNKNOWN", 2, 9, 5, 1),
            ("2025-05", "UNKNOWN", "UNKNOWN", 1, 4, 1, 0),
            ("ALL", "ALL", "ALL", 3, 43, 9, 1),
        ],
    )


def test_budget_change_effect_counts_day_in_each_overlapping_window(run):
    amounts = {40: 5, 20: 8, 15: 6, 6: 9}
    costs = {28: 1000, 27: 1, 21: 2, 20: 4, 14: 8, 13: 16, 9: 32, 8: 1000}
    effects_df = run(
        "budget_change_effect",
        budgets=[
            budget_row(1, amount, ingest_date=date_days_ago(age))
            for age, amount in amounts.items()
        ],
        campaigns=[campaign_row(0, 1), campaign_row(1, 1)],
        campaign_stats=[
            conversion_result_row(age, cost, 1, campaign_id=age % 2)
            for age, cost in costs.items()
        ],
    )
    assert_rows(
        effects_df,
        "changed_on previous_amount amount cost_before cost_after conversions_after",
        [
            (date_days_ago(20), 5, 8, 1 + 2, 4 + 8, 2),
            (date_days_ago(15), 8, 6, 2 + 4, 8 + 16 + 32, 3),
        ],
    )


def test_daily_utilization_uses_budget_and_amount_as_of_each_date(run):
    utilization_df = run(
        "daily_budget_utilization",
        campaigns=[
            campaign_row(1, 1, ingest_date=date_days_ago(9)),
            campaign_row(1, 2, ingest_date=date_days_ago(3)),
        ],
        budgets=[
            budget_row(1, 10, ingest_date=date_days_ago(8)),
            budget_row(1, 20, ingest_date=date_days_ago(5)),
        ],
        campaign_stats=[result_row(age, 5) for age in (10, 9, 6, 5, 5, 3)],
    )
    assert_rows(
        utilization_df,
        "segments_date budget_id cost amount utilization",
        [
            (date_days_ago(9), 1, 5, None, None),
            (date_days_ago(6), 1, 5, 10, 0.5),
            (date_days_ago(5), 1, 10, 20, 0.5),
            (date_days_ago(3), 2, 5, None, None),
        ],
    )


def test_trailing_window_bounds_are_inclusive(run):
    stats = [
        conversion_result_row(age, cost, 1, 10)
        for age, cost in {32: 1, 31: 2, 9: 4, 8: 8, 1: 16}.items()
    ]
    assert_rows(
        run("trailing_metrics_by_day", campaign_stats=stats).filter(
            "day_cost IN (1, 16)"
        ),
        "segments_date cost_7_days cost_30_days roas_30_days cpa_30_days",
        [(date_days_ago(32), 1, 1, 10, 1), (date_days_ago(1), 24, 30, 40 / 30, 30 / 4)],
    )


def test_each_funnel_stage_filters_out_one_row(run):
    recommendations = [
        recommendation_row("too old", 1, days_ago=31),
        recommendation_row("no campaign", 1)
        | {"recommendation_campaign": "customers/1"},
        recommendation_row("superseded", 1, days_ago=30),
        recommendation_row("unknown campaign", "01"),
        recommendation_row("one name", 2, days_ago=2),
        recommendation_row("one name", 1),
        recommendation_row("other", 1, "KEYWORD"),
    ]
    assert_rows(
        run(
            "recommendation_funnel",
            recommendations=recommendations,
            campaigns=map(campaign_row, (1, 2)),
        ),
        "raw_rows recent_rows addressed_rows current_rows matched_rows reported_rows",
        [(6, 5, 4, 3, 2, 1), (1, 1, 1, 0, 0, 0)],
    )


def test_spend_is_converted_at_revised_daily_fx_rate(run):
    spend_df = run(
        "spend_in_reference_currencies",
        ad_accounts=[{"customer_currency_code": "USD"}],
        fx_feed=[
            response_row(1, (9, "USD", 99), (5, "USD", 4)),
            response_row(2, (9, "USD", 2)),
            response_row(3, (5, "JPY", 150), requested_base="USD"),
        ],
        campaign_stats=[result_row(10, 1), result_row(6, 10), result_row(5, 100)],
    )
    june = date(2025, 6, 1)
    assert_rows(
        spend_df,
        "month_start reference_currency cost_converted cost_unconverted",
        [
            (june, "EUR", 10 / 2 + 100 / 4, 1),
            (june, "USD", 100, 11),
            (june, "GBP", 0, 111),
        ],
    )


def test_response_curve_fits_square_root_with_fourteen_days_of_data(run):
    campaign_days = [(1, n) for n in range(15)] + [(2, n) for n in range(14)]
    stats = [
        conversion_result_row(n, n * n, 3 * n, campaign_id=campaign_id)
        for campaign_id, n in campaign_days
    ]
    assert_rows(
        run("spend_response_curves", campaign_stats=stats),
        "campaign_id day_count elasticity intercept r_squared gain_at_20_percent",
        [(1, 14, 0.5, math.log(3), 1, math.sqrt(1.2) - 1)],
    )


def delivered_at_hour(hour: int) -> dict:
    return {"delivered_at": datetime.combine(date_days_ago(0), time(hour))}


DELIVERIES = [
    conversion_result_row(2, 50, 5, **delivered_at_hour(3)),
    conversion_result_row(2, 7, 2, **delivered_at_hour(4)),
    conversion_result_row(2, None, 1, campaign_id=3, **delivered_at_hour(4)),
    conversion_result_row(2, 50, 5, campaign_id=None, **delivered_at_hour(5)),
    conversion_result_row(30, 1, 0, **delivered_at_hour(3)),
    conversion_result_row(31, 50, 5, **delivered_at_hour(3)),
    conversion_result_row(0, 50, 5, **delivered_at_hour(3)),
]


def test_restatement_audit_compares_only_replaced_shard(run):
    existing_stats = [
        conversion_result_row(2, 4, 1),
        conversion_result_row(2, 2, 0, campaign_id=2),
        conversion_result_row(2, 90, 9, shard="m2"),
    ]
    assert_rows(
        run(
            "restatement_audit",
            stats_deliveries=DELIVERIES,
            campaign_stats=existing_stats,
        ),
        "age_days old_cost new_cost old_conversions new_conversions"
        " campaigns_added campaigns_removed",
        [(2, 6, 7, 1, 3, 1, 1), (30, 0, 1, 0, 0, 1, 0)],
    )


def test_value_audit_counts_null_unparseable_zero_and_nonzero_values(run):
    raw_values = [None, "", "1,200", "NaN", "0", " -0.0e5 ", "7", "7", "-.5", "1E3"]
    assert_rows(
        run(
            "unreadable_value_audit",
            campaign_stats=[{"metrics_cost_micros": v} for v in raw_values],
        ),
        "column_name null_count unreadable_count zero_count nonzero_count",
        [("metrics_cost_micros", 1, 3, 2, 4)],
    )


def test_load_gap_audit_covers_first_report_date_through_yesterday(run):
    gaps_df = run(
        "load_gap_audit",
        campaign_stats=[result_row(age) for age in (9, 8, 5, 0)],
        budgets=[budget_row(1, 1, ingest_date=date_days_ago(2), shard="m2")],
    )
    assert_rows(
        gaps_df,
        "report shard first_day last_day day_count",
        [
            ("campaign_stats", "m1", date_days_ago(7), date_days_ago(6), 2),
            ("campaign_stats", "m1", date_days_ago(4), date_days_ago(1), 4),
            ("campaign_stats", "m2", date_days_ago(9), date_days_ago(1), 9),
            ("budgets", "m1", date_days_ago(2), date_days_ago(1), 2),
            ("budgets", "m2", date_days_ago(1), date_days_ago(1), 1),
        ],
    )


def test_opportunity_history_uses_only_data_loaded_as_of_report_date(run):
    history_df = run(
        "opportunity_history",
        recommendations=[
            recommendation_row(
                "a", 1, days_ago=40, impact=make_impact((1, 1, 0), (9, 4, 0))
            )
        ]
        + [
            recommendation_row("other", 1, "KEYWORD", age)
            for age in (35, 30, 20, 10, 9)
        ],
        campaigns=[campaign_row(1, ingest_date=date_days_ago(36))],
        ad_accounts=[
            {"customer_currency_code": "USD", "ingest_date": date_days_ago(30)}
        ],
        fx_rates=[rate_row(25, "USD", 2), rate_row(10, "USD", 4)],
    )
    assert_rows(
        history_df,
        "report_day manager extra_conversions extra_cost_eur unconverted_count",
        [
            (date_days_ago(35), "UNKNOWN", 3, None, 1),
            (date_days_ago(30), "m1", 3, None, 1),
            (date_days_ago(20), "m1", 3, 4, 0),
            (date_days_ago(10), "m1", 3, 2, 0),
        ],
    )


def test_recommendation_with_only_campaign_list_maps_to_budget(run):
    campaign_overrides = {
        "recommendation_campaign": None,
        "recommendation_campaigns": ["a/b/c/1", "a/b/c/2", "x/y/z/2", "a/b/c/03", None],
    }
    older_row = recommendation_row("older", 1, days_ago=5)
    recommendations = [
        older_row,
        recommendation_row("listed", 1) | campaign_overrides,
        recommendation_row("own", 4),
    ]
    campaigns = [
        campaign_row(n, budget_id) for n, budget_id in {1: 7, 2: 7, 3: 7, 4: 8}.items()
    ]
    assert_rows(
        run("advice_by_budget", recommendations=recommendations, campaigns=campaigns),
        "budgetId recommendationId campaign_count named_count in_report",
        [(7, "listed", 3, 2, False), (8, "own", 1, 1, True)],
    )


def test_budget_option_returns_are_relative_to_next_lower_option(run):
    option_values = [
        ("30e6", 130, 9),
        (20e6, 100, 10),
        ("n/a", 1, 1),
        (10e6, 70, 8),
        ("20000000", 1, 1),
    ]
    options = [
        {
            "budgetAmountMicros": amount,
            "impact": make_impact((50, 4, 0), (cost, conversions, 0)),
        }
        for amount, cost, conversions in option_values
    ]
    recommendation = recommendation_row(
        "a", 1, campaign_budget={"budgetOptions": options}
    )
    assert_rows(
        run("budget_option_returns", recommendations=[recommendation, recommendation]),
        "option_number daily_budget extra_cost extra_conversions marginal_cpa",
        [(1, 10, 20, 4, 5), (2, 20, 30, 2, 15), (3, 30, 30, -1, None)],
    )
