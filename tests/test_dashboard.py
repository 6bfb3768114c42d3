"""Test the dashboard pages served from a published report."""

import re

import pytest
from headroom.config import Selection
from headroom.crosscheck import duckdb_sql
from headroom.jobs.dashboard import published_dashboard
from tests.support import assert_same_rows, rows_of, run_sql, values

SELECTIONS = {
    "true": Selection(),
    "mccId IN ('', '10', '9')": Selection(["", "10", "9"]),
    "accountId IN (2, 3)": Selection(accounts=[2, 3]),
}


def page_sql(name: str, condition: str) -> str:
    """Return a page's SQL with its input, the final report rows, filtered by `condition`."""
    from_clause = f"FROM (FROM page_rows WHERE {condition})"
    return re.sub(r"FROM page_rows\b", from_clause, duckdb_sql(f"page_{name}"))


def test_dashboard_combines_all_pages_for_all_selections(spark, odd_dir):
    selections = {
        "whole": Selection(),
        "nobody": Selection([]),
        "apart": Selection(["none"], [2]),
    }
    actual = rows_of(published_dashboard(spark, odd_dir, selections=selections))
    columns_by_page = {
        "limited_by_budget": "accountId, extra_cost_eur, extra_conversions",
        "spend_vs_budget": "campaignId, campaign30DaysCost, budget_used_30_days",
        "budget_reallocation": "recommendationId, daily_move_eur, newWeeklyConversions",
        "target_adjustment": "recommendationId, weeklyCostIncreaseGlobal, new_target",
        "account_rollup": "manager || '/' || account, extra_cost_eur, extra_conversions",
        "currency_totals": "currency, weekly_increase_eur, cost_30_days",
    }
    expected = [
        dict(
            selection="whole",
            page=f"page_{name}",
            item=str(item),
            amount=amount,
            measure=measure,
        )
        for name, columns in columns_by_page.items()
        for row in run_sql(odd_dir, f"SELECT {columns} FROM ({page_sql(name, 'true')})")
        for item, amount, measure in [row.values()]
    ]
    assert_same_rows(actual, expected)
