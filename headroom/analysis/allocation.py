"""Allocate a limited fund or unused budget to recommended budget increases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from headroom.analysis.pooled import aggregate_by_budget
from headroom.cluster import materialize
from headroom.config import RECENT_DAYS, RunConfig, defaults_to_today
from headroom.operators.frames import project
from headroom.operators.running import with_running_totals, allocate_fair_share
from headroom.plans.budgets import get_current_amounts
from headroom.plans.keys import ACCOUNT, BUDGET, rename_keys_for_report
from headroom.plans.recommendations import BUDGET_TYPES
from headroom.plans.results import aggregate_campaign_totals
from headroom.report.pages import (
    build_converted_uplift,
    get_top_recommendations,
    filter_report_by_type,
)
from headroom.sources.tables import InputFolder, Inputs


def allocate_budget_increases(
    report: DataFrame, config: RunConfig, fund: float | None = None
) -> DataFrame:
    """Rank campaigns' recommended increases by conversions per cost and flag those `fund` covers.

    `fund` is a weekly amount in the reference currency and defaults to half the total requested.
    """
    cost_col = config.converted("extra_cost")
    running_cost_col = config.converted("running_cost")
    efficiency_col = config.converted("conversions_per")
    candidates = filter_report_by_type(report, *BUDGET_TYPES).filter(
        "weeklyCostIncreaseGlobal > 0 AND newWeeklyConversions > 0"
    )
    measures = {
        cost_col: "weeklyCostIncreaseGlobal",
        "extra_conversions": "newWeeklyConversions",
        efficiency_col: "newWeeklyConversions / weeklyCostIncreaseGlobal",
    }
    id_cols = ["recommendationId", "campaignId"]
    increases = materialize(
        project(
            get_top_recommendations(candidates),
            *id_cols,
            **measures,
            rank=f"-{efficiency_col}",
        )
    )
    ranked = with_running_totals(
        increases,
        [],
        ["rank", "recommendationId"],
        **{
            "place": "1L",
            running_cost_col: cost_col,
            "running_conversions": "extra_conversions",
        },
    )
    fund_limit = (
        increases.selectExpr(f"sum({cost_col}) / 2").scalar()
        if fund is None
        else lit(fund)
    )
    return ranked.select(
        *id_cols,
        "place",
        *measures,
        running_cost_col,
        "running_conversions",
        (col(running_cost_col) <= fund_limit).alias("funded"),
    )


def redistribute(inputs: Inputs, config: RunConfig) -> DataFrame:
    """Compute each budget's daily shortfall or surplus and its allocation within the account.

    The shortfall (`need`) is the largest increase that the report proposes for the budget. If there
    is none, the surplus (`spare`) is the amount left after its campaigns' average recent daily spend.
    """
    budget_totals = aggregate_by_budget(
        inputs,
        config,
        aggregate_campaign_totals(inputs["campaign_stats"], config.recent),
    )
    balances = project(
        get_current_amounts(inputs["budgets"])
        .filter("amount > 0")
        .join(budget_totals, BUDGET, "left"),
        "customer_id",
        "budget_id",
        "amount",
        daily_spend=f"coalesce(cost_30_days, 0) / {RECENT_DAYS}",
        need="greatest(proposed_amount - amount, 0)",
        spare="if(need > 0, 0, greatest(amount - daily_spend, 0))",
    )
    return rename_keys_for_report(
        allocate_fair_share(balances, ACCOUNT, "need", "spare")
    )


@defaults_to_today
def extra_budget_allocation(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Rank budget increases by extra conversions per unit of cost and flag the funded ones."""
    return allocate_budget_increases(
        build_converted_uplift(spark, data_dir, config), config
    )


@defaults_to_today
def unused_budget_redistribution(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Redistribute each account's unused daily budget evenly among its underfunded budgets."""
    return redistribute(InputFolder(spark, data_dir), config)
