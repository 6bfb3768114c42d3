"""Budget-level analysis across all campaigns of a budget, unlike the campaign-level report.

Campaign days reported by several managers are deduplicated to avoid double-counting spend.
"""

from calendar import monthrange
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from headroom.cluster import materialize
from headroom.config import RECENT_DAYS, WEEK_DAYS, Period, RunConfig, defaults_to_today
from headroom.functions.numbers import ratio, total, micros_to_units
from headroom.operators.frames import project, aggregate_by
from headroom.operators.joins import lookup_join
from headroom.plans.budgets import get_current_amounts
from headroom.plans.campaigns import get_current_campaigns
from headroom.plans.keys import BUDGET, CAMPAIGN
from headroom.plans.recommendations import (
    BUDGET_TYPES,
    MOVE_TYPE,
    RESOURCE_NAME_COLUMN,
    SOURCE_BUDGET_ID_COLUMN,
    filter_by_type,
)
from headroom.plans.results import (
    aggregate_deduplicated_campaign_days,
    aggregate_deduplicated_campaign_totals,
)
from headroom.report.rows import get_reported_recommendations
from headroom.sources.tables import InputFolder, Inputs


def campaign_results(inputs: Inputs, config: RunConfig, *attributes: str) -> DataFrame:
    """Return current campaigns with their budget ID, extra `attributes` and recent metrics."""
    campaigns = get_current_campaigns(inputs["campaigns"], "budget_id", *attributes)
    results = aggregate_deduplicated_campaign_totals(
        inputs["campaign_stats"], config.recent
    )
    return campaigns.join(results, CAMPAIGN, "left")


def compute_budget_utilization(campaigns: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compute each budget's utilization (`use`) from the total spend in `campaign_results`."""
    spend = aggregate_by(campaigns, BUDGET, spent=total("cost_micros"))
    utilization = ratio("spent", f"amount_micros * {RECENT_DAYS}")
    return project(
        spend.join(get_current_amounts(budgets), BUDGET), *BUDGET, use=utilization
    )


def _get_reported_advice(inputs: Inputs, config: RunConfig, *types: str) -> DataFrame:
    campaigns = get_current_campaigns(inputs["campaigns"])
    return filter_by_type(
        get_reported_recommendations(inputs["recommendations"], campaigns, config),
        *types,
    )


def aggregate_advice_by_campaign(
    inputs: Inputs, config: RunConfig, types: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate the report's recommendations of the given `types` by campaign."""
    return aggregate_by(
        _get_reported_advice(inputs, config, *types), CAMPAIGN, **aggregates
    )


def aggregate_by_budget(
    inputs: Inputs, config: RunConfig, results: DataFrame
) -> DataFrame:
    """Aggregate `results` and the largest recommended amount for each budget with campaigns."""
    campaigns = get_current_campaigns(inputs["campaigns"], "budget_id").join(
        results, CAMPAIGN, "left"
    )
    proposals = aggregate_advice_by_campaign(
        inputs,
        config,
        (*BUDGET_TYPES, MOVE_TYPE),
        proposed="max(recommendationNewBudgetAmount)",
    )
    return aggregate_by(
        campaigns.join(proposals, CAMPAIGN, "left"),
        ["customer_id", "budget_id"],
        campaign_count="count(*)",
        advised_campaigns="count(proposed)",
        proposed_amount="max(proposed)",
        cost_30_days=micros_to_units(total("cost_micros")),
        conversions_30_days=total("conversions"),
        top_campaign_share=ratio("max(cost_micros)", "sum(cost_micros)"),
    ).filter("budget_id IS NOT NULL")


def shared_budgets(inputs: Inputs, config: RunConfig) -> DataFrame:
    """Return one row per budget shared by several campaigns, with total spend and utilization."""
    results = aggregate_deduplicated_campaign_totals(
        inputs["campaign_stats"], config.recent
    )
    shared_totals = aggregate_by_budget(inputs, config, results).filter(
        "campaign_count > 1"
    )
    return project(
        shared_totals.join(get_current_amounts(inputs["budgets"]), BUDGET, "left"),
        *shared_totals.columns,
        "amount",
        budget_used_30_days=ratio("cost_30_days", f"amount * {RECENT_DAYS}"),
    )


def move_efficiency(inputs: Inputs, config: RunConfig) -> DataFrame:
    """Compare recent CPA and ROAS of each reported move's source budget and destination campaign."""
    campaigns = materialize(campaign_results(inputs, config))

    def compute_efficiency(keys: list[str], side: str) -> DataFrame:
        cost = micros_to_units("sum(cost_micros)")
        metrics = {
            f"{side}_cpa": ratio(cost, "sum(conversions)"),
            f"{side}_roas": ratio("sum(conversion_value)", cost),
        }
        return aggregate_by(campaigns, keys, **metrics)

    moves = project(
        _get_reported_advice(inputs, config, MOVE_TYPE),
        RESOURCE_NAME_COLUMN,
        *CAMPAIGN,
        budget_id=SOURCE_BUDGET_ID_COLUMN,
    )
    with_destination = moves.join(
        compute_efficiency(CAMPAIGN, "destination"), CAMPAIGN, "left"
    )
    return lookup_join(
        with_destination, compute_efficiency(BUDGET, "source"), BUDGET
    ).selectExpr(
        f"{RESOURCE_NAME_COLUMN} AS recommendation_id",
        "customer_id",
        "campaign_id",
        "budget_id AS source_budget_id",
        *(
            f"{side}_{metric}"
            for metric in ("cpa", "roas")
            for side in ("source", "destination")
        ),
        "destination_roas - source_roas AS roas_gain",
    )


def month_pacing(inputs: Inputs, config: RunConfig) -> DataFrame:
    """Project each current budget's month-to-date spend to month end at the past week's run rate.

    Today is incomplete and counts as a remaining day. `daily_room` is what the budget can spend
    per remaining day without exceeding its daily amount times the number of days in the month.
    """
    today = config.as_of
    days_in_month = monthrange(today.year, today.month)[1]
    days_left = days_in_month - today.day + 1
    month = Period(today.replace(day=1), config.yesterday)
    week = Period(config.days_ago(WEEK_DAYS), config.yesterday)
    scan_period = Period(min(month.first, week.first), config.yesterday)

    costs = aggregate_by(
        aggregate_deduplicated_campaign_days(
            inputs["campaign_stats"].filter(scan_period.covers("segments_date"))
        ),
        CAMPAIGN,
        in_month=total("cost_micros", month.covers("segments_date")),
        in_week=total("cost_micros", week.covers("segments_date")),
    )
    campaign_costs = get_current_campaigns(inputs["campaigns"], "budget_id").join(
        costs, CAMPAIGN
    )
    spend = aggregate_by(
        campaign_costs, BUDGET, in_month="sum(in_month)", in_week="sum(in_week)"
    )
    return project(
        get_current_amounts(inputs["budgets"]).join(spend, BUDGET, "left"),
        "customer_id",
        "budget_id",
        month_budget=f"amount * {days_in_month}",
        cost_to_date=micros_to_units("coalesce(in_month, 0)"),
        daily_pace=f"{micros_to_units('coalesce(in_week, 0)')} / {WEEK_DAYS}",
        projected_cost=f"cost_to_date + daily_pace * {days_left}",
        projected_use=ratio("projected_cost", "month_budget"),
        daily_room=f"(month_budget - cost_to_date) / {days_left}",
    )


@defaults_to_today
def shared_budget_use(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return each shared budget's utilization and its top campaign's share of spend."""
    return shared_budgets(InputFolder(spark, data_dir), config)


@defaults_to_today
def budget_move_efficiency(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Compare source and destination CPA and ROAS for each recommended budget move."""
    return move_efficiency(InputFolder(spark, data_dir), config)


@defaults_to_today
def month_end_pacing(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return each budget's projected month-end spend and remaining daily allowance."""
    return month_pacing(InputFolder(spark, data_dir), config)
