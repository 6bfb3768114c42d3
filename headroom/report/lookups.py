"""Lookup joins that enrich the reported recommendations.

Every input is reduced to one row per join key first, so the joins shuffle report rows, never
fact rows. A campaign has at most six report rows, so campaign keys use plain joins, which reuse
the lookup's partitioning. Account, strategy and budget keys can be skewed or null, so they use
`lookup_join`.
"""

from collections.abc import Mapping
from enum import Flag, auto

from pyspark.sql import DataFrame

from headroom.config import Period, RunConfig
from headroom.operators.frames import project
from headroom.operators.joins import lookup_join
from headroom.plans.accounts import get_current_accounts
from headroom.plans.budgets import (
    get_budget_periods,
    get_budgets_with_periods,
    get_current_budgets,
)
from headroom.plans.campaigns import (
    get_automation_flags,
    get_current_campaigns,
    aggregate_names_by_budget,
)
from headroom.plans.keys import ACCOUNT, BUDGET, CAMPAIGN
from headroom.plans.metrics import aggregate_metrics_by_period
from headroom.plans.rates import get_accounts_with_rates
from headroom.plans.recommendations import (
    MOVE_PAYLOAD,
    SOURCE_BUDGET_ID_COLUMN,
    parse_payloads,
)
from headroom.plans.results import aggregate_results_by_period
from headroom.plans.strategies import get_current_strategies, split_reports
from headroom.report.rows import get_reported_recommendations
from headroom.sources.tables import Inputs


class Lookup(Flag):
    NONE = 0
    CAMPAIGN = auto()
    RESULTS = auto()
    METRICS = auto()
    FLAGS = auto()
    ACCOUNT = auto()
    RATE = auto()
    STRATEGY = auto()
    BUDGET = auto()
    SOURCE_BUDGET = auto()
    SOURCE_PERIOD = auto()


_CAMPAIGN_ATTRIBUTES = {
    Lookup.CAMPAIGN: ("campaignName", "campaignType", "campaignSubType"),
    Lookup.STRATEGY: (
        "campaignBiddingStrategyType",
        "portfolioResourceName",
        "strategy_id",
    ),
    Lookup.BUDGET: ("budget_id",),
    Lookup.SOURCE_BUDGET: ("campaignName", "budget_id"),
}


def join_lookups(
    inputs: Inputs,
    config: RunConfig,
    required_lookups: Lookup,
    periods: Mapping[str, Period],
) -> DataFrame:
    """Join `required_lookups` to the reported recommendations; other tables are not read."""
    attributes = (
        name
        for lookup in required_lookups
        for name in _CAMPAIGN_ATTRIBUTES.get(lookup, ())
    )
    campaigns = get_current_campaigns(inputs["campaigns"], *attributes)
    report = get_reported_recommendations(inputs["recommendations"], campaigns, config)

    if Lookup.RESULTS in required_lookups:
        results = aggregate_results_by_period(inputs["campaign_stats"], config, periods)
        report = report.join(results, CAMPAIGN, "left")
    if Lookup.METRICS in required_lookups:
        metrics = aggregate_metrics_by_period(
            inputs["campaign_metrics"], config, periods
        )
        report = report.join(metrics, "campaign_id", "left")
    if Lookup.FLAGS in required_lookups:
        report = report.join(
            get_automation_flags(inputs["campaign_settings"]), "campaign_id", "left"
        )

    if Lookup.RATE in required_lookups:
        report = lookup_join(
            report, get_accounts_with_rates(inputs, config.currency), ACCOUNT
        )
    elif Lookup.ACCOUNT in required_lookups:
        report = lookup_join(
            report, get_current_accounts(inputs["ad_accounts"]), ACCOUNT
        )
    if Lookup.STRATEGY in required_lookups:
        strategies = get_current_strategies(*split_reports(inputs["bid_strategies"]))
        report = lookup_join(report, strategies, ["strategy_id"])
    if Lookup.BUDGET in required_lookups:
        budgets = get_budgets_with_periods(inputs["budgets"], inputs["budget_settings"])
        report = lookup_join(report, budgets, BUDGET)
    if Lookup.SOURCE_PERIOD in required_lookups:
        report = _with_source_period(report, inputs)
    if Lookup.SOURCE_BUDGET in required_lookups:
        report = _with_source_budget(report, campaigns, inputs, config)
    return report


def _with_source_period(report: DataFrame, inputs: Inputs) -> DataFrame:
    periods = get_budget_periods(inputs["budget_settings"]).toDF(
        SOURCE_BUDGET_ID_COLUMN, "source_period"
    )
    return lookup_join(report, periods, [SOURCE_BUDGET_ID_COLUMN])


def _with_source_budget(
    report: DataFrame, campaigns: DataFrame, inputs: Inputs, config: RunConfig
) -> DataFrame:
    """Add each budget move's source budget and the names of the campaigns that use it."""
    join_keys = [SOURCE_BUDGET_ID_COLUMN, "customer_id"]
    budgets = get_current_budgets(inputs["budgets"])
    source_budgets = project(
        budgets,
        "customer_id",
        source_budget="struct(*)",
        **{SOURCE_BUDGET_ID_COLUMN: "budget_id"}
    )

    # Aggregate campaign names only for the source budgets of recent recommendations.
    recent_recommendations = inputs["recommendations"].filter(
        config.recent.covers("ingest_date")
    )
    source_budget_ids = parse_payloads(
        recent_recommendations.select(MOVE_PAYLOAD).dropna().distinct(),
        SOURCE_BUDGET_ID_COLUMN,
    ).toDF("budget_id")
    source_campaigns = lookup_join(
        campaigns, source_budget_ids.distinct(), ["budget_id"], "left_semi"
    )
    campaign_names = aggregate_names_by_budget(source_campaigns).withColumnRenamed(
        "budget_id", SOURCE_BUDGET_ID_COLUMN
    )
    return lookup_join(
        lookup_join(report, source_budgets, join_keys), campaign_names, join_keys
    )
