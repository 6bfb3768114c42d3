"""Referential integrity checks for campaigns, whose unmatched keys leave report rows incomplete."""

from pyspark.sql import DataFrame, SparkSession

from headroom.config import RunConfig, defaults_to_today
from headroom.operators.frames import project
from headroom.operators.joins import lookup_join
from headroom.plans.campaigns import get_current_campaigns
from headroom.plans.keys import ACCOUNT, BUDGET, CAMPAIGN, rename_keys_for_report
from headroom.plans.rates import get_accounts_with_rates
from headroom.sources.tables import InputFolder, Inputs

_ID_NAMES = {"campaign_budget_id": "budget_id", "bidding_strategy_id": "strategy_id"}

# Tables that should contain a campaign's IDs, and the join keys for each.
_JOIN_KEYS_BY_TABLE = {
    "campaign_stats": CAMPAIGN,
    "campaign_metrics": ["campaign_id"],
    "campaign_settings": ["campaign_id"],
    "budgets": BUDGET,
    "budget_settings": ["budget_id"],
    "bid_strategies": ["strategy_id"],
}
_FACT_TABLES = ("campaign_stats", "campaign_metrics")

_PROBLEM_CONDITIONS = {
    "no_account": "mccId IS NULL",
    "no_rate": "mccId IS NOT NULL AND coalesce(rate, 0) = 0",
    "no_budget": "in_budgets IS NULL",
    "no_budget_period": "in_budgets AND in_budget_settings IS NULL",
    "no_strategy": "portfolioResourceName IS NOT NULL AND in_bid_strategies IS NULL",
    "no_settings": "in_campaign_settings IS NULL",
    "no_stats": "in_campaign_stats IS NULL",
    "no_metrics": "in_campaign_metrics IS NULL",
}


def broken_references(inputs: Inputs, config: RunConfig) -> DataFrame:
    """Return one row per current campaign and problem, ignoring facts outside the report horizon."""
    attributes = ("budget_id", "portfolioResourceName", "strategy_id")
    campaigns = get_current_campaigns(inputs["campaigns"], *attributes)
    joined = lookup_join(
        campaigns, get_accounts_with_rates(inputs, config.currency), ACCOUNT
    )
    for name, join_keys in _JOIN_KEYS_BY_TABLE.items():
        df = inputs[name]
        if name in _FACT_TABLES:
            df = df.filter(config.horizon.covers("segments_date"))
        existing_keys = df.withColumnsRenamed(_ID_NAMES).select(*join_keys).distinct()
        joined = lookup_join(
            joined, project(existing_keys, "*", **{f"in_{name}": "true"}), join_keys
        )

    problem_exprs = ", ".join(
        f"if({condition}, '{problem}', NULL)"
        for problem, condition in _PROBLEM_CONDITIONS.items()
    )
    problems = project(
        joined, "customer_id", "campaign_id", problem=f"explode(array({problem_exprs}))"
    )
    return rename_keys_for_report(problems.filter("problem IS NOT NULL"))


@defaults_to_today
def broken_reference_audit(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """List each missing account, rate, budget, strategy, setting or fact per current campaign."""
    return broken_references(InputFolder(spark, data_dir), config)
