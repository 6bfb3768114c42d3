"""Find campaigns limited by their bid target rather than their budget."""

from pyspark.sql import DataFrame, SparkSession

from headroom.analysis.pooled import (
    campaign_results,
    compute_budget_utilization,
    aggregate_advice_by_campaign,
)
from headroom.cluster import materialize
from headroom.config import RunConfig, defaults_to_today
from headroom.functions.literals import literal
from headroom.functions.numbers import ratio, micros_to_units
from headroom.functions.targets import effective_target
from headroom.operators.frames import project
from headroom.operators.joins import lookup_join
from headroom.plans.budgets import HIGH_UTILIZATION_THRESHOLD
from headroom.plans.keys import BUDGET, CAMPAIGN
from headroom.plans.metrics import BUDGET_LIMITED_THRESHOLD
from headroom.plans.recommendations import TARGET_TYPES
from headroom.plans.strategies import with_bidding
from headroom.sources.tables import InputFolder, Inputs


def limited_by_target(inputs: Inputs, config: RunConfig) -> DataFrame:
    """Return campaigns with spend, a bid target, impressions lost to rank and unused budget.

    A tight target keeps bids low, which loses impressions to rank. More budget would not help
    these campaigns; `has_advice` flags whether the report already recommends a looser target.
    """
    campaigns = materialize(campaign_results(inputs, config, "strategy_id"))
    underused_budgets = compute_budget_utilization(campaigns, inputs["budgets"]).filter(
        f"use < {literal(HIGH_UTILIZATION_THRESHOLD)}"
    )

    candidates = lookup_join(
        campaigns.filter("cost_micros > 0"), underused_budgets, BUDGET, "inner"
    )
    advice_counts = aggregate_advice_by_campaign(
        inputs, config, TARGET_TYPES, advice_count="count(*)"
    )
    candidate_metrics = project(
        with_bidding(candidates, inputs, config).join(advice_counts, CAMPAIGN, "left"),
        "customer_id",
        "campaign_id",
        "budget_id",
        target_cpa=effective_target("Cpa"),
        target_roas=effective_target("Roas"),
        cpa_30_days=ratio(micros_to_units("cost_micros"), "conversions"),
        roas_30_days=ratio("conversion_value", micros_to_units("cost_micros")),
        rank_lost_share="searchRankLostImpressionShare",
        budget_lost_share="searchBudgetLostImpressionShare",
        budget_used_30_days="use",
        has_advice="advice_count IS NOT NULL",
    )
    return candidate_metrics.filter(
        "coalesce(target_cpa, target_roas) IS NOT NULL"
    ).filter(
        f"rank_lost_share >= greatest({literal(BUDGET_LIMITED_THRESHOLD)}, budget_lost_share)"
    )


@defaults_to_today
def target_limited_campaigns(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return campaigns likely limited by a CPA or ROAS target, with or without recommendations."""
    return limited_by_target(InputFolder(spark, data_dir), config)
