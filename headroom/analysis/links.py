"""Graph analysis of campaigns and budgets linked by shared resources or recommended moves."""

from pyspark.sql import DataFrame, SparkSession

from headroom.cluster import materialize
from headroom.functions.paths import resource_id
from headroom.operators.frames import project, aggregate_by
from headroom.operators.graph import connected_components, find_nearest_origins
from headroom.operators.joins import lookup_join
from headroom.plans.campaigns import get_current_campaigns
from headroom.plans.keys import CAMPAIGN
from headroom.plans.recommendations import (
    MOVE_PAYLOAD,
    MOVE_TYPE,
    SOURCE_BUDGET_ID_COLUMN,
    extract_campaign_reference,
    filter_by_type,
    parse_payloads,
    with_campaign_id,
)
from headroom.sources.tables import read_table


def campaign_groups(snapshots: DataFrame) -> DataFrame:
    """Return each campaign id with the minimum id and size of its connected component.

    Campaigns are linked if they ever had the same budget in the same account, or the same
    portfolio strategy in any account. Each gets an edge only to the resource's lowest campaign id,
    so the edge count stays linear in the number of campaigns even when thousands share a budget.
    """
    budget_col = "campaign_campaign_budget"
    strategy_col = "campaign_bidding_strategy"
    assignments = snapshots.select(*CAMPAIGN, budget_col, strategy_col).distinct()
    resource_keys = ["resource_id", "scope", "kind"]
    campaign_resources = materialize(
        assignments.selectExpr(
            "campaign_id",
            f"""stack(2, {resource_id(budget_col)}, customer_id, 'budget',
                         {resource_id(strategy_col)}, 0L, 'strategy') AS ({", ".join(resource_keys)})""",
        )
    )
    min_campaign_ids = aggregate_by(
        campaign_resources, resource_keys, first_user="min(campaign_id)"
    )
    edges = lookup_join(
        campaign_resources, min_campaign_ids, resource_keys, "inner"
    ).select("campaign_id", "first_user")

    components = connected_components(edges).toDF("campaign_id", "label")
    all_campaigns = (
        campaign_resources.select("campaign_id")
        .distinct()
        .join(components, "campaign_id", "left")
    )
    members = materialize(
        project(all_campaigns, "campaign_id", label="coalesce(label, campaign_id)")
    )
    groups = aggregate_by(
        members, ["label"], group_id="min(campaign_id)", group_size="count(*)"
    )
    return lookup_join(members, groups, ["label"]).drop("label")


def advised_moves(snapshots: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return all distinct moves from a `source` to a `target` budget that were ever recommended."""
    recommendations = (
        extract_campaign_reference(filter_by_type(snapshots, MOVE_TYPE))
        .select("campaign", MOVE_PAYLOAD)
        .distinct()
    )
    sources = with_campaign_id(parse_payloads(recommendations, SOURCE_BUDGET_ID_COLUMN))
    targets = get_current_campaigns(campaigns, "budget_id")
    moves = lookup_join(
        project(sources, "campaign_id", source=SOURCE_BUDGET_ID_COLUMN).distinct(),
        project(targets, "campaign_id", target="budget_id").distinct(),
        ["campaign_id"],
        "inner",
    )
    return moves.filter("source != target").select("source", "target").distinct()


def move_chains(moves: DataFrame) -> DataFrame:
    """Return each budget's in-degree, out-degree and distance from the nearest origin in `moves`.

    An origin has only outgoing moves. Budgets in a cycle that no origin reaches have a null origin.
    """
    moves = materialize(moves)
    endpoints = moves.selectExpr(
        "stack(2, source, false, target, true) AS (budget_id, receives)"
    )
    degrees = aggregate_by(
        endpoints,
        ["budget_id"],
        moves_in="count_if(receives)",
        moves_out="count_if(NOT receives)",
    )
    nearest_origins = find_nearest_origins(
        moves, degrees.filter("moves_in = 0").select("budget_id")
    )
    return degrees.join(
        nearest_origins.toDF("budget_id", "hops", "origin_id"), "budget_id", "left"
    )


def linked_campaign_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of campaigns connected by shared budgets or portfolio strategies."""
    return campaign_groups(read_table(spark, data_dir, "campaigns"))


def budget_move_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace recommended moves between budgets to identify chains and cycles."""
    snapshots = read_table(spark, data_dir, "recommendations")
    return move_chains(
        advised_moves(snapshots, read_table(spark, data_dir, "campaigns"))
    )
