"""Select the recommendations to report and number them within each campaign."""

from pyspark.sql import DataFrame

from headroom.config import RunConfig
from headroom.operators.frames import over_clause, project
from headroom.operators.newest import first_per_key
from headroom.plans.campaigns import deduplicate_campaigns
from headroom.plans.recommendations import (
    RESOURCE_NAME_COLUMN,
    get_current_recommendations,
    parse_payloads,
    with_campaign_id,
)


def match_recommendations_to_campaigns(
    recommendations: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Inner join `recommendations` to the deduplicated current `campaigns` on campaign ID."""
    return with_campaign_id(recommendations).join(
        deduplicate_campaigns(campaigns), "campaign_id"
    )


def deduplicate_by_resource_name(matched_df: DataFrame) -> DataFrame:
    """Keep the first row per resource name, ordered by account, campaign and type."""
    return first_per_key(
        matched_df,
        [RESOURCE_NAME_COLUMN],
        "customer_id, campaign_id, recommendation_type",
    )


def get_reported_recommendations(
    snapshots: DataFrame, campaigns: DataFrame, config: RunConfig
) -> DataFrame:
    """Return one row per reported recommendation, with its parsed payload, campaign and number.

    Within a campaign, `recommendationNumber` ranks recommendations that propose a budget first,
    then by recency. Each one reserves a number for every account that lists its campaign and is
    reported under the first. Deriving the number from the account count avoids a join fan-out,
    so a campaign never has more rows than there are reported types. Numbers are assigned before
    deduplicating by resource name, so they can have gaps.
    """
    matched_df = parse_payloads(
        match_recommendations_to_campaigns(
            get_current_recommendations(snapshots, config.recent), campaigns
        )
    )
    priority_window = over_clause(
        ["campaign_id"],
        "recommendationNewBudgetAmount IS NULL, ingest_date DESC, recommendation_type",
    )
    number_expr = f"(row_number() {priority_window} - 1) * account_count + 1"
    return deduplicate_by_resource_name(
        project(matched_df, "*", recommendationNumber=number_expr)
    )
