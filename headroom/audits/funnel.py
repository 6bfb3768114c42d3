"""Show where recommendations drop out of the report by counting rows after each filter."""

from pyspark.sql import DataFrame, SparkSession

from headroom.cluster import materialize
from headroom.config import RunConfig, defaults_to_today
from headroom.functions.numbers import total
from headroom.functions.paths import id_segment
from headroom.operators.frames import project, union_by_name, aggregate_by
from headroom.plans.campaigns import get_current_campaigns
from headroom.plans.recommendations import (
    RECOMMENDATION_KEYS,
    RESOURCE_NAME_COLUMN,
    get_current_recommendations,
)
from headroom.report.rows import (
    match_recommendations_to_campaigns,
    deduplicate_by_resource_name,
)
from headroom.sources.tables import read_table

_STEPS = ("raw", "recent", "addressed", "current", "matched", "reported")


def funnel(snapshots: DataFrame, campaigns: DataFrame, config: RunConfig) -> DataFrame:
    """Count the rows remaining after each of the report's filter steps, by recommendation type."""
    is_recent = config.recent.covers("ingest_date")
    has_campaign_id = f"{id_segment('recommendation_campaign')} IS NOT NULL"
    current = materialize(
        get_current_recommendations(snapshots, config.recent).select(
            *RECOMMENDATION_KEYS, RESOURCE_NAME_COLUMN
        )
    )
    matched = match_recommendations_to_campaigns(
        current, get_current_campaigns(campaigns)
    )
    type_column = "recommendation_type"
    step_flags = union_by_name(
        [
            project(
                snapshots,
                type_column,
                is_raw="true",
                is_recent=is_recent,
                is_addressed=f"{is_recent} AND {has_campaign_id}",
            ),
            project(current, type_column, is_current="true"),
            project(matched, type_column, is_matched="true"),
            project(
                deduplicate_by_resource_name(matched), type_column, is_reported="true"
            ),
        ]
    )
    return aggregate_by(
        step_flags,
        [type_column],
        **{f"{step}_rows": total("1", f"is_{step}") for step in _STEPS},
    )


@defaults_to_today
def recommendation_funnel(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Count the raw recommendation rows of each type that pass each report filter."""
    snapshots = read_table(spark, data_dir, "recommendations")
    return funnel(snapshots, read_table(spark, data_dir, "campaigns"), config)
