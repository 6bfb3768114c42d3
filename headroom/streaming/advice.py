"""Maintain the latest recommendation per campaign and type from a stream of snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from headroom.operators.frames import project
from headroom.operators.newest import merge_state_summaries, summarize_states
from headroom.plans.recommendations import (
    RECOMMENDATION_KEYS,
    IMPACT_PAYLOAD,
    RESOURCE_NAME_COLUMN,
    REPORTED_TYPES,
    extract_campaign_reference,
    filter_by_type,
    parse_payloads,
)
from headroom.sources.tables import stream_table
from headroom.sources.versioned import VersionedTable
from headroom.streaming.fold import AppendSink, get_sink_table

CURRENT_RECOMMENDATIONS_SCHEMA = {
    "campaign": "string",
    "recommendation_type": "string",
    "recommendation_id": "string",
    "shard": "string",
    "first_seen": "date",
    "last_seen": "date",
    "weekly_cost_increase": "double",
}


def _merge_latest_recommendations(seen: DataFrame) -> DataFrame:
    return merge_state_summaries(
        seen, RECOMMENDATION_KEYS, ties=["recommendation_id", "shard"]
    )


def _summarize_batch(batch: DataFrame) -> DataFrame:
    costs_df = parse_payloads(
        _merge_latest_recommendations(summarize_states(batch)),
        "baseCost",
        "potentialCost",
    )
    cost_increase_df = project(
        costs_df, "*", weekly_cost_increase="potentialCost - baseCost"
    )
    return cost_increase_df.drop("baseCost", "potentialCost")


def start_current_advice(
    snapshots: DataFrame, table: VersionedTable, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest budget or target recommendation per campaign and type into `table`."""
    table.create(CURRENT_RECOMMENDATIONS_SCHEMA)
    recommendations_df = extract_campaign_reference(
        filter_by_type(snapshots, *REPORTED_TYPES)
    )
    stream_df = project(
        recommendations_df,
        *RECOMMENDATION_KEYS,
        "shard",
        "ingest_date",
        IMPACT_PAYLOAD,
        recommendation_id=RESOURCE_NAME_COLUMN
    )
    return AppendSink(table, _summarize_batch, _merge_latest_recommendations).start(
        stream_df, every
    )


def read_current_advice(table: VersionedTable) -> DataFrame:
    return (
        _merge_latest_recommendations(table.read())
        .select(*CURRENT_RECOMMENDATIONS_SCHEMA)
        .drop("shard")
    )


def stream_current_recommendations(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Stream all available snapshots and return the latest recommendation per campaign and type.

    Each recommendation includes its weekly cost increase.
    """
    table = get_sink_table(spark, path)
    start_current_advice(
        stream_table(spark, data_dir, "recommendations"), table
    ).awaitTermination()
    return read_current_advice(table)
