"""Incrementally update a table of current campaigns without rescanning snapshot history."""

from pyspark.sql import DataFrame

from headroom.operators.frames import union_by_name
from headroom.operators.newest import merge_state_summaries, summarize_states
from headroom.sources.versioned import VersionedTable

_MERGE_KEYS = ["customer_id", "campaign_id"]
_TRACKED_COLUMNS = [
    "campaign_name",
    "campaign_campaign_budget",
    "campaign_bidding_strategy",
    "shard",
]


def merge_campaign_load(table: VersionedTable, batch_df: DataFrame) -> None:
    """Upsert a batch of campaign snapshots into `table`, creating it on the first load.

    The table stores each campaign's latest values and its first-seen and last-seen dates.
    Campaigns missing from the batch are retained. Late-arriving and duplicate batches are safe,
    and a failed merge leaves the table unchanged.
    """
    summary_df = summarize_states(
        batch_df.select(*_MERGE_KEYS, *_TRACKED_COLUMNS, "ingest_date")
    )
    if table.exists():
        summary_df = union_by_name([table.read(), summary_df])
    table.replace_all(merge_state_summaries(summary_df, _MERGE_KEYS, ties=["shard"]))
