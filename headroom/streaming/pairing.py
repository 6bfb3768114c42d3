"""Join campaign stats with lost impression shares from two independently loaded reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from headroom.functions.numbers import total, micros_to_units
from headroom.operators.frames import project, union_by_name, aggregate_by
from headroom.plans.metrics import get_lost_impression_shares
from headroom.plans.results import with_measures
from headroom.sources.tables import stream_table
from headroom.sources.versioned import VersionedTable
from headroom.streaming.fold import AppendSink, get_sink_table

CAMPAIGN_DAYS_SCHEMA = {
    "shard": "string",
    "campaign_id": "bigint",
    "segments_date": "date",
    "stat_rows": "bigint",
    "cost_micros": "double",
    "impressions": "bigint",
    "metric_rows": "bigint",
    "budget_lost_share": "double",
    "rank_lost_share": "double",
}

_KEYS = ["shard", "campaign_id", "segments_date"]
_ADDITIVE_COLUMNS = ["stat_rows", "cost_micros", "impressions", "metric_rows"]
_SHARE_COLUMNS = ["budget_lost_share", "rank_lost_share"]


def _merge_stats_and_metrics(rows: DataFrame) -> DataFrame:
    """Sum the stats per key. Metrics rows for a key are duplicates, so `max` picks the shares."""
    sum_exprs = {name: total(name) for name in _ADDITIVE_COLUMNS}
    return aggregate_by(
        rows, _KEYS, **sum_exprs, **{name: f"max({name})" for name in _SHARE_COLUMNS}
    )


def start_pairing(
    stats: DataFrame,
    metrics: DataFrame,
    table: VersionedTable,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain stats and metrics per shard, campaign and date in `table`, even if unmatched.

    Uses a union and aggregation instead of a stream-stream join, so either side can arrive
    arbitrarily late without buffering raw rows, and duplicate keys cause no join fan-out.
    """
    table.create(CAMPAIGN_DAYS_SCHEMA)
    streams = [
        project(
            with_measures(stats), *_KEYS, "cost_micros", "impressions", stat_rows="1"
        ),
        project(
            get_lost_impression_shares(metrics),
            *_KEYS,
            *_SHARE_COLUMNS,
            metric_rows="1",
        ),
    ]
    return AppendSink(table, _merge_stats_and_metrics, _merge_stats_and_metrics).start(
        union_by_name(streams), every
    )


def read_paired_days(table: VersionedTable) -> DataFrame:
    """Return the daily campaign rows that have both stats and metrics."""
    matched_df = _merge_stats_and_metrics(table.read()).filter(
        "stat_rows > 0 AND metric_rows > 0"
    )
    cost_expr = f"{micros_to_units('cost_micros')} AS cost"
    return matched_df.selectExpr(
        *_KEYS, "stat_rows", cost_expr, "impressions", *_SHARE_COLUMNS
    )


def stream_stats_metrics_join(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Stream all available data and return daily campaign stats with lost impression shares."""
    table = get_sink_table(spark, path)
    stats = stream_table(spark, data_dir, "campaign_stats")
    metrics = stream_table(spark, data_dir, "campaign_metrics")
    start_pairing(stats, metrics, table).awaitTermination()
    return read_paired_days(table)
