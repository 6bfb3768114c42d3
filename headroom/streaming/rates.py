"""Merging rate responses into the rates of each reference currency as they land.

The result is that of applying responses one by one in the order of their ids, each setting its
rates and then purging old rows that it doesn't hold. A backlog needs no such loop: a rate comes
from the last response that holds it, and survives unless a later response purges its day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from headroom.cluster import materialize
from headroom.jobs.rate_sync import RETENTION_DAYS
from headroom.operators.frames import project, aggregate_by
from headroom.plans.rates import parse_feed
from headroom.sources.tables import stream_table
from headroom.sources.versioned import VersionedTable
from headroom.streaming.fold import PartitionUpsertSink, start_stream, get_sink_table

RATES_SCHEMA = {
    "target_currency": "string",
    "rate_date": "date",
    "base_currency": "string",
    "rate": "double",
    "response_id": "bigint",
}
PURGES_SCHEMA = {
    "target_currency": "string",
    "purged_before": "date",
    "purged_by": "bigint",
}

_KEYS = ["target_currency", "rate_date", "base_currency"]


def _get_latest_purges(purges: DataFrame) -> DataFrame:
    return aggregate_by(
        purges, ["target_currency", "purged_before"], purged_by="max(purged_by)"
    )


def _derive_purges(quotes: DataFrame) -> DataFrame:
    cutoff_expr = f"date_sub(CAST(fetched_at AS DATE), {RETENTION_DAYS})"
    return _get_latest_purges(
        project(quotes, "*", purged_before=cutoff_expr, purged_by="response_id")
    )


def _apply_purges(quotes: DataFrame, purges: DataFrame) -> DataFrame:
    agg_exprs = {"rate": "max_by(rate, response_id)", "response_id": "max(response_id)"}
    latest_rates_df = aggregate_by(quotes, _KEYS, **agg_exprs)
    # The collected array stays small because it has only one entry per fetch date.
    purge_log_df = aggregate_by(
        purges, ["target_currency"], log="collect_list((purged_before, purged_by))"
    )
    is_purged = (
        "exists(log, it -> it.purged_by > response_id AND it.purged_before > rate_date)"
    )
    return (
        latest_rates_df.join(purge_log_df, "target_currency")
        .filter(f"NOT {is_purged}")
        .drop("log")
    )


def start_rate_sync(
    responses: DataFrame, table: VersionedTable, every: str | None = None
) -> StreamingQuery:
    """Upsert rates for all reference currencies into `table`, ignoring failed responses.

    Purges are stored as tombstones in a separate table, so an out-of-order response cannot
    reinsert a purged row.
    """
    table.create(RATES_SCHEMA)
    purges_table = VersionedTable(table.spark, f"{table.path}/purges").create(
        PURGES_SCHEMA
    )

    def merge_rates(quotes: DataFrame) -> DataFrame:
        return _apply_purges(quotes, purges_table.read())

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quotes = materialize(parse_feed(batch_df))
        PartitionUpsertSink(purges_table, _derive_purges, _get_latest_purges).write(
            quotes, batch_id
        )
        PartitionUpsertSink(table, merge_rates, merge_rates).write(quotes, batch_id)

    return start_stream(responses, table, write_batch, every)


def read_synced_rates(table: VersionedTable) -> DataFrame:
    return table.read().drop("response_id")


def stream_fx_sync(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """The rates of every reference currency, once the stream of responses has caught up."""
    table = get_sink_table(spark, path)
    start_rate_sync(stream_table(spark, data_dir, "fx_feed"), table).awaitTermination()
    return read_synced_rates(table)
