"""Apply restated daily campaign stats as deliveries arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from headroom.functions.numbers import total, micros_to_units
from headroom.operators.frames import aggregate_by
from headroom.plans.deliveries import HAS_KEYS, SHARD_DAY, newest_deliveries
from headroom.plans.results import with_measures
from headroom.sources.schemas import STATS_DELIVERIES
from headroom.sources.tables import stream_table
from headroom.sources.versioned import VersionedTable
from headroom.streaming.fold import PartitionUpsertSink, get_sink_table


def _get_latest_delivery_rows(rows: DataFrame) -> DataFrame:
    return newest_deliveries(rows)[1]


def start_refresh(
    deliveries: DataFrame, table: VersionedTable, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest delivery for each shard and date into `table`.

    Each micro-batch rewrites only the affected partitions. Rows from the same delivery accumulate
    across batches, and a late-arriving delivery never overwrites a newer one.
    """
    table.create(STATS_DELIVERIES.columns, partition_by=SHARD_DAY)
    return PartitionUpsertSink(
        table, _get_latest_delivery_rows, _get_latest_delivery_rows
    ).start(deliveries.filter(HAS_KEYS), every)


def delivered_totals(table: VersionedTable) -> DataFrame:
    """Aggregate the stored deliveries by shard, date and account."""
    return aggregate_by(
        with_measures(table.read()),
        ["shard", "segments_date", "customer_id", "delivered_at"],
        row_count="count(*)",
        cost=micros_to_units(total("cost_micros")),
        conversions=total("conversions"),
    )


def stream_refresh_apply(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Stream all available deliveries and return totals by shard, date and account."""
    table = get_sink_table(spark, path)
    start_refresh(
        stream_table(spark, data_dir, "stats_deliveries"), table
    ).awaitTermination()
    return delivered_totals(table)
