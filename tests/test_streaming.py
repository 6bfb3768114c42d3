"""Tests that streaming output is independent of arrival order, batch boundaries and restarts."""

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from headroom.crosscheck import duckdb_sql
from headroom.operators.frames import aggregate_by
from headroom.sources.tables import InputFolder, stream_table
from headroom.sources.versioned import VersionedTable
from headroom.streaming import advice, deliveries, fold, pairing, rates, spend
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    date_days_ago,
    make_arrow_table,
    assert_same_rows,
    result_row,
    count_rows_by_file,
    rows_of,
    run_sql,
    values,
)

# Query name -> (source tables, start function, output table reader).
STREAMS = {
    "stream_daily_spend": (
        ["campaign_stats"],
        spend.start_daily_spend,
        spend.read_daily_spend,
    ),
    "stream_overspend_alerts": (
        ["campaign_stats"],
        spend.start_overspend_alerts,
        spend.read_overspend_alerts,
    ),
    "stream_stats_metrics_join": (
        ["campaign_stats", "campaign_metrics"],
        pairing.start_pairing,
        pairing.read_paired_days,
    ),
    "stream_refresh_apply": (
        ["stats_deliveries"],
        deliveries.start_refresh,
        deliveries.delivered_totals,
    ),
    "stream_current_recommendations": (
        ["recommendations"],
        advice.start_current_advice,
        advice.read_current_advice,
    ),
    "stream_fx_sync": (["fx_feed"], rates.start_rate_sync, rates.read_synced_rates),
}
APPEND_STREAMS = [
    name for name in STREAMS if name not in ("stream_refresh_apply", "stream_fx_sync")
]


def get_stream_lookups(start_stream, inputs) -> list:
    needs_limits = start_stream is spend.start_overspend_alerts
    return (
        [spend.get_campaign_budget_limits(inputs["campaigns"], inputs["budgets"])]
        if needs_limits
        else []
    )


def write_landing_file(landing_dir: Path, table_name: str, rows: list[dict]) -> None:
    table_dir = landing_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), table_dir / ".landing")
    (table_dir / ".landing").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("query", STREAMS)
def test_stream_handles_out_of_order_data_and_replay(
    spark, tmp_path, odd_dir, monkeypatch, query
):
    sources, start_stream, read_output = STREAMS[query]
    tables = generate_edge_case_tables(seed=1)
    for name in sources:
        random.Random(5).shuffle(tables[name])
    table = VersionedTable(spark, str(tmp_path / "table"))
    inputs = InputFolder(spark, odd_dir)

    def ingest_parts(*parts: int) -> None:
        for name in sources:
            for part in parts:
                write_landing_file(tmp_path, name, tables[name][part::3])
        stream_dfs = [
            stream_table(spark, tmp_path, name, files_per_batch=1) for name in sources
        ]
        start_stream(
            *stream_dfs, *get_stream_lookups(start_stream, inputs), table
        ).awaitTermination()

    original_write = fold.PartitionUpsertSink.write

    def fail_after_write(self, batch, batch_id):
        original_write(self, batch, batch_id)
        if batch_id == 1:
            raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(fold.PartitionUpsertSink, "write", fail_after_write)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            ingest_parts(0, 1)
    ingest_parts(2)
    assert_same_rows(rows_of(read_output(table)), run_sql(odd_dir, duckdb_sql(query)))


def test_streamed_rates_match_sequential_upserts(spark, odd_dir):
    quotes = run_sql(odd_dir, duckdb_sql("fx_feed_parse"))
    expected = {}
    for response in run_sql(odd_dir, "SELECT * FROM fx_feed ORDER BY response_id"):
        updates = {
            (row["target_currency"], row["rate_date"], row["base_currency"]): row[
                "rate"
            ]
            for row in quotes
            if row["response_id"] == response["response_id"]
        }
        if updates:
            cutoff = response["fetched_at"].date() - timedelta(days=30)
            requested_base = response["requested_base"]
            expected = {
                key: rate
                for key, rate in expected.items()
                if key[0] != requested_base or key[1] >= cutoff
            }
            expected |= updates
    assert {
        row[:3]: row.rate for row in rates.stream_fx_sync(spark, odd_dir).collect()
    } == expected


def test_running_stream_emits_alert_and_retracts_it_after_refund(spark, tmp_path):
    limits_df = spark.createDataFrame(
        [(1, 1, 7, 5e6)],
        "customer_id long, campaign_id long, budget_id long, amount_micros double",
    )
    table = VersionedTable(spark, str(tmp_path / "alerts"))
    write_landing_file(
        tmp_path, "campaign_stats", [result_row(1, 10), result_row(60, 1)]
    )
    stats_df = stream_table(spark, tmp_path, "campaign_stats")
    query = spend.start_overspend_alerts(
        stats_df, limits_df, table, every="100 milliseconds"
    )

    def ingest_and_read_alerts(row: dict) -> list[tuple]:
        write_landing_file(tmp_path, "campaign_stats", [row])
        query.processAllAvailable()
        return values(spend.read_overspend_alerts(table), "segments_date", "cost")

    try:
        assert ingest_and_read_alerts(result_row(1, 10, shard="m2")) == []
        original_files = set(table.read().inputFiles())
        assert ingest_and_read_alerts(result_row(1, 1)) == [(date_days_ago(1), 11)]
        assert ingest_and_read_alerts(result_row(1, -1)) == []
    finally:
        query.stop()
    assert original_files < set(
        table.read().inputFiles()
    ), "earlier batches are not rewritten"


@pytest.mark.parametrize("query", APPEND_STREAMS)
def test_single_row_batch_writes_at_most_one_row_per_source(
    spark, tmp_path, sample_dir, query
):
    sources, start_stream, _ = STREAMS[query]
    table = VersionedTable(spark, str(tmp_path / "table"))
    inputs = InputFolder(spark, sample_dir)

    def ingest_and_count_rows(limit: int | None) -> int:
        for name in sources:
            source_table = pq.read_table(f"{sample_dir}/{name}.parquet")
            write_landing_file(tmp_path, name, source_table[:limit].to_pylist())
        stream_dfs = [stream_table(spark, tmp_path, name) for name in sources]
        start_stream(
            *stream_dfs, *get_stream_lookups(start_stream, inputs), table
        ).awaitTermination()
        return sum(count_rows_by_file(table.path).values())

    initial_count = ingest_and_count_rows(None)
    assert initial_count > 200 and ingest_and_count_rows(1) - initial_count <= len(
        sources
    )


def test_compaction_merges_small_parts_and_skips_large_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(fold, "MAX_PARTS", 4)
    table = VersionedTable(spark, str(tmp_path)).create(
        {"key": "bigint", "n": "bigint"}
    )

    def sum_by_key(df):
        return aggregate_by(df, ["key"], n="sum(n)")

    def write_batch(batch_id: int, num_rows: int) -> None:
        batch_df = spark.range(num_rows).selectExpr("xxhash64(id) AS key", "1L AS n")
        fold.AppendSink(table, sum_by_key, sum_by_key).write(batch_df, batch_id)

    write_batch(0, 50_000)
    large_part_files = set(table.read().inputFiles())
    for batch_id in (1, 2, 3, 3, 4, 5, 6, 7):
        write_batch(batch_id, 2)
    assert len(table.part_sizes()) < 4 and large_part_files < set(
        table.read().inputFiles()
    )
    assert values(sum_by_key(table.read()).groupBy("n").count()) == [
        (1, 49_998),
        (8, 2),
    ]


def test_compaction_write_amplification_is_logarithmic():
    part_sizes, rewritten_size = {}, 0
    for batch_id in range(10_000):
        part_sizes[batch_id] = 1
        merged_size = sum(map(part_sizes.pop, fold.select_parts_to_compact(part_sizes)))
        if merged_size:
            part_sizes[-batch_id], rewritten_size = (
                merged_size,
                rewritten_size + merged_size,
            )
        assert len(part_sizes) <= fold.MAX_PARTS
    assert rewritten_size < 10_000 * math.log2(10_000) / 2
