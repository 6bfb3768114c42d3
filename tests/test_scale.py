"""Tests for the physical plan properties that let queries scale to large, skewed tables."""

import re

import pyarrow.parquet as pq
import pytest

from headroom.catalog import QUERIES
from headroom.crosscheck import duckdb_sql
from headroom.operators.balance import rebalance_partitions
from headroom.operators.joins import lookup_join
from headroom.operators.newest import get_latest_records, get_latest_snapshots
from headroom.plans.results import aggregate_results_by_period
from headroom.sources.schemas import TABLES
from headroom.sources.tables import read_table, table_path
from headroom.sources.versioned import VersionedTable
from tests.support import (
    EXAMPLE_CONFIG,
    assert_same_rows,
    get_executed_plan,
    make_input_df,
    result_row,
    count_rows_by_file,
    rows_of,
    run_sql,
    count_shuffled_rows,
)

# These thresholds make Spark plan a few thousand rows as it would billions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_lookup_join_splits_skewed_key_unlike_plain_join(spark, settings):
    settings(LARGE_SCALE_CONF)
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS account", "md5(CAST(id AS STRING)) AS text"
    )
    lookup_df = (
        spark.range(30_000)
        .selectExpr("id % 1000 AS account")
        .groupBy("account")
        .count()
    )

    def get_aggregate_plan(joined_df) -> str:
        return get_executed_plan(
            joined_df.groupBy("account").agg({"text": "max", "count": "sum"})
        )

    assert "skew=true" not in get_aggregate_plan(
        skewed_df.join(lookup_df, "account", "left")
    )
    assert "skew=true" in get_aggregate_plan(
        lookup_join(skewed_df, lookup_df, ["account"])
    )


def test_skewed_partition_of_duplicate_rows_is_written_by_multiple_tasks(
    spark, settings, tmp_path
):
    settings({"spark.sql.shuffle.partitions": "30"})
    df = spark.range(0, 600_000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 0, id % 20) AS day", "if(id % 3 = 0, 0, id) AS cost"
    )
    table = (
        VersionedTable(spark, str(tmp_path)).create(dict(df.dtypes), ["day"]).seed(df)
    )
    row_counts = count_rows_by_file(table.path)
    assert sum(row_counts.values()) == 600_000 and max(row_counts.values()) < 25_000
    assert len([path for path in row_counts if path.parent.name != "day=0"]) == 19


def test_rebalance_shuffles_only_unclustered_or_skewed_input(spark):
    num_tasks = max(spark.sparkContext.defaultParallelism, 8)
    total_rows = num_tasks * 40_000

    def count_rebalanced_rows(day_expr: str, num_partitions: int) -> int:
        df = spark.range(0, total_rows, numPartitions=num_partitions).selectExpr(
            f"{day_expr} AS day"
        )
        return count_shuffled_rows(rebalance_partitions(df, ["day"]))

    assert count_rebalanced_rows("id DIV 20000", num_tasks) == 0
    assert count_rebalanced_rows("id % 16", num_tasks) == total_rows
    assert count_rebalanced_rows("id DIV 20000", 1) == total_rows


def test_stored_tables_are_compressed_with_zstd(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace_all(
        spark.range(0, 10, numPartitions=1)
    )
    (path,) = count_rows_by_file(str(tmp_path))
    assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"


def test_get_latest_records_deduplicates_before_shuffle(spark):
    df = spark.range(0, 1000, numPartitions=2).selectExpr(
        "nullif(id % 10, 0) AS campaign", "id DIV 20 AS day", "id AS views"
    )
    latest_df = get_latest_records(df, ["campaign"], "day", "views")
    assert count_shuffled_rows(latest_df) == 2 * 9
    assert_same_rows(
        rows_of(latest_df),
        rows_of(get_latest_snapshots(df, ["campaign"], "day", "views")),
    )


def test_results_are_aggregated_before_shuffle_above_broadcast_threshold(
    spark, settings
):
    rows = [
        result_row(
            days_ago,
            account_id + days_ago,
            customer_id=account_id,
            campaign_id=campaign_id,
        )
        for account_id in range(40)
        for campaign_id in (1, 2)
        for days_ago in range(account_id % 5 * campaign_id, 100)
    ]
    rows += [result_row(3, None, customer_id=40), result_row(1, 5, customer_id=None)]
    stats_df = make_input_df(spark, "campaign_stats", rows).coalesce(1)
    periods = {"30Days": EXAMPLE_CONFIG.recent, "Custom": EXAMPLE_CONFIG.custom_period}
    expected = rows_of(aggregate_results_by_period(stats_df, EXAMPLE_CONFIG, periods))

    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    totals_df = aggregate_results_by_period(stats_df, EXAMPLE_CONFIG, periods)
    assert count_shuffled_rows(totals_df) < len(rows) / 4
    assert_same_rows(rows_of(totals_df), expected)


@pytest.mark.parametrize(
    "name",
    [
        "opportunity_report",
        "restatement_audit",
        "missed_demand_estimate",
        "extra_budget_allocation",
        "unused_budget_redistribution",
        "stream_overspend_alerts",
    ],
)
def test_results_are_independent_of_broadcasts_and_partition_count(
    spark, settings, odd_dir, name
):
    settings(LARGE_SCALE_CONF)
    result_df = QUERIES[name](spark, odd_dir)
    assert "Broadcast" not in get_executed_plan(result_df)
    assert_same_rows(rows_of(result_df), run_sql(odd_dir, duckdb_sql(name)))


@pytest.fixture
def plan_of(spark, settings, sample_dir):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: get_executed_plan(QUERIES[name](spark, sample_dir))


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}." in line
    ]


def test_report_runs_in_jvm_with_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("opportunity_report")
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )
    (stats_scan,) = find_file_scans(plan, "campaign_stats")
    assert "GreaterThanOrEqual(segments_date,2025-03-18)" in stats_scan
    assert "segments_device" not in stats_scan
    for scan in find_file_scans(plan, "recommendations"):
        assert "GreaterThanOrEqual(ingest_date,2025-05-27)" in scan
        assert "recommendation_marginal_roi" not in scan


def test_section_scans_only_required_tables_and_parses_each_payload_once(plan_of):
    plan = plan_of("report_converted_amounts")
    scanned_tables = set(re.findall(r"/(\w+)\.parquet", plan))
    assert scanned_tables == {"recommendations", "campaigns", "ad_accounts", "fx_rates"}
    assert plan.count("from_json(StructField(baseMetrics") == 1


def test_top_opportunities_applies_per_manager_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit \[mccId.*, 10, Partial", plan_of("top_opportunities")
    )


@pytest.fixture(scope="module")
def partitioned_dir(spark, odd_dir, tmp_path_factory) -> str:
    """Copy the edge-case tables, partitioning two of them by date as large tables would be."""
    output_dir = tmp_path_factory.mktemp("partitioned")
    for name, table in TABLES.items():
        partition_columns = (
            [table.day] if name in ("campaign_stats", "recommendations") else []
        )
        writer = read_table(spark, odd_dir, name).write.partitionBy(*partition_columns)
        writer.parquet(table_path(str(output_dir), name))
    return str(output_dir)


@pytest.mark.parametrize("name", ["opportunity_report", "stream_daily_spend"])
def test_queries_support_date_partitioned_inputs(spark, odd_dir, partitioned_dir, name):
    result_df = QUERIES[name](spark, partitioned_dir)
    assert_same_rows(rows_of(result_df), run_sql(odd_dir, duckdb_sql(name)))


def test_old_date_partitions_are_pruned(spark, partitioned_dir):
    plan = get_executed_plan(QUERIES["current_recommendations"](spark, partitioned_dir))
    assert re.search(r"PartitionFilters: \[[^]]*ingest_date#\d+ >= 2025-05-27", plan)
