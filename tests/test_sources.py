"""Tests for source readers, versioned tables and the shared checkpoint directory."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from headroom.cluster import materialize, scratch_path, get_checkpoint_dir
from headroom.plans.rates import parse_feed
from headroom.sources import shard_folders
from headroom.sources.files import Folder
from headroom.sources.rate_files import read_rate_files
from headroom.sources.schemas import (
    BUDGETS,
    CAMPAIGNS,
    REPORT_TABLES,
    SchemaMismatchError,
    to_ddl,
)
from headroom.sources.shard_folders import read_shard_folders, write_shard_folders
from headroom.sources.tables import InputFolder, read_table
from headroom.sources.versioned import VersionedTable
from tests.support import (
    date_days_ago,
    campaign_row,
    make_input_df,
    response_row,
    values,
)

COLUMNS = {"shard": "string", "amount": "int"}
SCHEMA = to_ddl(COLUMNS)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table")).create(COLUMNS, ["shard"])


def list_files(directory) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}


def test_create_preserves_rows_of_existing_table(spark, table):
    assert table.is_new and dict(table.read().dtypes) == COLUMNS
    table.seed(spark.createDataFrame([("a", 1)], SCHEMA))
    table.create(COLUMNS, ["shard"]).seed(spark.createDataFrame([("a", 2)], SCHEMA))
    assert values(table.read()) == [("a", 1)]


def test_replace_partitions_preserves_other_partitions_and_old_files(spark, table):
    table.replace_partitions(
        spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], SCHEMA)
    )
    snapshot_df = table.read()
    original_files = list_files(table.path)
    table.replace_partitions(spark.createDataFrame([("b", 3), ("c", 4)], SCHEMA))

    assert values(table.read()) == [("a", 1), ("a", 1), ("b", 3), ("c", 4)]
    assert values(snapshot_df) == [("a", 1), ("a", 1), ("b", 2)]
    assert original_files <= list_files(table.path)
    (unused_dir,) = table.unused_folders()
    assert "version=v1-" in unused_dir and unused_dir.endswith("/shard=b")


def test_table_can_be_overwritten_by_query_on_itself(spark, table):
    table.replace_all(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA))
    table.replace_all(
        table.read().filter("shard = 'a'").selectExpr("shard", "amount + 1 amount")
    )
    assert values(table.read()) == [("a", 2)]


def test_read_returns_latest_version_after_many_commits(spark, table):
    for amount in range(12):
        table.replace_all(
            spark.range(1).selectExpr("'a' AS shard", f"{amount} AS amount")
        )
    assert values(table.read()) == [("a", 11)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace_all(spark.createDataFrame([("a", 1)], SCHEMA), "first")
    failing_df = spark.range(9).selectExpr(
        "'a' shard", "if(id = 7, raise_error('stop'), 2) amount"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace_all(failing_df, "second")
    assert values(table.read()) == [("a", 1)]
    assert table.written_by("first") and not table.written_by("second")


def test_later_of_two_concurrent_commits_fails(spark, table, monkeypatch):
    original_create_text = Folder.create_text

    def create_text_after_concurrent_commit(folder, name, text):
        monkeypatch.undo()
        table.replace_all(spark.createDataFrame([("rival", 1)], SCHEMA))
        original_create_text(folder, name, text)

    monkeypatch.setattr(Folder, "create_text", create_text_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.replace_all(spark.createDataFrame([("slower", 2)], SCHEMA))
    assert values(table.read()) == [("rival", 1)]


def test_write_rejects_mismatched_schema(spark, table):
    with pytest.raises(SchemaMismatchError, match="amount should be int but is string"):
        table.replace_partitions(
            spark.createDataFrame([("a", "1")], "shard string, amount string")
        )


def test_edge_case_partition_values_round_trip_and_can_be_filtered(spark, table):
    shards = ["007", "7", "", "a/b=c", "50% [x]*", "{é,+}"]
    df = spark.createDataFrame([(shard, n) for n, shard in enumerate(shards)], SCHEMA)
    table.replace_partitions(df)
    assert values(table.read()) == values(df)
    subset_df = df.filter("shard != '7'")
    assert values(table.read(partitions_of=subset_df)) == values(subset_df)


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_shard_folders_round_trip(spark, tmp_path, odd_dir, file_format):
    campaigns_df = read_table(spark, odd_dir, "campaigns")
    root = str(tmp_path)
    before_cutoff = f"ingest_date < '{date_days_ago(5)}'"
    for batch_df in (
        campaigns_df.filter(before_cutoff),
        campaigns_df.filter(f"NOT {before_cutoff}"),
    ):
        write_shard_folders(batch_df, root, "Campaign", file_format)
    write_shard_folders(campaigns_df.limit(1), root, "CampaignSettings", file_format)
    result_df = read_shard_folders(
        spark, root, "Campaign", CAMPAIGNS, file_format=file_format
    )
    assert values(result_df) == values(campaigns_df)


def test_column_missing_from_one_shard_reads_as_null(spark, tmp_path):
    rows = [campaign_row(1, shard=shard, campaign_name="Brand") for shard in ("1", "2")]
    root = str(tmp_path)
    write_shard_folders(
        make_input_df(spark, "campaigns", rows[:1]).drop("campaign_name"), root, "C"
    )
    write_shard_folders(make_input_df(spark, "campaigns", rows[1:]), root, "C")
    result_df = read_shard_folders(spark, root, "C", CAMPAIGNS)
    assert values(result_df, "shard", "campaign_name") == [("1", None), ("2", "Brand")]
    with pytest.raises(FileExistsError):
        write_shard_folders(make_input_df(spark, "campaigns", rows[1:]), root, "C")


def test_ingest_date_filter_prunes_partitions(spark, tmp_path):
    # The older file is deliberately corrupt, so the read fails unless its partition is pruned.
    for ingest_date, line in (
        (date_days_ago(40), "{cut off"),
        (date_days_ago(1), '{"campaign_id": 5}'),
    ):
        partition_dir = tmp_path / "Campaign_1" / f"ingest_date={ingest_date}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "part.json").write_text(line)
    result_df = read_shard_folders(spark, str(tmp_path), "Campaign", CAMPAIGNS)
    assert values(
        result_df.filter(f"ingest_date >= '{date_days_ago(30)}'"), "campaign_id"
    ) == [(5,)]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        result_df.collect()


def test_missing_report_family_raises_unless_optional(spark, tmp_path):
    empty_df = read_shard_folders(
        spark, str(tmp_path), "Budget", BUDGETS, optional=True
    )
    assert empty_df.isEmpty() and dict(empty_df.dtypes) == BUDGETS.columns
    with pytest.raises(FileNotFoundError):
        read_shard_folders(spark, str(tmp_path), "Budget", BUDGETS)


def test_manager_strategies_are_appended_when_present(spark, tmp_path):
    def write_report_file(family: str, line: str) -> None:
        partition_dir = tmp_path / f"{family}_1" / f"ingest_date={date_days_ago(1)}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "part.json").write_text(line)

    def read_strategies() -> list[tuple]:
        reports = shard_folders.read_landed_reports(spark, str(tmp_path))
        assert all(
            dict(reports[report.name].dtypes) == report.columns
            for report in REPORT_TABLES
        )
        return values(
            reports["bid_strategies"], "bidding_strategy_id", "from_manager_report"
        )

    for family in shard_folders.REPORT_FAMILIES.values():
        write_report_file(family, "{}")
    write_report_file(shard_folders.OWN_STRATEGIES, '{"bidding_strategy_id": 1}')
    assert read_strategies() == [(1, False)]
    write_report_file(
        shard_folders.MANAGER_STRATEGIES, '{"accessible_bidding_strategy_id": 2}'
    )
    assert read_strategies() == [(1, False), (2, True)]


def test_saved_rate_responses_are_read_as_feed(spark, tmp_path):
    assert read_rate_files(spark, str(tmp_path)).isEmpty()
    body = response_row(1, (1, "JPY", 150), (1, "JPY", 160))["body"].replace(
        ", ", ",\n"
    )
    (tmp_path / "USD").mkdir()
    (tmp_path / "USD" / "20250626020000.json").write_text(body)
    # Simulate a truncated response.
    (tmp_path / "USD" / "20250626030000.json").write_text(body[:-1])

    rates_df = parse_feed(read_rate_files(spark, str(tmp_path)))
    fetched_at = datetime(2025, 6, 26, 2)
    assert values(
        rates_df, "fetched_at", "base_currency", "target_currency", "rate"
    ) == [
        (fetched_at, "JPY", "USD", 160),
        (fetched_at, "USD", "USD", 1),
    ]


def test_missing_table_raises_unless_optional(spark, tmp_path):
    assert InputFolder(spark, tmp_path, optional=["budgets"])["budgets"].isEmpty()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        InputFolder(spark, tmp_path)["budgets"]


def test_scratch_tables_use_configured_checkpoint_dir(spark, settings, tmp_path):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path)})
    assert Path(scratch_path(spark, "rates")).parent == tmp_path
    materialized_df = materialize(spark.range(3))
    assert list(tmp_path.glob("*/rdd-*/part-*")) and materialized_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
