"""End-to-end tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from headroom.catalog import QUERIES
from headroom.cli import main
from headroom.sources.versioned import VersionedTable
from headroom.streaming.spend import read_daily_spend
from tests.support import (
    recommendation_row,
    campaign_row,
    response_row,
    result_row,
    values,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    tables = {
        "ad_accounts": [{"customer_currency_code": "JPY"}],
        "campaigns": [campaign_row(1)],
        "recommendations": [recommendation_row("a", 1)],
        "campaign_stats": [result_row(2, 5), result_row(20, 30), result_row(35, 100)],
        "fx_feed": [response_row(1, (9, "JPY", 160), requested_base="USD")],
    }
    data_dir = write_tables(tmp_path, tables)
    return lambda *args: main(
        [*map(str, args), "--data", data_dir, "--as-of", "2025-06-26"]
    )


def test_list_prints_one_line_per_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_query_writes_output_and_fails_if_path_exists(spark, run, tmp_path):
    query_args = (
        "query",
        "rolling_metrics",
        "--range",
        "3:1",
        "--output",
        tmp_path / "out",
    )
    assert run(*query_args) == 0
    assert values(spark.read.parquet(str(tmp_path / "out")), "costCustomRange") == [
        (5,)
    ]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run(*query_args)


def test_invalid_config_exits_with_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("check", "--currency", "euro")
    assert "reference currency" in capsys.readouterr().err


def test_restarted_stream_resumes_without_double_counting(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"campaign_stats": [result_row(1, 5)]})
    for _ in range(2):
        assert (
            main(
                [
                    "stream",
                    "daily_spend",
                    "--data",
                    data_dir,
                    "--store",
                    f"{data_dir}/store",
                ]
            )
            == 0
        )
    spend_table = VersionedTable(spark, f"{data_dir}/store/daily_spend")
    assert values(read_daily_spend(spend_table), "row_count", "cost") == [(1, 5)]
