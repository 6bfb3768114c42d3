"""Test the jobs that write tables: overwrite scope, schema validation and idempotent reruns."""

from dataclasses import replace
from datetime import datetime, time
from pathlib import Path

import pytest
from headroom.jobs.backfill import load_reports, stored_reports
from headroom.jobs.campaign_list import merge_campaign_load
from headroom.sources.files import Folder
from headroom.sources.schemas import SchemaMismatchError
from headroom.sources.shard_folders import REPORT_FAMILIES
from headroom.sources.versioned import VersionedTable
from tests.support import (
    EXAMPLE_CONFIG,
    recommendation_row,
    date_days_ago,
    budget_row,
    campaign_row,
    make_input_df,
    make_inputs,
    rate_row,
    result_row,
    values,
)


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


def delivery_row(days_ago: int, cost: int, hour: int = 3, **columns) -> dict:
    return result_row(
        days_ago,
        cost,
        delivered_at=datetime.combine(date_days_ago(0), time(hour)),
        **columns
    )


def test_load_is_idempotent_and_overwrites_only_matching_shard_and_date(spark, store):
    def load_budgets(budgets, run_id=None) -> list[int]:
        inputs = make_inputs(spark, budgets=budgets)
        load_reports(spark, inputs, store, EXAMPLE_CONFIG.backfill_window, run_id)
        return [row[0] for row in values(stored_reports(spark, store)["budgets"])]

    ingest_dates = {
        1: date_days_ago(1),
        3: date_days_ago(31),
        8: date_days_ago(32),
        9: date_days_ago(0),
    }
    initial_rows = [
        budget_row(budget_id, 1, ingest_date=day)
        for budget_id, day in ingest_dates.items()
    ]
    initial_rows += [budget_row(2, 1, shard="m2")] * 2
    assert (
        load_budgets(initial_rows)
        == load_budgets(initial_rows, "monday")
        == [1, 2, 2, 3]
    )
    assert load_budgets([budget_row(4, 1)], "monday") == [1, 2, 2, 3]
    assert load_budgets([budget_row(4, 1)], "tuesday") == [2, 2, 3, 4]


def test_load_writes_nothing_on_schema_mismatch(spark, store):
    inputs = make_inputs(spark, budgets=[budget_row(1, 1)])
    inputs["campaign_stats"] = inputs["campaign_stats"].drop("metrics_impressions")
    with pytest.raises(
        SchemaMismatchError, match="campaign_stats: metrics_impressions .* missing"
    ):
        load_reports(spark, inputs, store, EXAMPLE_CONFIG.backfill_window)
    assert not Folder(spark, store).glob("*")


def test_campaign_merge_handles_late_and_replayed_batches(spark, store):
    def make_batch(*records):
        rows = [
            campaign_row(c, ingest_date=date_days_ago(age), campaign_name=n)
            for c, age, n in records
        ]
        return make_input_df(spark, "campaigns", rows)

    initial_df = make_batch((1, 5, "a"), (2, 5, "b"))
    late_arriving_df = make_batch((1, 3, "c"), (1, 9, "d"))
    table = VersionedTable(spark, store)
    latest_df = make_batch((1, 1, None))
    for batch_df in (initial_df, latest_df, late_arriving_df, latest_df):
        merge_campaign_load(table, batch_df)
    assert values(
        table.read(), "campaign_id", "campaign_name", "first_seen", "last_seen"
    ) == [
        (1, None, date_days_ago(9), date_days_ago(1)),
        (2, "b", date_days_ago(5), date_days_ago(5)),
    ]


def recommendation_snapshot_row(name: str, shard: str, days_ago: int = 1) -> dict:
    return recommendation_row(name, 1, days_ago=days_ago) | {"shard": shard}


@pytest.fixture(scope="module")
def small_inputs(spark):
    return make_inputs(
        spark,
        recommendations=[recommendation_row("a", 1)],
        campaigns=[campaign_row(1)],
        campaign_stats=[result_row(3, 1), result_row(20, 10)],
        stats_deliveries=[delivery_row(3, 2)],
        fx_rates=[rate_row(1, "EUR", 1)],
    )
