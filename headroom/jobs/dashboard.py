"""Serve dashboard pages from a published report without reading the raw reports."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from headroom.cluster import run_concurrently, scratch_path
from headroom.config import EXAMPLE_SELECTIONS, RunConfig, Selection, defaults_to_today
from headroom.functions.literals import literal
from headroom.jobs.publish import (
    MAIN_INSTANCE,
    PAGE_COLUMNS,
    publish_reports,
    report_table,
)
from headroom.operators.frames import project, union_by_name
from headroom.report import pages
from headroom.sources.tables import InputFolder

PAGES: Mapping[str, Callable[[DataFrame, RunConfig], DataFrame]] = {
    "limited_by_budget": pages.limited_by_budget,
    "spend_vs_budget": lambda report_df, config: pages.compare_spend_to_budget(
        report_df
    ),
    "budget_reallocation": pages.budget_moves,
    "target_adjustment": lambda report_df, config: pages.get_target_adjustments(
        report_df
    ),
    "account_rollup": pages.account_rollup,
    "currency_totals": pages.currency_totals,
}
SELECT_ALL = Selection()


def read_published_report(
    spark: SparkSession,
    store_path: str,
    selection: Selection = SELECT_ALL,
    instance: str = MAIN_INSTANCE,
) -> DataFrame:
    """Read a published report filtered by `selection`, as input for any of the `PAGES`.

    Rows keep their values from the unfiltered report. Nulls never match a filter.
    """
    df = report_table(spark, store_path, instance).read_with(PAGE_COLUMNS)
    for column, filter_values in (
        ("mccId", selection.managers),
        ("accountId", selection.accounts),
    ):
        if filter_values is not None:
            df = df.filter(df[column].isin(list(filter_values)))
    return df


def overview(report_df: DataFrame, config: RunConfig) -> DataFrame:
    """Union all dashboard pages into a common schema: `page`, `item`, `amount` and `measure`."""
    extra_cost = config.converted("extra_cost")
    exprs_by_page = {
        "limited_by_budget": ("accountId", extra_cost, "extra_conversions"),
        "spend_vs_budget": ("campaignId", "campaign30DaysCost", "budget_used_30_days"),
        "budget_reallocation": (
            "recommendationId",
            config.converted("daily_move"),
            "newWeeklyConversions",
        ),
        "target_adjustment": (
            "recommendationId",
            "weeklyCostIncreaseGlobal",
            "new_target",
        ),
        "account_rollup": (
            "manager || '/' || account",
            extra_cost,
            "extra_conversions",
        ),
        "currency_totals": (
            "currency",
            config.converted("weekly_increase"),
            "cost_30_days",
        ),
    }
    return union_by_name(
        project(
            PAGES[name](report_df, config),
            page=literal(f"page_{name}"),
            item=f"CAST({item} AS STRING)",
            amount=amount,
            measure=measure,
        )
        for name, (item, amount, measure) in exprs_by_page.items()
    )


@defaults_to_today
def published_dashboard(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig,
    selections: Mapping[str, Selection] = EXAMPLE_SELECTIONS,
) -> DataFrame:
    """Publish the report once, then build all dashboard pages from it for each selection."""
    store_path = scratch_path(spark, "store")
    instances = {MAIN_INSTANCE: config.custom_range}
    publish_reports(spark, InputFolder(spark, data_dir), store_path, config, instances)

    def build_overview(name: str) -> DataFrame:
        overview_df = overview(
            read_published_report(spark, store_path, selections[name]), config
        )
        return overview_df.selectExpr(f"{literal(name)} AS selection", "*")

    return union_by_name(run_concurrently(spark, build_overview, selections))
