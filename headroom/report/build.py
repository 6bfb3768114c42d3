"""Build the full opportunity report or selected sections of it.

The report has one row per current budget or target recommendation. Each row holds the campaign's
settings and recent performance, the recommended change and its predicted impact.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession

from headroom.cluster import materialize
from headroom.config import CustomRange, RunConfig, defaults_to_today
from headroom.operators.frames import project
from headroom.report import sections
from headroom.report.layout import REPORT_COLUMNS
from headroom.report.lookups import Lookup, join_lookups
from headroom.report.sections import ColumnExprs, Section, fact_periods
from headroom.sources.tables import InputFolder, Inputs


def _collect_required_lookups(report_sections: Sequence[Section]) -> Lookup:
    return reduce(or_, (section.needs for section in report_sections))


def _collect_column_exprs(
    report_sections: Sequence[Section], config: RunConfig
) -> ColumnExprs:
    return reduce(or_, (section.formulas(config) for section in report_sections))


def build_sections(
    inputs: Inputs, config: RunConfig, *selected_sections: Section
) -> DataFrame:
    """Build the identity section and `selected_sections`, joining only the required lookups."""
    report_sections = (sections.identity, *selected_sections)
    joined_df = join_lookups(
        inputs, config, _collect_required_lookups(report_sections), fact_periods(config)
    )
    return project(joined_df, **_collect_column_exprs(report_sections, config))


def build_reports(
    inputs: Inputs,
    config: RunConfig,
    ranges: Sequence[CustomRange],
    *extra_sections: Section
) -> list[DataFrame]:
    """Build one full report per custom range, including any `extra_sections`, in a single pass."""
    range_configs = [
        replace(config, custom_range=custom_range) for custom_range in ranges
    ]
    periods = reduce(or_, map(fact_periods, range_configs))
    report_sections = (*sections.PUBLISHED_SECTIONS, *extra_sections)
    joined_df = join_lookups(
        inputs, config, _collect_required_lookups(report_sections), periods
    )
    if len(range_configs) > 1:
        joined_df = materialize(joined_df)
    column_names = [
        *REPORT_COLUMNS,
        *(name for section in extra_sections for name in section.formulas(config)),
    ]
    exprs_per_range = (
        _collect_column_exprs(report_sections, range_config)
        for range_config in range_configs
    )
    return [
        project(joined_df, **{name: exprs[name] for name in column_names})
        for exprs in exprs_per_range
    ]


def build_report(inputs: Inputs, config: RunConfig) -> DataFrame:
    """Build the full report, with its 104 columns in their published order."""
    return build_reports(inputs, config, [config.custom_range])[0]


def _extract_report_columns(
    spark: SparkSession, data_dir: str, config: RunConfig, *selected_sections: Section
) -> DataFrame:
    column_exprs = _collect_column_exprs(selected_sections, config)
    report = build_sections(InputFolder(spark, data_dir), config, *selected_sections)
    return report.select(
        "recommendationId", *(name for name in REPORT_COLUMNS if name in column_exprs)
    )


@defaults_to_today
def opportunity_report(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return the full report: one row of 104 columns per current recommendation."""
    return build_report(InputFolder(spark, data_dir), config)


@defaults_to_today
def report_rows(spark: SparkSession, data_dir: str, config: RunConfig) -> DataFrame:
    """Return the reported recommendations, matched to their campaign and numbered within it."""
    return build_sections(InputFolder(spark, data_dir), config)


@defaults_to_today
def report_campaign_profile(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return each report row's manager, account, campaign, automation flags and console links."""
    selected_sections = (
        sections.account,
        sections.links,
        sections.campaign,
        sections.automation,
    )
    return _extract_report_columns(spark, data_dir, config, *selected_sections)


@defaults_to_today
def report_budget_use(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return each report row's budget and recent budget utilization."""
    return _extract_report_columns(spark, data_dir, config, sections.budget_use)


@defaults_to_today
def report_bidding_targets(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return each report row's bid strategy, effective targets and recommended targets."""
    return _extract_report_columns(spark, data_dir, config, sections.bidding)


@defaults_to_today
def report_results_30_days(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return each report row's 30-day results, efficiency, target deltas and projected value."""
    return _extract_report_columns(spark, data_dir, config, sections.recent_results)


@defaults_to_today
def report_results_custom_range(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return each report row's results, efficiency and projected value over the custom range."""
    return _extract_report_columns(spark, data_dir, config, sections.custom_results)


@defaults_to_today
def report_uplift(spark: SparkSession, data_dir: str, config: RunConfig) -> DataFrame:
    """Return each report row's recommended budget, predicted weekly results and uplift."""
    return _extract_report_columns(spark, data_dir, config, sections.uplift)


@defaults_to_today
def report_converted_amounts(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Each report row's budgets, values and cost increase in the reference currency."""
    return _extract_report_columns(spark, data_dir, config, sections.converted)


@defaults_to_today
def report_move_sources(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return the source budget of each report row's budget move, and the campaigns that use it."""
    return _extract_report_columns(
        spark, data_dir, config, sections.move_source, sections.move_source_period
    )
