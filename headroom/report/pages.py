"""Dashboard pages, implemented as queries over the report.

Each page takes the report as a DataFrame, published or freshly built. A campaign can have several
recommendations with the same uplift, so totals use only its top row to avoid double counting.
"""

from pyspark.sql import DataFrame, SparkSession

from headroom.cluster import materialize
from headroom.config import RunConfig, defaults_to_today
from headroom.functions.literals import is_in
from headroom.functions.numbers import ratio
from headroom.operators.frames import (
    to_aliased_columns,
    over_clause,
    project,
    aggregate_by,
)
from headroom.operators.joins import lookup_join
from headroom.operators.newest import first_per_key, top_n_per_key
from headroom.plans.recommendations import (
    BUDGET_TYPES,
    MOVE_TYPE,
    SOURCE_BUDGET_ID_COLUMN,
    TARGET_TYPES,
)
from headroom.report import sections
from headroom.report.build import build_sections
from headroom.sources.tables import InputFolder

_EXTRA_VALUE = "recommendationPotentialConversionsValueGlobal - recommendationBaseConversionsValueGlobal"


def filter_report_by_type(report: DataFrame, *types: str) -> DataFrame:
    return report.filter(is_in("recommendationType", types))


def get_top_recommendations(report: DataFrame) -> DataFrame:
    """Return each campaign's row with the lowest `recommendationNumber`, which need not be 1."""
    return first_per_key(report, ["campaignId"], "recommendationNumber")


def limited_by_budget(report: DataFrame, config: RunConfig) -> DataFrame:
    """Count budget-limited campaigns and sum their predicted weekly uplift by account."""
    return aggregate_by(
        get_top_recommendations(filter_report_by_type(report, *BUDGET_TYPES)),
        ["mccId", "accountId", "accountName"],
        campaign_count="count(*)",
        extra_conversions="sum(newWeeklyConversions)",
        **{
            config.converted("extra_value"): f"sum({_EXTRA_VALUE})",
            config.converted("extra_cost"): "sum(weeklyCostIncreaseGlobal)",
        },
    )


def compare_spend_to_budget(report: DataFrame) -> DataFrame:
    """Compare each campaign's 30-day spend to its budget, in the account's currency."""
    return project(
        get_top_recommendations(report),
        "mccId",
        "accountId",
        "campaignId",
        "campaignName",
        "currencyCode",
        "campaignBudgetIsShared",
        "campaignBudgetAmount",
        "campaignPercentageOfBudgetUsedYesterday",
        "campaign30DaysCost",
        "dailyBudget30Days",
        "dailyBudgetDelta",
        budget_used_30_days=ratio("campaign30DaysCost", "dailyBudget30Days"),
    )


def budget_moves(report: DataFrame, config: RunConfig) -> DataFrame:
    """Return recommended moves of unused budget, flagging sources that would be overdrawn.

    Budget names are not unique, so `report` must include the source budget ID.
    """
    delta_template = (
        "recommendationNewBudgetAmount{0} - recommendationCurrentBudgetAmount{0}"
    )
    moves = materialize(
        filter_report_by_type(report, MOVE_TYPE).selectExpr(
            "recommendationId",
            "accountId",
            "campaignId",
            "campaignName",
            f"{SOURCE_BUDGET_ID_COLUMN} AS source_budget_id",
            "moveBudgetSourceBudgetName",
            "moveBudgetSourceCampaigns",
            "moveBudgetSourceBudgetAmount",
            "newWeeklyConversions",
            f"{delta_template.format('')} AS daily_move",
            f"{delta_template.format('Global')} AS {config.converted('daily_move')}",
        )
    )
    source_keys = ["source_budget_id", "accountId"]
    source_totals = aggregate_by(
        moves, source_keys, source_total_move="sum(daily_move)"
    )
    return project(
        lookup_join(moves, source_totals, source_keys),
        *moves.columns,
        "source_total_move",
        source_overdrawn="source_total_move > moveBudgetSourceBudgetAmount",
    )


def get_target_adjustments(report: DataFrame) -> DataFrame:
    """Return recommended target changes, using CPA or ROAS columns by recommendation type."""

    def cpa_or_roas_expr(column_template: str) -> str:
        cpa_column = column_template.format("Cpa")
        roas_column = column_template.format("Roas")
        return (
            f"if(recommendationType = 'RAISE_TARGET_CPA', {cpa_column}, {roas_column})"
        )

    return project(
        filter_report_by_type(report, *TARGET_TYPES),
        "recommendationId",
        "recommendationType",
        "accountId",
        "campaignId",
        "campaignName",
        "campaignPortfolioBiddingStrategyName",
        current_target=cpa_or_roas_expr("campaignBiddingTarget{}"),
        new_target=cpa_or_roas_expr("recommendationNewTarget{}"),
        target_change="new_target - current_target",
        actual_30_days=cpa_or_roas_expr("campaign30Days{}"),
        gap_to_target=cpa_or_roas_expr("target{}Delta"),
        newWeeklyConversions="newWeeklyConversions",
        weeklyCostIncreaseGlobal="weeklyCostIncreaseGlobal",
    )


def account_rollup(report: DataFrame, config: RunConfig) -> DataFrame:
    """Roll up recommendations, campaigns and weekly uplift by account, by manager and overall."""
    flagged_df = project(
        report,
        "*",
        mcc="coalesce(mccId, 'UNKNOWN')",
        leads=f"row_number() {over_clause(['campaignId'], 'recommendationNumber')} = 1",
    )
    agg_exprs = {
        "recommendation_count": "count(*)",
        "campaign_count": "count_if(leads)",
        "extra_conversions": "sum(newWeeklyConversions) FILTER (WHERE leads)",
        config.converted(
            "extra_cost"
        ): "sum(weeklyCostIncreaseGlobal) FILTER (WHERE leads)",
    }
    rollup_df = flagged_df.rollup("mcc", "accountId").agg(
        *to_aliased_columns(left_out="grouping_id()", **agg_exprs)
    )
    return rollup_df.selectExpr(
        "CASE left_out WHEN 0 THEN 'account' WHEN 1 THEN 'manager' ELSE 'total' END rollup_level",
        "coalesce(mcc, 'ALL') AS manager",
        "coalesce(CAST(accountId AS STRING), 'ALL') AS account",
        *agg_exprs,
    )


def currency_totals(report: DataFrame, config: RunConfig) -> DataFrame:
    """Sum spend and proposed cost increase by account currency and convert them using `rate`."""
    amount_columns = {
        "cost_30_days": "campaign30DaysCost",
        "weekly_increase": "weeklyCostIncrease",
    }
    totals = aggregate_by(
        project(
            get_top_recommendations(report),
            "*",
            currency="coalesce(currencyCode, 'UNKNOWN')",
        ),
        ["currency"],
        campaign_count="count(*)",
        rate="max(rate)",
        **{name: f"sum({column})" for name, column in amount_columns.items()},
    )
    return project(
        totals,
        "*",
        **{config.converted(name): ratio(name, "rate") for name in amount_columns},
    )


def get_top_campaigns_by_gain(
    report: DataFrame, config: RunConfig, limit: int = 10
) -> DataFrame:
    """Return each manager's top `limit` campaigns by predicted gain in weekly conversion value."""
    gain_column = config.converted("extra_value")
    order_by = f"{gain_column} DESC, recommendationId"
    gains = project(report, "*", **{gain_column: _EXTRA_VALUE}).filter(
        f"{gain_column} > 0 AND mccId IS NOT NULL"
    )
    best_per_campaign = first_per_key(gains, ["campaignId"], order_by)
    return top_n_per_key(best_per_campaign, ["mccId"], order_by, limit).selectExpr(
        "mccId",
        "CAST(place AS BIGINT) AS place",
        "recommendationId",
        "recommendationType",
        "accountId",
        "campaignId",
        gain_column,
        "weeklyCostIncreaseGlobal",
    )


def build_converted_uplift(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig,
    *extra_sections: sections.Section,
) -> DataFrame:
    """Build the sections most pages need: accounts, and uplift in local and reference currency."""
    selected_sections = (
        sections.account,
        sections.uplift,
        sections.converted,
        *extra_sections,
    )
    return build_sections(InputFolder(spark, data_dir), config, *selected_sections)


@defaults_to_today
def page_limited_by_budget(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Count budget-limited campaigns per account, with the uplift and cost of raising budgets."""
    return limited_by_budget(build_converted_uplift(spark, data_dir, config), config)


@defaults_to_today
def page_spend_vs_budget(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Compare 30-day spend to budget, with one row per campaign in the report."""
    selected_sections = (
        sections.account,
        sections.campaign,
        sections.budget_use,
        sections.recent_cost,
    )
    return compare_spend_to_budget(
        build_sections(InputFolder(spark, data_dir), config, *selected_sections)
    )


@defaults_to_today
def page_budget_reallocation(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return recommended moves of unused budget, flagging sources that would be overdrawn."""
    extra_sections = (sections.campaign, sections.move_source, sections.move_source_id)
    return budget_moves(
        build_converted_uplift(spark, data_dir, config, *extra_sections), config
    )


@defaults_to_today
def page_target_adjustment(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return recommended CPA and ROAS targets with current targets, results and predicted uplift."""
    extra_sections = (sections.campaign, sections.bidding, sections.recent_results)
    return get_target_adjustments(
        build_converted_uplift(spark, data_dir, config, *extra_sections)
    )


@defaults_to_today
def page_account_rollup(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Roll up recommendations, campaigns and uplift by account, by manager and overall."""
    return account_rollup(build_converted_uplift(spark, data_dir, config), config)


@defaults_to_today
def page_currency_totals(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Sum spend and proposed cost increase by account currency, including those with no rate."""
    selected_sections = (
        sections.account,
        sections.uplift,
        sections.recent_cost,
        sections.exchange_rate,
    )
    return currency_totals(
        build_sections(InputFolder(spark, data_dir), config, *selected_sections), config
    )


@defaults_to_today
def top_opportunities(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return each manager's top ten campaigns by predicted gain in weekly conversion value."""
    return get_top_campaigns_by_gain(
        build_converted_uplift(spark, data_dir, config), config
    )
