"""Report column expressions, grouped into sections that declare their required lookups."""

from collections.abc import Callable
from dataclasses import dataclass

from headroom.config import RECENT_DAYS, WEEK_DAYS, Period, RunConfig
from headroom.functions.literals import literal
from headroom.functions.numbers import ratio
from headroom.functions.paths import campaign_link, link_id, recommendations_link
from headroom.functions.targets import effective_target
from headroom.plans.campaigns import FLAGS
from headroom.plans.recommendations import (
    IMPACT_FIELDS,
    RESOURCE_NAME_COLUMN,
    IMPACT_SCENARIOS,
    SOURCE_BUDGET_ID_COLUMN,
)
from headroom.report.lookups import Lookup

ColumnExprs = dict[str, str]

# Placeholder for columns that dashboards expect but no input provides.
_NULL_BIGINT = "CAST(NULL AS BIGINT)"
_TARGETS = ("Cpa", "Roas")


@dataclass(frozen=True)
class Section:
    needs: Lookup
    formulas: Callable[[RunConfig], ColumnExprs]


def section(
    required_lookups: Lookup = Lookup.NONE,
) -> Callable[[Callable[[RunConfig], ColumnExprs]], Section]:
    return lambda build_exprs: Section(required_lookups, build_exprs)


def _range_suffix(config: RunConfig) -> str:
    return f"From{config.custom_range.start_offset}To{config.custom_range.end_offset}"


def fact_periods(config: RunConfig) -> dict[str, Period]:
    """Return the fact aggregation periods, keyed by the column suffix that sections expect."""
    return {"30Days": config.recent, _range_suffix(config): config.custom_period}


def _passthrough_exprs(*names: str) -> ColumnExprs:
    return {name: name for name in names}


def _efficiency_exprs(
    cost: str, conversions: str, conversion_value: str
) -> ColumnExprs:
    return {"Cpa": ratio(cost, conversions), "Roas": ratio(conversion_value, cost)}


def _actual_efficiency_exprs(suffix: str) -> ColumnExprs:
    return _efficiency_exprs(
        f"cost{suffix}", f"conversions{suffix}", f"conversionsValue{suffix}"
    )


def _avg_target_expr(target: str, suffix: str) -> str:
    return f"coalesce(avgTarget{target}{suffix}, {effective_target(target)})"


def _period_result_exprs(label: str, suffix: str, days: int) -> ColumnExprs:
    """Build the result expressions shared by the 30-day and custom range sections."""
    cost_column = f"cost{suffix}"
    metric_exprs = {
        "Cost": cost_column,
        "Conversions": f"conversions{suffix}",
        "ConversionsValue": f"conversionsValue{suffix}",
        **_actual_efficiency_exprs(suffix),
        "AvgCpm": f"{ratio(cost_column, f'impressions{suffix}')} * 1000",
        "AvgCpv": ratio(cost_column, f"videoViews{suffix}"),
        "UniqueUsers": _NULL_BIGINT,
        **{
            f"AvgTarget{target}": _avg_target_expr(target, suffix)
            for target in _TARGETS
        },
        "SearchRankLostImpressionShare": f"searchRankLostImpressionShare{suffix}",
        "SearchBudgetLostImpressionShare": f"searchBudgetLostImpressionShare{suffix}",
    }
    # Scale predicted weekly conversions to the period and multiply by its value per conversion.
    value_per_conversion = ratio(
        metric_exprs["ConversionsValue"], metric_exprs["Conversions"]
    )
    projected_value = (
        f"{value_per_conversion} * potentialConversions * {literal(days / WEEK_DAYS)}"
    )
    return {
        **{f"campaign{label}{name}": expr for name, expr in metric_exprs.items()},
        f"campaignCalculated{label}PotentialConversionValue": projected_value,
    }


@section()
def identity(config: RunConfig) -> ColumnExprs:
    return {
        "recommendationId": RESOURCE_NAME_COLUMN,
        "recommendationNumber": "recommendationNumber",
        "accountId": "customer_id",
        "recommendationType": "recommendation_type",
        "campaignId": "campaign_id",
    }


@section()
def run_time(config: RunConfig) -> ColumnExprs:
    return {"timestamp": literal(config.timestamp)}


@section()
def links(config: RunConfig) -> ColumnExprs:
    return {
        "recommendationsDetailsUrl": recommendations_link(
            config.console_url, link_id(RESOURCE_NAME_COLUMN)
        ),
        "campaignUrl": campaign_link(
            config.console_url, link_id(RESOURCE_NAME_COLUMN), "campaign_id"
        ),
    }


@section(Lookup.ACCOUNT)
def account(config: RunConfig) -> ColumnExprs:
    return _passthrough_exprs("mccId", "accountName", "currencyCode")


@section(Lookup.CAMPAIGN)
def campaign(config: RunConfig) -> ColumnExprs:
    return _passthrough_exprs("campaignName", "campaignType", "campaignSubType")


@section(Lookup.FLAGS)
def automation(config: RunConfig) -> ColumnExprs:
    return {flag: f"{flag} IS TRUE" for flag in FLAGS}


@section(Lookup.RESULTS)
def recent_cost(config: RunConfig) -> ColumnExprs:
    return {"campaign30DaysCost": "cost30Days"}


@section(Lookup.BUDGET | Lookup.RESULTS)
def budget_use(config: RunConfig) -> ColumnExprs:
    """Define budget utilization columns. A shared budget counts in full for each campaign."""
    attributes = ("Name", "Amount", "TotalAmount", "DeliveryMethod", "Type", "IsShared")
    monthly_budget = f"campaignBudgetAmount * {RECENT_DAYS}"
    return {
        **_passthrough_exprs(*(f"campaignBudget{attr}" for attr in attributes)),
        "campaignStatsYesterdayCost": "yesterdayCost",
        "campaignStats7DaysCost": "cost7Days",
        "campaignPercentageOfBudgetUsedYesterday": ratio(
            "yesterdayCost", "campaignBudgetAmount"
        ),
        "dailyBudget30Days": monthly_budget,
        "dailyBudgetDelta": f"{monthly_budget} - cost30Days",
    }


@section(Lookup.STRATEGY | Lookup.METRICS)
def bidding(config: RunConfig) -> ColumnExprs:
    exprs = {
        "campaignBiddingStrategyType": "campaignBiddingStrategyType",
        "portfolioStrategyResourceName": "portfolioResourceName",
        "campaignIsPortfolioBiddingStrategy": "portfolioResourceName IS NOT NULL",
        "campaignPortfolioBiddingStrategyName": "strategyName",
        "portfolioOwnerId": "ownership",
        "isLocallyOwnedPortfolio": "ownership <=> 'LOCAL'",
        "campaignPortfolioIsManagerOwned": "ownership <=> 'MANAGER'",
    }
    for target in _TARGETS:
        target_expr = effective_target(target)
        exprs[f"campaignBiddingTarget{target}"] = target_expr
        exprs[f"recommendationNewTarget{target}"] = (
            f"{target_expr} * target{target}Multiplier"
        )
    return exprs


@section(Lookup.RESULTS | Lookup.METRICS | Lookup.STRATEGY)
def recent_results(config: RunConfig) -> ColumnExprs:
    delta_exprs = {
        f"target{target}Delta": f"{actual} - {_avg_target_expr(target, '30Days')}"
        for target, actual in _actual_efficiency_exprs("30Days").items()
    }
    result_exprs = _period_result_exprs("30Days", "30Days", RECENT_DAYS)
    return (
        result_exprs | delta_exprs | {"campaign30DaysTargetChangesCount": _NULL_BIGINT}
    )


@section(Lookup.RESULTS | Lookup.METRICS | Lookup.STRATEGY)
def custom_results(config: RunConfig) -> ColumnExprs:
    period = config.custom_period
    return {
        **_period_result_exprs(
            "CustomRange", _range_suffix(config), (period.last - period.first).days
        ),
        "campaignCustomRangeStartDate": literal(period.first),
        "campaignCustomRangeEndDate": literal(period.last),
    }


@section()
def uplift(config: RunConfig) -> ColumnExprs:
    """Define uplift as potential minus base; the CPA and ROAS deltas are base minus potential."""
    exprs = _passthrough_exprs(
        "recommendationCurrentBudgetAmount", "recommendationNewBudgetAmount"
    )
    for scenario in IMPACT_SCENARIOS:
        weekly_exprs = {metric: scenario + metric for metric in IMPACT_FIELDS}
        weekly_exprs |= _efficiency_exprs(
            weekly_exprs["Cost"],
            weekly_exprs["Conversions"],
            weekly_exprs["ConversionsValue"],
        )
        exprs |= {
            f"recommendation{scenario.title()}{name}": expr
            for name, expr in weekly_exprs.items()
        }
    for target in _TARGETS:
        base, potential = (
            exprs[f"recommendation{scenario.title()}{target}"]
            for scenario in IMPACT_SCENARIOS
        )
        exprs[f"recommendation{target}Delta"] = f"{base} - {potential}"
    exprs["weeklyCostIncrease"] = "potentialCost - baseCost"
    exprs["newWeeklyConversions"] = "potentialConversions - baseConversions"
    return exprs


@section(Lookup.RATE)
def converted(config: RunConfig) -> ColumnExprs:
    """Convert the amounts that dashboards sum across accounts, using the latest exchange rate."""
    uplift_exprs = uplift.formulas(config)
    amount_columns = (
        "recommendationCurrentBudgetAmount",
        "recommendationNewBudgetAmount",
        "recommendationBaseConversionsValue",
        "recommendationPotentialConversionsValue",
        "weeklyCostIncrease",
    )
    return _passthrough_exprs("currencyCodeGlobal") | {
        f"{name}Global": ratio(uplift_exprs[name], "rate") for name in amount_columns
    }


@section(Lookup.SOURCE_BUDGET)
def move_source(config: RunConfig) -> ColumnExprs:
    attributes = ("Name", "DeliveryMethod", "IsShared", "Amount")
    return {
        "moveBudgetSourceCampaigns": "sourceCampaignNames",
        **{
            f"moveBudgetSourceBudget{attr}": f"source_budget.campaignBudget{attr}"
            for attr in attributes
        },
    }


@section(Lookup.SOURCE_PERIOD)
def move_source_period(config: RunConfig) -> ColumnExprs:
    return {"moveBudgetSourceBudgetType": "source_period"}


@section()
def move_source_id(config: RunConfig) -> ColumnExprs:
    """Expose the source budget ID, which the reallocation page groups moves by. Not published."""
    return _passthrough_exprs(SOURCE_BUDGET_ID_COLUMN)


@section(Lookup.RATE)
def exchange_rate(config: RunConfig) -> ColumnExprs:
    """Expose the exchange rate for the currency page. Not part of the published report."""
    return _passthrough_exprs("rate")


PUBLISHED_SECTIONS = (
    identity,
    run_time,
    links,
    account,
    campaign,
    automation,
    budget_use,
    bidding,
    recent_results,
    custom_results,
    uplift,
    converted,
    move_source,
    move_source_period,
)
