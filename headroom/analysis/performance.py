"""Performance aggregated across campaigns: a dashboard cube, portfolio totals and benchmarks."""

from pyspark.sql import DataFrame, SparkSession

from headroom.config import RunConfig, defaults_to_today
from headroom.functions.numbers import ratio, total, micros_to_units
from headroom.operators.frames import to_aliased_columns, project, aggregate_by
from headroom.operators.joins import lookup_join
from headroom.plans.accounts import get_current_accounts
from headroom.plans.campaigns import get_current_campaigns
from headroom.plans.keys import ACCOUNT, CAMPAIGN, rename_keys_for_report
from headroom.plans.rates import get_accounts_with_rates
from headroom.plans.results import (
    aggregate_campaign_days,
    aggregate_campaign_totals,
    with_measures,
)
from headroom.plans.strategies import get_current_strategies, split_reports
from headroom.sources.tables import InputFolder, Inputs, read_table

# Distinct counts use 2^14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate percentiles have a relative rank error of at most 1/1000.
PERCENTILE_ACCURACY = 1000
PERCENTILES = (10, 50, 90, 99)


def _with_channel(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    with_type = lookup_join(
        df, get_current_campaigns(campaigns, "campaignType"), CAMPAIGN
    )
    return project(with_type, "*", channel="coalesce(campaignType, 'UNKNOWN')")


def results_cube(inputs: Inputs, config: RunConfig) -> DataFrame:
    """Build a cube of converted cost and metrics over month, channel and device.

    Facts are pre-aggregated by campaign, month and device before the joins and the expansion into
    eight grouping sets. `left_out` is the grouping id bitmask: month = 4, channel = 2, device = 1.
    """
    stats = project(
        inputs["campaign_stats"], "*", month="trunc(segments_date, 'month')"
    )
    facts = aggregate_by(
        with_measures(stats),
        [*CAMPAIGN, "month", "segments_device"],
        fact_rows="count(*)",
        cost_rows="count(cost_micros)",
        **{name: total(name) for name in ("cost_micros", "conversions", "impressions")},
    )
    with_rates = lookup_join(
        facts, get_accounts_with_rates(inputs, config.currency), ACCOUNT
    )
    with_dimensions = project(
        _with_channel(with_rates, inputs["campaigns"]),
        "*",
        stat_month="date_format(month, 'yyyy-MM')",
        device="coalesce(segments_device, 'UNKNOWN')",
    )
    dimensions = ["stat_month", "channel", "device"]
    measures = {
        "campaign_count": "count(DISTINCT campaign_id)",
        config.converted("cost"): total(ratio(micros_to_units("cost_micros"), "rate")),
        "conversions": "sum(conversions)",
        "impressions": "sum(impressions)",
        "unconverted_rows": "sum(fact_rows - if(rate != 0, cost_rows, 0))",
    }
    cube = with_dimensions.cube(*dimensions).agg(
        *to_aliased_columns(left_out="grouping_id()", **measures)
    )
    return cube.selectExpr(
        "left_out", *(f"coalesce({d}, 'ALL') {d}" for d in dimensions), *measures
    )


def portfolio_results(inputs: Inputs, config: RunConfig) -> DataFrame:
    """Compare recent campaign performance with targets, per portfolio strategy and currency."""
    strategies = get_current_strategies(*split_reports(inputs["bid_strategies"]))
    campaigns = get_current_campaigns(inputs["campaigns"], "strategy_id")
    campaign_totals = aggregate_campaign_totals(inputs["campaign_stats"], config.recent)
    with_totals = campaigns.join(campaign_totals, CAMPAIGN, "left")
    portfolio_campaigns = lookup_join(with_totals, strategies, ["strategy_id"], "inner")
    with_currency = lookup_join(
        portfolio_campaigns, get_current_accounts(inputs["ad_accounts"]), ACCOUNT
    )
    totals = aggregate_by(
        project(with_currency, "*", currency="coalesce(currencyCode, 'UNKNOWN')"),
        ["strategy_id", "currency", "ownership", "targetCpa", "targetRoas"],
        campaign_count="count(*)",
        account_count="count(DISTINCT customer_id)",
        cost=micros_to_units(total("cost_micros")),
        conversions=total("conversions"),
        conversion_value=total("conversion_value"),
    )
    return project(
        rename_keys_for_report(totals),
        "*",
        cpa_gap=f"{ratio('cost', 'conversions')} - targetCpa",
        roas_gap=f"{ratio('conversion_value', 'cost')} - targetRoas",
    )


def serving_counts(stats: DataFrame) -> DataFrame:
    """Estimate distinct serving campaigns and accounts by manager and week, with totals.

    Totals merge the per-group HyperLogLog sketches, which avoids double counting and a second scan
    of the fact table.
    """
    with_week = project(stats, "*", monday="trunc(segments_date, 'week')")
    serving = with_week.filter("metrics_impressions > 0")
    dimensions = ["shard", "monday"]
    id_cols = {"campaign_estimate": "campaign_id", "account_estimate": "customer_id"}
    sketches = aggregate_by(
        aggregate_by(
            serving, [*CAMPAIGN, *dimensions], impressions="sum(metrics_impressions)"
        ),
        dimensions,
        impressions="sum(impressions)",
        **{
            name: f"hll_sketch_agg({column}, {SKETCH_BITS})"
            for name, column in id_cols.items()
        },
    )
    estimate_exprs = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in id_cols
    }
    totals = sketches.cube(*dimensions).agg(
        *to_aliased_columns(impressions="sum(impressions)", **estimate_exprs)
    )
    return totals.selectExpr(
        "coalesce(shard, 'ALL') AS shard",
        "coalesce(CAST(monday AS STRING), 'ALL') AS week",
        "impressions",
        *id_cols,
    )


def roas_percentiles(stats: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Estimate percentiles of campaigns' daily return on ad spend (ROAS), by channel and month."""
    daily_roas = project(
        aggregate_campaign_days(stats).filter(
            "cost_micros > 0 AND conversion_value > 0"
        ),
        *CAMPAIGN,
        month_start="trunc(segments_date, 'month')",
        roas=ratio("conversion_value", micros_to_units("cost_micros")),
    )
    fractions = ", ".join(f"{percent / 100}D" for percent in PERCENTILES)
    quantiles = aggregate_by(
        _with_channel(daily_roas, campaigns),
        ["channel", "month_start"],
        day_count="count(*)",
        estimates=f"percentile_approx(roas, array({fractions}), {PERCENTILE_ACCURACY})",
    )
    percentile_exprs = {
        f"p{percent}": f"estimates[{i}]" for i, percent in enumerate(PERCENTILES)
    }
    return project(quantiles, "channel", "month_start", "day_count", **percentile_exprs)


@defaults_to_today
def performance_cube(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return converted spend and metrics for every combination of month, channel and device."""
    return results_cube(InputFolder(spark, data_dir), config)


@defaults_to_today
def portfolio_performance(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Compare each portfolio strategy's targets with the 30-day performance of its campaigns."""
    return portfolio_results(InputFolder(spark, data_dir), config)


def approx_active_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct serving campaigns and accounts per manager and week, with totals."""
    return serving_counts(read_table(spark, data_dir, "campaign_stats"))


def approx_roas_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily ROAS quantiles per channel and month, as a benchmark for targets."""
    stats = read_table(spark, data_dir, "campaign_stats")
    return roas_percentiles(stats, read_table(spark, data_dir, "campaigns"))
