"""Demand lost to budget limits, measured by lost search impression share."""

from pyspark.sql import DataFrame, SparkSession

from headroom.functions.literals import literal
from headroom.operators.frames import project, aggregate_by
from headroom.operators.runs import with_run_start
from headroom.operators.spans import SPAN_DAYS, join_spans, state_spans
from headroom.plans.metrics import BUDGET_LIMITED_THRESHOLD, get_lost_impression_shares
from headroom.plans.results import aggregate_campaign_days
from headroom.sources.tables import read_table

MIN_STREAK_DAYS = 3
# Below this impression share, extrapolating a day's metrics would only amplify noise.
MIN_IMPRESSION_SHARE = 0.0001


def _find_matching_spans(
    metrics: DataFrame, value_expr: str, condition: str
) -> DataFrame:
    """Return each campaign's date spans where `condition` holds and `value_expr` is constant.

    Most days have no share lost to budget or fail the condition. They get identical values, so
    they collapse into a few spans before the shuffle.
    """
    masked_expr = f"if({condition}, {value_expr}, NULL)"
    daily_values = project(
        get_lost_impression_shares(metrics),
        "campaign_id",
        "shard",
        "segments_date",
        value=masked_expr,
    )
    return state_spans(daily_values, ["campaign_id"], "segments_date").filter(
        "value IS NOT NULL"
    )


def limited_streaks(metrics: DataFrame) -> DataFrame:
    """Find streaks of consecutive budget-limited days. A missing day or invalid share ends one."""
    is_limited = f"budget_lost_share >= {literal(BUDGET_LIMITED_THRESHOLD)}"
    limited_spans = _find_matching_spans(metrics, "budget_lost_share", is_limited)
    streaks = aggregate_by(
        with_run_start(limited_spans, ["campaign_id"]),
        ["campaign_id", "run_start"],
        last_day="max(last_day)",
        day_count=f"sum({SPAN_DAYS})",
        mean_lost_share=f"sum(value * {SPAN_DAYS}) / sum({SPAN_DAYS})",
        peak_lost_share="max(value)",
    )
    qualifying_streaks = streaks.filter(f"day_count >= {MIN_STREAK_DAYS}")
    return qualifying_streaks.withColumnRenamed("run_start", "first_day")


def missed_demand(stats: DataFrame, metrics: DataFrame) -> DataFrame:
    """Estimate the impressions and conversions that each campaign lost to budget limits.

    Each day's metrics are extrapolated from the impression share won, assuming that the share lost
    to budget would have performed equally well.
    """
    won_share = "(1 - budget_lost_share - rank_lost_share)"
    scale_factors = _find_matching_spans(
        metrics,
        f"budget_lost_share / {won_share}",
        f"{won_share} > {literal(MIN_IMPRESSION_SHARE)}",
    )
    # Force a sort-merge join: the factors grow with the fact table, whose files compress so well
    # that Spark might otherwise broadcast them.
    return aggregate_by(
        join_spans(
            aggregate_campaign_days(stats),
            scale_factors.hint("merge"),
            ["campaign_id"],
            "segments_date",
        ),
        ["customer_id", "campaign_id"],
        day_count="count(*)",
        impressions="sum(impressions)",
        conversions="sum(conversions)",
        missed_impressions="sum(impressions * value)",
        missed_conversions="sum(conversions * value)",
    )


def budget_limited_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of days on which a campaign lost at least 10% impression share to budget."""
    return limited_streaks(read_table(spark, data_dir, "campaign_metrics"))


def missed_demand_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the impressions and conversions each campaign missed due to insufficient budget."""
    stats = read_table(spark, data_dir, "campaign_stats")
    return missed_demand(stats, read_table(spark, data_dir, "campaign_metrics"))
