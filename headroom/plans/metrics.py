"""Campaign-level targets, lost impression shares and video views.

The metrics report has no account column, so everything here is keyed by campaign id alone.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from headroom.config import Period, RunConfig, defaults_to_today
from headroom.functions.numbers import (
    first_nonzero,
    parse_integer,
    micros,
    number,
    micros_to_units,
    window_sum,
)
from headroom.functions.targets import target_columns, target_cpa, target_roas
from headroom.operators.frames import project, aggregate_by
from headroom.operators.newest import first_per_key, deduplicate_snapshots
from headroom.plans.keys import rename_keys_for_report
from headroom.sources.tables import read_table

BUDGET_LOST_SHARE = number("metrics_search_budget_lost_impression_share")
RANK_LOST_SHARE = number("metrics_search_rank_lost_impression_share")

# A campaign is budget-limited on days it loses at least this search impression share to budget.
BUDGET_LIMITED_THRESHOLD = 0.1

_AVERAGED_METRICS = {
    "searchRankLostImpressionShare": RANK_LOST_SHARE,
    "searchBudgetLostImpressionShare": BUDGET_LOST_SHARE,
    "avgTargetCpa": micros_to_units(
        first_nonzero(micros("metrics_average_target_cpa_micros"))
    ),
    "avgTargetRoas": first_nonzero(number("metrics_average_target_roas")),
}


def get_lost_impression_shares(metrics: DataFrame) -> DataFrame:
    """Return each row's search impression shares lost to budget and to rank."""
    return project(
        metrics,
        "shard",
        "campaign_id",
        "segments_date",
        budget_lost_share=BUDGET_LOST_SHARE,
        rank_lost_share=RANK_LOST_SHARE,
    )


def get_current_targets(metrics: DataFrame) -> DataFrame:
    """Return each campaign's CPA and ROAS targets from the last day either was set, however old."""
    raw_targets = metrics.select(
        "campaign_id", "shard", "segments_date", *target_columns("campaign")
    )
    targets = project(
        deduplicate_snapshots(raw_targets, "segments_date"),
        "campaign_id",
        "shard",
        targetDate="segments_date",
        campaignTargetCpa=target_cpa("campaign"),
        campaignTargetRoas=target_roas("campaign"),
    )
    # Rows without a target sort last and are dropped afterwards. Spark would push an earlier
    # filter down to the scan, parsing every row instead of only the distinct ones.
    has_target = "coalesce(campaignTargetCpa, campaignTargetRoas) IS NOT NULL"
    latest = first_per_key(
        targets, ["campaign_id"], f"{has_target} DESC, targetDate DESC, shard"
    )
    return latest.filter(has_target).drop("shard")


def aggregate_metrics_by_period(
    metrics: DataFrame, config: RunConfig, periods: Mapping[str, Period]
) -> DataFrame:
    """Return targets and per-period metrics for each campaign with rows within the horizon.

    The keys of `periods` become column suffixes. All periods are aggregated in a single pass.
    """
    daily_metrics = project(
        metrics.filter(config.horizon.covers("segments_date")),
        "campaign_id",
        "segments_date",
        videoViews=parse_integer("metrics_video_trueview_views"),
        **_AVERAGED_METRICS,
    )
    agg_exprs = {}
    for suffix, period in periods.items():
        in_period = period.covers("segments_date")
        agg_exprs |= {
            name + suffix: f"avg(if({in_period}, {name}, NULL))"
            for name in _AVERAGED_METRICS
        }
        agg_exprs[f"videoViews{suffix}"] = window_sum("videoViews", in_period)
    summary = aggregate_by(daily_metrics, ["campaign_id"], **agg_exprs)
    return summary.join(
        get_current_targets(metrics).drop("targetDate"), "campaign_id", "left"
    )


def latest_campaign_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's latest valid CPA and ROAS targets."""
    return rename_keys_for_report(
        get_current_targets(read_table(spark, data_dir, "campaign_metrics"))
    )


@defaults_to_today
def campaign_metric_windows(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return mean lost shares and targets, and video views, over 30 days and the custom range."""
    metrics = read_table(spark, data_dir, "campaign_metrics")
    periods = {"30Days": config.recent, "Custom": config.custom_period}
    return aggregate_metrics_by_period(metrics, config, periods).selectExpr(
        "campaign_id AS campaignId",
        "campaignTargetCpa",
        "campaignTargetRoas",
        *(
            f"search{cause}LostImpressionShare{suffix}"
            for suffix in periods
            for cause in ("Rank", "Budget")
        ),
        "videoViews30Days",
        "videoViewsCustom AS videoViewsCustomRange",
        *(
            f"avgTarget{target}{suffix}"
            for suffix in periods
            for target in ("Cpa", "Roas")
        ),
    )
