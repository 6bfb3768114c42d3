"""Portfolio bid strategies, which set one target for several campaigns."""

from pyspark.sql import DataFrame, SparkSession

from headroom.config import RunConfig
from headroom.functions.literals import literal
from headroom.functions.targets import target_columns, target_cpa, target_roas
from headroom.operators.frames import project, union_by_name
from headroom.operators.joins import lookup_join
from headroom.operators.newest import get_latest_snapshots
from headroom.plans.keys import rename_keys_for_report
from headroom.plans.metrics import aggregate_metrics_by_period
from headroom.sources.tables import Inputs, read_table


def _normalize_strategy_report(report: DataFrame, ownership: str) -> DataFrame:
    return project(
        report,
        "segments_date",
        "shard",
        *target_columns("bidding_strategy"),
        strategy_id="bidding_strategy_id",
        strategyName="bidding_strategy_name",
        strategyType="bidding_strategy_type",
        ownership=literal(ownership),
    )


def get_current_strategies(
    account_report: DataFrame, manager_report: DataFrame | None = None
) -> DataFrame:
    """Return the latest row per strategy across the account report and optional manager report.

    Ties on date prefer the account report, then the lowest shard.
    """
    reports = {"LOCAL": account_report, "MANAGER": manager_report}
    snapshots = union_by_name(
        _normalize_strategy_report(df, ownership)
        for ownership, df in reports.items()
        if df is not None
    )
    return project(
        get_latest_snapshots(
            snapshots, ["strategy_id"], "segments_date", "ownership != 'LOCAL', shard"
        ),
        "strategy_id",
        "strategyName",
        "strategyType",
        targetCpa=target_cpa("bidding_strategy"),
        targetRoas=target_roas("bidding_strategy"),
        ownership="ownership",
    )


def split_reports(combined_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a combined table into the account report and the manager report."""
    return combined_df.filter("NOT from_manager_report"), combined_df.filter(
        "from_manager_report"
    )


def with_bidding(campaigns: DataFrame, inputs: Inputs, config: RunConfig) -> DataFrame:
    """Add the portfolio strategy, campaign-level targets and recent lost impression shares."""
    metrics = aggregate_metrics_by_period(
        inputs["campaign_metrics"], config, {"": config.recent}
    )
    strategies = get_current_strategies(*split_reports(inputs["bid_strategies"]))
    campaigns_with_metrics = lookup_join(campaigns, metrics, ["campaign_id"])
    return lookup_join(campaigns_with_metrics, strategies, ["strategy_id"])


def portfolio_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row and targets for each account- or manager-owned bid strategy."""
    reports = split_reports(read_table(spark, data_dir, "bid_strategies"))
    return rename_keys_for_report(get_current_strategies(*reports))
