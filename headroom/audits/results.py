"""Audit stored campaign stats for restatements and double-counted spend."""

from pyspark.sql import DataFrame, SparkSession

from headroom.config import RunConfig, defaults_to_today
from headroom.functions.literals import literal
from headroom.functions.numbers import total, micros_to_units
from headroom.operators.frames import over_clause, project, union_by_name, aggregate_by
from headroom.operators.joins import lookup_join
from headroom.plans.deliveries import SHARD_DAY, newest_deliveries, usable_rows
from headroom.plans.keys import ACCOUNT, CAMPAIGN
from headroom.plans.results import aggregate_measures, with_measures
from headroom.sources.tables import read_table


def restatements(
    stats: DataFrame, deliveries: DataFrame, config: RunConfig
) -> DataFrame:
    """Compare each replaced day's cost, conversions and campaigns before and after the reload."""
    replaced_days, new_stats = newest_deliveries(
        usable_rows(deliveries, config.refresh_window)
    )
    in_window = stats.filter(config.refresh_window.covers("segments_date"))
    old_stats = lookup_join(in_window, replaced_days, SHARD_DAY, "left_semi")
    combined = union_by_name(
        [
            project(old_stats, "*", is_new="false"),
            project(new_stats, "*", is_new="true"),
        ]
    )

    side_filters = {"old": "NOT is_new", "new": "is_new"}
    per_campaign = aggregate_by(
        with_measures(combined),
        [*CAMPAIGN, *SHARD_DAY],
        added="bool_and(is_new)",
        removed="NOT bool_or(is_new)",
        **{
            f"{side}_micros": total("cost_micros", condition)
            for side, condition in side_filters.items()
        },
        **{
            f"{side}_count": total("conversions", condition)
            for side, condition in side_filters.items()
        },
    )
    return aggregate_by(
        per_campaign,
        ["segments_date"],
        age_days=f"CAST(datediff({literal(config.as_of)}, segments_date) AS BIGINT)",
        shard_count="count(DISTINCT shard)",
        **{
            f"{side}_cost": micros_to_units(f"sum({side}_micros)")
            for side in side_filters
        },
        **{f"{side}_conversions": f"sum({side}_count)" for side in side_filters},
        campaigns_added="count_if(added)",
        campaigns_removed="count_if(removed)",
    )


def shard_overlaps(stats: DataFrame) -> DataFrame:
    """Return accounts with days reported by several managers, and the duplicated cost.

    The first aggregation leaves at most one row per account, day and shard, regardless of
    account size. The remaining steps share a single shuffle by account.
    """
    per_shard = aggregate_measures(stats, [*ACCOUNT, *SHARD_DAY]).repartition(*ACCOUNT)
    shard_rank = f"row_number() {over_clause([*ACCOUNT, 'segments_date'], 'shard')}"
    return aggregate_by(
        project(per_shard, "*", copy=shard_rank),
        ACCOUNT,
        shards="array_join(sort_array(collect_set(shard)), ',')",
        overlap_days="count_if(copy = 2)",
        reported_cost=micros_to_units(total("cost_micros")),
        single_cost=micros_to_units(total("cost_micros", "copy = 1")),
        surplus_cost=micros_to_units(total("cost_micros", "copy > 1")),
    ).filter("overlap_days > 0")


@defaults_to_today
def restatement_audit(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Measure how much the daily reload changes cost and conversions, by data age in days."""
    stats = read_table(spark, data_dir, "campaign_stats")
    return restatements(stats, read_table(spark, data_dir, "stats_deliveries"), config)


def shard_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts reported by several managers, with their double-counted spend."""
    return shard_overlaps(read_table(spark, data_dir, "campaign_stats"))
