"""Campaign cost and performance, aggregated by day and by reporting period.

Results are additive facts: the report sums duplicate rows, including those from a second manager.
Comparisons against a budget or a prediction use the `aggregate_deduplicated_*` variants instead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from headroom.config import Period, RunConfig, defaults_to_today
from headroom.functions.literals import literal
from headroom.functions.numbers import micros, total, micros_to_units, window_sum
from headroom.operators.frames import project, aggregate_by
from headroom.operators.joins import max_broadcast_rows, lookup_join, build_sized_lookup
from headroom.operators.newest import first_per_key
from headroom.plans.keys import (
    ACCOUNT,
    CAMPAIGN,
    CAMPAIGN_DAY_KEYS,
    rename_keys_for_report,
)
from headroom.sources.tables import read_table

_MEASURES = {
    "cost_micros": micros("metrics_cost_micros"),
    "conversions": "metrics_conversions",
    "conversion_value": "metrics_conversions_value",
    "impressions": "metrics_impressions",
}


def with_measures(stats: DataFrame) -> DataFrame:
    """Add numeric `cost_micros`, `conversions`, `conversion_value` and `impressions` columns."""
    return project(stats, "*", **_MEASURES)


def aggregate_measures(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the four measures by `keys`, treating null and unparseable values as 0."""
    return aggregate_by(
        with_measures(stats), keys, **{name: total(name) for name in _MEASURES}
    )


def aggregate_campaign_days(stats: DataFrame) -> DataFrame:
    """Aggregate by account, campaign and day, so the date range bounds a campaign's row count."""
    return aggregate_measures(stats, CAMPAIGN_DAY_KEYS)


def aggregate_deduplicated_campaign_days(stats: DataFrame) -> DataFrame:
    """Like `aggregate_campaign_days`, but deduplicate days reported by multiple managers."""
    per_shard = aggregate_measures(stats, [*CAMPAIGN_DAY_KEYS, "shard"]).repartition(
        *CAMPAIGN
    )
    return first_per_key(per_shard, CAMPAIGN_DAY_KEYS, "shard").drop("shard")


def aggregate_campaign_totals(stats: DataFrame, period: Period) -> DataFrame:
    """Sum the measures within `period` by account and campaign."""
    return aggregate_measures(stats.filter(period.covers("segments_date")), CAMPAIGN)


def aggregate_deduplicated_campaign_totals(
    stats: DataFrame, period: Period
) -> DataFrame:
    """Like `aggregate_campaign_totals`, but deduplicate days reported by multiple managers."""
    daily_stats = aggregate_deduplicated_campaign_days(
        stats.filter(period.covers("segments_date"))
    )
    return aggregate_by(
        daily_stats, CAMPAIGN, **{name: f"sum({name})" for name in _MEASURES}
    )


def get_last_complete_days(stats: DataFrame, config: RunConfig) -> DataFrame:
    """Return each account's latest date with results before the run date, as `yesterdayDate`."""
    complete_stats = stats.filter(f"segments_date < {literal(config.as_of)}")
    return aggregate_by(complete_stats, ACCOUNT, yesterdayDate="max(segments_date)")


def aggregate_results_by_period(
    stats: DataFrame, config: RunConfig, periods: Mapping[str, Period]
) -> DataFrame:
    """Return the latest costs and per-period totals for each campaign with rows in the horizon.

    `periods` is keyed by output column suffix. All sums are computed in a single pass; only each
    account's last complete day needs a separate scan, which reads just two columns.
    """
    horizon_stats = stats.filter(config.horizon.covers("segments_date"))
    last_days = build_sized_lookup(get_last_complete_days(horizon_stats, config))
    agg_exprs = {
        "cost7Days": window_sum("cost_micros", config.last_week.covers("segments_date"))
    }
    for suffix, period in periods.items():
        in_period = period.covers("segments_date")
        agg_exprs |= {
            f"cost{suffix}": window_sum("cost_micros", in_period),
            f"conversions{suffix}": window_sum("conversions", in_period),
            f"conversionsValue{suffix}": window_sum("conversion_value", in_period),
            f"impressions{suffix}": window_sum("impressions", in_period),
        }

    facts = with_measures(horizon_stats)
    if not last_days.is_broadcast:
        tagged_facts = _with_candidate_day(facts, last_days.rows)
        facts = aggregate_by(
            tagged_facts,
            [*CAMPAIGN, "candidate_day"],
            cost_micros="sum(cost_micros)",
            **agg_exprs,
        ).withColumnRenamed("candidate_day", "segments_date")
        agg_exprs = {name: f"sum({name})" for name in agg_exprs}
    joined_df = lookup_join(facts, last_days.rows, ACCOUNT)

    agg_exprs = {
        "yesterdayCost": window_sum("cost_micros", "segments_date = yesterdayDate"),
        **agg_exprs,
    }
    cost_columns = [
        "yesterdayCost",
        "cost7Days",
        *(f"cost{suffix}" for suffix in periods),
    ]
    agg_exprs |= {name: micros_to_units(agg_exprs[name]) for name in cost_columns}
    return aggregate_by(joined_df, CAMPAIGN, **agg_exprs).select(
        "customer_id", "campaign_id", *agg_exprs
    )


def _with_candidate_day(facts: DataFrame, last_days: DataFrame) -> DataFrame:
    """Add `candidate_day`: the row's date if it may be the account's last complete day, else null.

    This lets a campaign's other days be pre-aggregated into one row before any shuffle. Accounts
    are hashed into as many buckets as can be broadcast, each with a bitmask of its accounts' last
    days. As in a Bloom filter, there are no false negatives; a false positive costs one extra row.
    """
    num_buckets = max_broadcast_rows(facts.sparkSession, columns=2)
    if num_buckets < 1:
        return project(facts, "*", candidate_day="segments_date")

    def day_bit_expr(date_column: str) -> str:
        return f"shiftleft(1L, pmod(unix_date({date_column}), 64))"

    bucket_expr = f"pmod(hash(customer_id), {num_buckets})"
    bucketed_days = project(last_days, "*", bucket=bucket_expr)
    bitmasks = aggregate_by(
        bucketed_days, ["bucket"], day_bits=f"bit_or({day_bit_expr('yesterdayDate')})"
    )
    joined_df = project(facts, "*", bucket=bucket_expr).join(
        broadcast(bitmasks), "bucket", "left"
    )
    is_candidate = f"(day_bits & {day_bit_expr('segments_date')}) != 0"
    return project(
        joined_df, "*", candidate_day=f"if({is_candidate}, segments_date, NULL)"
    )


@defaults_to_today
def latest_complete_day(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    """Return each account's latest reported date before the run date, and its lag in days."""
    last_days = get_last_complete_days(
        read_table(spark, data_dir, "campaign_stats"), config
    )
    lag_expr = f"CAST(datediff({literal(config.yesterday)}, yesterdayDate) AS BIGINT)"
    return rename_keys_for_report(project(last_days, "*", daysBehind=lag_expr))


@defaults_to_today
def rolling_metrics(spark: SparkSession, data_dir: str, config: RunConfig) -> DataFrame:
    """Return each campaign's results for yesterday, 7 days, 30 days and the custom range."""
    stats = read_table(spark, data_dir, "campaign_stats")
    periods = {"30Days": config.recent, "CustomRange": config.custom_period}
    return rename_keys_for_report(aggregate_results_by_period(stats, config, periods))
