"""Compute daily spend per account and overspend alerts per budget from streamed campaign stats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from headroom.functions.numbers import total, micros_to_units
from headroom.operators.frames import project, aggregate_by
from headroom.operators.joins import lookup_join, build_sized_lookup
from headroom.plans.budgets import get_current_amounts
from headroom.plans.campaigns import get_current_campaigns
from headroom.plans.keys import BUDGET, CAMPAIGN
from headroom.plans.results import with_measures
from headroom.sources.tables import read_table, stream_table
from headroom.sources.versioned import VersionedTable
from headroom.streaming.fold import AppendSink, get_sink_table

# A budget may spend up to this multiple of its daily amount on a single day.
OVERSPEND_FACTOR = 2

DAILY_SPEND_SCHEMA = {
    "customer_id": "bigint",
    "segments_date": "date",
    "row_count": "bigint",
    "cost_micros": "double",
    "conversions": "double",
    "impressions": "bigint",
    "late_rows": "bigint",
}
BUDGET_DAYS_SCHEMA = {
    "customer_id": "bigint",
    "budget_id": "bigint",
    "shard": "string",
    "segments_date": "date",
    "amount_micros": "double",
    "cost_micros": "double",
}

_ACCOUNT_DAY_KEYS = ["customer_id", "segments_date"]
_SHARD_DAY_KEYS = ["shard", "segments_date"]


def _aggregate_account_days(rows: DataFrame) -> DataFrame:
    sum_exprs = {
        name: total(name)
        for name in DAILY_SPEND_SCHEMA
        if name not in _ACCOUNT_DAY_KEYS
    }
    return aggregate_by(rows, _ACCOUNT_DAY_KEYS, **sum_exprs)


def _aggregate_budget_days(rows: DataFrame) -> DataFrame:
    agg_exprs = {
        "amount_micros": "max(amount_micros)",
        "cost_micros": total("cost_micros"),
    }
    return aggregate_by(rows, [*BUDGET, *_SHARD_DAY_KEYS], **agg_exprs)


def start_daily_spend(
    stats: DataFrame, table: VersionedTable, every: str | None = None
) -> StreamingQuery:
    """Maintain daily totals per account in `table`. Late-arriving rows are never dropped."""
    table.create(DAILY_SPEND_SCHEMA)
    count_exprs = {
        "row_count": "1",
        "late_rows": "if(datediff(ingest_date, segments_date) > 1, 1, 0)",
    }
    stream_df = project(with_measures(stats), "*", **count_exprs).select(
        *DAILY_SPEND_SCHEMA
    )
    return AppendSink(table, _aggregate_account_days, _aggregate_account_days).start(
        stream_df, every
    )


def read_daily_spend(table: VersionedTable) -> DataFrame:
    return _aggregate_account_days(table.read()).selectExpr(
        "customer_id",
        "segments_date",
        "row_count",
        f"{micros_to_units('cost_micros')} AS cost",
        "conversions",
        "impressions",
        "late_rows",
    )


def get_campaign_budget_limits(campaigns: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return each current campaign's budget and daily `amount_micros`, if that is positive."""
    current_campaigns_df = get_current_campaigns(campaigns, "budget_id")
    limits = lookup_join(
        current_campaigns_df,
        get_current_amounts(budgets).drop("amount"),
        BUDGET,
        "inner",
    )
    return limits.filter("amount_micros > 0")


def start_overspend_alerts(
    stats: DataFrame, limits: DataFrame, table: VersionedTable, every: str | None = None
) -> StreamingQuery:
    """Maintain the cost and budget amount per budget, shard and date in `table`.

    Shards are aggregated separately so that spend duplicated across manager accounts does not
    trigger a false alert. Alerts are based on cumulative cost, so a refund can clear one.
    """
    table.create(BUDGET_DAYS_SCHEMA)
    limits_lookup = build_sized_lookup(limits)

    def summarize_batch(batch_df: DataFrame) -> DataFrame:
        if not limits_lookup.is_broadcast:
            batch_df = aggregate_by(
                batch_df,
                [*CAMPAIGN, *_SHARD_DAY_KEYS],
                cost_micros=total("cost_micros"),
            )
        return _aggregate_budget_days(
            lookup_join(batch_df, limits_lookup.rows, CAMPAIGN, "inner")
        )

    stream_df = with_measures(stats).select(*CAMPAIGN, *_SHARD_DAY_KEYS, "cost_micros")
    return AppendSink(table, summarize_batch, _aggregate_budget_days).start(
        stream_df, every
    )


def read_overspend_alerts(table: VersionedTable) -> DataFrame:
    return project(
        _aggregate_budget_days(table.read()).filter(
            f"cost_micros > {OVERSPEND_FACTOR} * amount_micros"
        ),
        "customer_id",
        "budget_id",
        "shard",
        "segments_date",
        amount=micros_to_units("amount_micros"),
        cost=micros_to_units("cost_micros"),
    )


def stream_daily_spend(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Stream all available campaign stats and return daily spend and performance per account."""
    table = get_sink_table(spark, path)
    start_daily_spend(
        stream_table(spark, data_dir, "campaign_stats"), table
    ).awaitTermination()
    return read_daily_spend(table)


def stream_overspend_alerts(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Return the budgets and dates where streamed spend exceeds twice the current daily amount."""
    table = get_sink_table(spark, path)
    limits = get_campaign_budget_limits(
        *(read_table(spark, data_dir, name) for name in ("campaigns", "budgets"))
    )
    stats = stream_table(spark, data_dir, "campaign_stats")
    start_overspend_alerts(stats, limits, table).awaitTermination()
    return read_overspend_alerts(table)
