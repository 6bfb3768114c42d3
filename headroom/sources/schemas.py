"""Schema definitions for all input tables.

Reports deliver most numeric values as strings. `shard` identifies the manager account a row was
ingested from, and `ingest_date` is the date of that load.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Ordered mapping of column name to Spark SQL type.
ColumnTypes = Mapping[str, str]


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def to_ddl(columns: ColumnTypes) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def conform(df: DataFrame, columns: ColumnTypes, table_name: str) -> DataFrame:
    """Validate that `df` has all `columns` with the expected types, then select them."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in columns.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
    return df.select(*columns)


@dataclass(frozen=True)
class Table:
    """An input table definition. The first column is the entity key; `day` is the date column."""

    name: str
    day: str
    columns: ColumnTypes

    @property
    def entity(self) -> str:
        return next(iter(self.columns))

    def conform(self, df: DataFrame) -> DataFrame:
        return conform(df, self.columns, self.name)


_SNAPSHOT_COLUMNS = {"shard": "string", "ingest_date": "date"}

RESULT_COLUMNS = {
    "customer_id": "bigint",
    "campaign_id": "bigint",
    "segments_date": "date",
    "segments_device": "string",
    "segments_ad_network_type": "string",
    "metrics_cost_micros": "string",
    "metrics_conversions": "double",
    "metrics_conversions_value": "double",
    "metrics_impressions": "bigint",
    "shard": "string",
}

AD_ACCOUNTS = Table(
    "ad_accounts",
    "ingest_date",
    {
        "customer_id": "bigint",
        "customer_descriptive_name": "string",
        "customer_currency_code": "string",
        **_SNAPSHOT_COLUMNS,
    },
)

CAMPAIGNS = Table(
    "campaigns",
    "ingest_date",
    {
        "campaign_id": "bigint",
        "customer_id": "bigint",
        "campaign_name": "string",
        "campaign_advertising_channel_type": "string",
        "campaign_advertising_channel_sub_type": "string",
        "campaign_bidding_strategy_type": "string",
        "campaign_campaign_budget": "string",
        "campaign_bidding_strategy": "string",
        **_SNAPSHOT_COLUMNS,
    },
)

BUDGETS = Table(
    "budgets",
    "ingest_date",
    {
        "campaign_budget_id": "bigint",
        "customer_id": "bigint",
        "campaign_budget_name": "string",
        "campaign_budget_amount_micros": "string",
        "campaign_budget_total_amount_micros": "string",
        "campaign_budget_delivery_method": "string",
        "campaign_budget_explicitly_shared": "boolean",
        **_SNAPSHOT_COLUMNS,
    },
)

BUDGET_SETTINGS = Table(
    "budget_settings",
    "ingest_date",
    {
        "campaign_budget_id": "bigint",
        "campaign_budget_period": "string",
        **_SNAPSHOT_COLUMNS,
    },
)

CAMPAIGN_SETTINGS = Table(
    "campaign_settings",
    "ingest_date",
    {
        "campaign_id": "bigint",
        "campaign_ai_max_setting_enable_ai_max": "string",
        "campaign_asset_automation_settings": "string",
        **_SNAPSHOT_COLUMNS,
    },
)

RECOMMENDATIONS = Table(
    "recommendations",
    "ingest_date",
    {
        "recommendation_resource_name": "string",
        "recommendation_type": "string",
        "recommendation_campaign": "string",
        "recommendation_campaigns": "array<string>",
        "recommendation_impact": "string",
        "recommendation_campaign_budget_recommendation": "string",
        "recommendation_marginal_roi_campaign_budget_recommendation": "string",
        "recommendation_forecasting_campaign_budget_recommendation": "string",
        "recommendation_move_unused_budget_recommendation": "string",
        "recommendation_raise_target_cpa_recommendation": "string",
        "recommendation_lower_target_roas_recommendation": "string",
        **_SNAPSHOT_COLUMNS,
    },
)

BID_STRATEGIES = Table(
    "bid_strategies",
    "segments_date",
    {
        "bidding_strategy_id": "bigint",
        "segments_date": "date",
        "bidding_strategy_name": "string",
        "bidding_strategy_type": "string",
        "bidding_strategy_target_cpa_target_cpa_micros": "string",
        "bidding_strategy_target_roas_target_roas": "string",
        "bidding_strategy_maximize_conversions_target_cpa_micros": "string",
        "bidding_strategy_maximize_conversion_value_target_roas": "string",
        "owner_customer_id": "bigint",
        "from_manager_report": "boolean",
        "shard": "string",
    },
)

CAMPAIGN_METRICS = Table(
    "campaign_metrics",
    "segments_date",
    {
        "campaign_id": "bigint",
        "segments_date": "date",
        "campaign_target_cpa_target_cpa_micros": "string",
        "campaign_target_roas_target_roas": "string",
        "campaign_maximize_conversions_target_cpa_micros": "string",
        "campaign_maximize_conversion_value_target_roas": "string",
        "metrics_average_target_cpa_micros": "string",
        "metrics_average_target_roas": "string",
        "metrics_search_rank_lost_impression_share": "string",
        "metrics_search_budget_lost_impression_share": "string",
        "metrics_video_trueview_views": "string",
        "shard": "string",
    },
)

CAMPAIGN_STATS = Table(
    "campaign_stats", "segments_date", {**RESULT_COLUMNS, "ingest_date": "date"}
)

STATS_DELIVERIES = Table(
    "stats_deliveries",
    "segments_date",
    {**RESULT_COLUMNS, "delivered_at": "timestamp_ntz"},
)

FX_RATES = Table(
    "fx_rates",
    "rate_date",
    {
        "rate_date": "date",
        "base_currency": "string",
        "target_currency": "string",
        "rate": "double",
    },
)

FX_FEED = Table(
    "fx_feed",
    "fetched_at",
    {
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "requested_base": "string",
        "http_status": "int",
        "body": "string",
    },
)

# Reports delivered daily by every manager account.
REPORT_TABLES = (
    AD_ACCOUNTS,
    CAMPAIGNS,
    BUDGETS,
    BUDGET_SETTINGS,
    CAMPAIGN_SETTINGS,
    RECOMMENDATIONS,
    BID_STRATEGIES,
    CAMPAIGN_METRICS,
    CAMPAIGN_STATS,
)

TABLES = {
    table.name: table for table in (*REPORT_TABLES, STATS_DELIVERIES, FX_RATES, FX_FEED)
}
