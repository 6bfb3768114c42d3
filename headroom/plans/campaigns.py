"""Current state of campaigns: attributes, automation flags, accounts and budgets."""

from pyspark.sql import DataFrame, SparkSession

from headroom.functions.paths import resource_id
from headroom.functions.payloads import json_elements
from headroom.operators.frames import project, aggregate_by
from headroom.operators.joins import lookup_join
from headroom.operators.newest import get_latest_snapshots
from headroom.plans.keys import CAMPAIGN, rename_keys_for_report
from headroom.sources.tables import read_table

# Source columns for attributes copied as is, and for ids extracted from resource paths.
_ATTRIBUTE_COLUMNS = {
    "campaignName": "campaign_name",
    "campaignType": "campaign_advertising_channel_type",
    "campaignSubType": "campaign_advertising_channel_sub_type",
    "campaignBiddingStrategyType": "campaign_bidding_strategy_type",
    "portfolioResourceName": "campaign_bidding_strategy",
}
_RESOURCE_PATH_COLUMNS = {
    "budget_id": "campaign_campaign_budget",
    "strategy_id": "campaign_bidding_strategy",
}

# Flags derived from a campaign's automation list. Each maps to the automation name and the
# default used when it is absent from the list.
_AUTOMATION_FLAGS = {
    "campaignAiMaxFinalUrlExpansionEnabled": (
        "FINAL_URL_EXPANSION_TEXT_ASSET_AUTOMATION",
        True,
    ),
    "campaignAiMaxTextCustomizationEnabled": ("TEXT_ASSET_AUTOMATION", False),
}
FLAGS = ["campaignIsAiMax", *_AUTOMATION_FLAGS]


def get_current_campaigns(snapshots: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per account and campaign, with `attributes` from its latest snapshot."""
    if not attributes:
        return snapshots.select(*CAMPAIGN).distinct()
    source_cols = {
        name: (_ATTRIBUTE_COLUMNS | _RESOURCE_PATH_COLUMNS)[name] for name in attributes
    }
    selected = snapshots.select(
        *CAMPAIGN, "shard", "ingest_date", *dict.fromkeys(source_cols.values())
    )
    return project(
        get_latest_snapshots(selected, CAMPAIGN),
        *CAMPAIGN,
        **{
            name: resource_id(source) if name in _RESOURCE_PATH_COLUMNS else source
            for name, source in source_cols.items()
        },
    )


def deduplicate_campaigns(campaigns: DataFrame) -> DataFrame:
    """Keep the row with the smallest account id per campaign id, and add its `account_count`.

    Recommendations are joined on campaign id alone, and an id can occur in several accounts.
    """
    struct_fields = ", ".join(
        name for name in campaigns.columns if name != "campaign_id"
    )
    return aggregate_by(
        campaigns,
        ["campaign_id"],
        first=f"min_by(struct({struct_fields}), customer_id)",
        account_count="count(*)",
    ).select("campaign_id", "first.*", "account_count")


def get_automation_flags(settings: DataFrame) -> DataFrame:
    """Return the three automation flags for each campaign id, from its latest settings.

    The first list element containing an automation's name determines its flag. The text
    automation's name is a substring of the URL automation's, so a URL element that comes first
    determines both flags. This matches existing dashboards.
    """

    def opted_in_expr(automation: str, default: bool) -> str:
        matches = f"filter(automations, element -> contains(element, '{automation}'))"
        return f"coalesce(contains(get({matches}, 0), 'OPTED_IN'), {default})"

    parsed = project(
        get_latest_snapshots(settings, ["campaign_id"]),
        "campaign_id",
        switch="lower(campaign_ai_max_setting_enable_ai_max)",
        automations=json_elements("campaign_asset_automation_settings"),
    )
    return project(
        parsed,
        "campaign_id",
        campaignIsAiMax="CASE switch WHEN 'true' THEN true WHEN 'false' THEN false END",
        **{
            flag: opted_in_expr(*automation)
            for flag, automation in _AUTOMATION_FLAGS.items()
        },
    )


def get_campaigns_with_flags(snapshots: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the current campaigns with their flags, defaulting null flags to false."""
    campaigns = get_current_campaigns(
        snapshots, *_ATTRIBUTE_COLUMNS, *_RESOURCE_PATH_COLUMNS
    )
    with_flags = lookup_join(campaigns, get_automation_flags(settings), ["campaign_id"])
    return with_flags.fillna(False, FLAGS).select(
        "customer_id",
        "campaign_id",
        "campaignName",
        "campaignType",
        "campaignSubType",
        "campaignBiddingStrategyType",
        *FLAGS,
        "budget_id",
        "portfolioResourceName",
        "strategy_id",
    )


def aggregate_names_by_budget(campaigns: DataFrame) -> DataFrame:
    """Return each budget's count of current `campaigns` and their sorted, concatenated names.

    The names form a single string that grows with the campaign count, so pass only campaigns
    of budgets for which the names will be displayed.
    """
    return aggregate_by(
        campaigns.filter("budget_id IS NOT NULL"),
        ["customer_id", "budget_id"],
        campaignCount="count(*)",
        sourceCampaignNames="listagg(campaignName, ', ') WITHIN GROUP (ORDER BY campaignName)",
    )


def campaign_setting_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three automation flags from each campaign's latest settings."""
    return rename_keys_for_report(
        get_automation_flags(read_table(spark, data_dir, "campaign_settings"))
    )


def active_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current campaigns, with automation flags and budget and strategy ids."""
    snapshots = read_table(spark, data_dir, "campaigns")
    settings = read_table(spark, data_dir, "campaign_settings")
    return rename_keys_for_report(get_campaigns_with_flags(snapshots, settings))


def campaign_names_by_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted names of the campaigns that use each budget."""
    snapshots = read_table(spark, data_dir, "campaigns")
    campaigns = get_current_campaigns(snapshots, "campaignName", "budget_id")
    return rename_keys_for_report(aggregate_names_by_budget(campaigns))
