-- uses: campaign_rows, campaign_setting_flags
SELECT customer_id AS customerId, campaign_id AS campaignId, campaign_name AS campaignName,
    campaign_advertising_channel_type AS campaignType,
    campaign_advertising_channel_sub_type AS campaignSubType,
    campaign_bidding_strategy_type AS campaignBiddingStrategyType,
    COLUMNS('AiMax') IS TRUE,
    budget_id AS budgetId, campaign_bidding_strategy AS portfolioResourceName,
    strategy_id AS strategyId
FROM (
    SELECT DISTINCT ON (customer_id, campaign_id) *
    FROM campaign_rows
    ORDER BY ingest_date DESC, shard
)
LEFT JOIN campaign_setting_flags AS flags ON flags.campaignId = campaign_id
