-- The report, shard, day and entity of every row of the nine reports.
SELECT 'ad_accounts' AS report, shard, ingest_date AS day, customer_id::VARCHAR AS entity
FROM ad_accounts
UNION ALL SELECT 'campaigns', shard, ingest_date, campaign_id FROM campaigns
UNION ALL SELECT 'budgets', shard, ingest_date, campaign_budget_id FROM budgets
UNION ALL SELECT 'budget_settings', shard, ingest_date, campaign_budget_id FROM budget_settings
UNION ALL SELECT 'campaign_settings', shard, ingest_date, campaign_id FROM campaign_settings
UNION ALL
SELECT 'recommendations', shard, ingest_date, recommendation_resource_name FROM recommendations
UNION ALL SELECT 'bid_strategies', shard, segments_date, bidding_strategy_id FROM bid_strategies
UNION ALL SELECT 'campaign_metrics', shard, segments_date, campaign_id FROM campaign_metrics
UNION ALL SELECT 'campaign_stats', shard, segments_date, customer_id FROM campaign_stats
