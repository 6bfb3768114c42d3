-- The newest period setting of every budget id.
SELECT DISTINCT ON (campaign_budget_id) campaign_budget_id, campaign_budget_period AS period
FROM budget_settings
ORDER BY ingest_date DESC, shard
