-- uses: active_campaigns, account_rates, latest_budgets, budget_periods, portfolio_strategies
-- uses: campaign_setting_flags, rolling_metrics, campaign_metric_windows
SELECT customerId, campaignId, 'no_account' AS problem
FROM active_campaigns ANTI JOIN account_rates USING (customerId)
UNION ALL
SELECT customerId, campaignId, 'no_rate'
FROM active_campaigns JOIN account_rates USING (customerId) WHERE rate IS NULL OR rate = 0
UNION ALL
SELECT customerId, campaignId, 'no_budget'
FROM active_campaigns ANTI JOIN latest_budgets USING (customerId, budgetId)
UNION ALL
SELECT customerId, campaignId, 'no_budget_period'
FROM active_campaigns
SEMI JOIN latest_budgets USING (customerId, budgetId)
ANTI JOIN budget_periods ON campaign_budget_id = budgetId
UNION ALL
SELECT customerId, campaignId, 'no_strategy'
FROM active_campaigns ANTI JOIN portfolio_strategies USING (strategyId)
WHERE portfolioResourceName IS NOT NULL
UNION ALL
SELECT customerId, campaignId, 'no_settings'
FROM active_campaigns ANTI JOIN campaign_setting_flags USING (campaignId)
UNION ALL
SELECT customerId, campaignId, 'no_stats'
FROM active_campaigns ANTI JOIN rolling_metrics USING (customerId, campaignId)
UNION ALL
SELECT customerId, campaignId, 'no_metrics'
FROM active_campaigns ANTI JOIN campaign_metric_windows USING (campaignId)
