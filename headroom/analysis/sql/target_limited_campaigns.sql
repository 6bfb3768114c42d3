-- uses: active_campaigns, single_manager_days, latest_budgets, portfolio_strategies
-- uses: campaign_metric_windows, report_rows
WITH results AS (
    SELECT customer_id AS customerId, campaign_id AS campaignId, sum(micros) / 1e6 AS cost30Days,
        sum(conversions) AS conversions30Days, sum(worth) AS conversionsValue30Days
    FROM single_manager_days WHERE segments_date >= '2025-05-27' GROUP BY ALL
), figures AS (
    SELECT customerId AS customer_id, campaignId AS campaign_id, budgetId AS budget_id,
        ifnull(targetCpa, campaignTargetCpa) AS target_cpa,
        ifnull(targetRoas, campaignTargetRoas) AS target_roas,
        cost30Days / nullif(conversions30Days, 0) AS cpa_30_days,
        ifnull(conversionsValue30Days, 0) / cost30Days AS roas_30_days,
        searchRankLostImpressionShare30Days AS rank_lost_share,
        searchBudgetLostImpressionShare30Days AS budget_lost_share,
        sum(cost30Days) OVER (PARTITION BY customerId, budgetId)
            / nullif(30 * campaignBudgetAmount, 0) AS budget_used_30_days
    FROM active_campaigns
    JOIN results USING (customerId, campaignId)
    JOIN latest_budgets USING (customerId, budgetId)
    LEFT JOIN portfolio_strategies USING (strategyId)
    LEFT JOIN campaign_metric_windows USING (campaignId)
    QUALIFY cost30Days > 0
)
SELECT *, EXISTS (
    FROM report_rows
    WHERE accountId = customer_id AND campaignId = campaign_id AND 'TARGET' IN recommendationType
) AS has_advice
FROM figures
WHERE (target_cpa IS NOT NULL OR target_roas IS NOT NULL) AND budget_used_30_days < 0.7
    AND rank_lost_share >= 0.1 AND (rank_lost_share < budget_lost_share) IS NOT TRUE
