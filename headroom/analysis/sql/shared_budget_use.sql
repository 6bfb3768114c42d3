-- uses: active_campaigns, single_manager_days, chosen_advice, latest_budgets
WITH results AS (
    SELECT customer_id AS customerId, campaign_id AS campaignId,
        sum(micros) AS micros, sum(conversions) AS conversions
    FROM single_manager_days WHERE segments_date >= '2025-05-27' GROUP BY ALL
), proposals AS (
    SELECT customerId, campaignId, max(recommendationNewBudgetAmount) AS proposed
    FROM chosen_advice WHERE ends_with(recommendationType, 'BUDGET') GROUP BY ALL
)
SELECT customerId AS customer_id, budgetId AS budget_id, count(*) AS campaign_count,
    count(proposed) AS advised_campaigns, max(proposed) AS proposed_amount,
    ifnull(sum(micros), 0) / 1e6 AS cost_30_days,
    ifnull(sum(conversions), 0) AS conversions_30_days,
    max(micros) / nullif(sum(micros), 0) AS top_campaign_share, campaignBudgetAmount AS amount,
    cost_30_days / nullif(30 * amount, 0) AS budget_used_30_days
FROM active_campaigns
NATURAL LEFT JOIN results
NATURAL LEFT JOIN proposals
NATURAL LEFT JOIN latest_budgets
WHERE budgetId IS NOT NULL
GROUP BY customerId, budgetId, campaignBudgetAmount
HAVING campaign_count > 1
