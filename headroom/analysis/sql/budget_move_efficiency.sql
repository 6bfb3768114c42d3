-- uses: active_campaigns, single_manager_days, chosen_advice
WITH efficiency AS (
    SELECT customerId, campaignId, budgetId,
        sum(micros) / 1e6 / nullif(sum(conversions), 0) AS cpa,
        sum(worth) / nullif(sum(micros) / 1e6, 0) AS roas
    FROM active_campaigns
    JOIN single_manager_days ON customerId = customer_id AND campaignId = campaign_id
    WHERE segments_date >= '2025-05-27'
    GROUP BY GROUPING SETS ((customerId, campaignId), (customerId, budgetId))
)
SELECT recommendationId AS recommendation_id, advice.customerId AS customer_id,
    advice.campaignId AS campaign_id, moveBudgetSourceBudgetId AS source_budget_id,
    giver.cpa AS source_cpa, taker.cpa AS destination_cpa,
    giver.roas AS source_roas, taker.roas AS destination_roas, taker.roas - giver.roas AS roas_gain
FROM chosen_advice AS advice
LEFT JOIN efficiency AS taker USING (customerId, campaignId)
LEFT JOIN efficiency AS giver
    ON giver.customerId = advice.customerId AND giver.budgetId = moveBudgetSourceBudgetId
WHERE recommendationType = 'MOVE_UNUSED_BUDGET'
