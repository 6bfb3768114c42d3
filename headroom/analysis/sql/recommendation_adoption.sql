-- uses: advice_rows, recommendation_proposals, active_campaigns, budget_history
WITH advice AS (
    SELECT DISTINCT ON (recommendationId) recommendationId AS recommendation_id,
        customerId AS customer_id, budgetId AS budget_id,
        min(recommendationDate) OVER (PARTITION BY recommendationId) AS first_day,
        recommendationDate AS last_day, recommendationNewBudgetAmount AS recommended_amount
    FROM advice_rows
    NATURAL JOIN recommendation_proposals
    LEFT JOIN active_campaigns ON campaignId::VARCHAR = campaign
    WHERE recommendationType = 'CAMPAIGN_BUDGET'
    ORDER BY recommendationDate DESC, shard, customerId
)
SELECT advice.*, min(valid_from) AS adopted_on, min(valid_from - first_day) AS days_to_adopt
FROM advice
LEFT JOIN budget_history AS history
    ON history.customer_id = advice.customer_id AND campaign_budget_id = budget_id
    AND valid_from > first_day AND valid_from <= last_day + 7
    AND amount > previous_amount AND amount >= recommended_amount
GROUP BY ALL
