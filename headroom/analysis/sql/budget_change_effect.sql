-- uses: budget_history, active_campaigns, result_days
SELECT history.customer_id, campaign_budget_id, valid_from AS changed_on, previous_amount, amount,
    sum(if(valid_from - segments_date BETWEEN 1 AND 7, micros, 0)) / 1e6 AS cost_before,
    sum(if(segments_date - valid_from BETWEEN 0 AND 6, micros, 0)) / 1e6 AS cost_after,
    sum(if(valid_from - segments_date BETWEEN 1 AND 7, conversions, 0)) AS conversions_before,
    sum(if(segments_date - valid_from BETWEEN 0 AND 6, conversions, 0)) AS conversions_after
FROM budget_history AS history
LEFT JOIN active_campaigns ON customerId = history.customer_id AND budgetId = campaign_budget_id
LEFT JOIN result_days AS days ON days.customer_id = customerId AND days.campaign_id = campaignId
WHERE previous_amount IS NOT NULL AND valid_from <= '2025-06-19'
GROUP BY ALL
