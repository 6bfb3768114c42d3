-- uses: latest_budgets, active_campaigns, single_manager_days
SELECT customerId AS customer_id, budgetId AS budget_id, 30 * campaignBudgetAmount AS month_budget,
    sum(if(segments_date BETWEEN '2025-06-01' AND '2025-06-25', cost, 0)) AS cost_to_date,
    sum(if(segments_date BETWEEN '2025-06-19' AND '2025-06-25', cost, 0)) / 7 AS daily_pace,
    cost_to_date + 5 * daily_pace AS projected_cost,
    projected_cost / nullif(month_budget, 0) AS projected_use,
    (month_budget - cost_to_date) / 5 AS daily_room
FROM latest_budgets
NATURAL LEFT JOIN active_campaigns
LEFT JOIN single_manager_days AS days
    ON customerId = days.customer_id AND campaignId = days.campaign_id
GROUP BY customerId, budgetId, campaignBudgetAmount
