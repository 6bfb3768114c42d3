-- uses: chosen_advice, latest_budgets, budget_periods, campaign_names_by_budget
SELECT recommendationId, sourceCampaignNames AS moveBudgetSourceCampaigns,
    period AS moveBudgetSourceBudgetType,
    COLUMNS('^campaignBudget(Name|DeliveryMethod|IsShared|Amount)$') AS "moveBudgetSourceBudget\1"
FROM (SELECT recommendationId, customerId, moveBudgetSourceBudgetId AS budgetId FROM chosen_advice)
LEFT JOIN latest_budgets USING (customerId, budgetId)
LEFT JOIN campaign_names_by_budget USING (customerId, budgetId)
LEFT JOIN budget_periods ON campaign_budget_id = budgetId
