-- uses: budget_rows, budget_periods
SELECT DISTINCT ON (customer_id, campaign_budget_id)
    customer_id AS customerId, campaign_budget_id AS budgetId,
    campaign_budget_name AS campaignBudgetName, amount_micros / 1e6 AS campaignBudgetAmount,
    total_amount_micros / 1e6 AS campaignBudgetTotalAmount,
    campaign_budget_delivery_method AS campaignBudgetDeliveryMethod,
    campaign_budget_explicitly_shared AS campaignBudgetIsShared, period AS campaignBudgetType
FROM budget_rows LEFT JOIN budget_periods USING (campaign_budget_id)
ORDER BY ingest_date DESC, shard
