-- uses: chosen_advice, latest_budgets, rolling_metrics
SELECT recommendationId, COLUMNS('^campaignBudget(Name|.*Amount|DeliveryMethod)'),
    campaignBudgetType, campaignBudgetIsShared,
    yesterdayCost AS campaignStatsYesterdayCost, cost7Days AS campaignStats7DaysCost,
    yesterdayCost / nullif(campaignBudgetAmount, 0) AS campaignPercentageOfBudgetUsedYesterday,
    30 * campaignBudgetAmount AS dailyBudget30Days,
    dailyBudget30Days - cost30Days AS dailyBudgetDelta
FROM chosen_advice
LEFT JOIN latest_budgets USING (customerId, budgetId)
LEFT JOIN rolling_metrics USING (customerId, campaignId)
