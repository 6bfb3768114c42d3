-- uses: page_rows, report_budget_use, report_results_30_days
SELECT mccId, accountId, campaignId, campaignName, currencyCode, campaignBudgetIsShared,
    campaignBudgetAmount, campaignPercentageOfBudgetUsedYesterday, campaign30DaysCost,
    dailyBudget30Days, dailyBudgetDelta,
    campaign30DaysCost / nullif(dailyBudget30Days, 0) AS budget_used_30_days
FROM page_rows NATURAL JOIN report_budget_use NATURAL JOIN report_results_30_days
WHERE leads
