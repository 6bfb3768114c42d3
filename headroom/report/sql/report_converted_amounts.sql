-- uses: report_rows, report_uplift, account_rates
SELECT recommendationId, currencyCodeGlobal,
    COLUMNS('.*(BudgetAmount|ConversionsValue|CostIncrease)$') / nullif(rate, 0) AS "\0Global"
FROM report_rows
JOIN report_uplift USING (recommendationId)
LEFT JOIN account_rates ON customerId = accountId
